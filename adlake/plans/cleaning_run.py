"""A cleaning run over raw messages and the tables it appends to."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

from adlake import schemas as S
from adlake.operators.cleaning import CleaningConfig, Seeds, route_events
from adlake.operators.decode import decode_events
from adlake.operators.dedup import drop_copies, later_copies, without_known
from adlake.operators.validate import validate_events
from adlake.session import materialize, spread

ROUTE_OUTPUT = ("event_id", "route", "validation_errors", "watermark_time", "duplicate_key_type",
                "duplicate_key_value")
DUPLICATE_COLUMNS = ("event_id", "event_type", "event_time", "ingestion_time", "user_id", "campaign_id",
                     "ad_id", "advertiser_id", "conversion_id", "duplicate_key_type", "duplicate_key_value",
                     "raw_payload")
INVALID_COLUMNS = ("event_id", "event_type", "event_time", "ingestion_time", "user_id", "campaign_id",
                   "ad_id", "advertiser_id", "raw_payload", "validation_errors")
LATE_COLUMNS = S.EVENT_FIELDS + ("watermark_time", "raw_payload")
CLEAN_COLUMNS = S.EVENT_FIELDS + ("raw_payload",)


@dataclass
class CleaningRun:
    """Validated wide messages and their routes; the sink frames derive from both."""

    validated: DataFrame
    routes: DataFrame
    config: CleaningConfig = field(default_factory=CleaningConfig)
    whole: DataFrame | None = None  # stored messages with payload and route, once ``settle`` ran
    messages: DataFrame | None = None  # as they arrived, to decode only those of a rejecting route again
    payload_col: str = "raw_payload"

    @property
    def ids(self) -> list[str]:
        return list(self.config.id_cols)

    def route_table(self) -> DataFrame:
        """One row per message: ids, event id, route and its reason columns."""
        return self.routes.select(*self.ids, *ROUTE_OUTPUT)

    def settle(self) -> CleaningRun:
        """Store all messages with their routes, for callers that write several tables from them.

        The stored ``validated`` has every message once.
        """
        later = self._later().withColumn("later", F.lit(True))
        reasons = self._reasons().join(later, self.ids, "left").withColumn("later", F.coalesce("later", F.lit(False)))
        self.whole = materialize(self._with_reasons(self.validated.drop("validation_errors"), reasons.hint("shuffle_hash")), "routed")
        return self

    def wide(self, route: str) -> DataFrame:
        """Messages of one route with every decoded field and the raw payload."""
        if self.whole is not None:
            return self.whole.filter(F.col("route") == F.lit(route)).drop("route", "later")
        info = self._reasons().filter(F.col("route") == F.lit(route)).drop("route")
        if self.messages is None or route == "clean":
            return self._decoded_again(info)
        # few messages are rejected: once their ids are stored, Spark knows how many, and moves no payload to find them
        info = materialize(info, f"{route}-ids")
        found = self.messages.join(info.select(*self.ids), self.ids, "left_semi")
        return self._with_reasons(drop_copies(decode_events(found, self.payload_col), self.ids), info)

    def _reasons(self) -> DataFrame:
        return self.routes.select(*self.ids, "route", "watermark_time", "duplicate_key_type", "duplicate_key_value", "validation_errors")

    def _later(self) -> DataFrame:
        """Ids of clean messages whose event id an earlier clean message has; possible after its time-to-live."""
        return later_copies(self.routes.filter("route = 'clean'"), "event_id", self.config.order_cols, self.ids)

    def _decoded_again(self, reasons: DataFrame) -> DataFrame:
        """Many messages of a run that isn't stored: this join alone moves payloads, and sorts none."""
        return self._with_reasons(drop_copies(self.validated.drop("validation_errors"), self.ids), reasons.hint("shuffle_hash"))

    def _with_reasons(self, decoded: DataFrame, reasons: DataFrame) -> DataFrame:
        """The narrow routes joined back to the decoded rows by message id."""
        order_only = [c for c in self.config.order_cols if c not in self.ids]
        return decoded.join(reasons, self.ids).select(
            *self.ids, *order_only, *S.EVENT_FIELDS, "raw_payload", *(c for c in reasons.columns if c not in self.ids))

    def invalid_rows(self) -> DataFrame:
        return self.wide("invalid").select(*self.ids, *INVALID_COLUMNS)

    def late_rows(self) -> DataFrame:
        return self.wide("late").select(*self.ids, *LATE_COLUMNS)

    def duplicate_rows(self) -> DataFrame:
        return self.wide("duplicate").select(*self.ids, *DUPLICATE_COLUMNS)

    def first_clean(self, existing: DataFrame | None = None) -> DataFrame:
        """Whole clean messages: first arrival per event id, none whose event id is already stored."""
        if self.whole is not None:
            clean = self.whole.filter("route = 'clean' and not later").drop("route", "later")
            return clean if existing is None else without_known(clean, existing, "event_id")
        chosen = self.routes.filter("route = 'clean'").join(self._later(), self.ids, "left_anti")
        if existing is not None:
            chosen = without_known(chosen, existing, "event_id")
        reasons = self._reasons().columns[len(self.ids) + 1:]
        return self._decoded_again(chosen.select(*self.ids, *reasons))

    def clean_rows(self, existing: DataFrame | None = None) -> DataFrame:
        """Clean events to append."""
        return self.first_clean(existing).select(*CLEAN_COLUMNS)


def decode_and_validate(raw: DataFrame, payload_col: str = "raw_payload") -> DataFrame:
    return validate_events(decode_events(raw, payload_col))


def clean_messages(raw: DataFrame, config: CleaningConfig = CleaningConfig(),
                   seeds: Seeds | None = None, payload_col: str = "raw_payload", stored: bool = False) -> CleaningRun:
    """Decode, validate and route raw messages.

    With ``stored`` the decoded messages are written once and read back, so a
    run that also writes whole rows decodes every payload a single time.
    """
    messages = spread(raw, list(config.id_cols))
    run = route_validated(decode_and_validate(messages, payload_col), config, seeds, stored)
    run.messages, run.payload_col = messages, payload_col
    return run


def route_validated(validated: DataFrame, config: CleaningConfig = CleaningConfig(),
                    seeds: Seeds | None = None, stored: bool = False) -> CleaningRun:
    """Route messages that are already decoded and validated."""
    if stored:
        keys = dict.fromkeys([*config.id_cols, *config.order_cols])
        validated = materialize(validated.select(*keys, *S.EVENT_FIELDS, "raw_payload", "is_valid", "validation_errors"),
                                "decoded")
        validated = drop_copies(validated, config.id_cols)
    run = CleaningRun(validated, route_events(validated, config, seeds, stored), config)
    return run.settle() if stored else run
