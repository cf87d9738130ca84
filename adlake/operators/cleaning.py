"""The cleaning job: every raw message lands in exactly one route.

Precedence is invalid, late, duplicate event id, duplicate conversion key,
clean.  Rejected messages are kept with their reason:

* ``invalid``: the validation errors;
* ``late``: the watermark it missed;
* ``duplicate``: ``duplicate_key_type`` ``event_id`` (first stage, key the
  event id, 24 hours) or ``conversion_id`` (second stage on first-stage
  survivors, key ``conversion:<id>`` for conversions else ``event:<id>``,
  168 hours) and the key value that matched.

The routing runs on a narrow projection (ids, order, times, keys and the few
fields metrics need); wide columns such as the raw payload stay out of every
shuffle and are joined back only by the sinks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from adlake import schemas as S
from adlake.operators.dedup import drop_copies, first_within_ttl
from adlake.operators.watermark import route_late, with_watermark
from adlake.session import checkpoint_dir, materialize

# Columns carried through routing: enough for the route table and for metrics.
NARROW_FIELDS = ("event_id", "event_type", "event_time", "ingestion_time", "campaign_id",
                 "advertiser_id", "cost", "revenue", "conversion_id")

ROUTE_COLUMNS = ("event_id", "route", "validation_errors", "watermark_time",
                 "duplicate_key_type", "duplicate_key_value")


@dataclass(frozen=True)
class CleaningConfig:
    """Order, identity and state settings of one cleaning run."""

    order_cols: Sequence[str] = S.RAW_ORDER
    id_cols: Sequence[str] = S.RAW_ID
    event_ttl_hours: int = S.EVENT_ID_TTL_HOURS
    conversion_ttl_hours: int = S.CONVERSION_TTL_HOURS
    delay_ms: int = S.WATERMARK_DELAY_MS
    rows_per_chunk: int = 2_000_000
    carry: Sequence[str] = ()  # more event fields that the routes keep


def conversion_key(event_type: Column, conversion_id: Column, event_id: Column) -> Column:
    """Second-stage key: ``conversion:<id>`` for conversions, else ``event:<id>``."""
    return (F.when(event_type == F.lit("conversion"), F.concat(F.lit("conversion:"), conversion_id))
            .otherwise(F.concat(F.lit("event:"), event_id)))


@dataclass(frozen=True)
class Seeds:
    """State from an earlier run: accepted keys with their clocks, and the newest event time."""

    event_keys: DataFrame | None = None        # (key, clock) accepted by the first stage
    conversion_keys: DataFrame | None = None   # (key, clock) accepted by the second stage
    max_event_us: int | None = None            # newest valid event time seen, in epoch microseconds


def seeds_from_clean_table(clean: DataFrame) -> Seeds:
    """Seed both stages and the watermark from an existing clean table.

    Each stored row counts as accepted at its ingestion time in both stages,
    and the watermark starts from the table's greatest event time (one scalar
    aggregate).
    """
    ev = clean.select(F.col("event_id").alias("key"), F.col("ingestion_time").alias("clock"))
    conv = clean.select(conversion_key(F.col("event_type"), F.col("conversion_id"),
                                       F.col("event_id")).alias("key"),
                        F.col("ingestion_time").alias("clock"))
    newest = clean.agg(F.unix_micros(F.max("event_time"))).first()[0]
    return Seeds(ev, conv, newest)


def unexpired(seeds: DataFrame | None, earliest_us: int | None, ttl_hours: int) -> DataFrame | None:
    """The (key, clock) rows that can still reject a message ingested at ``earliest_us`` or later.

    A key whose time-to-live ended before that accepts its next message, as an
    unknown key does, so leaving it out changes no result.
    """
    if seeds is None or earliest_us is None:
        return seeds
    return seeds.filter(F.col(seeds.columns[1]) > F.timestamp_micros(F.lit(earliest_us - ttl_hours * 3_600_000_000)))


def route_events(validated: DataFrame, config: CleaningConfig = CleaningConfig(),
                 seeds: Seeds | None = None, stored: bool = False) -> DataFrame:
    """Route validated messages; one output row per input message.

    ``stored`` tells that ``validated`` is read from a table that has every
    message once, so the routing reads its columns there.

    Output: the id columns, the narrow event fields, ``route``,
    ``validation_errors`` (empty unless invalid), ``watermark_time`` (late
    rows only), ``duplicate_key_type`` and ``duplicate_key_value``.
    """
    ids = list(config.id_cols)
    order = [c for c in config.order_cols if c not in ids]
    fields = list(dict.fromkeys([*NARROW_FIELDS, *config.carry]))
    keep = ids + order + fields + ["is_valid", "validation_errors"]
    checkpoint_dir(validated.sparkSession)
    # Materialize the narrow routing input once: later steps read it several
    # times, and planning them over the decode expressions would repeat them.
    # A message read twice (same id) counts once.
    narrow = validated.select(*keep)
    if not stored:
        narrow = drop_copies(materialize(narrow, "routing-input"), ids)

    valid = narrow.filter(F.col("is_valid")).drop("validation_errors")
    seed_time = None
    event_keys = conversion_keys = None
    if seeds is not None:
        if seeds.max_event_us is not None:
            seed_time = F.timestamp_micros(F.lit(seeds.max_event_us))
        earliest = valid.agg(F.unix_micros(F.min("ingestion_time"))).first()[0]
        event_keys = unexpired(seeds.event_keys, earliest, config.event_ttl_hours)
        conversion_keys = unexpired(seeds.conversion_keys, earliest, config.conversion_ttl_hours)
    wm = route_late(with_watermark(valid, config.order_cols, "event_time", config.delay_ms,
                                   seed_time, config.rows_per_chunk))
    wm = materialize(wm, "watermarked")

    on_time = wm.filter(~F.col("late"))
    stage1 = first_within_ttl(on_time, "event_id", config.order_cols, "ingestion_time",
                              config.event_ttl_hours * 3600, ids,
                              event_keys, "_accepted1")
    stage1 = materialize(stage1, "first-stage")
    survivors = (stage1.filter(F.col("_accepted1"))
                 .withColumn("_conv_key", conversion_key(F.col("event_type"), F.col("conversion_id"),
                                                         F.col("event_id"))))
    stage2 = first_within_ttl(survivors, "_conv_key", config.order_cols, "ingestion_time",
                              config.conversion_ttl_hours * 3600, ids,
                              conversion_keys, "_accepted2")
    stage2 = materialize(stage2, "second-stage")

    base = ids + order + fields
    no_errors = F.array().cast("array<string>")
    null_ts = F.lit(None).cast("timestamp")
    null_s = F.lit(None).cast("string")

    def branch(df: DataFrame, route: str, errors: Column, wm_col: Column, kt: Column, kv: Column) -> DataFrame:
        return df.select(*base, F.lit(route).alias("route"), errors.alias("validation_errors"),
                         wm_col.alias("watermark_time"), kt.alias("duplicate_key_type"),
                         kv.alias("duplicate_key_value"))

    invalid = branch(narrow.filter(~F.col("is_valid")), "invalid", F.col("validation_errors"),
                     null_ts, null_s, null_s)
    late = branch(wm.filter(F.col("late")), "late", no_errors, F.col("watermark_time"), null_s, null_s)
    dup1 = branch(stage1.filter(~F.col("_accepted1")), "duplicate", no_errors, null_ts,
                  F.lit("event_id"), F.col("event_id"))
    dup2 = branch(stage2.filter(~F.col("_accepted2")), "duplicate", no_errors, null_ts,
                  F.lit("conversion_id"), F.col("_conv_key"))
    clean = branch(stage2.filter(F.col("_accepted2")), "clean", no_errors, null_ts, null_s, null_s)
    return invalid.unionByName(late).unionByName(dup1).unionByName(dup2).unionByName(clean)
