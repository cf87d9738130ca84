"""Data-quality checks: each returns ``(check_name, violations)`` rows.

All predicate checks on one table are computed in a single scan with
``count_if`` and then unpivoted, so adding a check never adds a pass.
Key-uniqueness checks are one grouped count each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlake.schemas import EVENT_TYPES, IDENTITY_FIELDS
from adlake.session import materialize


def _unpivot_counts(df: DataFrame, checks: dict[str, Column], where: Column | None = None) -> DataFrame:
    """One scan: count rows matching each predicate, one output row per check.

    ``where`` restricts the counted rows inside the aggregate instead of as a
    filter, so the restriction is never copied into the scan.
    """
    scope = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    counts = df.agg(*[F.count_if(scope & F.coalesce(pred, F.lit(False))).cast("bigint").alias(f"c{i}")
                      for i, pred in enumerate(checks.values())])
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(checks))
    return counts.select(F.expr(f"stack({len(checks)}, {pairs}) as (check_name, violations)"))


def _any(preds: list[Column]) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


# -- event-table checks --------------------------------------------------------------

def event_predicates(prefix: str = "silver_ad_events") -> dict[str, Column]:
    return {
        f"{prefix}_null_required_fields": _any([F.col(c).isNull() for c in IDENTITY_FIELDS]),
        f"{prefix}_invalid_event_type": F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES),
        f"{prefix}_negative_money": _any([F.col("cost") < 0, F.col("revenue") < 0]),
        f"{prefix}_conversion_missing_conversion_id":
            (F.col("event_type") == F.lit("conversion")) & F.col("conversion_id").isNull(),
    }


def repeated_keys(df: DataFrame, key: str, check_name: str, skip_null: bool,
                  where: Column | None = None) -> DataFrame:
    """Number of distinct key values held by more than one row (null is one value unless skipped)."""
    scope = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    if skip_null:
        scope = scope & F.col(key).isNotNull()
    n = (df.groupBy(key).agg(F.count_if(scope).alias("_n")).filter(F.col("_n") > 1)
         .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))
    return n.select(F.lit(check_name).alias("check_name"), "violations")


def event_checks(events: DataFrame, names: tuple[str, ...] | None = None,
                 prefix: str = "silver_ad_events", where: Column | None = None) -> DataFrame:
    """The six event-table checks (or the named subset), in their fixed order.

    ``where`` selects the rows checked (for example decoded messages only).
    """
    preds = event_predicates(prefix)
    order = list(preds) + [f"{prefix}_duplicate_event_id", f"{prefix}_duplicate_conversion_id"]
    wanted = [n for n in order if names is None or n in names]
    parts = []
    scan = {n: p for n, p in preds.items() if n in wanted}
    if scan:
        parts.append(_unpivot_counts(events, scan, where))
    if f"{prefix}_duplicate_event_id" in wanted:
        parts.append(repeated_keys(events, "event_id", f"{prefix}_duplicate_event_id", False, where))
    if f"{prefix}_duplicate_conversion_id" in wanted:
        parts.append(repeated_keys(events, "conversion_id", f"{prefix}_duplicate_conversion_id", True, where))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def routed_counts(routes: DataFrame) -> DataFrame:
    """Sizes of the invalid, duplicate and late audit outputs of a cleaning run."""
    checks = {
        "silver_invalid_events_routed": F.col("route") == F.lit("invalid"),
        "silver_duplicate_events_routed": F.col("route") == F.lit("duplicate"),
        "silver_late_events_routed": F.col("route") == F.lit("late"),
    }
    return _unpivot_counts(routes, checks)


# -- metric-table checks --------------------------------------------------------------

def _negative_rates() -> Column:
    return _any([F.col("ctr") < 0, F.col("cvr") < 0, F.col("roas") < 0])


def minute_predicates() -> dict[str, Column]:
    p = "gold_campaign_metrics_minutely"
    return {
        f"{p}_negative_rates": _negative_rates(),
        f"{p}_negative_money": _any([F.col("cost") < 0, F.col("revenue") < 0]),
        f"{p}_ctr_division_by_zero": (F.col("impressions") == 0) & (F.col("ctr") != 0),
        f"{p}_cvr_division_by_zero": (F.col("clicks") == 0) & (F.col("cvr") != 0),
        f"{p}_roas_division_by_zero": (F.col("cost") == 0) & (F.col("roas") != 0),
    }


def minute_checks(minute_metrics: DataFrame, names: tuple[str, ...] | None = None) -> DataFrame:
    preds = {n: p for n, p in minute_predicates().items() if names is None or n in names}
    return _unpivot_counts(minute_metrics, preds)


def daily_checks(daily_metrics: DataFrame) -> DataFrame:
    return _unpivot_counts(daily_metrics, {"gold_campaign_metrics_daily_negative_rates": _negative_rates()})


def advertiser_checks(advertiser_daily: DataFrame) -> DataFrame:
    return _unpivot_counts(advertiser_daily, {"gold_advertiser_mart_daily_negative_rates": _negative_rates()})


def gold_quality_report(minute_metrics: DataFrame, daily_metrics: DataFrame,
                        advertiser_daily: DataFrame) -> DataFrame:
    """All seven metric checks, one scan per table; the hourly table is not checked."""
    return (minute_checks(minute_metrics).unionByName(daily_checks(daily_metrics))
            .unionByName(advertiser_checks(advertiser_daily)))


# -- constraints of the clean table -------------------------------------------------

CONSTRAINT_RULES = ("required_not_null", "event_type_allowed", "cost_non_negative", "revenue_non_negative",
                    "conversion_id_required", "event_id_unique", "conversion_id_unique")


def row_rules() -> dict[str, Column]:
    """The clean table's rules on single rows: rule name and the test of a breaking row."""
    required = list(IDENTITY_FIELDS) + ["cost", "revenue", "raw_payload"]
    return {
        "required_not_null": _any([F.col(c).isNull() for c in required]),
        "event_type_allowed": F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES),
        "cost_non_negative": F.col("cost") < 0,
        "revenue_non_negative": F.col("revenue") < 0,
        "conversion_id_required": (F.col("event_type") == F.lit("conversion")) & F.col("conversion_id").isNull(),
    }


def constraint_violations(rows: DataFrame) -> DataFrame:
    """``(rule, violations)`` for the clean table's rules over ``rows``.

    Uniqueness rules count every row whose non-null key occurs more than once.
    """
    scan = _unpivot_counts(rows, row_rules()).withColumnRenamed("check_name", "rule")

    def unique_rule(key: str, rule: str) -> DataFrame:
        n = (rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")))
        return n.select(F.lit(rule).alias("rule"), "violations")

    return scan.unionByName(unique_rule("event_id", "event_id_unique")).unionByName(
        unique_rule("conversion_id", "conversion_id_unique"))


def with_broken_rule(rows: DataFrame, order_cols, stored: DataFrame | None = None) -> DataFrame:
    """Add ``broken_rule``: the clean-table rule that keeps a row out, else null.

    ``rows`` hold each event id once and should be stored.  Of rows that share a conversion id the
    table takes the first to arrive, and none when ``stored`` has the id.
    """
    rule = F.coalesce(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in row_rules().items()])
    ruled = rows.withColumn("broken_rule", rule)
    keyed = ruled.filter("broken_rule is null and conversion_id is not null").select("event_id", "conversion_id", F.struct(*order_cols).alias("_at"))
    first = keyed.groupBy("conversion_id").agg(F.min(F.struct("_at", "event_id")).alias("_first"))
    repeats = keyed.join(first, "conversion_id").filter("event_id != _first.event_id").select("event_id")
    if stored is not None:
        known = stored.filter("conversion_id is not null").select("conversion_id")
        repeats = repeats.union(keyed.join(known, "conversion_id", "left_semi").select("event_id")).distinct()
    repeats = materialize(repeats, "repeated-conversions")  # few: once stored, no whole row is moved to find them
    ruled = ruled.join(repeats.withColumn("_repeat", F.lit("conversion_id_unique")), "event_id", "left")
    return ruled.withColumn("broken_rule", F.coalesce("broken_rule", "_repeat")).drop("_repeat")


class ConstraintViolation(Exception):
    """Raised before any row is written when a clean-table rule breaks."""


def enforce_constraints(rows: DataFrame) -> DataFrame:
    """Return ``rows`` when every rule holds, else raise ConstraintViolation."""
    broken = [(r["rule"], r["violations"]) for r in constraint_violations(rows).collect() if r["violations"]]
    if broken:
        raise ConstraintViolation(", ".join(f"{rule}={n}" for rule, n in broken))
    return rows


_NEG_RATES = "(ctr < 0 OR cvr < 0 OR roas < 0)"

# Reference SQL (DuckDB) of the metric-table checks, every stored version counted.
GOLD_CHECK_SQL = {
    "gold_campaign_metrics_minutely_negative_rates": f"SELECT count(*) FILTER (WHERE {_NEG_RATES}) FROM minute_metrics",
    "gold_campaign_metrics_minutely_negative_money": "SELECT count(*) FILTER (WHERE cost < 0 OR revenue < 0) FROM minute_metrics",
    "gold_campaign_metrics_minutely_ctr_division_by_zero": "SELECT count(*) FILTER (WHERE impressions = 0 AND ctr <> 0) FROM minute_metrics",
    "gold_campaign_metrics_minutely_cvr_division_by_zero": "SELECT count(*) FILTER (WHERE clicks = 0 AND cvr <> 0) FROM minute_metrics",
    "gold_campaign_metrics_minutely_roas_division_by_zero": "SELECT count(*) FILTER (WHERE cost = 0 AND roas <> 0) FROM minute_metrics",
    "gold_campaign_metrics_daily_negative_rates": f"SELECT count(*) FILTER (WHERE {_NEG_RATES}) FROM daily_metrics",
    "gold_advertiser_mart_daily_negative_rates": f"SELECT count(*) FILTER (WHERE {_NEG_RATES}) FROM advertiser_daily",
}


def gold_check_sql(name: str) -> str:
    return f"SELECT '{name}' AS check_name, CAST(({GOLD_CHECK_SQL[name]}) AS BIGINT) AS violations"


GOLD_QUALITY_REPORT_SQL = " UNION ALL ".join(gold_check_sql(n) for n in GOLD_CHECK_SQL)
