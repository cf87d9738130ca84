"""Versioned metric tables: newest version per key, and date restriction."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Keys of a version in each stored metric table.
MINUTE_KEY = ("metric_date", "campaign_id", "advertiser_id", "window_start")
HOURLY_KEY = ("metric_date", "campaign_id", "advertiser_id", "window_start")
DAILY_KEY = ("metric_date", "campaign_id", "advertiser_id")
ADVERTISER_KEY = ("metric_date", "advertiser_id")

# Tie-break after updated_at: the greatest measures, then rates.
TIE_BREAK = ("impressions", "clicks", "conversions", "cost", "revenue", "ctr", "cvr", "roas")


def latest_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: greatest ``updated_at``, ties by the greatest measures and rates.

    Implemented as a grouped ``max`` over a struct ordered by the version
    rule, so replays of a key merge map-side before the shuffle (no window
    over a possibly huge key group) and exact repeats count once.  Stored
    values are returned unchanged.
    """
    rest = [c for c in df.columns if c not in keys and c not in ("updated_at",) + TIE_BREAK]
    ordered = ["updated_at"] + [c for c in TIE_BREAK if c in df.columns] + rest
    best = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in ordered]).select(*df.columns)


def for_metric_date(df: DataFrame, metric_date: dt.date | None = None,
                    interval_start: dt.datetime | None = None) -> DataFrame:
    """Rows whose stored ``metric_date`` equals the date (or the interval start's date).

    Only date values are accepted, never text, so nothing is interpolated.
    The filter is on the partition column and prunes partitions.
    """
    if metric_date is None:
        if interval_start is None:
            raise ValueError("give metric_date or interval_start")
        metric_date = interval_start.date()
    if isinstance(metric_date, dt.datetime) or not isinstance(metric_date, dt.date):
        raise TypeError("metric_date must be a datetime.date")
    return df.filter(F.col("metric_date") == F.lit(metric_date))


def latest_version_sql(table: str, keys: Sequence[str]) -> str:
    """Reference SQL (DuckDB): newest version per key of a stored metric table."""
    order = ", ".join(f"{c} DESC" for c in ("updated_at",) + TIE_BREAK)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
            f"ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1")


# Reference SQL (DuckDB) for the newest minute versions and for one rebuild date.
LATEST_MINUTE_SQL = latest_version_sql("minute_metrics", MINUTE_KEY)
MINUTE_ROWS_OF_DATE_SQL = "SELECT * FROM minute_metrics WHERE metric_date = DATE '2026-03-03'"
