"""Stored metric tables kept in step with the events they count.

Every run adds the messages it routed clean to ``counted_events``.  The minutes
it touched are computed again from all events counted so far and appended as
new versions; then the touched dates are replaced in the three marts.  Late
events can be added afterwards, and users taken out, through the same tables.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.operators import marts as M
from adlake.operators.metrics import campaign_metrics_minutely
from adlake.operators.versions import MINUTE_KEY, latest_version
from adlake.session import materialize
from adlake.sinks.tables import _exists, append_batch, backfill_marts, delete_rows, read_mart, replace_partitions, write_minutely

COUNTED_FIELDS = ("event_time", "campaign_id", "advertiser_id", "event_type", "cost", "revenue", "event_id", "conversion_id", "user_id")
_COUNTED_SCHEMA = ("event_time timestamp, campaign_id string, advertiser_id string, event_type string, cost decimal(18,6), "
                   "revenue decimal(18,6), event_id string, conversion_id string, user_id string, batch_id int, event_date date")
MINUTES = "gold_campaign_metrics_minutely"
MARTS = ("gold_campaign_metrics_hourly", "gold_campaign_metrics_daily", "gold_advertiser_mart_daily")
# Tables with a user's events, and the column that names the user.
USER_TABLES = {"silver_ad_events": "user_id", "silver_refused_events": "user_id", "silver_invalid_events": "user_id",
               "silver_late_events": "user_id", "silver_duplicate_events": "user_id", "late_arrivals": "user_id"}


def write_counted_events(routes: DataFrame, order_cols: Sequence[str], out_dir: str, batch_id: int) -> None:
    """Store what the metrics need of a batch's clean messages, by date, and of its late ones with their arrival order."""
    clean = routes.filter(F.col("route") == F.lit("clean")).select(*COUNTED_FIELDS, F.to_date("event_time").alias("event_date"))
    append_batch(clean, os.path.join(out_dir, "counted_events"), batch_id, "event_date")
    late = routes.filter(F.col("route") == F.lit("late")).select(F.struct(*order_cols).alias("arrival"), *COUNTED_FIELDS)
    append_batch(late, os.path.join(out_dir, "late_arrivals"), batch_id)


def counted_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every event that the metrics count: clean messages and replayed late ones."""
    paths = [p for p in (os.path.join(out_dir, t) for t in ("counted_events", "replayed_events")) if _exists(spark, p)]
    parts = [spark.read.schema(_COUNTED_SCHEMA).parquet(p) for p in paths]
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def _minutes_of(events: DataFrame) -> DataFrame:
    return events.select("event_date", F.date_trunc("minute", "event_time").alias("minute")).distinct()


def refresh_reports(spark: SparkSession, out_dir: str, added: DataFrame, updated_at: dt.datetime | None = None) -> None:
    """Append complete new versions of the minutes of ``added`` events and rebuild the marts of their dates.

    Only the counted events of those dates are read.
    """
    touched = materialize(_minutes_of(added), "touched")
    dates = [r[0] for r in touched.select("event_date").distinct().collect()]  # one for each day
    if not dates:
        return
    events = counted_events(spark, out_dir).filter(F.col("event_date").isin(dates)).withColumn("minute", F.date_trunc("minute", "event_time"))
    write_minutely(campaign_metrics_minutely(events.join(touched, ["event_date", "minute"], "left_semi")), os.path.join(out_dir, MINUTES), updated_at)
    _rebuild_dates(spark, out_dir, dates)


def _rebuild_dates(spark: SparkSession, out_dir: str, dates: Sequence[dt.date]) -> None:
    minutes = spark.read.parquet(os.path.join(out_dir, MINUTES)).filter(F.col("metric_date").isin(list(dates)))
    backfill_marts(minutes, *(os.path.join(out_dir, m) for m in MARTS), dates=dates)


def stored_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every minute, and the rows of the three marts, in their common layout."""
    minutes = read_mart(spark, os.path.join(out_dir, MINUTES), (*M.HOURLY_COLUMNS, "updated_at"))
    out = M.tag_mart(latest_version(minutes, MINUTE_KEY), "minute")
    for tag, name, columns in zip(("hourly", "daily", "advertiser"), MARTS, (M.HOURLY_COLUMNS, M.DAILY_COLUMNS, M.ADVERTISER_COLUMNS)):
        out = out.unionByName(M.tag_mart(read_mart(spark, os.path.join(out_dir, name), columns), tag))
    return out


def replay_late_events(spark: SparkSession, out_dir: str, updated_at: dt.datetime | None = None) -> int:
    """Count late events after all, each once, and correct the reports; return how many were added.

    Left out are events whose event id is counted already and conversions whose
    conversion id a counted conversion has, however long ago; of the rest the
    first to arrive counts.  The late-event table stays as it is.  Replaying
    again adds nothing.  A clean message that arrives after the replay with the
    event id of a replayed one counts too, so replay a day when it is over.
    """
    late = spark.read.parquet(os.path.join(out_dir, "late_arrivals")).drop("batch_id")
    counted = counted_events(spark, out_dir)
    whole = F.struct("arrival", *COUNTED_FIELDS)

    def first(rows: DataFrame, key: str) -> DataFrame:
        known = (counted if key == "event_id" else counted.filter("event_type = 'conversion'")).select(key)
        return rows.join(known, key, "left_anti").groupBy(key).agg(F.min(whole).alias("_first")).select("_first.*")

    events = materialize(first(late, "event_id"), "late-once")
    chosen = events.filter("event_type != 'conversion'").unionByName(first(events.filter("event_type = 'conversion'"), "conversion_id"))
    chosen = materialize(chosen.select(*COUNTED_FIELDS, F.to_date("event_time").alias("event_date")), "replayed")
    added = chosen.count()
    if added:
        path = os.path.join(out_dir, "replayed_events")
        last = spark.read.schema(_COUNTED_SCHEMA).parquet(path).agg(F.max("batch_id")).first()[0] if _exists(spark, path) else None
        append_batch(chosen, path, 0 if last is None else last + 1, "event_date")
        refresh_reports(spark, out_dir, chosen, updated_at)
    return added


def erase_users(spark: SparkSession, out_dir: str, users: DataFrame, updated_at: dt.datetime | None = None) -> None:
    """Delete all events of ``users`` (one column, exact user ids) and correct every report that counted them.

    Every stored version of a minute that counted such a user is replaced by one
    without them; a minute, hour or date without other events has no row left.
    Routes stay: no late or duplicate message becomes clean.  The events that
    the metrics count go last, so an interrupted run can be repeated.  Topics,
    archived landing files and intermediate tables follow their own retention.
    """
    users = materialize(users.toDF("user_id").filter("user_id is not null").distinct(), "users")  # a few: no table is shuffled to find their rows
    key = ["metric_date", "window_start", "campaign_id", "advertiser_id"]
    events = counted_events(spark, out_dir)
    keyed = events.withColumns({"metric_date": F.col("event_date"), "window_start": F.date_trunc("minute", "event_time")})
    touched = materialize(keyed.join(users, "user_id", "left_semi").select(*key).distinct(), "touched")
    dates = [r[0] for r in touched.select("metric_date").distinct().collect()]  # one for each day
    if dates:
        others = keyed.filter(F.col("event_date").isin(dates)).join(users, "user_id", "left_anti").join(touched, key, "left_semi")
        stamp = F.lit(updated_at).cast("timestamp") if updated_at else F.current_timestamp()
        path = os.path.join(out_dir, MINUTES)
        stored = spark.read.parquet(path).filter(F.col("metric_date").isin(dates))
        minutes = stored.join(touched, key, "left_anti").unionByName(campaign_metrics_minutely(others).withColumn("updated_at", stamp))
        replace_partitions(minutes, path, ["metric_date"], [(d,) for d in dates])
        _rebuild_dates(spark, out_dir, dates)
    delete_rows(spark, os.path.join(out_dir, "bronze_ad_events"), users, "kafka_key", ["collector_run_id"])
    for table, column in USER_TABLES.items():
        delete_rows(spark, os.path.join(out_dir, table), users, column)
    for table in ("replayed_events", "counted_events"):
        delete_rows(spark, os.path.join(out_dir, table), users, "user_id", ["batch_id", "event_date"])
