"""Parquet table writers with the pipeline's write semantics.

* audit tables (invalid, late, duplicate) are appended once per batch: each
  batch writes its own ``batch_id=<n>`` partition with overwrite, so a retried
  or replayed batch replaces its own rows instead of adding copies;
* the clean table is insert-unless-present on ``event_id``, checked against
  the clean-table rules before anything is written;
* metric versions are appended, partitioned by ``metric_date``;
* mart rebuilds overwrite one date's partition statically, so an empty
  rebuild clears that date and leaves every other date untouched.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.operators.dedup import without_known
from adlake.operators.quality import ConstraintViolation, enforce_constraints
from adlake.schemas import EVENT_FIELDS, MONEY
from adlake.session import materialize


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("mergeSchema", "true").parquet(path)


def append_batch(df: DataFrame, table_path: str, batch_id: int, partition_by: str | None = None) -> DataFrame:
    """Write one batch's rows as the table's ``batch_id`` partition, replacing any earlier attempt.

    Returns the rows as stored.
    """
    folder = os.path.join(table_path, f"batch_id={int(batch_id)}")
    writer = df.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_partitions(rows: DataFrame, table_path: str, keys: Sequence[str], old: Sequence[tuple]) -> None:
    """Replace the partitions ``old`` (values of the partition columns ``keys``) with ``rows``.

    One dynamic overwrite replaces those that still have rows; the others,
    which it would leave as they were, are emptied.  ``rows`` may come from the
    table itself: they are stored before anything is replaced.
    """
    rows = materialize(rows, "replacement")
    left = {tuple(r) for r in rows.select(*keys).distinct().collect()}  # as many as touched partitions
    if left:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(table_path)
    for values in set(map(tuple, old)) - left:
        folder = os.path.join(table_path, *(f"{k}={v}" for k, v in zip(keys, values)))
        rows.drop(*keys).limit(0).write.mode("overwrite").parquet(folder)


def delete_rows(spark: SparkSession, table_path: str, doomed: DataFrame, column: str, keys: Sequence[str] = ("batch_id",)) -> None:
    """Delete the rows whose ``column`` equals a value of ``doomed`` (one column); only partitions that hold such rows are rewritten."""
    table = read_if_exists(spark, table_path)
    if table is None:
        return
    values = doomed.toDF(column)
    old = [tuple(r) for r in table.join(values, column, "left_semi").select(*keys).distinct().collect()]
    if old:
        for i, key in enumerate(keys):
            table = table.filter(F.col(key).isin(list({p[i] for p in old})))
        kept = table.join(values, column, "left_anti").select(*table.columns)
        replace_partitions(kept, table_path, keys, old)


def write_clean(spark: SparkSession, rows: DataFrame, table_path: str, batch_id: int,
                held: DataFrame | None = None) -> DataFrame:
    """Append clean rows whose ``event_id`` the table lacks; return the rows as stored.

    The existing table is read without the current batch's own partition, so a
    retry derives the same rows again.  ``held`` adds rows that the clean table
    holds in another place.  The table's rules are checked before anything is
    written.  Stored rows passed them when they were written, so only the new
    rows are checked, and their conversion ids against the stored ones.
    """
    keys = ["event_id", "conversion_id"]
    existing = read_if_exists(spark, table_path)
    if existing is not None:
        existing = existing.filter(F.col("batch_id") != F.lit(int(batch_id))).select(*keys)
    if held is not None:
        existing = held.select(*keys) if existing is None else existing.union(held.select(*keys))
    new = rows.select(*EVENT_FIELDS, "raw_payload")
    if existing is not None:
        new = without_known(new, existing, "event_id")
    new = materialize(new, "appended")
    enforce_constraints(new)
    if existing is not None:
        known = new.join(existing.filter("conversion_id is not null"), "conversion_id", "left_semi").count()
        if known:
            raise ConstraintViolation(f"conversion_id_unique={known}")
    return append_batch(new.withColumn("processed_at", F.current_timestamp()), table_path, batch_id)


def write_minutely(metrics: DataFrame, table_path: str, updated_at: dt.datetime | None = None) -> DataFrame:
    """Append minute metric rows as new versions; one ``updated_at`` per write."""
    stamp = F.lit(updated_at).cast("timestamp") if updated_at else F.current_timestamp()
    rows = metrics.withColumn("metric_date", F.to_date("window_start")).withColumn("updated_at", stamp)
    rows = materialize(rows, "minutes")  # one stamp for the stored and the returned rows
    rows.write.mode("append").partitionBy("metric_date").parquet(table_path)
    return rows


def read_mart(spark: SparkSession, table_path: str, columns) -> DataFrame:
    """A stored mart; no rows when no date has been written yet."""
    kinds = {"metric_date": "date", "updated_at": "timestamp", "window_start": "timestamp", "window_end": "timestamp", "campaign_id": "string",
             "advertiser_id": "string", "ctr": "double", "cvr": "double", "roas": "double",
             "cost": MONEY.simpleString(), "revenue": MONEY.simpleString()}
    schema = ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in columns)
    if not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).select(*columns)


def overwrite_date(rows: DataFrame, table_path: str, metric_date: dt.date) -> None:
    """Replace one date's partition of a mart with ``rows`` (all of that date).

    A static overwrite of the ``metric_date=<d>`` folder: an empty ``rows``
    clears the date, other dates are never touched.
    """
    if isinstance(metric_date, dt.datetime) or not isinstance(metric_date, dt.date):
        raise TypeError("metric_date must be a datetime.date")
    folder = os.path.join(table_path, f"metric_date={metric_date.isoformat()}")
    rows.filter(F.col("metric_date") == F.lit(metric_date)).drop("metric_date").write.mode("overwrite").parquet(folder)


def _stored_date(spark: SparkSession, table_path: str, metric_date: dt.date) -> DataFrame:
    folder = os.path.join(table_path, f"metric_date={metric_date.isoformat()}")
    return spark.read.parquet(folder).withColumn("metric_date", F.lit(metric_date))


def rebuild_marts(spark: SparkSession, minute_metrics: DataFrame, metric_date: dt.date,
                  hourly_path: str, daily_path: str, advertiser_path: str) -> None:
    """Rebuild the hourly, daily and advertiser marts of one date, in that order.

    Each mart is built from the rows just stored for the grain below, so every
    level is computed once.
    """
    from adlake.operators.marts import advertiser_from_daily, daily_from_hours, hourly_from_minutes
    from adlake.operators.versions import MINUTE_KEY, for_metric_date, latest_version
    stamp = F.current_timestamp()
    minutes = latest_version(for_metric_date(minute_metrics, metric_date), MINUTE_KEY)
    overwrite_date(hourly_from_minutes(minutes).withColumn("updated_at", stamp), hourly_path, metric_date)
    hourly = _stored_date(spark, hourly_path, metric_date)
    overwrite_date(daily_from_hours(hourly).withColumn("updated_at", stamp), daily_path, metric_date)
    daily = _stored_date(spark, daily_path, metric_date)
    overwrite_date(advertiser_from_daily(daily).withColumn("updated_at", stamp), advertiser_path, metric_date)


def backfill_marts(minute_metrics: DataFrame, hourly_path: str, daily_path: str, advertiser_path: str,
                   dates: Sequence[dt.date] = ()) -> None:
    """Rebuild all three marts for every date of ``minute_metrics``, in one job per mart.

    Those dates are replaced; others are untouched, except that ``dates``
    without minute rows become empty.
    """
    from adlake.operators.marts import build_marts
    stamp = F.current_timestamp()
    for rows, path in zip(build_marts(minute_metrics, materialize_levels=True), (hourly_path, daily_path, advertiser_path)):
        replace_partitions(rows.withColumn("updated_at", stamp), path, ["metric_date"], [(d,) for d in dates])


def write_bad_records(bad: DataFrame, out_path: str, run_id: str) -> DataFrame:
    """One JSONL output per input file that had bad lines, named ``<stem>.bad.jsonl``; returns the stored records.

    Spark writes each output as a folder ``bad_file=<stem>.bad.jsonl`` below the
    run's own folder.  A later run never touches the outputs of an earlier one,
    and a run that is tried again replaces its own.
    """
    rows = bad.withColumn("collected_at", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    rows = rows.select("bad_file", "source_file", "line_number", "raw_line", "error", "collected_at")
    folder = os.path.join(out_path, f"collector_run_id={run_id}")
    rows.write.mode("overwrite").partitionBy("bad_file").json(folder)
    return bad.sparkSession.read.schema(rows.schema).json(folder)


BRONZE_LINEAGE = {"source_line_number": "int", "collector_run_id": "string", "kafka_key": "string"}


def write_bronze(spark: SparkSession, bronze: DataFrame, table_path: str, published: DataFrame | None = None) -> DataFrame:
    """Append a run's Bronze rows after their publish was acknowledged.

    ``published`` holds (source_file, source_line_number, kafka_topic,
    kafka_partition, kafka_offset) of acknowledged messages; without it the
    broker position stays null.  Each run writes its own ``collector_run_id``
    partition with overwrite, so retrying a failed run never leaves two rows
    for one line.  Older files lacking lineage columns read them as null
    through schema merging.
    """
    rows = bronze
    if published is not None:
        rows = rows.join(published, ["source_file", "source_line_number"], "inner")
    else:
        rows = rows.withColumns({"kafka_topic": F.lit(None).cast("string"),
                                 "kafka_partition": F.lit(None).cast("int"),
                                 "kafka_offset": F.lit(None).cast("bigint")})
    rows = rows.withColumn("loaded_at", F.current_timestamp())
    run_ids = [r[0] for r in rows.select("collector_run_id").distinct().limit(2).collect()]
    if len(run_ids) != 1:
        raise ValueError("a Bronze write holds exactly one collector run")
    folder = os.path.join(table_path, f"collector_run_id={run_ids[0]}")
    rows.drop("collector_run_id").write.mode("overwrite").parquet(folder)
    return read_bronze(spark, table_path).filter(F.col("collector_run_id") == F.lit(run_ids[0]))


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """The Bronze table with every lineage column, null where old files lack it."""
    df = spark.read.option("mergeSchema", "true").parquet(table_path)
    for name, kind in BRONZE_LINEAGE.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df
