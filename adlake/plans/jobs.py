"""End-to-end batch jobs that write their tables.

* :func:`run_collector`: new landing files -> published raw messages, Bronze
  rows, per-file bad records, archived files and a run summary;
* :func:`run_landing_to_marts`: new landing files -> collector, cleaning,
  minute metric versions and marts;
* :func:`run_cleaning`: raw messages -> the clean table, the audit tables and
  the clean topic;
* :func:`run_raw_to_marts`: raw messages -> cleaning, minute metric versions,
  then the marts of the touched dates.

Each output is written under the run's number with overwrite, so rerunning a
failed run replaces its own rows instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.operators.cleaning import CleaningConfig
from adlake.operators.screening import bad_records, collector_rows, read_landing, run_summary, screen_lines, to_bronze
from adlake.plans.stored_reports import MINUTES, refresh_reports
from adlake.session import materialize
from adlake.sinks.connectors import RAW_TOPIC
from adlake.sinks.tables import append_batch, read_if_exists, write_bad_records, write_bronze
from adlake.sinks.topics import publish_batch, with_positions
from adlake.streaming import cleaning_stream
from adlake.streaming.state import earlier, numbers

LINE_ORDER = ("source_file", "line_number")


@dataclass
class CollectorResult:
    rows: DataFrame
    summary: DataFrame
    run_id: str
    number: int


def run_collector(spark: SparkSession, lines: DataFrame, out_dir: str, run_id: str | None = None,
                  bronze: bool = True, dry_run: bool = False) -> CollectorResult:
    """Screen the lines of every file that no earlier run consumed; publish, record and archive them.

    Accepted lines are published unchanged (stripped) to the raw topic, keyed by
    user id; Bronze rows follow for published lines, with their topic position;
    bad lines go to one output per input file.  Every consumed file is copied
    line by line to the archive and entered, last of all, in the ledger of
    consumed files.  A run that stops before that is repeated under its number,
    and a run without new files adds nothing.  A dry run writes nothing.
    """
    ledger = os.path.join(out_dir, "consumed_files")
    done = numbers(spark, ledger, "batch_id")
    number = done[-1] + 1 if done else 0
    run_id = run_id or f"run-{number:06d}"
    consumed = earlier(spark, ledger, number)
    fresh = lines if consumed is None else lines.join(consumed.select("source_file"), "source_file", "left_anti").select(*lines.columns)
    files = materialize(fresh.select("source_file").distinct(), "files")
    screened = materialize(screen_lines(read_landing(fresh)), "screened")
    result = CollectorResult(collector_rows(screened), run_summary(files, screened, run_id, bronze, dry_run), run_id, number)
    if dry_run or files.isEmpty():
        return result
    topic = os.path.join(out_dir, "raw_topic")
    ends = earlier(spark, topic, number)
    starts = None if ends is None else ends.groupBy("kafka_partition").agg((F.max("kafka_offset") + F.lit(1)).alias("next_offset"))
    messages = with_positions(screened.filter("accepted").select(*LINE_ORDER, "kafka_key", "raw_line"), LINE_ORDER, starts)
    publish_batch(messages.select("kafka_partition", "kafka_offset", *LINE_ORDER, "kafka_key", F.col("raw_line").alias("raw_payload")), topic, number)
    if bronze:
        published = spark.read.parquet(f"{topic}/batch_id={number}").select(
            "source_file", F.col("line_number").alias("source_line_number"), F.lit(RAW_TOPIC).alias("kafka_topic"), "kafka_partition", "kafka_offset")
        write_bronze(spark, to_bronze(screened, run_id), os.path.join(out_dir, "bronze_ad_events"), published)
    write_bad_records(bad_records(screened), os.path.join(out_dir, "bad_records"), run_id)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    archived = fresh.repartitionByRange(tasks, *LINE_ORDER).sortWithinPartitions(*LINE_ORDER).select("source_file", "raw_line")
    archived.write.mode("overwrite").partitionBy("source_file").text(os.path.join(out_dir, "archive", f"run={number}"))
    append_batch(files.withColumn("archived_at", F.current_timestamp()), ledger, number)
    return result


def run_landing_to_marts(spark: SparkSession, lines: DataFrame, out_dir: str) -> int:
    """From new log files to marts; returns the number of collector runs that were added to the reports.

    Files count in name order.  Watermark and deduplication go on from the last
    run, and a minute or date that several runs touch holds the events of all of
    them, so the split of the files into runs changes no result.  A run that was
    collected but not reported, as the job stopped in between, is taken up first.
    """
    run_collector(spark, lines, out_dir)
    reported = os.path.join(out_dir, "reported_runs")
    waiting = sorted(set(numbers(spark, os.path.join(out_dir, "consumed_files"), "batch_id")) - set(numbers(spark, reported, "batch_id")))
    config = CleaningConfig(order_cols=LINE_ORDER, id_cols=LINE_ORDER)
    for number in waiting:
        messages = spark.read.parquet(os.path.join(out_dir, "raw_topic", f"batch_id={number}")).select(*LINE_ORDER, "raw_payload")
        cleaning_stream.process_batch(spark, messages, number, out_dir, config)
        _report_batch(spark, out_dir, number)
        append_batch(spark.range(1).select(F.current_timestamp().alias("reported_at")), reported, number)
    return len(waiting)


def _report_batch(spark: SparkSession, out_dir: str, batch_id: int, updated_at: dt.datetime | None = None) -> None:
    """Bring minutes and marts up to date with a cleaned batch."""
    schema = "event_time timestamp, event_date date"
    refresh_reports(spark, out_dir, spark.read.schema(schema).parquet(os.path.join(out_dir, "counted_events", f"batch_id={int(batch_id)}")), updated_at)


def _claim_batch(spark: SparkSession, raw: DataFrame, out_dir: str, batch_id: int) -> None:
    """Record which messages a batch id stands for; refuse an id used for others."""
    path = os.path.join(out_dir, "batches", f"batch_id={int(batch_id)}")
    count, total = raw.agg(F.count("*"), F.sum(F.xxhash64("kafka_partition", "kafka_offset").cast("decimal(38,0)"))).first()
    mark = f"{count}:{total}"
    known = read_if_exists(spark, path)
    if known is None:
        spark.createDataFrame([(mark,)], "messages string").write.parquet(path)
    elif known.first()["messages"] != mark:
        raise ValueError(f"batch {batch_id} was already used for other messages")


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Clean raw messages and write every routed table, seeded from earlier batches.

    Writes the routes, ``silver_invalid_events``, ``silver_late_events``,
    ``silver_duplicate_events``, ``silver_ad_events`` (insert unless present),
    ``silver_refused_events`` (clean rows that break one of its rules) and the
    clean topic; returns the route table.  Rerunning a batch id with the same messages replaces its rows;
    other messages need another id.
    """
    _claim_batch(spark, raw, out_dir, batch_id)
    cleaning_stream.process_batch(spark, raw, batch_id, out_dir)
    routes = spark.read.parquet(os.path.join(out_dir, "routes"))
    return routes.filter(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")


def run_raw_to_marts(spark: SparkSession, raw: DataFrame, out_dir: str, batch_id: int,
                     updated_at: dt.datetime | None = None) -> DataFrame:
    """Clean, append complete new versions of the touched minutes, then replace the touched dates in all three marts.

    Returns the stored minute table.
    """
    run_cleaning(spark, raw, out_dir, batch_id)
    _report_batch(spark, out_dir, batch_id, updated_at)
    return spark.read.parquet(os.path.join(out_dir, MINUTES))
