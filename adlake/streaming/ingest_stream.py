"""Landing files ingested as they arrive, each consumed exactly once.

The file stream reads whole files, so every line keeps its 1-based number,
blank lines included.  Each micro-batch copies its files, byte for byte, into
the archive table, then screens the archived lines and writes the collector
rows, Bronze rows and bad records under its batch id.  Progress lives in the
stream checkpoint, so a restart resumes without loss or repeats.  The landing
folder itself is never modified.  All files are read and copied by tasks.

A file stream passes over a path it has seen, also when the file was replaced.
So after each run the landing folder is compared with the archive: a file whose
name was consumed before, but which is not that file, is reported as unread.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.operators.screening import bad_records, collector_rows, new_run_id, read_landing, screen_lines, to_bronze
from adlake.session import materialize
from adlake.sinks.tables import _exists, append_batch
from adlake.streaming.state import earlier, numbers

ARCHIVE = "archive"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def lines_of_files(files: DataFrame) -> DataFrame:
    """(source_file, line_number, raw_line) from whole-file rows (file name, text)."""
    exploded = files.select("source_file", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "raw_line"))
    return exploded.select("source_file", (F.col("pos") + F.lit(1)).cast("int").alias("line_number"), "raw_line")


def _files(reader, landing_dir: str) -> DataFrame:
    files = reader.schema(_FILE_SCHEMA).format("binaryFile").option("pathGlobFilter", "*.jsonl").load(landing_dir)
    return files.select(F.col("_metadata.file_name").alias("source_file"), "path", "modificationTime", "length", "content")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Archive, screen and record the files of one micro-batch whose names are new."""
    consumed = earlier(spark, os.path.join(out_dir, ARCHIVE), batch_id)
    if consumed is not None:
        batch = batch.join(consumed.select("source_file"), "source_file", "left_anti")
    # of files with one name in several folders, the first path counts
    first = batch.groupBy("source_file").agg(F.min("path").alias("path"))
    files = append_batch(batch.join(first, ["source_file", "path"], "left_semi"), os.path.join(out_dir, ARCHIVE), batch_id)
    lines = lines_of_files(files.select("source_file", F.decode("content", "UTF-8").alias("value")))
    screened = materialize(screen_lines(read_landing(lines)), "screened")
    append_batch(to_bronze(screened, f"{new_run_id()}-b{batch_id}"), os.path.join(out_dir, "bronze_ad_events"), batch_id)
    append_batch(bad_records(screened), os.path.join(out_dir, "bad_records"), batch_id)
    append_batch(collector_rows(screened), os.path.join(out_dir, "collected"), batch_id)


def unread_files(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Files in the landing folder whose name was consumed before, as another file; no content is read."""
    present = _files(spark.read, landing_dir).drop("content")
    consumed = spark.read.parquet(os.path.join(out_dir, ARCHIVE)).select("source_file", "path", "modificationTime", "length")
    return present.join(consumed, present.columns, "left_anti").join(consumed.select("source_file"), "source_file", "left_semi")


def run_ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int = 1000) -> None:
    """Ingest every ``*.jsonl`` file now in ``landing_dir``, report unread ones, and stop; rerun to resume."""
    stream = _files(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger), landing_dir)
    query = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, out_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if _exists(spark, os.path.join(out_dir, ARCHIVE)):
        reports = os.path.join(out_dir, "unread")
        append_batch(unread_files(spark, landing_dir, out_dir), reports, max(numbers(spark, reports, "batch_id"), default=-1) + 1)


def read_collected(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "collected")).drop("batch_id")


def read_unread(spark: SparkSession, out_dir: str) -> DataFrame:
    """The files left unread at the end of the last run."""
    reports = os.path.join(out_dir, "unread")
    return spark.read.parquet(f"{reports}/batch_id={numbers(spark, reports, 'batch_id')[-1]}")
