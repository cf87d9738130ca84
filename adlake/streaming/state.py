"""Per-batch state tables of the streaming jobs.

Each micro-batch writes its own state under ``batch_id=<n>`` with overwrite
and reads only that of earlier batches, so a retried batch sees exactly the
state it saw the first time and rewrites the same rows.

Accepted keys grow with every batch.  Every ``MERGE_EVERY`` batches all of them
are merged into one table, sorted by clock, so a batch reads that table and the
few deltas after it, and skips the row groups whose keys have expired.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.sinks.tables import _exists

MERGE_EVERY = 16


def numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the complete folders ``<prefix>=<number>`` below ``path``."""
    if not _exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = (re.fullmatch(rf"{prefix}=(\d+)", f.getPath().getName()) for f in files.listStatus(folder))
    return sorted(int(m[1]) for m in found if m and _exists(spark, f"{path}/{m[0]}/_SUCCESS"))


def earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when there are none."""
    if not _exists(spark, path):
        return None
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if "batch_id" not in df.columns:
        return None
    return df.filter(F.col("batch_id") < F.lit(int(batch_id))).drop("batch_id")


def newest_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of the last batch before ``batch_id``; only its folder is read."""
    batches = [n for n in numbers(spark, path, "batch_id") if n < batch_id]
    return spark.read.parquet(f"{path}/batch_id={batches[-1]}") if batches else None


def keys_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """(key, clock) rows accepted before ``batch_id``: the last merged table and the deltas after it."""
    merged = [n for n in numbers(spark, path, "merged_before") if n <= batch_id]
    start = merged[-1] if merged else 0
    folders = [f"{path}/batch_id={n}" for n in numbers(spark, path, "batch_id") if start <= n < batch_id]
    folders += [f"{path}/merged_before={start}"] if merged else []
    return spark.read.schema("key string, clock timestamp").parquet(*folders) if folders else None


def write_keys(keys: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's accepted keys, after merging the earlier ones when their turn has come."""
    spark = keys.sparkSession
    if batch_id and batch_id % MERGE_EVERY == 0:
        known = None if batch_id in numbers(spark, path, "merged_before") else keys_before(spark, path, batch_id)
        if known is not None:
            merged = known.groupBy("key").agg(F.max("clock").alias("clock"))
            tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
            merged.repartitionByRange(tasks, "clock").sortWithinPartitions("clock").write.mode("overwrite").parquet(
                f"{path}/merged_before={batch_id}")
    write_delta(keys, path, batch_id)


def write_delta(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={int(batch_id)}"))
