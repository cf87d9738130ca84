"""Event-time watermark in arrival order, and late routing.

The watermark in force when a message arrives is the greatest event time of
the valid messages that arrived strictly before it, truncated to
milliseconds, minus the delay (10 minutes) and one millisecond.  It is a
running maximum over one global order, which a single unpartitioned window
would compute in one task.  Instead it runs in two levels:

1. the rows are range-partitioned by arrival order into chunks of about equal
   row counts, whatever the times look like, and a running max runs inside each
   chunk, one task per chunk;
2. the per-chunk maxima form a small table (one row per chunk) whose
   exclusive running max gives each chunk the maximum of everything before
   it; it is joined back and combined with ``greatest``.

The chunks are stored before they are used, so a task that runs again sees the
same ones.  The result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from adlake.schemas import WATERMARK_DELAY_MS
from adlake.session import materialize


def _in_chunks(df: DataFrame, order_cols: Sequence[str], rows_per_chunk: int) -> DataFrame:
    """Store ``df`` with ``_chunk``, a number that grows along the order; equal order keys share a chunk."""
    spark = df.sparkSession
    chunks = max(-(-df.count() // rows_per_chunk), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranges = df.repartitionByRange(chunks, *order_cols).withColumn("_chunk", F.spark_partition_id())
    return materialize(ranges, "arrival-order")


def running_max_before(df: DataFrame, order_cols: Sequence[str], value_col: str,
                       rows_per_chunk: int = 2_000_000, out_col: str = "_max_before") -> DataFrame:
    """Add the maximum of ``value_col`` over rows strictly before each row in ``order_cols``."""
    df = _in_chunks(df, order_cols, rows_per_chunk)
    inside = Window.partitionBy("_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = df.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("_chunk", F.max("_chunk_max").over(before).alias("_prev_chunks"))
    df = df.withColumn("_in_chunk", F.max(value_col).over(inside)).join(prefix, "_chunk", "left")
    return (df.withColumn(out_col, F.greatest(F.col("_in_chunk"), F.col("_prev_chunks")))
              .drop("_in_chunk", "_prev_chunks", "_chunk"))


def with_watermark(valid: DataFrame, order_cols: Sequence[str], time_col: str = "event_time",
                   delay_ms: int = WATERMARK_DELAY_MS, seed_max_time: Column | None = None,
                   rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Add ``watermark_time`` to each valid message.

    ``seed_max_time`` (a literal or scalar-subquery column) is the greatest
    event time seen before the first message, for resumed runs and streaming
    micro-batches; the watermark then starts from it.
    """
    df = valid.withColumn("_event_ms", F.unix_millis(F.col(time_col)))
    df = running_max_before(df, order_cols, "_event_ms", rows_per_chunk, "_max_ms")
    if seed_max_time is not None:
        df = df.withColumn("_max_ms", F.greatest(F.col("_max_ms"), F.unix_millis(seed_max_time)))
    wm_ms = F.col("_max_ms") - F.lit(delay_ms + 1)
    return df.withColumn("watermark_time", F.timestamp_millis(wm_ms)).drop("_max_ms", "_event_ms")


def route_late(watermarked: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``late``: the event time, in whole milliseconds, is at or behind the watermark."""
    late = F.col("watermark_time").isNotNull() & (
        F.unix_millis(F.col(time_col)) <= F.unix_millis(F.col("watermark_time")))
    return watermarked.withColumn("late", late)
