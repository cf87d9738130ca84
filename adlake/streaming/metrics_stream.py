"""One-minute campaign metrics as a stream, each window emitted once on close.

The watermark advances after every event: the greatest event time so far
minus the delay and one millisecond.  A window ``[s, s + 1 minute)`` closes
once the watermark reaches its end minus one millisecond; an event whose
window is already closed when it arrives is dropped.  Each micro-batch
computes the watermark every event saw (seeded with the newest event time of
earlier batches), merges the counted events into the open windows kept as
state, emits the windows that closed, and keeps the rest, all written under
the batch id.  The emitted set is therefore the same for any batch sizes and
restarts, and equals :func:`closed_window_metrics` over the whole input.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.operators.dedup import drop_copies
from adlake.operators.encode import decode_clean_messages, encode_metrics
from adlake.operators.metrics import MINUTE_COLUMNS, finish_metrics, measure_aggregates
from adlake.operators.watermark import with_watermark
from adlake.schemas import RAW_ID, RAW_ORDER, WATERMARK_DELAY_MS
from adlake.session import materialize
from adlake.sinks.tables import append_batch, read_mart
from adlake.sinks.topics import publish_batch
from adlake.streaming.state import newest_before, write_delta

_KEY = ["window_start", "campaign_id", "advertiser_id"]
_READ = ["event_time", "campaign_id", "advertiser_id", "event_type", "cost", "revenue"]
_MEASURES = ["impressions", "clicks", "conversions", "_cost_sum", "_revenue_sum"]
CLEAN_MESSAGE = "kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint, event_id string, key string, value string"


def _counted(events: DataFrame, order_cols: Sequence[str], seed_max=None) -> DataFrame:
    """Events whose window was still open on arrival, with their window start; only what the metrics read is moved."""
    events = events.select(*dict.fromkeys([*order_cols, *_READ]))
    seed = F.timestamp_micros(F.lit(seed_max)) if seed_max is not None else None
    wm = with_watermark(events, order_cols, "event_time", WATERMARK_DELAY_MS, seed)
    start = F.date_trunc("minute", F.col("event_time"))
    closed_on_arrival = F.col("watermark_time").isNotNull() & (
        F.unix_millis(start) + F.lit(60_000 - 1) <= F.unix_millis(F.col("watermark_time")))
    return wm.withColumn("window_start", start).filter(~closed_on_arrival)


def _partials(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*_KEY).agg(*measure_aggregates())


def _closed(df: DataFrame, max_time) -> DataFrame:
    close_ms = F.unix_millis(F.timestamp_micros(F.lit(max_time))) - F.lit(WATERMARK_DELAY_MS + 1)
    return F.unix_millis(F.col("window_start")) + F.lit(60_000 - 1) <= close_ms


def closed_window_metrics(events: DataFrame, order_cols: Sequence[str] = ("processed_at", "event_id")) -> DataFrame:
    """Batch form: the windows a stream over ``events`` (in ``order_cols`` order) emits."""
    counted = _counted(events, order_cols)
    max_time = events.agg(F.unix_micros(F.max("event_time"))).first()[0]
    if max_time is None:
        return finish_metrics(_partials(counted), "1 minute").limit(0)
    return finish_metrics(_partials(counted).filter(_closed(counted, max_time)), "1 minute")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str,
                  order_cols: Sequence[str], publish: bool) -> None:
    """Count one micro-batch; the open windows of the batch before it are all the state it reads."""
    state_dir = os.path.join(out_dir, "_state")
    before = newest_before(spark, os.path.join(state_dir, "max_event_time"), batch_id)
    seed_max = before.agg(F.unix_micros(F.max("max_event_time"))).first()[0] if before is not None else None
    partial = _partials(_counted(batch, order_cols, seed_max))
    open_windows = newest_before(spark, os.path.join(state_dir, "open_windows"), batch_id)
    if open_windows is not None:
        partial = partial.unionByName(open_windows)
    merged = materialize(partial.groupBy(*_KEY).agg(
        *[F.sum(m).cast("bigint" if not m.startswith("_") else "decimal(28,6)").alias(m) for m in _MEASURES]), "windows")
    batch_max = batch.agg(F.unix_micros(F.max("event_time"))).first()[0]
    new_max = max((t for t in (seed_max, batch_max) if t is not None), default=None)
    closed = F.lit(False) if new_max is None else _closed(merged, new_max)
    emitted = finish_metrics(merged.filter(closed), "1 minute")
    append_batch(emitted.withColumn("updated_at", F.current_timestamp()), os.path.join(out_dir, "minute_metrics"), batch_id, "metric_date")
    if publish:
        publish_batch(encode_metrics(emitted), os.path.join(out_dir, "metrics_topic"), batch_id)
    write_delta(merged.filter(~closed), os.path.join(state_dir, "open_windows"), batch_id)
    write_delta(spark.range(1).select(F.timestamp_micros(F.lit(new_max).cast("long")).alias("max_event_time")),
                os.path.join(state_dir, "max_event_time"), batch_id)


def process_clean_messages(spark: SparkSession, messages: DataFrame, batch_id: int, out_dir: str, publish: bool) -> None:
    """Count messages of the clean topic, each once.

    Every message carries the position of its source message.  Publishing may
    repeat whole batches but keeps their order, so a message at or before the
    last one counted is a repeat; an event id that was accepted again has a
    position of its own and counts.
    """
    path = os.path.join(out_dir, "_state", "last_message")
    order = F.struct(*RAW_ORDER)
    before = newest_before(spark, path, batch_id)
    last = before.select(F.unix_micros("last.kafka_timestamp"), "last.kafka_partition", "last.kafka_offset").first() if before is not None else None
    if last is not None and last[0] is not None:
        values = F.timestamp_micros(F.lit(last[0]).cast("long")), F.lit(last[1]).cast("int"), F.lit(last[2]).cast("long")
        messages = messages.filter(order > F.struct(*[v.alias(c) for v, c in zip(values, RAW_ORDER)]))
    events = materialize(decode_clean_messages(messages, headers=RAW_ORDER).select(*RAW_ORDER, *_READ), "clean-messages")
    process_batch(spark, drop_copies(events, RAW_ID), batch_id, out_dir, RAW_ORDER, publish)
    newest = events.agg(F.max(order).alias("last"))
    if before is not None:
        newest = newest.union(before).agg(F.max("last").alias("last"))
    write_delta(newest, path, batch_id)


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_metrics_stream(spark: SparkSession, source_dir: str, schema: str, out_dir: str, checkpoint: str,
                       order_cols: Sequence[str] = ("processed_at", "event_id"), publish: bool = True,
                       max_files_per_trigger: int = 1) -> None:
    """Aggregate every clean-event file under ``source_dir`` and stop; rerun to resume."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    _run(stream, lambda df, bid: process_batch(spark, df, bid, out_dir, list(order_cols), publish), checkpoint)


def read_clean_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The clean topic as a stream; a micro-batch takes all batches published since the last one, each of them whole."""
    return spark.readStream.schema(CLEAN_MESSAGE).parquet(topic_dir)


def count_clean_topic(messages: DataFrame, out_dir: str, checkpoint: str, publish: bool = True) -> None:
    """Count what a stream of clean-topic messages holds now, then stop; rerun with the same ``checkpoint`` to resume."""
    spark = messages.sparkSession
    _run(messages, lambda df, bid: process_clean_messages(spark, df, bid, out_dir, publish), checkpoint)


def read_emitted(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_mart(spark, os.path.join(out_dir, "minute_metrics"), MINUTE_COLUMNS)


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "metrics_topic")).drop("batch_id")
