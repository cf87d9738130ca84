"""The cleaning job as a stream: micro-batches seeded from earlier state.

Every micro-batch runs the batch cleaning operators with three seeds from
the earlier batches: the newest valid event time (watermark), the latest
accepted clock of each event id (first stage) and of each conversion key
(second stage).  Routes, audit rows, clean rows and state deltas are written
under the batch id with overwrite, and state is read only from earlier ids,
so a retried batch changes nothing already written and a restart resumes
from the checkpoint without loss or repeats.  Batches must follow arrival
order, which the raw topic's per-file order provides.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.operators.cleaning import CleaningConfig, Seeds, conversion_key
from adlake.plans.cleaning_run import clean_messages
from adlake.plans.routed_tables import write_routed_tables
from adlake.plans.stored_reports import write_counted_events
from adlake.streaming.state import keys_before, newest_before, write_delta, write_keys

RAW_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, kafka_key string, "
              "raw_payload string")


def _seeds(spark: SparkSession, out_dir: str, batch_id: int) -> Seeds | None:
    event_keys = keys_before(spark, os.path.join(out_dir, "_state", "event_keys"), batch_id)
    if event_keys is None:
        return None
    newest = newest_before(spark, os.path.join(out_dir, "_state", "max_event_time"), batch_id)
    return Seeds(event_keys, keys_before(spark, os.path.join(out_dir, "_state", "conversion_keys"), batch_id),
                 newest.agg(F.unix_micros(F.max("max_event_time"))).first()[0])


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str,
                  config: CleaningConfig = CleaningConfig()) -> None:
    """Clean one micro-batch and write its outputs and state."""
    seeds = _seeds(spark, out_dir, batch_id)
    config = replace(config, carry=tuple(dict.fromkeys([*config.carry, "user_id"])))
    run = clean_messages(batch, config, seeds, stored=True)
    routes = run.routes
    write_routed_tables(spark, run, out_dir, batch_id)
    write_counted_events(routes, config.order_cols, out_dir, batch_id)
    state = os.path.join(out_dir, "_state")
    clean = F.col("route") == F.lit("clean")
    accepted = routes.filter(clean | (F.col("duplicate_key_type") == F.lit("conversion_id")))
    write_keys(accepted.select(F.col("event_id").alias("key"), F.col("ingestion_time").alias("clock")),
               os.path.join(state, "event_keys"), batch_id)
    second = conversion_key(F.col("event_type"), F.col("conversion_id"), F.col("event_id"))
    write_keys(routes.filter(clean).select(second.alias("key"), F.col("ingestion_time").alias("clock")),
               os.path.join(state, "conversion_keys"), batch_id)
    valid = routes.filter(F.col("route") != F.lit("invalid")).agg(F.unix_micros(F.max("event_time"))).first()[0]
    newest = max((t for t in (valid, seeds and seeds.max_event_us) if t is not None), default=None)
    write_delta(spark.range(1).select(F.timestamp_micros(F.lit(newest).cast("long")).alias("max_event_time")),
                os.path.join(state, "max_event_time"), batch_id)


def clean_stream(messages: DataFrame, out_dir: str, checkpoint: str, config: CleaningConfig = CleaningConfig()) -> None:
    """Clean what a stream of raw messages holds now, then stop; its batches must follow arrival order.

    Rerun with the same ``checkpoint`` to resume.
    """
    spark = messages.sparkSession
    query = (messages.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, out_dir, config))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_cleaning_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> None:
    """Clean every raw file available under ``source_dir``, then stop."""
    clean_stream(spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir),
                 out_dir, checkpoint)


def read_routes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "routes")).drop("batch_id")
