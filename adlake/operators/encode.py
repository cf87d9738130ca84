"""Topic message encodings of clean events and minute metrics, and their decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from adlake.schemas import EVENT_FIELDS, EVENT_SCHEMA

# Times in messages are ISO-8601 UTC texts ending in Z, to the microsecond.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}

METRIC_MESSAGE_FIELDS = ("window_start", "window_end", "campaign_id", "advertiser_id", "impressions",
                         "clicks", "conversions", "ctr", "cvr", "cost", "revenue", "roas")


def encode_events(clean: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """``(event_id, key, value)``: key the user id, value the 19 typed fields as JSON.

    ``headers`` are columns that travel beside the value, such as the position
    of the source message.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), JSON_OPTIONS)
    return clean.select(*headers, "event_id", F.col("user_id").alias("key"), value.alias("value"))


def encode_metrics(metrics: DataFrame) -> DataFrame:
    """Key ``campaign_id|advertiser_id``; value the twelve metric fields as JSON."""
    value = F.to_json(F.struct(*[F.col(c) for c in METRIC_MESSAGE_FIELDS]), JSON_OPTIONS)
    key = F.concat_ws("|", F.col("campaign_id"), F.col("advertiser_id"))
    return metrics.select("window_start", "campaign_id", "advertiser_id", key.alias("key"), value.alias("value"))


def decode_clean_messages(messages: DataFrame, value_col: str = "value", headers: Sequence[str] = ()) -> DataFrame:
    """Typed events from clean-topic values, without revalidation.

    ``from_json`` runs in FAILFAST mode: an undecodable message fails the job
    instead of being skipped.
    """
    opts = {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'"}
    parsed = messages.select(*headers, F.from_json(F.col(value_col).cast("string"), EVENT_SCHEMA, opts).alias("_e"))
    return parsed.select(*headers, *[F.col(f"_e.{c}").alias(c) for c in EVENT_FIELDS])


def as_kafka_record(df: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Binary ``key`` and ``value`` columns in UTF-8, as a Kafka sink expects."""
    return df.withColumns({"key": F.encode(F.col(key_col), "UTF-8"), "value": F.encode(F.col(value_col), "UTF-8")})
