"""Options of the external connectors: the event topics and the relational store.

The Kafka and JDBC connectors are separate Spark packages; these builders only
shape frames and options, so a job runs unchanged once they are on the class
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

RAW_TOPIC = "ad-events-raw"
CLEAN_TOPIC = "ad-events-clean"
METRICS_TOPIC = "ad-campaign-metrics"


def kafka_source_options(servers: str, topic: str, starting: str = "earliest") -> dict[str, str]:
    """Options to read a topic from its earliest position; messages the broker no longer holds fail the query."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options to publish with full acknowledgement; retries may repeat, never drop."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all",
            "kafka.enable.idempotence": "true"}


def read_raw_topic(spark: SparkSession, servers: str, topic: str = RAW_TOPIC) -> DataFrame:
    """The raw topic as a stream of text messages with key and broker position."""
    stream = spark.readStream.format("kafka").options(**kafka_source_options(servers, topic)).load()
    return stream.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                         F.col("timestamp").alias("kafka_timestamp"), F.col("key").cast("string").alias("kafka_key"),
                         F.col("value").cast("string").alias("raw_payload"))


def publish(records: DataFrame, servers: str, topic: str) -> None:
    """Write ``(key, value)`` records to a topic (batch)."""
    (records.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
     .write.format("kafka").options(**kafka_sink_options(servers, topic)).save())


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 batch_size: int = 500) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if user:
        opts["user"] = user
    if password:
        opts["password"] = password
    return opts


def write_jdbc(rows: DataFrame, url: str, table: str, **kw) -> None:
    """Append rows to a relational table (insert-unless-present is applied before)."""
    rows.write.format("jdbc").options(**jdbc_options(url, table, **kw)).mode("append").save()
