"""The live jobs: coupled by the clean topic, and files ingested as they arrive."""

import os
import shutil

from pyspark.sql import functions as F

from adlake import schemas as S
from adlake.operators.decode import decode_events
from adlake.operators.metrics import campaign_metrics_minutely
from adlake.plans.cleaning_run import clean_messages
from adlake.streaming import cleaning_stream, ingest_stream, metrics_stream
from helpers import payload, raw_frame


def rows(df):
    return sorted(map(str, df.collect()))


def test_retried_publishing_counts_once(spark, tmp_path):
    """Made-up minutes of one campaign; the same event id comes again after its time-to-live and counts twice."""
    def shown(event_id, time, ingested="2026-04-11T08:00:00Z"):
        return payload(event_id=event_id, event_time=f"2026-04-{time}Z", ingestion_time=ingested)
    first = [shown("a", "11T08:00:10"), shown("b", "11T08:00:50"), shown("a", "11T08:00:55"), shown("c", "11T08:09:00"), "no event"]
    second = [shown("d", "11T08:01:00"), shown("a", "11T08:10:00", "2026-04-19T08:00:00Z"), shown("e", "11T08:20:59.999"), shown("f", "11T08:21:00")]
    raw = raw_frame(spark, first + second)
    topic, lake, out = (str(tmp_path / x) for x in ("topic", "lake", "metrics"))
    for part in (F.col("kafka_offset") < len(first), F.col("kafka_offset") >= len(first)):
        raw.filter(part).write.mode("append").parquet(topic)
        cleaning_stream.clean_stream(spark.readStream.schema(cleaning_stream.RAW_SCHEMA).parquet(topic), lake, str(tmp_path / "c1"))
        clean = os.path.join(lake, "clean_topic")
        if not os.path.exists(f"{clean}/batch_id=100"):
            metrics_stream.count_clean_topic(metrics_stream.read_clean_topic(spark, clean), out, str(tmp_path / "c2"))
            shutil.copytree(f"{clean}/batch_id=0", f"{clean}/batch_id=100")  # the producer repeats its first batch
        metrics_stream.count_clean_topic(metrics_stream.read_clean_topic(spark, clean), out, str(tmp_path / "c2"))
    counted = clean_messages(raw).routes.filter("route = 'clean'")
    assert counted.count() == 7
    closed = campaign_metrics_minutely(counted).filter("window_end <= timestamp'2026-04-11 08:11:00'")
    got = metrics_stream.read_emitted(spark, out)
    assert rows(got) == rows(closed) and got.agg(F.sum("impressions")).first()[0] == 5
    assert metrics_stream.read_published(spark, out).count() == got.count()


def test_live_metrics_move_only_the_fields_they_read(spark):
    events = decode_events(raw_frame(spark, [payload()]))
    assert not {"raw_payload", "user_id", "session_id"} & set(metrics_stream._counted(events, S.RAW_ORDER).columns)


def test_files_are_ingested_once_and_replaced_ones_reported(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()

    def arrive(name, text):
        (landing / name).write_text(text, encoding="utf-8")
        ingest_stream.run_ingest_stream(spark, str(landing), out, str(tmp_path / "checkpoint"))
        return {r["source_file"] for r in ingest_stream.read_unread(spark, out).collect()}

    assert arrive("a.jsonl", '{"user_id": "u1"}\n\n{"user_id": 1.50}') == set()
    assert arrive("b.jsonl", "{bad\r\n") == set()
    assert arrive("a.jsonl", '{"user_id": "another file of that name"}') == {"a.jsonl"}
    got = {(r["source_file"], r["line_number"]): (r["status"], r["kafka_key"]) for r in ingest_stream.read_collected(spark, out).collect()}
    assert got == {("a.jsonl", 1): ("accepted", "u1"), ("a.jsonl", 3): ("accepted", "1.50"), ("b.jsonl", 1): ("bad", None)}
    archived = {r["source_file"]: bytes(r["content"]) for r in spark.read.parquet(f"{out}/archive").collect()}
    assert archived == {"a.jsonl": b'{"user_id": "u1"}\n\n{"user_id": 1.50}', "b.jsonl": b"{bad\r\n"}
