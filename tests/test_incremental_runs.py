"""Runs that build on what earlier runs stored: new log files, late events, erased users."""

import os

import pytest
from pyspark.sql import functions as F

from adlake.operators import marts as M
from adlake.operators.metrics import campaign_metrics_minutely
from adlake.plans.cleaning_run import clean_messages
from adlake.plans.jobs import run_collector, run_raw_to_marts
from adlake.plans.stored_reports import erase_users, replay_late_events, stored_reports
from helpers import payload, raw_frame


def rows(df):
    return sorted(map(str, df.collect()))


def reports_of(events):
    """What the stored reports must hold when exactly ``events`` count."""
    minutes = campaign_metrics_minutely(events)
    return rows(M.tag_mart(minutes, "minute").unionByName(M.tagged_marts(minutes.withColumn("updated_at", F.current_timestamp()))))


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/landing_lines.parquet")


def test_a_file_is_collected_once(spark, tmp_path):
    lines = spark.createDataFrame([("a.jsonl", 1, '{"user_id": "u"}'), ("b.jsonl", 1, "{bad")], "source_file string, line_number int, raw_line string")
    first, again = (run_collector(spark, lines, str(tmp_path)) for _ in range(2))
    assert first.rows.count() == 2 and again.rows.count() == 0
    assert first.summary.first()["archived_files"] == 2 and again.summary.first()["archived_files"] == 0
    assert spark.read.parquet(f"{tmp_path}/bronze_ad_events").count() == 1


def at(time, **kw):
    return payload(event_time=f"2026-04-{time}Z", ingestion_time="2026-04-11T12:00:00Z", **kw)


# Made up: one ad is shown on two days, and some of its messages come far too late.
EVENTS = [
    at("11T10:00:00", event_id="now"), at("11T08:00:00", event_id="late-1"), at("11T08:01:00", event_id="late-1", cost="9"),
    at("11T08:00:30", event_id="now"), at("09T08:00:00", event_id="other-day", user_id="gone"),
    at("11T10:00:10", event_id="sale", event_type="conversion", conversion_id="order-1", user_id="gone"),
    at("11T08:00:20", event_id="sale-again", event_type="conversion", conversion_id="order-1"),
    at("11T08:00:20", event_id="sale-2", event_type="conversion", conversion_id="order-2"),
    at("11T08:03:00", event_id="sale-3", event_type="conversion", conversion_id="order-2"),
    at("11T08:04:00", event_id="click", event_type="click", conversion_id="order-1"), at("11T10:00:20", event_id="now-2"),
]


def test_late_events_count_once_and_users_can_be_erased(spark, tmp_path):
    out = str(tmp_path)
    raw = raw_frame(spark, EVENTS)
    run_raw_to_marts(spark, raw, out, 0)
    late_table = rows(spark.read.parquet(f"{out}/silver_late_events"))
    before = rows(stored_reports(spark, out))
    erase_users(spark, out, spark.createDataFrame([("nobody",)], "user_id string"))
    assert rows(stored_reports(spark, out)) == before

    assert replay_late_events(spark, out) == 4
    decoded = clean_messages(raw).validated
    counted = decoded.filter(F.col("kafka_offset").isin(0, 1, 4, 5, 7, 9, 10))
    after = rows(stored_reports(spark, out))
    assert after == reports_of(counted)
    assert replay_late_events(spark, out) == 0 and rows(stored_reports(spark, out)) == after
    assert rows(spark.read.parquet(f"{out}/silver_late_events")) == late_table

    for _ in range(2):  # the second time changes nothing
        erase_users(spark, out, spark.createDataFrame([("gone",)], "user_id string"))
        assert rows(stored_reports(spark, out)) == reports_of(counted.filter("user_id != 'gone'"))
    assert "2026-04-09" not in {str(r[0]) for r in stored_reports(spark, out).select("metric_date").collect()}
    for table in ("silver_ad_events", "silver_late_events", "counted_events", "replayed_events", "late_arrivals"):
        users = {r[0] for r in spark.read.parquet(os.path.join(out, table)).select("user_id").collect()}
        assert "gone" not in users and users
    versions = spark.read.parquet(f"{out}/gold_campaign_metrics_minutely")
    assert versions.filter("window_start = '2026-04-11 10:00:00'").agg(F.max("conversions")).first()[0] == 0
