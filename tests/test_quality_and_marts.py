import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adlake.operators import quality as Q
from adlake.operators.marts import build_marts, mart_consistency
from adlake.operators.metrics import campaign_metrics_minutely
from adlake.operators.versions import MINUTE_KEY, for_metric_date, latest_version
from adlake.plans import queries as J
from adlake.sinks.tables import overwrite_date, rebuild_marts, write_minutely
from helpers import payload, raw_frame


def _checks(df):
    return {r["check_name"]: r["violations"] for r in df.collect()}


def test_every_gold_check_fires_on_corrupted_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    mm = spark.read.parquet(f"{folder}/minute_metrics.parquet")
    # Corrupted copies: a negative rate, a negative amount, and a non-zero rate on each zero denominator.
    bad = (mm.limit(4).withColumn("_i", F.monotonically_increasing_id())
           .withColumns({"ctr": F.when(F.col("_i") == 0, F.lit(-0.5)).otherwise(F.col("ctr")),
                         "cost": F.when(F.col("_i") == 1, F.lit(-1).cast("decimal(18,6)")).otherwise(F.col("cost"))})
           .drop("_i"))
    zero = mm.limit(1).withColumns({"impressions": F.lit(0).cast("bigint"), "clicks": F.lit(0).cast("bigint"),
                                    "cost": F.lit(0).cast("decimal(18,6)"), "ctr": F.lit(0.3), "cvr": F.lit(0.2),
                                    "roas": F.lit(2.0)})
    corrupted = mm.unionByName(bad).unionByName(zero)
    daily = spark.read.parquet(f"{folder}/daily_metrics.parquet")
    adv = spark.read.parquet(f"{folder}/advertiser_daily.parquet")
    report = _checks(Q.gold_quality_report(corrupted, daily.unionByName(daily.limit(1).withColumn("roas", F.lit(-1.0))),
                                           adv.unionByName(adv.limit(1).withColumn("cvr", F.lit(-1.0)))))
    assert len(report) == 7
    clean = _checks(Q.gold_quality_report(mm, daily, adv))
    for name, n in report.items():
        assert n > clean[name], name


def test_event_checks_fire_before_cleaning_and_not_after(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw_checks = {}
    for fn in (J.silver_null_required_fields, J.silver_invalid_event_type, J.silver_negative_money,
               J.silver_conversion_missing_conversion_id, J.silver_duplicate_event_id,
               J.silver_duplicate_conversion_id):
        raw_checks.update(_checks(fn(spark, folder)))
    assert len(raw_checks) == 6 and all(n > 0 for n in raw_checks.values())
    after = _checks(J.silver_quality_report(spark, folder))
    assert len(after) == 9
    for name in raw_checks:
        assert after[name] == 0, name
    assert after["silver_invalid_events_routed"] > 0


def test_constraints_refuse_bad_rows(spark, data_dir):
    silver = spark.read.parquet(f"{data_dir}/sf0.001/silver_events.parquet").drop("processed_at")
    Q.enforce_constraints(silver)
    bad = silver.unionByName(silver.limit(1))
    with pytest.raises(Q.ConstraintViolation):
        Q.enforce_constraints(bad)
    counts = {r["rule"]: r["violations"] for r in Q.constraint_violations(bad).collect()}
    assert counts["event_id_unique"] == 2 and counts["required_not_null"] == 0


def test_newer_version_wins_and_repeats_count_once(spark, data_dir):
    mm = spark.read.parquet(f"{data_dir}/sf0.01/minute_metrics.parquet")
    one = mm.limit(1)
    newer = one.withColumns({"impressions": F.col("impressions") + 100,
                             "updated_at": F.col("updated_at") + F.expr("INTERVAL 1 HOUR")})
    table = one.unionByName(one).unionByName(newer)
    latest = latest_version(table, MINUTE_KEY).collect()
    assert len(latest) == 1 and latest[0]["impressions"] == one.first()["impressions"] + 100
    hourly, daily, adv = build_marts(table)
    assert hourly.first()["impressions"] == latest[0]["impressions"]


def test_measures_agree_at_every_grain_when_built_from_minutes(spark, data_dir):
    silver = spark.read.parquet(f"{data_dir}/sf0.01/silver_events.parquet")
    minutes = campaign_metrics_minutely(silver).withColumn("updated_at", F.current_timestamp())
    hourly, daily, adv = build_marts(minutes)
    cons = mart_consistency(minutes, hourly.withColumn("updated_at", F.current_timestamp()),
                            daily.withColumn("updated_at", F.current_timestamp()))
    assert cons.filter(~F.col("agrees")).count() == 0
    tot = silver.agg(F.sum("cost"), F.sum("revenue"), F.count("*")).first()
    m = minutes.agg(F.sum("cost"), F.sum("revenue"), F.sum(F.col("impressions") + F.col("clicks") + F.col("conversions"))).first()
    assert (m[0], m[1]) == (tot[0], tot[1])
    a = adv.agg(F.sum("cost")).first()[0]
    assert a == tot[0]


def test_rebuild_replaces_only_its_date(spark, data_dir, scratch):
    mm = spark.read.parquet(f"{data_dir}/sf0.01/minute_metrics.parquet")
    paths = [os.path.join(scratch, n) for n in ("hourly", "daily", "advertiser")]
    dates = sorted(r[0] for r in mm.select("metric_date").distinct().collect())
    for d in dates[:2]:
        rebuild_marts(spark, mm, d, *paths)
    before = spark.read.parquet(paths[0]).groupBy("metric_date").count().collect()
    assert len(before) == 2
    empty = mm.limit(0)
    rebuild_marts(spark, empty, dates[0], *paths)
    after = {r["metric_date"]: r["count"] for r in spark.read.parquet(paths[0]).groupBy("metric_date").count().collect()}
    assert dates[0] not in after and after[dates[1]] == dict((r[0], r[1]) for r in before)[dates[1]]
    rebuild_marts(spark, mm, dates[1], *paths)
    again = spark.read.parquet(paths[0]).filter(F.col("metric_date") == dates[1]).count()
    assert again == after[dates[1]]
    with pytest.raises(TypeError):
        overwrite_date(empty, paths[0], "2026-03-03")


def test_minute_writes_add_versions(spark, data_dir, scratch):
    silver = spark.read.parquet(f"{data_dir}/sf0.001/silver_events.parquet")
    minutes = campaign_metrics_minutely(silver)
    path = os.path.join(scratch, "minutely")
    write_minutely(minutes, path, dt.datetime(2026, 3, 5, 0, 0))
    write_minutely(minutes.withColumn("impressions", F.col("impressions") + 1), path, dt.datetime(2026, 3, 5, 1, 0))
    stored = spark.read.parquet(path)
    assert stored.count() == 2 * minutes.count()
    latest = latest_version(stored, MINUTE_KEY)
    assert latest.count() == minutes.count()
    assert latest.agg(F.sum("impressions")).first()[0] == minutes.agg(F.sum("impressions")).first()[0] + minutes.count()


def test_date_filter_accepts_only_dates(spark, data_dir):
    mm = spark.read.parquet(f"{data_dir}/sf0.001/minute_metrics.parquet")
    with pytest.raises(TypeError):
        for_metric_date(mm, "2026-03-03")
    assert for_metric_date(mm, interval_start=dt.datetime(2026, 3, 3, 0, 0)).count() == \
        for_metric_date(mm, dt.date(2026, 3, 3)).count()


def test_end_to_end_jobs_write_every_table(spark, data_dir, scratch):
    from adlake.plans.jobs import run_collector, run_raw_to_marts
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    dry = run_collector(spark, lines, os.path.join(scratch, "dry"), dry_run=True)
    assert not os.path.exists(os.path.join(scratch, "dry"))
    res = run_collector(spark, lines, os.path.join(scratch, "collector"))
    s = res.summary.first()
    assert s["sent_records"] == dry.summary.first()["sent_records"] == s["bronze_records"]
    raw = spark.read.parquet(f"{folder}/raw_events.parquet")
    out = os.path.join(scratch, "lake")
    stored = run_raw_to_marts(spark, raw, out, batch_id=1)
    for table in ("silver_ad_events", "silver_invalid_events", "silver_late_events", "silver_duplicate_events",
                  "clean_topic", "gold_campaign_metrics_hourly", "gold_campaign_metrics_daily",
                  "gold_advertiser_mart_daily"):
        assert os.path.isdir(os.path.join(out, table)), table
    hourly = spark.read.parquet(os.path.join(out, "gold_campaign_metrics_hourly"))
    assert hourly.agg(F.sum("impressions")).first()[0] == stored.agg(F.sum("impressions")).first()[0]


def test_two_batches_of_one_minute_add_up(spark, scratch):
    from adlake.plans.jobs import run_raw_to_marts
    first = raw_frame(spark, [payload(event_id=f"first-{i}") for i in range(5)])
    second = raw_frame(spark, [payload(event_id=f"second-{i}") for i in range(3)], partition=1)
    run_raw_to_marts(spark, first, scratch, batch_id=1)
    run_raw_to_marts(spark, second, scratch, batch_id=2)
    assert spark.read.parquet(f"{scratch}/silver_ad_events").count() == 8
    hourly = spark.read.parquet(f"{scratch}/gold_campaign_metrics_hourly")
    assert hourly.agg(F.sum("impressions")).first()[0] == 8
    with pytest.raises(ValueError, match="other messages"):
        run_raw_to_marts(spark, second, scratch, batch_id=1)
