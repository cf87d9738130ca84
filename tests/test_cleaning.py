import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlake.operators.cleaning import CleaningConfig, Seeds, seeds_from_clean_table, unexpired
from adlake.operators.metrics import campaign_metrics_minutely
from adlake.plans.cleaning_run import clean_messages
from brute_force import route_all
from helpers import payload, raw_frame

D = "2026-03-02T"


def ev(event_id, event_type, time, conversion_id=None, ingestion=None):
    money = {"impression": ("0.01", "0"), "click": ("1.25", "0"), "conversion": ("2.00", "10")}.get(event_type, ("0.01", "0"))
    extra = {"conversion_id": conversion_id} if conversion_id else {}
    return payload(event_id=event_id, event_type=event_type, event_time=D + time + "Z",
                   ingestion_time=ingestion or (D + "08:30:00Z"), campaign_id="campaign-001", cost=money[0],
                   revenue=money[1], **extra)


ORDERING = [  # arrival order; made-up events of one campaign on one day
    (ev("e1", "impression", "08:00:10"), "clean", None),
    (ev("e2", "click", "08:00:20"), "clean", None),
    (ev("e3", "conversion", "08:00:30", "k1"), "clean", None),
    (ev("e1", "click", "08:00:40"), "duplicate", ("event_id", "e1")),
    (ev("e4", "conversion", "08:00:50", "k1"), "duplicate", ("conversion_id", "conversion:k1")),
    (ev("e4", "impression", "08:00:55"), "duplicate", ("event_id", "e4")),
    (ev("e5", "view", "23:00:00"), "invalid", None),
    (ev("e2", "click", "08:20:00"), "duplicate", ("event_id", "e2")),
    (ev("e6", "impression", "08:10:00"), "clean", None),
    (ev("e7", "impression", "08:09:59.999"), "late", None),
    (ev("e1", "impression", "08:00:10"), "late", None),
    (ev("e7", "click", "08:19:00"), "clean", None),
]


@pytest.fixture(scope="module")
def ordering_run(spark):
    return clean_messages(raw_frame(spark, [p for p, _, _ in ORDERING]))


def test_ordering_cases(ordering_run):
    rows = {r["kafka_offset"]: r for r in ordering_run.route_table().collect()}
    assert len(rows) == len(ORDERING)
    for i, (_, route, dup) in enumerate(ORDERING):
        assert rows[i]["route"] == route, i
        if dup:
            assert (rows[i]["duplicate_key_type"], rows[i]["duplicate_key_value"]) == dup
        else:
            assert rows[i]["duplicate_key_type"] is None
    assert rows[9]["watermark_time"] == dt.datetime(2026, 3, 2, 8, 9, 59, 999000)
    assert rows[8]["watermark_time"] is None


def test_ordering_metrics(ordering_run):
    clean = ordering_run.routes.filter(F.col("route") == "clean")
    minutes = {r["window_start"].strftime("%H:%M"): r for r in campaign_metrics_minutely(clean).collect()}
    assert sorted(minutes) == ["08:00", "08:10", "08:19"]
    assert minutes["08:19"]["clicks"] == 1 and minutes["08:19"]["ctr"] == 0.0
    totals = clean.agg(F.count_if(F.col("event_type") == "impression"), F.count_if(F.col("event_type") == "click"),
                       F.sum("cost")).first()
    assert (totals[0], totals[1], str(totals[2])) == (2, 2, "4.520000")


def test_time_to_live_chain(spark):
    hours = [0, 20, 30, 50, 54]
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    payloads = []
    for h in hours:
        t = (base + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ")
        payloads.append(payload(event_id="same", event_time=t, ingestion_time=t))
    run = clean_messages(raw_frame(spark, payloads, start=base, step_seconds=3600 * 10))
    rows = sorted(run.route_table().collect(), key=lambda r: r["kafka_offset"])
    # First stage alone keeps hours 0, 30 and 54; the second stage then rejects 30 and 54.
    assert [r["route"] for r in rows] == ["clean", "duplicate", "duplicate", "duplicate", "duplicate"]
    assert [r["duplicate_key_type"] for r in rows] == [None, "event_id", "conversion_id", "event_id", "conversion_id"]
    assert rows[2]["duplicate_key_value"] == "event:same"


def _expected(rows, **kw):
    rows = sorted(rows, key=lambda r: (r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"]))
    return route_all((((r["kafka_partition"], r["kafka_offset"]), r["raw_payload"]) for r in rows), **kw)


def _got(df):
    return {(r["kafka_partition"], r["kafka_offset"]): (r["event_id"], r["route"], list(r["validation_errors"]),
                                                         r["watermark_time"], r["duplicate_key_type"],
                                                         r["duplicate_key_value"]) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_raw_table_matches_sequential_rules(spark, data_dir, sf):
    path = f"{data_dir}/{sf}/raw_events.parquet"
    exp = _expected(pq.read_table(path).to_pylist())
    got = _got(clean_messages(spark.read.parquet(path)).route_table())
    assert got == exp


def test_independent_of_partitioning_and_chunking(spark, data_dir):
    path = f"{data_dir}/sf0.001/raw_events.parquet"
    a = clean_messages(spark.read.parquet(path)).route_table()
    shuffled = spark.read.parquet(path).repartition(7, "raw_payload")
    b = clean_messages(shuffled, config=CleaningConfig(rows_per_chunk=3)).route_table()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_short_ttl_expires_keys(spark, data_dir):
    path = f"{data_dir}/sf0.001/raw_events.parquet"
    got = _got(clean_messages(spark.read.parquet(path),
                              config=CleaningConfig(event_ttl_hours=1, conversion_ttl_hours=2)).route_table())
    exp = _expected(pq.read_table(path).to_pylist(), event_ttl=dt.timedelta(hours=1), conv_ttl=dt.timedelta(hours=2))
    assert got == exp


def test_resume_seeds_from_clean_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    silver = spark.read.parquet(f"{folder}/silver_events.parquet")
    seeds = seeds_from_clean_table(silver)
    got = _got(clean_messages(spark.read.parquet(f"{folder}/raw_events.parquet"), seeds=seeds).route_table())
    srows = pq.read_table(f"{folder}/silver_events.parquet").to_pylist()
    seed_event, seed_conv = {}, {}
    for r in srows:
        t = r["ingestion_time"].replace(tzinfo=None)
        seed_event[r["event_id"]] = max(t, seed_event.get(r["event_id"], t))
        k = ("conversion:" + r["conversion_id"]) if r["event_type"] == "conversion" else "event:" + r["event_id"]
        seed_conv[k] = max(t, seed_conv.get(k, t))
    max_time = max(r["event_time"] for r in srows).replace(tzinfo=None)
    exp = _expected(pq.read_table(f"{folder}/raw_events.parquet").to_pylist(), seed_max_time=max_time,
                    seed_event=seed_event, seed_conv=seed_conv)
    assert got == exp


def test_routes_add_up_and_clean_repeats_are_past_ttl(spark, data_dir):
    path = f"{data_dir}/sf0.01/raw_events.parquet"
    routes = clean_messages(spark.read.parquet(path)).routes
    assert routes.count() == spark.read.parquet(path).count()
    clean = routes.filter(F.col("route") == "clean")
    spans = clean.groupBy("event_id").agg(F.count("*").alias("n"),
                                          (F.max("ingestion_time").cast("long") - F.min("ingestion_time").cast("long")).alias("s"))
    # An event id is clean twice only when the later copy came after the 24-hour time-to-live.
    assert spans.filter((F.col("n") > 1) & (F.col("s") < 24 * 3600)).count() == 0


def test_seeds_type_is_public():
    assert Seeds().event_keys is None


def test_keys_accepted_again_after_short_times_to_live(spark, data_dir):
    path = f"{data_dir}/sf0.01/raw_events.parquet"
    exp = _expected(pq.read_table(path).to_pylist(), event_ttl=dt.timedelta(hours=1), conv_ttl=dt.timedelta(hours=2))
    got = _got(clean_messages(spark.read.parquet(path),
                              config=CleaningConfig(event_ttl_hours=1, conversion_ttl_hours=2)).route_table())
    assert got == exp


def test_expired_keys_are_not_read(spark):
    hour = 3_600_000_000
    seeds = spark.createDataFrame([("old", 0), ("edge", hour), ("live", hour + 1)], "key string, us long").select(
        "key", F.timestamp_micros("us").alias("clock"))
    assert [r["key"] for r in unexpired(seeds, 25 * hour, 24).collect()] == ["live"]
    assert unexpired(seeds, None, 24).count() == 3
