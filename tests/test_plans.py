"""Physical-plan properties the jobs rely on at scale."""

from adlake.operators.decode import decode_events
from adlake.operators.validate import validate_events
from adlake.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_and_validation_stay_in_the_jvm(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_events.parquet")
    plan = _plan(validate_events(decode_events(raw)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_metrics_read_only_needed_columns(spark, data_dir):
    plan = _plan(Q.campaign_metrics_minutely(spark, f"{data_dir}/sf0.001"))
    assert "raw_payload" not in plan and "session_id" not in plan


def test_date_restriction_reaches_the_scan(spark, data_dir):
    plan = _plan(Q.for_metric_date(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(metric_date), EqualTo(metric_date,2026-03-03)]" in plan


def test_watermark_windows_are_partitioned_by_chunk(spark, data_dir):
    from adlake.operators.watermark import with_watermark
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_events.parquet").selectExpr(
        "kafka_timestamp", "kafka_partition", "kafka_offset", "kafka_timestamp AS event_time")
    plan = _plan(with_watermark(raw, ["kafka_timestamp", "kafka_partition", "kafka_offset"]))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    message_window = [w for w in windows if "_event_ms" in w]
    assert message_window and "windowspecdefinition(_chunk" in message_window[0]
    # The only single-partition step is the running max over the small table of chunk maxima.
    assert plan.count("Exchange SinglePartition") == 1
    assert any("_chunk_max" in w for w in windows)


def test_choosing_clean_rows_moves_payloads_once(spark, data_dir):
    from adlake.plans.cleaning_run import clean_messages
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    plan = _plan(clean_messages(read("raw_events")).first_clean(read("silver_events")))
    assert "ShuffledHashJoin" in plan
    assert "Window" not in plan and "SortMergeJoin" not in plan and "SortAggregate" not in plan


def test_one_busy_minute_is_split_by_row_count(spark):
    from adlake.operators.watermark import _in_chunks
    burst = spark.range(10_000).selectExpr("timestamp_seconds(1) AS at", "id")
    sizes = [r["count"] for r in _in_chunks(burst, ["at", "id"], 1000).groupBy("_chunk").count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 2_000


def test_only_rejected_payloads_are_shuffled(spark, data_dir):
    plan = Q.invalid_raw_events(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    aggregate, generate = plan.index("Aggregate"), plan.index("Generate")
    assert aggregate < generate and "Aggregate" not in plan[generate:]
