"""Jobs that write return what they stored, and a second run adds nothing."""

import pytest
from adlake.operators.quality import ConstraintViolation
from adlake.operators.versions import for_metric_date
from adlake.plans.cleaning_run import clean_messages


def same(a, b):
    b = b.select(*a.columns)
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, folder):
    return clean_messages(spark.read.parquet(f"{folder}/raw_events.parquet"))


def test_stored_run_decodes_once(spark, folder):
    run = clean_messages(spark.read.parquet(f"{folder}/raw_events.parquet"), stored=True)
    for rows in (run.clean_rows(), run.invalid_rows(), run.late_rows(), run.duplicate_rows()):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "parse_json" not in plan and "from_json" not in plan and "Join" not in plan


def test_rejected_rows_are_found_by_their_ids(spark, folder, run):
    raw = spark.read.parquet(f"{folder}/raw_events.parquet")
    whole = clean_messages(raw.union(raw.limit(50)), stored=True)
    for rows in ("invalid_rows", "late_rows", "duplicate_rows"):
        found = getattr(run, rows)()
        assert found.count() > 0 and same(found, getattr(whole, rows)())
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
