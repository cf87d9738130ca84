"""The batch jobs of the library, each a function of (session, table folder).

Every job reads the stored tables it needs from the folder, runs on Spark and
returns its result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake import schemas as S
from adlake.operators import marts as M
from adlake.operators import quality as Q
from adlake.operators.attribution import CREDIT_FIELDS, attribute_conversions as credit_clicks
from adlake.operators.audience import campaign_breakdown_daily as split_by_audience, campaign_frequency as split_by_frequency
from adlake.operators.cleaning import CleaningConfig, seeds_from_clean_table
from adlake.operators.decode import decode_events
from adlake.operators.encode import decode_clean_messages, encode_events, encode_metrics
from adlake.operators.metrics import campaign_metrics_minutely as minutely_from_events
from adlake.operators.validate import validate_events as pipeline_rules
from adlake.operators.versions import (ADVERTISER_KEY, DAILY_KEY, HOURLY_KEY, MINUTE_KEY,
                                       for_metric_date as restrict_date, latest_version as newest)
from adlake.operators.watermark import route_late as mark_late, with_watermark as add_watermark
from adlake.plans.cleaning_run import INVALID_COLUMNS, ROUTE_OUTPUT, CleaningRun, clean_messages, route_validated
from adlake.plans.jobs import run_collector, run_raw_to_marts
from adlake.plans.stored_reports import erase_users, replay_late_events as add_late_events, stored_reports
from adlake.session import new_folder
from adlake.sinks import tables as T
from adlake.sources.tables import read_table

REBUILD_DATE = dt.date(2026, 3, 3)
RAW_ID = list(S.RAW_ID)
DECODED = ["decode_status"] + list(S.EVENT_FIELDS) + ["raw_payload"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    from adlake.session import spread
    return spread(read_table(spark, folder, "raw_events"))


def _run(spark: SparkSession, folder: str) -> CleaningRun:
    return clean_messages(_raw(spark, folder))


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode_events(_raw(spark, folder))


# -- decode, validate, route ---------------------------------------------------------

def decode_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of every raw message with a decode status."""
    return _decoded(spark, folder).select(*RAW_ID, *DECODED)


def validate_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Validation errors of every raw message, in rule order."""
    return pipeline_rules(_decoded(spark, folder)).select(*RAW_ID, "validation_errors")


def invalid_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages failing decode or validation, with identity fields and errors."""
    message = F.struct(*RAW_ID, *INVALID_COLUMNS, "is_valid")
    # filtering a list of one message evaluates the rules once and moves no valid payload
    rejected = F.filter(F.array(message), lambda m: ~m["is_valid"])
    return pipeline_rules(_decoded(spark, folder)).select(F.inline(rejected)).drop("is_valid").dropDuplicates(RAW_ID)


def _narrow_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages with the fields the watermark needs, materialized once."""
    from adlake.session import checkpoint_dir, materialize
    v = pipeline_rules(_decoded(spark, folder))
    checkpoint_dir(spark)
    keep = list(S.RAW_ORDER) + ["event_id", "event_time", "is_valid"]
    return materialize(v.select(*keep).dropDuplicates(RAW_ID), "valid").filter(F.col("is_valid"))


def watermark_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark in force at each valid message's arrival."""
    wm = add_watermark(_narrow_valid(spark, folder), S.RAW_ORDER)
    return wm.select(*RAW_ID, "event_id", "event_time", "watermark_time")


def late_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Late flag of each valid message."""
    wm = mark_late(add_watermark(_narrow_valid(spark, folder), S.RAW_ORDER))
    return wm.select(*RAW_ID, "event_id", "event_time", "watermark_time", "late")


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per route and duplicate key type; adds up to the raw row count."""
    routes = _run(spark, folder).routes
    return routes.groupBy("route", "duplicate_key_type").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))


def dedup_event_id(spark: SparkSession, folder: str) -> DataFrame:
    """First deduplication stage over valid on-time messages."""
    routes = _run(spark, folder).routes
    stage = routes.filter(F.col("route").isin("clean", "duplicate"))
    dup = (F.col("route") == F.lit("duplicate")) & (F.col("duplicate_key_type") == F.lit("event_id"))
    return stage.select(*RAW_ID, "event_id", dup.alias("duplicate"),
                        F.when(dup, F.col("duplicate_key_value")).alias("duplicate_key_value"))


def dedup_conversion_id(spark: SparkSession, folder: str) -> DataFrame:
    """Second deduplication stage over first-stage survivors."""
    routes = _run(spark, folder).routes
    stage = routes.filter((F.col("route") == F.lit("clean")) | (F.col("duplicate_key_type") == F.lit("conversion_id")))
    dup = F.col("route") == F.lit("duplicate")
    return stage.select(*RAW_ID, "event_id", dup.alias("duplicate"),
                        F.when(dup, F.col("duplicate_key_value")).alias("duplicate_key_value"))


def union_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates of both stages with identity fields and the matched key."""
    return _run(spark, folder).duplicate_rows()


def write_duplicates_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the duplicate-event audit table gained from one run."""
    return T.append_batch(union_duplicates(spark, folder), new_folder(spark, "duplicate-events"), 0)


def write_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the invalid-event audit table gained from one run."""
    return T.append_batch(invalid_raw_events(spark, folder), new_folder(spark, "invalid-events"), 0)


def write_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the late-event audit table gained from one run."""
    return T.append_batch(_run(spark, folder).late_rows(), new_folder(spark, "late-events"), 0)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_events")


def _appended(run: CleaningRun, silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The clean rows a run appends, materialized once for the checks that scan these columns."""
    from adlake.session import materialize
    return materialize(run.clean_rows(existing=silver).select(*columns), "appended")


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-table rules over the stored rows plus the rows about to be appended."""
    silver = _silver(spark, folder)
    columns = [*S.EVENT_FIELDS, "raw_payload"]
    rows = silver.select(*columns).unionByName(_appended(_run(spark, folder), silver, columns))
    return Q.constraint_violations(rows)


def encode_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events as topic messages keyed by user id."""
    return encode_events(_silver(spark, folder))


def read_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-topic messages decoded back into typed events (no revalidation)."""
    return decode_clean_messages(encode_events(_silver(spark, folder)))


# -- metrics and marts ----------------------------------------------------------------

def campaign_metrics_minutely(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute campaign metrics of the clean table."""
    return minutely_from_events(_silver(spark, folder))


def raw_to_minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute campaign metrics straight from raw messages after cleaning."""
    routes = _run(spark, folder).routes
    return minutely_from_events(routes.filter(F.col("route") == F.lit("clean")))


def encode_minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Minute metrics of the clean table as topic messages."""
    return encode_metrics(minutely_from_events(_silver(spark, folder)))


def with_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored minute rows with rates recomputed from their own totals."""
    from adlake.functions.rates import with_rate_columns
    mm = read_table(spark, folder, "minute_metrics")
    return with_rate_columns(mm).select("metric_date", "window_start", "campaign_id", "advertiser_id",
                                        "updated_at", *S.METRIC_COLUMNS)


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each stored minute row."""
    return newest(read_table(spark, folder, "minute_metrics"), MINUTE_KEY)


def for_metric_date(spark: SparkSession, folder: str) -> DataFrame:
    """Stored minute rows of the rebuild date, every version kept."""
    return restrict_date(read_table(spark, folder, "minute_metrics"), REBUILD_DATE)


def campaign_metrics_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return M.campaign_metrics_hourly(read_table(spark, folder, "minute_metrics"))


def campaign_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    return M.campaign_metrics_daily(read_table(spark, folder, "hourly_metrics"))


def advertiser_mart_daily(spark: SparkSession, folder: str) -> DataFrame:
    return M.advertiser_mart_daily(read_table(spark, folder, "daily_metrics"))


def _mart_paths(out: str) -> list[str]:
    return [f"{out}/{mart}" for mart in ("hourly", "daily", "advertiser")]


def _stored_marts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of the three marts in their common layout."""
    hourly, daily, advertiser = (T.read_mart(spark, p, c) for p, c in zip(
        paths, (M.HOURLY_COLUMNS, M.DAILY_COLUMNS, M.ADVERTISER_COLUMNS)))
    return (M.tag_mart(hourly, "hourly").unionByName(M.tag_mart(daily, "daily"))
            .unionByName(M.tag_mart(advertiser, "advertiser")))


def rebuild_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the rebuild date in the three marts; return the rows they then hold for it."""
    paths = _mart_paths(new_folder(spark, "marts"))
    T.rebuild_marts(spark, read_table(spark, folder, "minute_metrics"), REBUILD_DATE, *paths)
    return _stored_marts(spark, paths)


def backfill_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every date of the minute table in the three marts; return the rows they then hold."""
    paths = _mart_paths(new_folder(spark, "marts"))
    T.backfill_marts(read_table(spark, folder, "minute_metrics"), *paths)
    return _stored_marts(spark, paths)


def _lake(spark: SparkSession, folder: str) -> str:
    """A new folder with the tables of one run over all raw messages."""
    out = new_folder(spark, "lake")
    run_raw_to_marts(spark, _raw(spark, folder), out, 0)
    return out


def replay_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every report after late events were counted too."""
    out = _lake(spark, folder)
    add_late_events(spark, out)
    return stored_reports(spark, out)


def erase_user(spark: SparkSession, folder: str, user_ids: Sequence[str] = ("u-bot-000042",)) -> DataFrame:
    """Every report after the events of the given users were deleted."""
    out = _lake(spark, folder)
    erase_users(spark, out, spark.createDataFrame([(u,) for u in user_ids], "user_id string"))
    return stored_reports(spark, out)


def mart_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return M.mart_consistency(read_table(spark, folder, "minute_metrics"),
                              read_table(spark, folder, "hourly_metrics"),
                              read_table(spark, folder, "daily_metrics"))


def campaign_breakdown_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily results and distinct users of each campaign by category, device, system, country and placement."""
    return split_by_audience(_silver(spark, folder))


def campaign_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Users and results of each campaign by the number of impressions a user had."""
    return split_by_frequency(_silver(spark, folder))


def attribute_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean conversion with the click it is credited to."""
    routes = clean_messages(_raw(spark, folder), CleaningConfig(carry=CREDIT_FIELDS)).routes
    return credit_clicks(routes.filter(F.col("route") == F.lit("clean")), S.RAW_ID, S.RAW_ORDER)


# -- counts and quality --------------------------------------------------------------


def _event_check(name: str):
    def check(spark: SparkSession, folder: str) -> DataFrame:
        decoded = _decoded(spark, folder)
        return Q.event_checks(decoded, names=(name,), where=F.col("decode_status") == F.lit("ok"))
    check.__name__ = name.replace("silver_ad_events_", "silver_")
    check.__doc__ = f"The check {name} over every decoded raw message, before cleaning."
    return check


silver_null_required_fields = _event_check("silver_ad_events_null_required_fields")
silver_invalid_event_type = _event_check("silver_ad_events_invalid_event_type")
silver_negative_money = _event_check("silver_ad_events_negative_money")
silver_conversion_missing_conversion_id = _event_check("silver_ad_events_conversion_missing_conversion_id")
silver_duplicate_event_id = _event_check("silver_ad_events_duplicate_event_id")
silver_duplicate_conversion_id = _event_check("silver_ad_events_duplicate_conversion_id")


def silver_routed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.routed_counts(_run(spark, folder).routes)


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event checks on the clean table after a run, then the routed sizes."""
    run = _run(spark, folder)
    silver = _silver(spark, folder)
    clean_table = silver.select(*S.EVENT_FIELDS).unionByName(_appended(run, silver, S.EVENT_FIELDS))
    return Q.event_checks(clean_table).unionByName(Q.routed_counts(run.routes))


def _minute_check(name: str):
    def check(spark: SparkSession, folder: str) -> DataFrame:
        return Q.minute_checks(read_table(spark, folder, "minute_metrics"), names=(name,))
    check.__name__ = name.replace("gold_campaign_metrics_minutely_", "gold_minutely_")
    check.__doc__ = f"The check {name} over every stored minute row."
    return check


gold_minutely_negative_rates = _minute_check("gold_campaign_metrics_minutely_negative_rates")
gold_minutely_negative_money = _minute_check("gold_campaign_metrics_minutely_negative_money")
gold_minutely_ctr_division_by_zero = _minute_check("gold_campaign_metrics_minutely_ctr_division_by_zero")
gold_minutely_cvr_division_by_zero = _minute_check("gold_campaign_metrics_minutely_cvr_division_by_zero")
gold_minutely_roas_division_by_zero = _minute_check("gold_campaign_metrics_minutely_roas_division_by_zero")


def gold_daily_negative_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.daily_checks(read_table(spark, folder, "daily_metrics"))


def gold_advertiser_negative_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.advertiser_checks(read_table(spark, folder, "advertiser_daily"))


def gold_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.gold_quality_report(read_table(spark, folder, "minute_metrics"),
                                 read_table(spark, folder, "daily_metrics"),
                                 read_table(spark, folder, "advertiser_daily"))


# -- landing files ----------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def collect_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, record and archive every landing file; one row for each line that isn't blank."""
    return run_collector(spark, _lines(spark, folder), new_folder(spark, "collector")).rows


def write_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze rows of one collector run, written once their messages were published."""
    out = new_folder(spark, "collector")
    run_collector(spark, _lines(spark, folder), out)
    return T.read_bronze(spark, f"{out}/bronze_ad_events").select(
        "source_file", "source_line_number", "event_id", "kafka_key", "raw_payload", "event_time", "ingestion_time", "collector_run_id")


LANDING_CONFIG = CleaningConfig(order_cols=("source_file", "line_number"), id_cols=("source_file", "line_number"))


# -- strict profile ----------------------------------------------------------------------


__all__ = [n for n in dir() if not n.startswith("_")] + ["ROUTE_OUTPUT"]
