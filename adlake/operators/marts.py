"""Hourly, daily and advertiser marts rolled up from the newest stored rows.

Each mart sums the five measures of the grain below and recomputes the rates
from the sums; rates are never averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adlake.functions.rates import rate_columns
from adlake.operators.versions import DAILY_KEY, HOURLY_KEY, MINUTE_KEY, latest_version
from adlake.schemas import MONEY

HOURLY_COLUMNS = ("metric_date", "window_start", "window_end", "campaign_id", "advertiser_id",
                  "impressions", "clicks", "conversions", "ctr", "cvr", "cost", "revenue", "roas")
DAILY_COLUMNS = ("metric_date", "campaign_id", "advertiser_id", "impressions", "clicks",
                 "conversions", "ctr", "cvr", "cost", "revenue", "roas")
ADVERTISER_COLUMNS = ("metric_date", "advertiser_id", "campaign_count", "impressions", "clicks",
                      "conversions", "ctr", "cvr", "cost", "revenue", "roas")
MART_COLUMNS = ("mart", "metric_date", "window_start", "window_end", "campaign_id", "advertiser_id",
                "campaign_count", "impressions", "clicks", "conversions", "ctr", "cvr", "cost",
                "revenue", "roas")


def _sums():
    return [F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("conversions").cast("bigint").alias("conversions"),
            F.sum("cost").cast(MONEY).alias("cost"),
            F.sum("revenue").cast(MONEY).alias("revenue")]


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns(rate_columns(F.col("impressions"), F.col("clicks"), F.col("conversions"),
                                       F.col("cost"), F.col("revenue")))


def hourly_from_minutes(minutes: DataFrame) -> DataFrame:
    """Sum minute rows (already one version per key) per stored date, hour, campaign, advertiser."""
    agg = (minutes.groupBy("metric_date", F.date_trunc("hour", "window_start").alias("window_start"),
                           "campaign_id", "advertiser_id").agg(*_sums()))
    out = _rates(agg).withColumns({"metric_date": F.to_date("window_start"),
                                   "window_end": F.col("window_start") + F.expr("INTERVAL 1 HOUR")})
    return out.select(*HOURLY_COLUMNS)


def daily_from_hours(hours: DataFrame) -> DataFrame:
    agg = hours.groupBy("metric_date", "campaign_id", "advertiser_id").agg(*_sums())
    return _rates(agg).select(*DAILY_COLUMNS)


def advertiser_from_daily(daily: DataFrame) -> DataFrame:
    """Per date and advertiser; ``campaign_count`` is an exact distinct count."""
    agg = daily.groupBy("metric_date", "advertiser_id").agg(
        F.count_distinct("campaign_id").cast("bigint").alias("campaign_count"), *_sums())
    return _rates(agg).select(*ADVERTISER_COLUMNS)


def campaign_metrics_hourly(minute_metrics: DataFrame) -> DataFrame:
    return hourly_from_minutes(latest_version(minute_metrics, MINUTE_KEY))


def campaign_metrics_daily(hourly_metrics: DataFrame) -> DataFrame:
    return daily_from_hours(latest_version(hourly_metrics, HOURLY_KEY))


def advertiser_mart_daily(daily_metrics: DataFrame) -> DataFrame:
    return advertiser_from_daily(latest_version(daily_metrics, DAILY_KEY))


def tag_mart(df: DataFrame, mart: str) -> DataFrame:
    """Shape a mart's rows into the common tagged layout (absent columns null)."""
    types = {"metric_date": "date", "window_start": "timestamp", "window_end": "timestamp",
             "campaign_id": "string", "advertiser_id": "string", "campaign_count": "bigint"}
    cols = []
    for c in MART_COLUMNS:
        if c == "mart":
            cols.append(F.lit(mart).alias("mart"))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols)


def build_marts(minutes: DataFrame, materialize_levels: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hourly, daily, advertiser) from minute rows of any set of dates.

    Grouping keeps ``metric_date``, so building every date at once equals
    building the dates one by one.  With ``materialize_levels`` the hourly and
    daily levels are written once and each next level reads the stored rows,
    so the newest-version pass over the minute rows runs once.
    """
    from adlake.session import materialize
    hourly = hourly_from_minutes(latest_version(minutes, MINUTE_KEY))
    if materialize_levels:
        hourly = materialize(hourly, "hourly")
    daily = daily_from_hours(hourly)
    if materialize_levels:
        daily = materialize(daily, "daily")
    advertiser = advertiser_from_daily(daily)
    return hourly, daily, advertiser


def tagged_marts(minutes: DataFrame) -> DataFrame:
    hourly, daily, advertiser = build_marts(minutes, materialize_levels=True)
    return (tag_mart(hourly, "hourly").unionByName(tag_mart(daily, "daily"))
            .unionByName(tag_mart(advertiser, "advertiser")))


def mart_consistency(minute_metrics: DataFrame, hourly_metrics: DataFrame,
                     daily_metrics: DataFrame) -> DataFrame:
    """Per (date, campaign, advertiser) and measure: minute, hourly and daily values.

    The three latest-version tables are unioned with a source tag and summed
    in one grouped aggregate (one shuffle, no outer joins); a grain without
    rows for the key gives 0.
    """
    key = ["metric_date", "campaign_id", "advertiser_id"]
    measures = ("impressions", "clicks", "conversions", "cost", "revenue")
    wide = "decimal(38,6)"

    def tagged(df: DataFrame, source: str) -> DataFrame:
        return df.select(*key, F.lit(source).alias("_src"), *[F.col(m).cast(wide).alias(m) for m in measures])

    rows = (tagged(latest_version(minute_metrics, MINUTE_KEY), "minute")
            .unionByName(tagged(latest_version(hourly_metrics, HOURLY_KEY), "hourly"))
            .unionByName(tagged(latest_version(daily_metrics, DAILY_KEY), "daily")))
    zero = F.lit(0).cast(wide)
    aggs = []
    for m in measures:
        for src in ("minute", "hourly", "daily"):
            aggs.append(F.coalesce(F.sum(F.when(F.col("_src") == F.lit(src), F.col(m))), zero)
                        .cast(wide).alias(f"{m}__{src}"))
    per_key = rows.groupBy(*key).agg(*aggs)
    stacked = ", ".join(f"'{m}', `{m}__minute`, `{m}__hourly`, `{m}__daily`" for m in measures)
    long = per_key.select(*key, F.expr(
        f"stack({len(measures)}, {stacked}) as (measure, minute_value, hourly_value, daily_value)"))
    return long.withColumn("agrees", (F.col("minute_value") == F.col("hourly_value"))
                           & (F.col("hourly_value") == F.col("daily_value")))


def _rate_sql(n: str, d: str) -> str:
    return f"CASE WHEN CAST({d} AS DOUBLE) = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"


_SUMS_SQL = ("CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, "
             "CAST(sum(conversions) AS BIGINT) AS conversions, CAST(sum(cost) AS DECIMAL(18,6)) AS cost, "
             "CAST(sum(revenue) AS DECIMAL(18,6)) AS revenue")
_RATES_SQL = (f"{_rate_sql('clicks', 'impressions')} AS ctr, {_rate_sql('conversions', 'clicks')} AS cvr, "
              f"{_rate_sql('revenue', 'cost')} AS roas")


def _latest(table: str, keys: str) -> str:
    order = "updated_at DESC, impressions DESC, clicks DESC, conversions DESC, cost DESC, revenue DESC, ctr DESC, cvr DESC, roas DESC"
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) "
            f"AS _rn FROM {table}) WHERE _rn = 1)")


def hourly_sql(minutes: str) -> str:
    return f"""
SELECT CAST(h AS DATE) AS metric_date, h AS window_start, h + INTERVAL 1 HOUR AS window_end, campaign_id,
       advertiser_id, impressions, clicks, conversions, {_RATES_SQL}, cost, revenue
FROM (SELECT metric_date, date_trunc('hour', timezone('UTC', window_start)) AS h, campaign_id, advertiser_id, {_SUMS_SQL}
      FROM {minutes} GROUP BY ALL)"""


def daily_sql(hours: str) -> str:
    return f"""
SELECT metric_date, campaign_id, advertiser_id, impressions, clicks, conversions, {_RATES_SQL}, cost, revenue
FROM (SELECT metric_date, campaign_id, advertiser_id, {_SUMS_SQL} FROM {hours} GROUP BY ALL)"""


def advertiser_sql(days: str) -> str:
    return f"""
SELECT metric_date, advertiser_id, campaign_count, impressions, clicks, conversions, {_RATES_SQL}, cost, revenue
FROM (SELECT metric_date, advertiser_id, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaign_count, {_SUMS_SQL}
      FROM {days} GROUP BY ALL)"""


_MINUTE_KEYS = "metric_date, campaign_id, advertiser_id, window_start"

# Reference SQL (DuckDB) of each mart over the newest stored rows of the grain below.
HOURLY_FROM_MINUTES_SQL = hourly_sql(_latest("minute_metrics", _MINUTE_KEYS))
DAILY_FROM_HOURS_SQL = daily_sql(_latest("hourly_metrics", _MINUTE_KEYS))
ADVERTISER_FROM_DAILY_SQL = advertiser_sql(_latest("daily_metrics", "metric_date, campaign_id, advertiser_id"))


def tagged_marts_sql(minute_filter: str = "TRUE") -> str:
    """Reference SQL (DuckDB) of the three rebuilt marts, tagged, from minute rows matching a filter."""
    minutes = _latest(f"(SELECT * FROM minute_metrics WHERE {minute_filter})", _MINUTE_KEYS)
    return f"""
WITH h AS ({hourly_sql(minutes)}), d AS ({daily_sql('h')}), a AS ({advertiser_sql('d')})
SELECT 'hourly' AS mart, metric_date, window_start, window_end, campaign_id, advertiser_id,
       CAST(NULL AS BIGINT) AS campaign_count, impressions, clicks, conversions, ctr, cvr, cost, revenue, roas FROM h
UNION ALL
SELECT 'daily', metric_date, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), campaign_id, advertiser_id,
       CAST(NULL AS BIGINT), impressions, clicks, conversions, ctr, cvr, cost, revenue, roas FROM d
UNION ALL
SELECT 'advertiser', metric_date, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR),
       advertiser_id, campaign_count, impressions, clicks, conversions, ctr, cvr, cost, revenue, roas FROM a"""


BACKFILL_MARTS_SQL = tagged_marts_sql()
REBUILD_MARTS_SQL = tagged_marts_sql("metric_date = DATE '2026-03-03'")
