"""One-minute campaign metrics from clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adlake.functions.rates import rate_columns
from adlake.schemas import MONEY

MINUTE_COLUMNS = ("metric_date", "window_start", "window_end", "campaign_id", "advertiser_id",
                  "impressions", "clicks", "conversions", "ctr", "cvr", "cost", "revenue", "roas")


def measure_aggregates(event_type: str = "event_type", cost: str = "cost", revenue: str = "revenue"):
    """Counts per event type, and cost and revenue over every event (null as 0)."""
    zero = F.lit(0).cast(MONEY)
    return [
        F.count_if(F.col(event_type) == F.lit("impression")).cast("bigint").alias("impressions"),
        F.count_if(F.col(event_type) == F.lit("click")).cast("bigint").alias("clicks"),
        F.count_if(F.col(event_type) == F.lit("conversion")).cast("bigint").alias("conversions"),
        F.sum(F.coalesce(F.col(cost), zero)).alias("_cost_sum"),
        F.sum(F.coalesce(F.col(revenue), zero)).alias("_revenue_sum"),
    ]


def campaign_metrics_minutely(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per (minute window, campaign, advertiser): measures and rates.

    Windows are ``[start, start + 1 minute)`` on event time in UTC.  Only
    the five columns the metric needs are read, and the grouped sum runs as a
    partial (map-side) plus final hash aggregate, so a hot campaign costs one
    row per task before the shuffle.
    """
    slim = events.select(F.date_trunc("minute", F.col(time_col)).alias("window_start"),
                         "campaign_id", "advertiser_id", "event_type", "cost", "revenue")
    agg = slim.groupBy("window_start", "campaign_id", "advertiser_id").agg(*measure_aggregates())
    return finish_metrics(agg, window="1 minute")


def finish_metrics(agg: DataFrame, window: str | None) -> DataFrame:
    """Narrow the money sums to decimal(18,6), add rates, date and window end."""
    out = agg.withColumns({"cost": F.col("_cost_sum").cast(MONEY),
                           "revenue": F.col("_revenue_sum").cast(MONEY)}).drop("_cost_sum", "_revenue_sum")
    out = out.withColumns(rate_columns(F.col("impressions"), F.col("clicks"), F.col("conversions"),
                                       F.col("cost"), F.col("revenue")))
    if window is None:
        return out
    out = out.withColumns({"metric_date": F.to_date("window_start"),
                           "window_end": F.col("window_start") + F.expr(f"INTERVAL {window}")})
    return out.select(*MINUTE_COLUMNS)


def _rate_sql(n: str, d: str) -> str:
    return f"CASE WHEN CAST({d} AS DOUBLE) = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"


# Reference SQL (DuckDB) for the minute metrics of the clean table.
MINUTE_METRICS_SQL = f"""
WITH e AS (
  SELECT date_trunc('minute', timezone('UTC', event_time)) AS window_start, campaign_id, advertiser_id,
         event_type, cost, revenue FROM silver_events),
a AS (
  SELECT window_start, campaign_id, advertiser_id,
         CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions,
         CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
         CAST(count(*) FILTER (WHERE event_type = 'conversion') AS BIGINT) AS conversions,
         CAST(sum(coalesce(cost, 0)) AS DECIMAL(18,6)) AS cost,
         CAST(sum(coalesce(revenue, 0)) AS DECIMAL(18,6)) AS revenue
  FROM e GROUP BY ALL)
SELECT CAST(window_start AS DATE) AS metric_date, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       campaign_id, advertiser_id, impressions, clicks, conversions,
       {_rate_sql('clicks', 'impressions')} AS ctr, {_rate_sql('conversions', 'clicks')} AS cvr,
       cost, revenue, {_rate_sql('revenue', 'cost')} AS roas
FROM a
"""
