"""Who a campaign reaches: daily results by audience dimension, and by how often a user saw the campaign.

Both count distinct users exactly.  The events are first grouped by user as
well, so the events of one large campaign spread over all tasks, and each user
is then a single row to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adlake.functions.rates import SAFE_RATES_SQL
from adlake.operators.metrics import finish_metrics, measure_aggregates
from adlake.schemas import METRIC_COLUMNS

DIMENSIONS = ("category", "device_type", "os", "country", "placement")
CAMPAIGN = ("campaign_id", "advertiser_id")


def _add_up(per_user: DataFrame, *keys: str) -> DataFrame:
    """Distinct users and summed measures per key from rows that hold one user each."""
    sums = [F.sum(m).alias(m) for m in ("impressions", "clicks", "conversions", "_cost_sum", "_revenue_sum")]
    return per_user.groupBy(*keys).agg(F.count("user_id").alias("users"), *sums)


def campaign_breakdown_daily(events: DataFrame) -> DataFrame:
    """Results and reach of each campaign's day, split by each of the five dimensions.

    Every event counts once under each dimension.  Null is a value of its own
    and differs from empty text.  One scan, two shuffles.
    """
    pairs = ", ".join(f"'{d}', {d}" for d in DIMENSIONS)
    slim = events.select(F.to_date("event_time").alias("metric_date"), *CAMPAIGN, "user_id", "event_type", "cost", "revenue",
                         F.expr(f"stack({len(DIMENSIONS)}, {pairs}) as (dimension, dimension_value)"))
    keys = ("metric_date", *CAMPAIGN, "dimension", "dimension_value")
    per_user = slim.groupBy(*keys, "user_id").agg(*measure_aggregates())
    return finish_metrics(_add_up(per_user, *keys), None).select(*keys, "users", *METRIC_COLUMNS)


def campaign_frequency(events: DataFrame) -> DataFrame:
    """Users of each campaign by the number of impressions they had there, with all their results.

    Users who only clicked or converted have frequency 0.
    """
    per_user = events.groupBy(*CAMPAIGN, "user_id").agg(*measure_aggregates())
    per_user = per_user.withColumn("frequency", F.col("impressions"))
    keys = (*CAMPAIGN, "frequency")
    return finish_metrics(_add_up(per_user, *keys), None).select(*keys, "users", *METRIC_COLUMNS)


_MEASURES_SQL = """count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
       CAST(sum(coalesce(cost, 0)) AS DECIMAL(18,6)) AS cost, CAST(sum(coalesce(revenue, 0)) AS DECIMAL(18,6)) AS revenue"""

# Reference SQL (DuckDB) of both reports over the clean table.
CAMPAIGN_BREAKDOWN_SQL = " UNION ALL ".join(f"""
SELECT metric_date, campaign_id, advertiser_id, '{d}' AS dimension, value AS dimension_value, users,
       impressions, clicks, conversions, {SAFE_RATES_SQL}, cost, revenue
FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS metric_date, campaign_id, advertiser_id, {d} AS value,
             count(DISTINCT user_id) AS users, {_MEASURES_SQL}
      FROM silver_events GROUP BY ALL)""" for d in DIMENSIONS)

CAMPAIGN_FREQUENCY_SQL = f"""
WITH seen AS (SELECT campaign_id, advertiser_id, user_id, count(*) FILTER (WHERE event_type = 'impression') AS frequency
              FROM silver_events GROUP BY ALL)
SELECT campaign_id, advertiser_id, frequency, users, impressions, clicks, conversions, {SAFE_RATES_SQL}, cost, revenue
FROM (SELECT campaign_id, advertiser_id, frequency, count(DISTINCT user_id) AS users, {_MEASURES_SQL}
      FROM silver_events JOIN seen USING (campaign_id, advertiser_id, user_id) GROUP BY ALL)"""
