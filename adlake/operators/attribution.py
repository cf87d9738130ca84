"""Conversions credited to the click that led to them.

A conversion that names a click by its event id takes that click.  Otherwise
it takes the last click of the same user, campaign and advertiser at or before
its own time, however long ago.

The second rule is an as-of join.  A window over one user's events would put a
busy user in one task, so it runs like the watermark, in two levels: clicks and
conversions are range-partitioned by key and time, each task finds the newest
click before each of its conversions, and a small table carries the newest
click of the earlier tasks into those that go on with the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from adlake.session import materialize

SAME_USER = ("user_id", "campaign_id", "advertiser_id")
CREDIT_FIELDS = (*SAME_USER, "ad_id", "placement", "attributed_click_id")


def last_before(conversions: DataFrame, clicks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_click``, the greatest click with equal ``keys`` and a time at or before the conversion's.

    ``clicks`` has the keys and ``_click``, a struct that starts with the
    event time; both sides are read once.
    """
    rows = conversions.withColumn("_at", F.col("event_time")).withColumn("_kind", F.lit(1)).unionByName(
        clicks.select(*keys, "_click", F.col("_click.event_time").alias("_at"), F.lit(0).alias("_kind")), allowMissingColumns=True)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(rows.repartitionByRange(tasks, *keys, "_at", "_kind").withColumn("_chunk", F.spark_partition_id()), "clicks-in-order")
    inside = Window.partitionBy("_chunk", *keys).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_tasks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*keys, "_chunk").agg(F.max("_click").alias("_last"))
    carried = ends.select(*keys, "_chunk", F.max("_last").over(earlier_tasks).alias("_carried")).filter("_carried is not null")
    found = rows.withColumn("_click", F.max("_click").over(inside)).filter("_kind = 1").join(carried, [*keys, "_chunk"], "left")
    return found.withColumn("_click", F.coalesce("_click", "_carried")).drop("_at", "_kind", "_chunk", "_carried")


def attribute_conversions(clean: DataFrame, id_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per conversion with the click it is credited to, and how that click was found.

    ``clean`` holds clean messages with ids, order and event fields.  Of several
    clicks the latest in event time counts, then the last to arrive.  One click
    may be credited with many conversions.
    """
    click = F.struct("event_time", *order_cols, "event_id", "ad_id", "placement")
    clicks = clean.filter("event_type = 'click'").select(*SAME_USER, "event_id", click.alias("_click"))
    conversions = clean.filter("event_type = 'conversion'").select(
        *id_cols, "event_id", "event_time", *SAME_USER, "revenue", "attributed_click_id")
    by_id = clicks.groupBy(F.col("event_id").alias("attributed_click_id")).agg(F.max("_click").alias("_named"))
    # conversions that name no click stay out of this join, so they do not meet in one task
    naming = conversions.filter("attributed_click_id is not null").select(*id_cols, "attributed_click_id")
    named = naming.join(by_id, "attributed_click_id").select(*id_cols, "_named")
    rows = last_before(conversions, clicks.drop("event_id"), SAME_USER).join(named, list(id_cols), "left")
    chosen = rows.withColumn("_credit", F.coalesce("_named", "_click"))
    method = F.when(F.col("_named").isNotNull(), "named").when(F.col("_click").isNotNull(), "last_click").otherwise("none")
    return chosen.select(*id_cols, "event_id", "event_time", "campaign_id", "advertiser_id", "revenue", method.alias("method"),
                         F.col("_credit.event_id").alias("click_event_id"), F.col("_credit.event_time").alias("click_time"),
                         F.col("_credit.ad_id").alias("click_ad_id"), F.col("_credit.placement").alias("click_placement"))
