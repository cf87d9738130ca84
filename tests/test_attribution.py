"""Conversions credited to clicks, against a sequential version."""

from pyspark.sql import functions as F

from adlake.operators.attribution import CREDIT_FIELDS, attribute_conversions
from adlake.operators.cleaning import CleaningConfig
from adlake.plans import queries as Q
from adlake.plans.cleaning_run import clean_messages
from adlake.schemas import RAW_ID, RAW_ORDER
from helpers import payload, raw_frame


def sequential(rows):
    clicks = [r for r in rows if r["event_type"] == "click"]
    out = {}
    for c in (r for r in rows if r["event_type"] == "conversion"):
        named = [k for k in clicks if k["event_id"] == c["attributed_click_id"]]
        same = [k for k in clicks if all(k[f] == c[f] for f in ("user_id", "campaign_id", "advertiser_id")) and k["event_time"] <= c["event_time"]]
        best = max(named or same, key=lambda k: (k["event_time"], *(k[o] for o in RAW_ORDER)), default=None)
        method = "named" if named else "last_click" if same else "none"
        out[c["kafka_partition"], c["kafka_offset"]] = (method, best and best["event_id"], best and best["ad_id"], best and best["placement"])
    return out


def credited(df):
    return {(r["kafka_partition"], r["kafka_offset"]): (r["method"], r["click_event_id"], r["click_ad_id"], r["click_placement"]) for r in df.collect()}


def test_every_case_of_credit(spark):
    """Made-up journeys: one busy user holds most rows, so its clicks lie in several tasks."""
    def at(second, **kw):
        return payload(event_time=f"2026-04-11T08:{second // 60:02d}:{second % 60:02d}Z", ingestion_time="2026-04-11T09:00:00Z", **kw)
    events = [at(i, event_id=f"busy-{i}", event_type="click" if i % 5 else "conversion", conversion_id=f"order-{i}", user_id="busy", ad_id=f"ad-{i}")
              for i in range(200)]
    events += [at(90, event_id="far", event_type="click", user_id="other", campaign_id="elsewhere"),
               at(95, event_id="buy-1", event_type="conversion", conversion_id="b1", user_id="new", attributed_click_id="far"),
               at(96, event_id="buy-2", event_type="conversion", conversion_id="b2", user_id="new", attributed_click_id="no such click"),
               at(97, event_id="same-a", event_type="click", user_id="tie", ad_id="first"), at(97, event_id="same-b", event_type="click", user_id="tie", ad_id="second"),
               at(97, event_id="buy-3", event_type="conversion", conversion_id="b3", user_id="tie"), at(98, event_id="after", event_type="click", user_id="late"),
               at(97, event_id="buy-4", event_type="conversion", conversion_id="b4", user_id="late")]
    routes = clean_messages(raw_frame(spark, events), CleaningConfig(carry=CREDIT_FIELDS)).routes.filter("route = 'clean'")
    got = credited(attribute_conversions(routes, RAW_ID, RAW_ORDER))
    assert got == sequential(routes.collect()) and len(got) == 44
    assert {m for m, *_ in got.values()} == {"named", "last_click", "none"}


def test_all_clean_conversions_are_credited(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = Q.attribute_conversions(spark, folder)
    routes = clean_messages(spark.read.parquet(f"{folder}/raw_events.parquet"), CleaningConfig(carry=CREDIT_FIELDS)).routes.filter("route = 'clean'")
    assert credited(out) == sequential(routes.collect())
    total = routes.filter("event_type = 'conversion'").agg(F.sum("revenue")).first()[0]
    assert out.agg(F.sum("revenue")).first()[0] == total
