"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import json

# Invented for the tests: one banner shown on a tablet.
BASE = {
    "event_id": "shown-17", "event_type": "impression", "event_time": "2026-04-11T08:00:00Z",
    "ingestion_time": "2026-04-11T08:00:03Z", "user_id": "reader-5", "session_id": "visit-88",
    "campaign_id": "spring-shoes", "ad_id": "banner-3", "advertiser_id": "shoemaker", "category": "fashion",
    "device_type": "tablet", "os": "android", "country": "SE", "placement": "sidebar", "cost": "0.42", "revenue": "0.07",
}


def payload(**changes) -> str:
    ev = dict(BASE)
    for k, v in changes.items():
        if v is ABSENT:
            ev.pop(k, None)
        else:
            ev[k] = v
    return json.dumps(ev)


class _Absent:
    pass


ABSENT = _Absent()

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def raw_frame(spark, payloads, start=T0, step_seconds=1, partition=0):
    """Raw topic rows in arrival order, one second apart, on one partition."""
    rows = [(partition, i, start + dt.timedelta(seconds=i * step_seconds), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, "
                                       "kafka_key string, raw_payload string")
