import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adlake.operators.decode import decode_events
from adlake.operators.validate import validate_events
from brute_force import decode as bf_decode, validate as bf_validate
from helpers import ABSENT, payload, raw_frame

CASES = [
    payload(),
    payload(cost="1.25", revenue="3.50"),
    payload(cost=1.25, revenue=0),
    payload(cost=ABSENT),
    payload(cost=None),
    payload(cost="NaN"),
    payload(revenue="n/a"),
    payload(revenue="9999999999999999.99"),
    payload(cost="9.9999999"),
    payload(cost="-0.0000001"),
    payload(cost="-0.01"),
    payload(event_time="2026-03-02T00:13:02.287000Z"),
    payload(event_time="2026-03-03T08:15:25.803+09:00"),
    payload(event_time="2026-03-02T03:09:16"),
    payload(event_time=1772518927.2),
    payload(ingestion_time=1772438330),
    payload(event_time=""),
    payload(event_time="not-a-datetime"),
    payload(event_time=None),
    payload(user_id={"id": 1}),
    payload(user_id=12345),
    payload(event_id=""),
    payload(event_id="\t"),
    payload(event_id=" "),
    payload(event_id=" "),
    payload(event_type="view"),
    payload(event_type="Click"),
    payload(event_type=" impression"),
    payload(event_type="conversion"),
    payload(event_type="conversion", conversion_id="conv-1", conversion_value="-5"),
    payload(event_type="conversion", conversion_id="  "),
    payload(ad_id=None, advertiser_id=None),
    "[" + payload() + "]",
    "null",
    "",
    payload()[:40],
    "  " + payload() + "\r\n",
    payload() + " trailing text",
    payload() + "}",
    payload()[:-1] + ', "cost": "2.5"}',
    payload(sdk={"name": "ios-sdk", "version": "1.0"}, debug_trace="x" * 5000),
    payload(cost="1,000"),
    payload(cost="123456789012.1234567"),
    payload(cost=123456789012.12346),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = validate_events(decode_events(raw_frame(spark, CASES)))
    return {r["kafka_offset"]: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_matches_sequential_rules(decoded, i):
    status, ev, neg = bf_decode(CASES[i])
    row = decoded[i]
    assert row["decode_status"] == status
    if status == "ok":
        for name, value in ev.items():
            got = row[name]
            if isinstance(value, dt.datetime):
                assert got == value, name
            else:
                assert got == value, name
    assert list(row["validation_errors"]) == bf_validate(status, ev, neg)


def test_money_and_times(decoded):
    assert decoded[1]["cost"] == Decimal("1.250000")
    assert decoded[3]["cost"] == Decimal("0")
    assert decoded[4]["cost"] is None
    assert decoded[8]["cost"] == Decimal("10.000000")
    assert decoded[12]["event_time"] == dt.datetime(2026, 3, 2, 23, 15, 25, 803000)
    assert decoded[14]["event_time"] == dt.datetime(2026, 3, 3, 6, 22, 7, 200000)
    assert decoded[16]["event_time"] is None


def test_statuses_and_messages(decoded):
    assert decoded[5]["decode_status"] == "failed"
    assert list(decoded[5]["validation_errors"]) == ["payload is not a valid ad event"]
    assert decoded[33]["decode_status"] == "null"
    assert list(decoded[33]["validation_errors"]) == ["event is required"]
    assert list(decoded[9]["validation_errors"]) == ["cost must be greater than or equal to 0"]
    assert list(decoded[21]["validation_errors"]) == ["event_id is required"]
    assert list(decoded[24]["validation_errors"]) == []
    assert list(decoded[31]["validation_errors"]) == ["ad_id is required", "advertiser_id is required"]
    assert decoded[39]["cost"] == Decimal("2.500000")
    assert decoded[20]["user_id"] == "12345"


def test_raw_table_matches_sequential_rules(spark, data_dir):
    import pyarrow.parquet as pq
    path = f"{data_dir}/sf0.001/raw_events.parquet"
    rows = pq.read_table(path).to_pylist()
    got = {(r["kafka_partition"], r["kafka_offset"]): r
           for r in validate_events(decode_events(spark.read.parquet(path))).collect()}
    for r in rows:
        status, ev, neg = bf_decode(r["raw_payload"])
        g = got[(r["kafka_partition"], r["kafka_offset"])]
        assert g["decode_status"] == status
        assert list(g["validation_errors"]) == bf_validate(status, ev, neg)


def test_whole_token_large_epoch_and_blank_line_break(spark):
    rows = decode_events(raw_frame(spark, ["null", "nullable junk", payload(event_time=1772000000000)])) \
        .orderBy("kafka_offset").select("decode_status").collect()
    assert [r["decode_status"] for r in rows] == ["null", "failed", "ok"]
    from adlake.functions.text import is_blank
    texts = spark.createDataFrame([("\u0085",), (" \n",)], "t string").select(is_blank(F.col("t"))).collect()
    assert [r[0] for r in texts] == [False, True]


@pytest.mark.parametrize("amount, expected", [
    ("0.00000049999999999999999999", "0.000000"), ("0.0000005", "0.000001"), ("-0.0000005", "-0.000001"),
    ("2.00000149999999999999999999999999999999999999", "2.000001"), ("123456789012.5", "123456789012.500000")])
def test_long_fractions_round_once(spark, amount, expected):
    row = decode_events(raw_frame(spark, [payload(conversion_value=amount)])).first()
    assert row["conversion_value"] == Decimal(expected)


def test_line_break_after_a_number_or_time_is_refused(spark):
    rows = decode_events(raw_frame(spark, [payload(cost="1.5\n"), payload(event_time="2026-03-02T00:13:02Z\n")])).collect()
    assert [r["decode_status"] for r in rows] == ["failed", "failed"]
