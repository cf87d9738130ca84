import datetime as dt
import json
import os

import pytest
from adlake.operators.encode import decode_clean_messages, encode_events
from adlake.schemas import EVENT_FIELDS
from adlake.sinks.tables import read_bronze, write_bronze

LINES = "source_file string, line_number int, raw_line string"


def test_encode_round_trip(spark, data_dir):
    silver = spark.read.parquet(f"{data_dir}/sf0.001/silver_events.parquet")
    enc = encode_events(silver)
    value = json.loads(enc.first()["value"])
    assert set(value) == set(EVENT_FIELDS)
    back = decode_clean_messages(enc)
    assert back.exceptAll(silver.select(*EVENT_FIELDS)).count() == 0
    with pytest.raises(Exception):
        decode_clean_messages(spark.createDataFrame([("{broken",)], "value string")).collect()
