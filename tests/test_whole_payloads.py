"""Only the text of one JSON object counts as a message, in both topics."""

from __future__ import annotations

import json

import pytest

from yieldcast.operators import payloads as pl
from yieldcast.plans import jobs

READING = {"year": 2019, "crop": "RICE", "area": 1.5, "production": 2.0, "annual_rainfall": 3.0,
           "kharif_rainfall": 4.0, "soil_moisture_index": 5.0, "soil_quality_index": 6.0}
HISTORY = {"dist_code": "1", "state_name": "A", "dist_name": "d", "year": "2001", "rice_area_1000_ha": "1",
           "rice_production_1000_tons": "2", "rice_yield_kg_per_ha": "3"}


def spoilt(fields: dict) -> list[bytes]:
    # made-up payloads for the test: each holds the object, but none is just that object
    text = json.dumps(fields)
    return [(text + " x").encode(), f"{text},{text}".encode(), (text + "]").encode(), f"[{text}]".encode(), text.replace('"', "'").encode(),
            text.encode()[:-1], text.encode().replace(b'"', b'"\xff', 1)]


def test_readings_with_anything_else_are_invalid(spark):
    good = json.dumps(READING).encode()
    messages = spark.createDataFrame([(v,) for v in [good, b" " + good + b"\n", *spoilt(READING)]], "value binary")
    assert pl.parse_readings(messages).where("valid").count() == 2


def test_history_messages_with_anything_else_give_no_rows(spark):
    schema = "value binary, msg_time int, msg_partition int, msg_offset long"
    rows = [(v, i, 0, i) for i, v in enumerate([json.dumps(HISTORY).encode(), *spoilt(HISTORY | {"only_here": "1"})])]
    messages = spark.createDataFrame(rows, schema)
    assert jobs.crop_long_from_messages(messages).count() == 1
    assert jobs.current_crop_long(messages).count() == 1
    keys = pl.key_inventory(pl.decode_payload(messages.select("value")))
    assert {r["key"] for r in keys.collect()} == set(HISTORY)


@pytest.mark.parametrize("text, expected", [('"NaN"', None), ("NaN", "nan"), ('"Infinity"', None), ('"1.5"', None), ("1", "1.0")])
def test_a_quoted_measure_is_null(spark, text, expected):
    # another measure is NaN as well, so that one doesn't decide for the other
    message = json.dumps(READING).replace("1.5", text, 1).replace("2.0", "NaN", 1)
    row = pl.parse_json_typed(spark.createDataFrame([(message,)], "json string")).first()
    assert row["area"] is None if expected is None else str(row["area"]) == expected
    assert str(row["production"]) == "nan" and row["crop"] == "RICE"


def test_keys_that_differ_only_in_case_keep_their_own_values(spark):
    # a made-up message whose two families have prefixes that differ only in case
    other = {k.replace("rice_", "Rice_"): v + "0" for k, v in HISTORY.items() if k.startswith("rice_")}
    messages = spark.createDataFrame([(json.dumps(HISTORY | other).encode(), 1, 0, 1)], "value binary, msg_time int, msg_partition int, msg_offset long")
    assert sorted(r["area"] for r in jobs.current_crop_long(messages).collect()) == [1.0, 10.0]
