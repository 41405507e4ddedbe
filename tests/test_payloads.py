"""Payload parsing against a plain-Python reading of the same messages."""

from __future__ import annotations

import json
from collections import Counter

from yieldcast.operators import payloads as pl
from yieldcast.plans import catalog
from yieldcast.workspace import fresh_path


def _objects(texts):
    for t in texts:
        try:
            o = json.loads(t) if t is not None else None
        except ValueError:
            o = None
        yield o if isinstance(o, dict) else None


def test_inferred_parse_matches_python_json(spark, sf0001):
    decoded = catalog.decode_history_payloads(spark, sf0001)
    parsed = pl.parse_json_inferred(decoded)
    texts = [r["json"] for r in decoded.collect()]
    names = parsed.columns
    assert names == sorted(names)
    assert set(names) == {k for o in _objects(texts) if o for k in o}
    want = Counter(
        repr(tuple(None if o is None else o.get(n) for n in names)) for o in _objects(texts)
    )
    got = Counter(repr(tuple(r)) for r in parsed.collect())
    assert got == want


def test_keys_that_differ_only_in_case_can_be_stored(spark):
    # made-up messages for the test
    texts = ['{"wheat": "1", "Wheat_2": "2"}', '{"WHEAT": "3"}', '{"Wheat": "4", "wheat": "5"}']
    path = fresh_path(spark, "inferred")
    pl.parse_json_inferred(spark.createDataFrame([(t,) for t in texts], "json string")).write.parquet(path)
    stored = spark.read.parquet(path)
    assert stored.columns == ["WHEAT_4", "Wheat_2", "Wheat_3", "wheat"]
    rows = Counter(tuple(r) for r in stored.collect())
    assert rows == Counter([(None, "2", None, "1"), ("3", None, None, None), (None, None, "4", "5")])


def test_key_inventory_matches_python_json(spark, odd):
    decoded = catalog.decode_history_payloads(spark, odd)
    keys = {r["key"] for r in pl.key_inventory(decoded).collect()}
    texts = [r["json"] for r in decoded.collect()]
    assert keys == {k for o in _objects(texts) if o for k in o}


def test_typed_parse_field_rules(spark):
    # made-up readings for the test
    msgs = [
        '{"year": 2019, "crop": "RICE", "area": 12, "production": 2.5, "device": "x"}',
        '{"year": "2019", "crop": "RICE", "area": "1.5", "production": 2.5}',
        '{"year": 2019.5, "crop": null, "area": NaN}',
        '{"YEAR": 2019, "Crop": "RICE"}',
        '{"year": 2019, "crop": "RICE", "ar',
        "[1, 2]",
        None,
    ]
    df = spark.createDataFrame([(m,) for m in msgs], "json string")
    rows = [r.asDict() for r in pl.parse_json_typed(df).collect()]
    assert (rows[0]["year"], rows[0]["area"], rows[0]["production"]) == (2019, 12.0, 2.5)
    assert (rows[1]["year"], rows[1]["crop"], rows[1]["area"], rows[1]["production"]) == (None, "RICE", None, 2.5)
    assert rows[2]["year"] is None and rows[2]["crop"] is None and rows[2]["area"] != rows[2]["area"]  # NaN
    for r in rows[3:]:
        assert all(v is None for v in r.values())
