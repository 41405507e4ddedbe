"""Header families, the wide-to-long reshape and the lenient casts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yieldcast.functions.columns import lenient_double, lenient_int
from yieldcast.operators import reshape as rs
from yieldcast.plans import jobs
from yieldcast.sources.topic import Topic, publish_json, read_topic
from yieldcast.workspace import fresh_path

HEADER = [
    "state_name", "dist_name", "year",
    "rice_area_1000_ha", "rice_production_1000_tons", "rice_yield_kg_per_ha",
    "pearl_millet_area_1000_ha", "pearl_millet_production_1000_tons", "pearl_millet_yield_kg_per_ha",
    "sugarcane_area_1000_ha", "sugarcane_production_1000_tons", "sugarcane_yield_kg_ha",
    "fruits_area_1000_ha",
]
# made-up crop rows for the test, with the dirty cells the rules must handle
ROWS = [
    ("North", "Alder", "2000", "100", "200", "2000", "50", "40", "800", "1", "2", "3", "7"),
    ("North", "Birch", "2000.0", "80", None, "1500", "0", "0", "0", "1", "2", "3", "3"),
    ("North", "Alder", "2001", "90", "180", "2000", "-1", "-1", "-1", "1", "2", "3", "2"),
    ("South", "Cedar", "2000", "60", "90", "1500", "NA", "10", "500", "1", "2", "3", "1"),
    ("North", "Dale", "bad", "10", "10", "1000", "10", "10", "1000", "1", "2", "3", "1"),
    ("North", None, "2002", "1,234.5", "10", "1000", " 5 ", "4", "800", "1", "2", "3", "1"),
]


@pytest.fixture
def wide(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"`{c}` string" for c in HEADER))


def test_header_families_need_all_three_exact_names():
    fams = {f.area_column: (f.crop, f.usable) for f in rs.header_families(HEADER)}
    assert fams == {
        "rice_area_1000_ha": ("RICE", True),
        "pearl_millet_area_1000_ha": ("PEARL MILLET", True),
        "sugarcane_area_1000_ha": ("SUGARCANE", False),
        "fruits_area_1000_ha": ("FRUITS", False),
    }


def test_no_usable_family_raises():
    with pytest.raises(ValueError):
        rs.usable_families(["state_name", "fruits_area_1000_ha"])


def test_unpivot_keeps_every_row_and_family_as_text(wide):
    out = rs.unpivot_families(wide)
    assert out.columns == rs.LONG_COLUMNS
    assert out.count() == len(ROWS) * 2
    assert out.filter(F.col("crop") == "PEARL MILLET").filter(F.col("area") == " 5 ").count() == 1


def test_crop_long_from_wide_worked_case(wide):
    got = sorted(tuple(r) for r in jobs.crop_long_from_wide(wide).collect())
    assert got == sorted([
        ("North", "Alder", 2000, "RICE", 100.0, 200.0, 2000.0),
        ("North", "Alder", 2000, "PEARL MILLET", 50.0, 40.0, 800.0),
        ("North", "Alder", 2001, "RICE", 90.0, 180.0, 2000.0),
        ("North", "Alder", 2001, "PEARL MILLET", -1.0, -1.0, -1.0),
        ("North", "Birch", 2000, "PEARL MILLET", 0.0, 0.0, 0.0),
        ("South", "Cedar", 2000, "RICE", 60.0, 90.0, 1500.0),
    ])


@pytest.mark.parametrize(
    "text, expected",
    [("1990", 1990), ("1990.0", 1990), (" 1990 ", 1990), ("1990.7", 1990), ("\t1990", None),
     ("NA", None), ("196x", None), ("n.d.", None), (None, None), ("1990.0.0", None),
     ("99999999999", None), ("+12", 12), ("", None)],
)
def test_lenient_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_int("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1.5", 1.5), (" 2 ", 2.0), ("-1", -1.0), ("1e3", 1000.0), (".5", 0.5), ("3.", 3.0),
     ("NA", None), ("", None), ("1,234.5", None), ("1.5d", None), (None, None), ("\t1", None)],
)
def test_lenient_double(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_double("t")).first()[0] == expected


def test_history_round_trip_matches_wide_reshape(spark, wide):
    """Publishing the file and reshaping the messages gives the direct
    reshape, except that a null district arrives as an empty string."""
    topic = Topic.folder(fresh_path(spark, "test-topic"))
    publish_json(wide, topic, nulls_as_empty=True)
    via_topic = jobs.crop_long_from_messages(read_topic(spark, topic))
    direct = jobs.crop_long_from_wide(wide.fillna("", subset=["dist_name"]))
    assert sorted(map(tuple, via_topic.collect())) == sorted(map(tuple, direct.collect()))
    assert via_topic.filter(F.col("district") == "").count() == 1  # pearl millet survives


def test_message_reshape_ignores_broken_and_non_object_payloads(spark):
    # made-up messages for the test
    msgs = [
        '{"state_name": "A", "dist_name": "d", "year": "2001", "rice_area_1000_ha": "1",'
        ' "rice_production_1000_tons": "2", "rice_yield_kg_per_ha": "2000"}',
        '{"STATE_NAME": "A", "RICE_AREA_1000_HA": "1"}',
        '{"state_name": "A", "rice_area_1000_ha": "1", "rice_produ',
        "[1, 2]",
        None,
    ]
    df = spark.createDataFrame([(m.encode() if m else None,) for m in msgs], "value binary")
    rows = jobs.crop_long_from_messages(df).collect()
    assert [tuple(r) for r in rows] == [("A", "d", 2001, "RICE", 1.0, 2.0, 2000.0)]


def test_build_crop_long_without_any_family_fails(spark):
    df = spark.createDataFrame([(b'{"state_name": "A"}',)], "value binary")
    with pytest.raises(ValueError):
        jobs.build_crop_long(df, fresh_path(spark, "test-long"))


def test_cast_lenient_by_name(spark):
    df = spark.createDataFrame([("1990.0", "1,5", "x")], "`Year` string, `Rain (mm)` string, other string")
    out = rs.cast_lenient(df, {"Year": "int", "Rain (mm)": "double"})
    assert out.columns == df.columns
    assert tuple(out.first()) == (1990, None, "x")
    with pytest.raises(ValueError):
        rs.cast_lenient(df, {"Year": "date"})


def test_yield_inconsistencies_flag_only_large_departures(spark):
    rows = [("s", "d", 2000, "RICE", 10.0, 20.0, 2000.0),   # consistent
            ("s", "d", 2000, "WHEAT", 10.0, 20.0, 200000.0),  # a hundredfold yield
            ("s", "d", 2000, "MAIZE", 10.0, 20.0, 0.0),       # zero yield on a grown crop
            ("s", "d", 2000, "BARLEY", 0.0, 0.0, 0.0),        # not grown: no expectation
            ("s", "d", 2000, "COTTON", -1.0, -1.0, -1.0)]     # missing in the file
    df = spark.createDataFrame(rows, "state string, district string, year int, crop string, "
                                     "area double, production double, yield double")
    got = {r["crop"]: r["ratio"] for r in rs.yield_inconsistencies(df).collect()}
    assert got == {"WHEAT": 100.0, "MAIZE": 0.0}


def test_family_keys_differing_only_in_case_are_both_used(spark):
    # made-up messages whose family prefixes differ only in case
    a = ('{"state_name": "A", "dist_name": "d", "year": "2001", "rice_area_1000_ha": "1",'
         ' "rice_production_1000_tons": "2", "rice_yield_kg_per_ha": "2000"}')
    b = ('{"state_name": "B", "dist_name": "e", "year": "2002", "Rice_area_1000_ha": "3",'
         ' "Rice_production_1000_tons": "6", "Rice_yield_kg_per_ha": "2000"}')
    df = spark.createDataFrame([(a.encode(),), (b.encode(),)], "value binary")
    rows = sorted(tuple(r) for r in jobs.crop_long_from_messages(df).collect())
    assert rows == [("A", "d", 2001, "RICE", 1.0, 2.0, 2000.0), ("B", "e", 2002, "RICE", 3.0, 6.0, 2000.0)]


def test_publishing_the_file_keeps_its_long_rows(spark, sf0001):
    """Long rows of the published file equal the direct reshape with every
    null cell read as an empty string."""
    from collections import Counter

    wide = spark.read.parquet(f"{sf0001}/crop_stats.parquet")
    topic = Topic.folder(fresh_path(spark, "test-topic"))
    publish_json(wide, topic, nulls_as_empty=True)
    via = jobs.crop_long_from_messages(read_topic(spark, topic))
    direct = jobs.crop_long_from_wide(wide.fillna(""))
    bag = lambda df: Counter(map(repr, map(tuple, df.collect())))
    assert bag(via) == bag(direct)
