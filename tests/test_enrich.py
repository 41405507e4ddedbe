"""Rainfall cleaning, joins, state keys and the keyed soil indices."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from yieldcast.functions.columns import keyed_uniform, soil_moisture_index, soil_quality_index
from yieldcast.operators import enrich as en

RAIN_COLS = ["states_uts", "year", "jun", "jul", "aug", "sep", "annual"]


@pytest.fixture
def rain_raw(spark):
    # made-up rainfall rows for the test
    rows = [
        (" NORTH ", "2000", "100", "200", "300", "150", "1200"),
        ("North", "2001", "100", "NA", "300", "150", "1100"),
        ("\tNorth", "2000", "1", "1", "1", "1", "4"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAIN_COLS))


@pytest.fixture
def crops(spark):
    # made-up long crop rows for the test
    rows = [
        ("North", "Alder", 2000, "RICE", 100.0, 200.0, 2000.0),
        ("North", "Alder", 2000, "PEARL MILLET", 50.0, 40.0, 800.0),
        ("North", "Alder", 2001, "RICE", 90.0, 180.0, 2000.0),
        ("North", "Birch", 2000, "PEARL MILLET", 0.0, 0.0, 0.0),
        ("South", "Cedar", 2000, "RICE", 60.0, 90.0, 1500.0),
    ]
    return spark.createDataFrame(rows, "state string, district string, year int, crop string, "
                                       "area double, production double, yield double")


def test_rainfall_keys_keep_tabs_and_totals_need_every_month(rain_raw):
    got = {(r["state"], r["year"]): r["kharif_rainfall"] for r in en.rainfall_seasonal(rain_raw).collect()}
    assert got == {("north", 2000): 750.0, ("north", 2001): None, ("\tnorth", 2000): 4.0}


def test_enrich_worked_case(crops, rain_raw):
    out = en.enrich(en.normalize_state(crops), en.rainfall_seasonal(rain_raw)).collect()
    assert sorted((r["district"], r["crop"]) for r in out) == [
        ("Alder", "PEARL MILLET"), ("Alder", "RICE"), ("Birch", "PEARL MILLET")]
    assert {(r["state"], r["annual_rainfall"], r["kharif_rainfall"]) for r in out} == {("north", 1200.0, 750.0)}


def test_repeated_rainfall_rows_multiply(crops, rain_raw):
    doubled = rain_raw.union(rain_raw.limit(1))
    out = en.enrich(en.normalize_state(crops), en.rainfall_seasonal(doubled))
    assert out.count() == 6


def test_left_join_keeps_unmatched_and_anti_join_finds_them(crops, rain_raw):
    rain = en.rainfall_seasonal(rain_raw)
    c = en.normalize_state(crops)
    left = en.join_rainfall(c, rain, "left")
    assert left.count() == 5
    assert left.filter(F.col("annual_rainfall").isNull()).count() == 1  # South
    assert left.filter(F.col("kharif_rainfall").isNull()).count() == 2  # South, and 2001 lacks July
    missing = en.unmatched_rainfall(c, rain).collect()
    assert [(r["state"], r["district"]) for r in missing] == [("south", "Cedar")]


def test_soil_formulas(spark):
    row = spark.range(1).select(
        soil_moisture_index(F.lit(750.0), F.lit(0.5)).alias("m"),
        soil_quality_index(F.lit(1200.0), F.lit(0.5)).alias("q"),
    ).first()
    assert (row["m"], row["q"]) == (0.85, 0.55)


def test_keyed_uniform_is_md5_prefix_over_2_pow_32(spark):
    df = spark.createDataFrame([("north", "Aldér", 2000, "RICE")], "s string, d string, y int, c string")
    got = df.select(keyed_uniform("moisture", "s", "d", "y", "c")).first()[0]
    digest = hashlib.md5("moisture|north|Aldér|2000|RICE".encode()).hexdigest()
    assert got == int(digest[:8], 16) / 2**32


def test_state_match_report(spark):
    crops = spark.createDataFrame([("A",), (" a ",), ("\tA",), (None,)], "state_name string")
    rain = spark.createDataFrame([("A",), ("B",)], "states_uts string")
    got = {tuple(r) for r in en.state_match(crops, rain).collect()}
    assert got == {("a", True, True), ("\ta", True, False), ("b", False, True)}


def test_soil_indices_take_any_uniform_column(spark, crops, rain_raw):
    joined = en.join_rainfall(en.normalize_state(crops), en.rainfall_seasonal(rain_raw), "inner")
    fixed = en.with_soil_indices(joined, moisture_u=F.lit(0.5), quality_u=F.lit(0.5))
    got = {(r["year"], r["soil_moisture_index"], r["soil_quality_index"]) for r in fixed.collect()}
    assert got == {(2000, 0.85, 0.55), (2001, None, 0.517)}  # 2001 lacks July
