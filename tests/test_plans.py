"""The physical plans keep the shapes that make the jobs scale: one scan of
the wide input without a union per crop, one JSON parse per message,
columns pruned at the scan, and no shuffle of the crop rows for the
rainfall join while rainfall is small."""

from __future__ import annotations

import contextlib
import io
import re

from yieldcast.operators import payloads as pl
from yieldcast.plans import catalog, jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_wide_reshape_scans_once_and_broadcasts_rainfall(spark, sf0001):
    text = plan(catalog.yield_monsoon_slice(spark, sf0001))
    assert text.count("crop_stats.parquet") == 1
    assert "Union" not in text
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # area-only columns and the misspelt family are never read
    read = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert not any("fruits_area" in r or "sugarcane" in r for r in read)


def test_history_messages_are_parsed_once(spark, sf0001):
    msgs = catalog.table(spark, sf0001, "crop_topic")
    fams = jobs.history_families(msgs)
    text = plan(jobs.crop_long_from_messages(msgs, fams))
    assert text.count("from_json(") == 1
    assert "lambdafunction" not in text  # no per-message lambdas on the typed path


def test_reading_counts_read_only_the_payload(spark, sf0001):
    text = plan(catalog.count_invalid_readings(spark, sf0001))
    assert "ReadSchema: struct<value:binary>" in text
    assert text.count("from_json(") == 1


def test_key_inventory_aggregates_before_the_shuffle(spark, sf0001):
    text = plan(pl.key_inventory(catalog.decode_history_payloads(spark, sf0001)))
    tree = text.split("(1) ")[0]
    assert re.search(r"Exchange[^\n]*\n[\s:]*\+- HashAggregate", tree), tree


def test_scoring_parses_each_reading_once(spark, sf0001):
    from yieldcast.streaming.scoring import check_readings

    parsed = pl.parse_readings(catalog.table(spark, sf0001, "field_readings"))
    for mode in ("drop", "error"):
        text = plan(check_readings(parsed, on_invalid=mode, observe=False))
        assert text.count("from_json(") == 1, mode


def test_spread_shuffles_only_inputs_with_too_few_partitions(spark):
    from yieldcast.operators.partitioning import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, 1, 1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores
    assert "Exchange" in plan(spread_out)
