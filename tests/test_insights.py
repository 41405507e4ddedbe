"""Current history records, monsoon effects and reading drift against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest

from yieldcast.operators.reshape import keep_positive
from yieldcast.plans import catalog, jobs


def test_newest_message_replaces_older_ones_whole(spark):
    def message(time, offset, code, year, **measures):
        fields = {"dist_code": code, "state_name": "S", "dist_name": "D", "year": year}
        text = json.dumps(fields | {f"rice_{k}": v for k, v in measures.items()})
        return time, 0, offset, text.encode()

    full = {"area_1000_ha": "1", "production_1000_tons": "2", "yield_kg_per_ha": "3"}
    rows = [
        message(1, 0, "7", "1990", **full),
        message(2, 1, "7", "1990.0", **full | {"area_1000_ha": "5"}),
        message(2, 2, "8", "1990", **full),
        message(3, 3, "8", "1990", area_1000_ha="1"),  # newest, but incomplete: no row stays
        message(9, 4, None, "1990", **full),
        message(9, 5, "7", "NA", **full),
        (9, 0, 6, b"{broken"),
        (9, 0, 7, None),
    ]
    messages = spark.createDataFrame(rows, "msg_time int, msg_partition int, msg_offset long, value binary")
    assert [tuple(r) for r in jobs.current_crop_long(messages).collect()] == [("7", "S", "D", 1990, "RICE", 5.0, 2.0, 3.0)]


def test_monsoon_effect_equals_least_squares(spark, sf0001):
    groups = defaultdict(list)
    for r in keep_positive(catalog.build_crop_enriched_from_csv(spark, sf0001)).collect():
        groups[r["state"], r["crop"]].append((r["kharif_rainfall"], r["year"], r["yield"]))
    got = {(r["state"], r["crop"]): r for r in catalog.monsoon_yield_effect(spark, sf0001).collect()}
    assert {k: r["row_count"] for k, r in got.items()} == {k: len(v) for k, v in groups.items()}
    for key, rows in groups.items():
        x = np.array(rows, float)
        x -= x.mean(axis=0)
        if np.linalg.matrix_rank(x[:, :2], tol=1e-6) == 2:
            weights = np.linalg.lstsq(x[:, :2], x[:, 2], rcond=None)[0]
            assert [got[key]["rain_effect"], got[key]["year_trend"]] == pytest.approx(weights, rel=1e-5, abs=1e-5)


def test_drift_has_each_day_and_feature(spark, sf0001):
    rows = catalog.reading_feature_drift(spark, sf0001).collect()
    days = {r["day"] for r in rows}
    assert len(rows) == 8 * len(days) > 0
    means = {r["feature"]: r["mean"] for r in catalog.feature_statistics(spark, sf0001).collect()}
    for r in rows:
        assert r["training_mean"] == pytest.approx(means[r["feature"]])
        assert 0 <= r["outside_share"] <= 1
    # the crop file ends in 2017 and most readings are later
    assert all(r["outside_share"] > 0.5 and r["shift"] > 0 for r in rows if r["feature"] == "year")
