"""Backtests, merged history runs, matched spellings and filled rainfall against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldcast.operators.forecast import FORECAST_FEATURES, MEASURED, backtest, forecast_next
from yieldcast.operators.enrich import enrich, fill_rainfall_gaps, normalize_state, rainfall_seasonal
from yieldcast.operators.model import evaluate, fit_yield_model, score
from yieldcast.operators.reshape import keep_positive
from yieldcast.operators.spellings import match_states, respell_states
from yieldcast.plans import catalog, jobs, revisions
from yieldcast.workspace import fresh_path


def test_backtest_equals_a_separate_fit_for_each_year(spark, sf0001):
    rows = keep_positive(catalog.build_crop_enriched_from_csv(spark, sf0001)).cache()
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    got = {r["year"]: r for r in backtest(rows).collect()}
    assert sorted(got) == years[20:]
    for year in years[20::6]:
        train, test = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        want = evaluate(score(fit_yield_model(train, FORECAST_FEATURES), test)).first()
        assert (got[year]["training_rows"], got[year]["test_rows"]) == (train.count(), test.count())
        for name in ("rmse", "mae", "r2"):
            assert got[year][name] == pytest.approx(want[name], rel=1e-6)


def test_backtest_ignores_constant_features_and_later_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for year in range(1990, 2000):
        for crop in ("RICE", "WHEAT", "NEW")[: 2 + (year > 1997)]:
            area, rain = rng.random(2)
            rows.append(("s", "d", year, crop, float(area), 7.0, float(rain), 0.5, 0.5, 100 * float(area) + 3 * float(rain) + year))
    schema = "state string, district string, year int, crop string, area double, annual_rainfall double, " \
             "kharif_rainfall double, soil_moisture_index double, soil_quality_index double, yield double"
    table = spark.createDataFrame(rows, schema)
    got = {r["year"]: r for r in backtest(table, least_years=5).collect()}
    assert sorted(got) == list(range(1995, 2000))
    assert all(r["rmse"] < 1e-6 for y, r in got.items() if y < 1998)  # an exact law is found
    spoilt = table.withColumn("yield", F.when(F.col("year") > 1996, -F.col("yield")).otherwise(F.col("yield")))
    again = {r["year"]: r for r in backtest(spoilt, least_years=5).collect()}
    assert again[1996]["rmse"] == pytest.approx(got[1996]["rmse"], abs=1e-6)
    assert backtest(table, least_years=10).count() == 0


def test_forecasts_equal_least_squares_for_each_crop(spark, sf0001):
    rows = keep_positive(catalog.build_crop_enriched_from_csv(spark, sf0001)).cache()
    table, latest = rows.toPandas(), rows.agg(F.max("year")).first()[0]
    rain = rainfall_seasonal(catalog.table(spark, sf0001, "rainfall_monthly")).toPandas().groupby("state")[["annual_rainfall", "kharif_rainfall"]].mean()
    got = {(r["state"], r["district"], r["crop"]): r for r in catalog.forecast_next_season(spark, sf0001).collect()}
    grown = table[table.year == latest].groupby(["state", "district", "crop"]).area.mean()
    assert set(got) == set(grown.index)
    for (state, district, crop), area in grown.items():
        own = table[table.crop == crop]
        x = own[MEASURED].to_numpy(float)
        middle, width = x.mean(axis=0), x.std(axis=0)
        varies = width > 1e-9
        x = (x - middle)[:, varies] / width[varies]
        if np.linalg.matrix_rank(x) < varies.sum() or len(x) <= varies.sum():
            continue
        weights = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), own["yield"].to_numpy(), rcond=None)[0]
        annual, kharif = rain.loc[state]
        point = {"year": latest + 1, "area": area, "annual_rainfall": annual, "kharif_rainfall": kharif,
                 "soil_moisture_index": kharif / 1000 + 0.1, "soil_quality_index": annual / 3000 + 0.15}
        at = ((np.array([point[f] for f in MEASURED]) - middle)[varies] / width[varies])
        row = got[state, district, crop]
        assert (row["year"], row["area"]) == (latest + 1, pytest.approx(area))
        assert row["forecast"] == pytest.approx(weights[0] + weights[1:] @ at, rel=1e-5, abs=1e-3)
    assert forecast_next(rows.limit(0), rainfall_seasonal(catalog.table(spark, sf0001, "rainfall_monthly"))).count() == 0


def test_only_a_better_model_replaces_the_stored_one(spark, sf0001):
    enriched = catalog.build_crop_enriched_from_csv(spark, sf0001)
    path = fresh_path(spark, "test-model")
    fit = jobs.train_enriched(enriched)
    first = jobs.promote_if_better(fit, path).first()
    assert (first["old_rmse"], first["replaced"], first["test_rows"]) == (None, True, fit.test.count())
    again = jobs.promote_if_better(fit, path).first()
    assert again["replaced"] is False and again["old_rmse"] == again["new_rmse"] == pytest.approx(fit.metrics().first()["rmse"])
    worse = jobs.train_enriched(enriched.withColumn("yield", F.when(F.col("year") % 2 == 0, 1.0).otherwise(F.col("yield"))))
    worse.test = fit.test
    assert jobs.promote_if_better(worse, path).first()["replaced"] is False
    assert jobs.promote_if_better(fit, path).first()["old_rmse"] == again["old_rmse"]


def _versions(messages) -> set[tuple]:
    """The version rows by a plain loop over the runs."""
    runs = defaultdict(dict)
    for m in sorted(messages, key=lambda m: (m["msg_time"], m["msg_partition"], m["msg_offset"])):
        try:
            record = json.loads(bytes(m["value"]).decode())
        except (TypeError, ValueError):
            continue
        year = str(record.get("year")).strip().removesuffix(".0") if isinstance(record, dict) else ""
        if year.isdigit() and record.get("dist_code") is not None:
            runs[m["msg_time"].date()][record["dist_code"], int(year)] = record
    current, done = {}, set()
    for day in sorted(runs):
        for (code, year), record in runs[day].items():
            new = {}
            for key in record:
                prefix = key.removesuffix("_area_1000_ha")
                names = [key, f"{prefix}_production_1000_tons", f"{prefix}_yield_kg_per_ha"]
                try:
                    values = [float(record[n]) for n in names] if prefix != key else None
                except (KeyError, ValueError):
                    continue
                if values and record.get("state_name") is not None and record.get("dist_name") is not None:
                    new[prefix.upper().replace("_", " ")] = (record["state_name"], record["dist_name"], *values)
            for crop in {c for k, y, c in current if (k, y) == (code, year)} | set(new):
                old = current.get((code, year, crop))
                if old and old[0] != new.get(crop):
                    done.add((code, year, crop, *old[0], old[1], day))
                    del current[code, year, crop]
                if crop in new and (not old or old[0] != new[crop]):
                    current[code, year, crop] = (new[crop], day)
    return done | {(*k, *v, day, None) for k, (v, day) in current.items()}


def _rows(versions) -> set[tuple]:
    names = ["dist_code", "year", "crop", "state", "district", "area", "production", "yield", "valid_from", "valid_to"]
    rows = [tuple(r) for r in versions.select(*names).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _history(spark, runs):
    """Made-up runs: for each day, (district, year, {crop: area}) records."""
    rows, offset = [], 0
    for day, records in runs:
        for code, year, crops in records:
            fields = {"dist_code": code, "state_name": "S", "dist_name": "D", "year": year}
            for crop, area in crops.items():
                fields |= {f"{crop}_area_1000_ha": area, f"{crop}_production_1000_tons": "2", f"{crop}_yield_kg_per_ha": "3"}
            rows.append((0, offset, dt.datetime(2026, 1, day, 23), json.dumps(fields).encode()))
            offset += 1
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp, value binary")


def test_versions_start_change_end_and_return(spark):
    messages = _history(spark, [
        (1, [("1", "2000", {"rice": "1", "wheat": "1"}), ("2", "2000", {"rice": "5"})]),
        (2, [("1", "2000.0", {"rice": "1"})]),  # wheat ends, rice stays; district 2 isn't in the run
        (3, [("1", "2000", {"rice": "4", "wheat": "1"}), ("1", "2000", {"rice": "6", "wheat": "1"})]),
        (5, [("1", "2000", {"rice": "6", "wheat": "NA"})]),
    ])
    path = fresh_path(spark, "test-versions")
    revisions.merge_runs(messages, path)
    got = {(r["dist_code"], r["crop"], r["area"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
           for r in revisions.crop_versions(spark, path).collect()}
    assert got == {("1", "RICE", 1.0, 1, 3), ("1", "RICE", 6.0, 3, None), ("1", "WHEAT", 1.0, 1, 2), ("1", "WHEAT", 1.0, 3, 5), ("2", "RICE", 5.0, 1, None)}


def test_merged_runs_equal_a_plain_loop_and_end_in_the_current_records(spark, sf0001, odd):
    for folder in (sf0001, odd):
        versions = catalog.merge_crop_runs(spark, folder).cache()
        if folder == sf0001:
            assert _rows(versions) == _versions(catalog.table(spark, folder, "crop_topic").collect())
        current = catalog.current_crop_history(spark, folder)
        assert sorted(map(repr, versions.where("valid_to is null").select(current.columns).collect())) == sorted(map(repr, current.collect()))


def test_merging_the_last_run_again_changes_nothing(spark):
    messages = _history(spark, [(1, [("1", "2000", {"rice": "1"})]), (2, [("1", "2000", {"rice": "2"})])])
    path = fresh_path(spark, "test-versions")
    revisions.merge_runs(messages, path)
    before = _rows(revisions.crop_versions(spark, path))
    last = messages.where("msg_offset = 1")
    revisions.merge_run(last, dt.date(2026, 1, 2), path)
    revisions.merge_run(last, dt.date(2026, 1, 4), path)
    assert _rows(revisions.crop_versions(spark, path)) == before


def test_misspelt_states_match_and_different_ones_never_do(spark):
    # made-up names: typing errors, spacing, an ambiguous pair and an unrelated one
    crops = spark.createDataFrame([(x,) for x in ["North  Plain", "Jamu & Kashmere", "Westbengal", "Aland", "Tripora", "Goa", " ", None]], "state_name string")
    rain = spark.createDataFrame([(x,) for x in ["north plain\t", "JAMMU AND KASHMIR", "WEST BENGAL", "Bland", "Cland", "Manipur", "GOB"]], "states_uts string")
    found = match_states(crops, rain)
    got = {r["state"]: (r["rainfall_state"], r["edits"]) for r in found.collect()}
    assert got == {
        "north plain": ("north plain", 0), "jamu and kashmere": ("jammu and kashmir", 3), "westbengal": ("west bengal", 1),
        "aland": (None, None), "tripora": (None, None), "goa": (None, None),
    }
    rows = respell_states(spark.createDataFrame([("WESTBENGAL ", 1), ("Goa", 2)], "state string, n int"), found)
    assert sorted(map(tuple, rows.collect())) == [("goa", 2), ("west bengal", 1)]


def test_filled_rainfall_saves_crop_rows(spark, sf0001):
    raw = catalog.table(spark, sf0001, "rainfall_monthly")
    rain = rainfall_seasonal(raw)
    filled = fill_rainfall_gaps(rain)
    crops = normalize_state(jobs.crop_long_from_wide(catalog.table(spark, sf0001, "crop_stats")))
    covered = rain.select("state").distinct()
    expected = crops.join(covered, "state", "left_semi").count()
    assert enrich(crops, rain.dropDuplicates(["state", "year"])).count() < expected == enrich(crops, filled).count()
    twice = fill_rainfall_gaps(rain.union(rain))
    rounded = lambda df: sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())
    assert rounded(twice) == rounded(filled)
