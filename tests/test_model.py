"""The yield model's stages against hand-worked values and a direct
least-squares solve."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from yieldcast.operators import model as md
from yieldcast.plans import catalog


def test_crop_index_by_frequency_then_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), (None,)], "crop string")
    m = StringIndexer(inputCol="crop", outputCol="i", handleInvalid="keep", stringOrderType="frequencyDesc").fit(df)
    assert m.labels == ["z", "a", "b"]
    new = spark.createDataFrame([("q",), (None,)], "crop string")
    assert [r["i"] for r in m.transform(new).collect()] == [3.0, 3.0]


def test_scaler_and_least_squares_worked_case(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "a double, b double, y double")
    raw = VectorAssembler(inputCols=["a", "b"], outputCol="raw").transform(df)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    got = [tuple(r[0]) for r in scaled.select(vector_to_array("features")).collect()]
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    lr = LinearRegression(labelCol="y", regParam=0.0, fitIntercept=True).fit(scaled)
    assert lr.coefficients[0] == pytest.approx(2.5)
    assert lr.coefficients[1] == 0.0
    assert lr.intercept == pytest.approx(13 / 3)


def test_evaluate_worked_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (6.0, 4.0)], "yield double, prediction double")
    r = md.evaluate(df).first()
    assert r["rmse"] == pytest.approx(1.290994, abs=1e-6)
    assert r["mae"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(0.642857, abs=1e-6)


def test_evaluate_constant_label_and_empty(spark):
    const = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "yield double, prediction double")
    assert md.evaluate(const).first()["r2"] is None
    empty = const.filter("false")
    assert tuple(md.evaluate(empty).first()) == (None, None, None)


def test_split_is_disjoint_complete_and_stable(spark, sf0001):
    rows = catalog.keep_positive_yield(spark, sf0001)
    train, test = md.split_train_test(rows)
    n, a, b = rows.count(), train.count(), test.count()
    assert a + b == n and a > 0 and b > 0
    again, _ = md.split_train_test(rows.repartition(3))
    assert sorted(map(tuple, train.collect())) == sorted(map(tuple, again.collect()))


def test_enriched_fit_equals_direct_least_squares(spark, sf0001):
    fit = catalog.enriched_fit(spark, sf0001, save=False)
    rows = md.feature_arrays(fit.model, fit.train).select("features", "yield").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["yield"] for r in rows])
    design = np.column_stack([x, np.ones(len(x))])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    scored = fit.predictions().select(vector_to_array("raw_features").alias("x"), "prediction").collect()
    xt = np.column_stack([np.array([r["x"] for r in scored]), np.ones(len(scored))])
    expected = xt @ beta
    got = np.array([r["prediction"] for r in scored])
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-6 * np.abs(y).max())
    coef = {r["term"]: r["coefficient"] for r in md.coefficients(spark, fit.model, md.ENRICHED_FEATURES).collect()}
    assert coef["intercept"] == pytest.approx(y.mean(), rel=1e-9)


def test_feature_statistics_are_training_moments(spark, sf0001):
    fit = catalog.enriched_fit(spark, sf0001, save=False)
    x = np.array([r["features"] for r in md.feature_arrays(fit.model, fit.train).select("features").collect()])
    stats = md.feature_statistics(spark, fit.model, md.ENRICHED_FEATURES).orderBy("position").collect()
    assert np.allclose([s["mean"] for s in stats], x.mean(axis=0))
    assert np.allclose([s["stddev"] for s in stats], x.std(axis=0, ddof=1))
    scaled = md.feature_arrays(fit.model, fit.train, scaled=True).select("scaled").collect()
    z = np.array([r["scaled"] for r in scaled])
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9)


def test_saved_model_scores_identically(spark, sf0001):
    a = catalog.enriched_test_predictions(spark, sf0001)
    b = catalog.save_and_reload_model(spark, sf0001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_baseline_predictions_cover_held_out_rows(spark, sf0001):
    fit = catalog.baseline_fit(spark, sf0001, save=False)
    preds = fit.predictions()
    assert preds.count() == fit.test.count()
    assert preds.filter(F.col("prediction").isNull()).count() == 0


def test_stage_functions_fit_on_training_rows(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 2.0, 4.0), ("a", 3.0, 7.0)], "crop string, x double, yield double")
    idx = md.index_category(df)
    assert idx.labels == ["a", "b"]
    raw = md.assemble_features(idx.transform(df), ["x", "crop_index"])
    scaler = md.standardize(raw)
    assert list(scaler.mean) == pytest.approx([2.0, 1 / 3])
    lr = md.fit_linear(scaler.transform(raw))
    assert lr.intercept == pytest.approx(13 / 3)


def test_split_without_keys_uses_random_split(spark):
    df = spark.range(1000)
    train, test = md.split_train_test(df, keys=None)
    assert train.count() + test.count() == 1000
    assert train.join(test, "id").count() == 0


def test_error_by_crop_matches_pandas(spark, sf0001):
    preds = catalog.enriched_test_predictions(spark, sf0001).toPandas()
    preds["e"] = preds["yield"] - preds["prediction"]
    want = preds.groupby("crop").agg(
        rows=("e", "size"),
        rmse=("e", lambda e: float(np.sqrt((e * e).mean()))),
        mae=("e", lambda e: float(e.abs().mean())),
        mean_yield=("yield", "mean"),
    )
    got = catalog.enriched_error_by_crop(spark, sf0001).toPandas().set_index("crop").sort_index()
    assert list(got.index) == list(want.index)
    assert (got["rows"].values == want["rows"].values).all()
    for col in ("rmse", "mae", "mean_yield"):
        assert np.allclose(got[col].values, want[col].values, rtol=1e-9)


def test_baseline_fit_equals_direct_least_squares(spark, sf0001):
    fit = catalog.baseline_fit(spark, sf0001, save=False)
    rows = md.feature_arrays(fit.model, fit.train).select("features", "yield").collect()
    x = np.column_stack([np.array([r["features"] for r in rows]), np.ones(len(rows))])
    y = np.array([r["yield"] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    scored = fit.predictions().select(vector_to_array("raw_features").alias("x"), "prediction").collect()
    xt = np.array([r["x"] for r in scored])
    expected = np.column_stack([xt, np.ones(len(xt))]) @ beta
    got = np.array([r["prediction"] for r in scored])
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-6 * np.abs(y).max())
    coef = {r["term"]: r["coefficient"] for r in md.coefficients(spark, fit.model, md.BASELINE_FEATURES).collect()}
    assert list(coef) == [*md.BASELINE_FEATURES, "intercept"]
    assert coef["intercept"] == pytest.approx(y.mean(), rel=1e-9)


def test_previews_are_sub_multisets(spark, sf0001):
    from collections import Counter

    full = Counter(map(repr, map(tuple, catalog.build_crop_long(spark, sf0001).collect())))
    peek = Counter(map(repr, map(tuple, catalog.preview_crop_long(spark, sf0001).collect())))
    assert sum(peek.values()) == min(10, sum(full.values()))
    assert not peek - full
    preds = catalog.enriched_test_predictions(spark, sf0001).select("crop", "yield", "prediction")
    allp = Counter(map(repr, map(tuple, preds.collect())))
    peekp = Counter(map(repr, map(tuple, catalog.preview_test_predictions(spark, sf0001).collect())))
    assert sum(peekp.values()) == min(10, sum(allp.values()))
    assert not peekp - allp
