"""Yield forecasts for a coming year, and how good those of past years would have been.

The forecasts fit one model per crop, the backtest one per year. A least-squares fit needs only sums of products, and those of all earlier years are
the sums up to the year before plus one more year. So the rows are read once for
the sums of each year and crop, whatever the number of years tested, instead of
once per fit. The crop number changes from year to year, but it is the same for all
rows of a crop, so sums kept per crop serve for every numbering.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.columns import soil_moisture_level, soil_quality_level
from yieldcast.operators.model import ENRICHED_FEATURES, LABEL, error_metrics

# nobody knows a coming year's production
FORECAST_FEATURES = [f for f in ENRICHED_FEATURES if f != "production"]
MEASURED = [f for f in FORECAST_FEATURES if f != "crop_index"]


def sums_by(rows: DataFrame, groups: list[str], columns: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """The groups' keys in order, and for each the row count, sums and sums of products of the
    columns as one square matrix. Values are shifted by the overall means and divided
    by the overall deviations, returned as two rows, so that no digits are lost.
    One row per group reaches the Spark driver."""
    spans = rows.agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in columns]).first()
    scale = np.array([[spans[c][0] or 0.0, spans[c][1] or 1.0] for c in columns]).T
    values = [F.lit(1.0), *[(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(columns, *scale, strict=True)]]
    size = len(values)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy(*groups).agg(F.array(*[F.sum(values[i] * values[j]) for i, j in pairs]).alias("sums"))
    found = sorted(sums.collect(), key=lambda r: tuple(r[g] for g in groups))
    matrices = np.zeros((len(found), size, size))
    if found:
        first, second = np.array(pairs).T
        matrices[:, first, second] = matrices[:, second, first] = [r["sums"] for r in found]
    return [tuple(r[g] for g in groups) for r in found], matrices, scale


def solve(moments: np.ndarray) -> np.ndarray:
    """Least-squares weights of the last column on the others; the first is the constant 1.

    ``moments`` holds the sums of products. A constant feature gets weight 0.
    """
    count, sums = moments[0, 0], moments[0, 1:]
    centred = moments[1:, 1:] - np.outer(sums, sums) / count
    spread = np.sqrt(np.maximum(np.diag(centred), 0))
    varies = np.flatnonzero(spread[:-1] > 1e-6 * np.sqrt(count))
    weights = np.zeros(len(sums))
    scaled = centred[np.ix_(varies, varies)] / np.outer(spread[varies], spread[varies])
    weights[1:][varies] = np.linalg.lstsq(scaled, centred[varies, -1] / spread[varies], rcond=None)[0] / spread[varies]
    weights[0] = (sums[-1] - weights[1:] @ sums[:-1]) / count
    return weights


def unscaled(constant: float, weights: np.ndarray, scale: np.ndarray) -> tuple[float, np.ndarray]:
    """The constant and weights for values that are not shifted and divided."""
    slopes = weights * scale[1, -1] / scale[1, :-1]
    return float(scale[0, -1] + constant * scale[1, -1] - slopes @ scale[0, :-1]), slopes


def with_forecast(rows: DataFrame, output: str) -> DataFrame:
    """The model's value from its columns ``_base`` and one ``_slope_`` per measured feature, which go."""
    slopes = [f"_slope_{f}" for f in MEASURED]
    value = F.col("_base")
    for feature, slope in zip(MEASURED, slopes, strict=True):
        value = value + F.col(slope) * F.col(feature)
    return rows.withColumn(output, value).drop("_base", *slopes)


SLOPES = ", ".join(f"_slope_{f} double" for f in MEASURED)


def yearly_models(keys: list[tuple], sums: np.ndarray, scale: np.ndarray, least_years: int) -> list[tuple]:
    """``year``, ``crop``, ``training_rows``, ``base`` and one weight per measured feature,
    for each tested year and crop in it. ``base`` includes the crop's number."""
    years = np.array([y for y, _ in keys])
    crops = sorted({c for _, c in keys})
    place = {c: i for i, c in enumerate(crops)}
    size = len(MEASURED) + 2
    earlier = np.zeros((len(crops), size, size))  # sums of all earlier years by crop
    models = []
    for seen, year in enumerate(np.unique(years)):
        own = np.flatnonzero(years == year)
        if seen >= least_years:
            counts = earlier[:, 0, 0]
            order = [c for c in np.lexsort((np.arange(len(crops)), -counts)) if counts[c]]
            number = np.full(len(crops), float(len(order)))  # unseen crops share the next number
            number[order] = np.arange(len(order))
            total = earlier.sum(axis=0)
            by_number = np.tensordot(number, earlier[:, 0], 1)
            moments = np.insert(np.insert(total, 1, by_number, axis=0), 1, 0.0, axis=1)
            moments[:, 1] = [by_number[0], number**2 @ counts, *by_number[1:]]
            weights = solve(moments)
            constant, slopes = unscaled(weights[0], weights[2:], scale)
            for k in own:
                crop = keys[k][1]
                base = constant + weights[1] * scale[1, -1] * number[place[crop]]
                models.append((int(year), crop, int(round(total[0, 0])), float(base), *map(float, slopes)))
        for k in own:
            earlier[place[keys[k][1]]] += sums[k]
    return models


def backtest(rows: DataFrame, least_years: int = 20) -> DataFrame:
    """Per tested year: ``training_rows``, ``test_rows`` and the errors of its forecast.

    ``rows`` are enriched rows with positive yield, read three times, so pass a stored
    table. A year is tested if there are ``least_years`` earlier ones. Its model,
    crop numbering and scaling come from earlier years alone. One row of sums per
    year and crop reaches the Spark driver.
    """
    models = yearly_models(*sums_by(rows, ["year", "crop"], [*MEASURED, LABEL]), least_years)
    schema = f"year int, crop string, training_rows bigint, _base double, {SLOPES}"
    tested = rows.join(rows.sparkSession.createDataFrame(models, schema), ["year", "crop"])
    scored = with_forecast(tested, "prediction")
    return scored.groupBy("year", "training_rows").agg(F.count(F.lit(1)).alias("test_rows"), *error_metrics())


def forecast_next(rows: DataFrame, rain: DataFrame) -> DataFrame:
    """The yield that each district and crop of the latest year can expect in the next, under normal rainfall.

    ``rows`` are enriched rows with positive yield and ``rain`` is the cleaned rainfall,
    whose mean over all years counts as a state's normal. Every crop has a model of its
    own, in which a feature that never changes has no influence. ``area`` is the mean
    of the district's rows in the latest year.
    """
    keys, sums, scale = sums_by(rows, ["crop"], [*MEASURED, LABEL])
    models = []
    for (crop,), moments in zip(keys, sums, strict=True):
        weights = solve(moments)
        constant, slopes = unscaled(weights[0], weights[1:], scale)
        models.append((crop, constant, *map(float, slopes)))
    latest = rows.agg(F.max("year")).first()[0]
    grown = rows.where(F.col("year") == F.lit(latest).cast("int")).groupBy("state", "district", "crop").agg(F.avg("area").alias("area"))
    normal = rain.groupBy("state").agg(*[F.avg(c).alias(c) for c in ("annual_rainfall", "kharif_rainfall")])
    # the soil indices without their noise, at its mean
    expected = grown.join(normal, "state", "left").withColumns({
        "year": F.lit(latest).cast("int") + 1,
        "soil_moisture_index": soil_moisture_level("kharif_rainfall") + 0.1,
        "soil_quality_index": soil_quality_level("annual_rainfall") + 0.15,
    })
    known = expected.join(rows.sparkSession.createDataFrame(models, f"crop string, _base double, {SLOPES}"), "crop")
    return with_forecast(known, "forecast").select("state", "district", "crop", "year", "area", "forecast")
