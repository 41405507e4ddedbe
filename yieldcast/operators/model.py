"""The linear yield model: split, crop index, features, scaling, fit, scoring,
evaluation and storage, all on MLlib.

Each estimator fits with one distributed aggregate (label counts, feature
moments, the normal equations) whose small result reaches the Spark driver; rows
never do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldcast.functions.columns import keyed_uniform

LABEL = "yield"
# Features of the baseline model, in vector order.
BASELINE_FEATURES = ["year", "crop_index", "area", "production"]
# Features of the enriched model, in vector order.
ENRICHED_FEATURES = [
    *BASELINE_FEATURES,
    "annual_rainfall",
    "kharif_rainfall",
    "soil_moisture_index",
    "soil_quality_index",
]
SPLIT_KEY = ["state", "district", "year", "crop"]
SPLIT_SALT = "42"
TRAIN_SHARE = 0.8


def with_split(df: DataFrame, share: float = TRAIN_SHARE, salt: str = SPLIT_SALT,
               keys: Sequence[str] = SPLIT_KEY) -> DataFrame:
    """Adds ``is_train``: true when the row key's hash, salted with the seed,
    is below ``share``. Copies fall on the same side and the result does not
    depend on partitioning, unlike ``randomSplit``."""
    return df.withColumn("is_train", keyed_uniform(salt, *keys) < F.lit(share))


def split_train_test(df: DataFrame, share: float = TRAIN_SHARE, salt: str = SPLIT_SALT,
                     keys: Sequence[str] | None = SPLIT_KEY) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows that together hold every row.

    With ``keys`` a row trains when its keyed hash is below ``share``; with
    ``keys=None`` Spark's ``randomSplit`` seeded by ``salt`` is used instead,
    whose sides depend on the input's partitioning.
    """
    if keys is None:
        train, test = df.randomSplit([share, 1.0 - share], seed=int(salt))
        return train, test
    u = keyed_uniform(salt, *keys)
    return df.filter(u < F.lit(share)), df.filter(~(u < F.lit(share)))


def crop_indexer(col: str = "crop", unseen: str = "keep", out: str = "crop_index") -> StringIndexer:
    """Numbers labels 0..k-1 by descending training frequency, ties in
    ascending order; an unseen or null label fails (``"error"``) or gets k
    (``"keep"``)."""
    return StringIndexer(inputCol=col, outputCol=out, handleInvalid=unseen, stringOrderType="frequencyDesc")


def feature_assembler(cols: Sequence[str], out: str = "raw_features") -> VectorAssembler:
    """Packs the columns, in order, into one vector; a null or NaN fails."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")


def feature_scaler(col: str = "raw_features", out: str = "features") -> StandardScaler:
    """(x - mean) / sample stddev with training statistics; constant gives 0."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True)


def least_squares(label: str = LABEL, features: str = "features") -> LinearRegression:
    """Ordinary least squares with an intercept and no penalty."""
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        predictionCol="prediction",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        loss="squaredError",
        solver="auto",
        maxIter=100,
        tol=1e-6,
    )


def index_category(train: DataFrame, col: str = "crop", unseen: str = "keep") -> StringIndexerModel:
    """The crop numbering fitted on the training rows (one counting pass)."""
    return crop_indexer(col, unseen).fit(train)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "raw_features") -> DataFrame:
    """Adds the ordered feature vector ``out``."""
    return feature_assembler(cols, out).transform(df)


def standardize(train: DataFrame, col: str = "raw_features", out: str = "features") -> StandardScalerModel:
    """The scaler fitted on the training vectors (one moments pass)."""
    return feature_scaler(col, out).fit(train)


def fit_linear(train: DataFrame, label: str = LABEL, features: str = "features") -> LinearRegressionModel:
    """Least squares fitted on the training rows (normal equations, one pass)."""
    return least_squares(label, features).fit(train)


def yield_pipeline(features: Sequence[str], unseen: str = "keep", label: str = LABEL) -> Pipeline:
    """Crop index -> raw feature vector -> standardised vector -> least squares.

    The crop index numbers training crops by descending row count, ties in
    ascending order; ``unseen="keep"`` scores other or null crops at index k,
    ``"error"`` makes them fail. A null or NaN feature fails the assembler.
    Scaling uses the training mean and sample standard deviation, mapping a
    constant feature to 0. The regression has an intercept and no penalty.
    """
    return Pipeline(
        stages=[
            crop_indexer("crop", unseen),
            feature_assembler(features),
            feature_scaler(),
            least_squares(label),
        ]
    )


def fit_yield_model(train: DataFrame, features: Sequence[str], unseen: str = "keep",
                    persist: bool = False) -> PipelineModel:
    """Fits the pipeline; each stage makes one pass over the training rows.

    The jobs train from a stored Parquet table, where a pass re-reads only
    the needed columns, which is cheaper than caching the rows. Pass
    ``persist=True`` when ``train`` is expensive to recompute.
    """
    if not persist:
        return yield_pipeline(features, unseen).fit(train)
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return yield_pipeline(features, unseen).fit(cached)
    finally:
        cached.unpersist()


def fit_features(train: DataFrame, features: Sequence[str], unseen: str = "keep") -> PipelineModel:
    """The pipeline's crop index, feature vector and scaling, without the regression."""
    return Pipeline(stages=yield_pipeline(features, unseen).getStages()[:-1]).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Appends ``prediction`` (not clamped; it may be negative)."""
    return model.transform(df)


def error_metrics(label: str = LABEL) -> list[Column]:
    """RMSE, MAE and R² as aggregates over scored rows.

    R² is null when every label is equal, and all three are null with no rows.
    """
    y = F.col(label)
    e = y - F.col("prediction")
    sse = F.sum(e * e)
    sst = F.var_pop(y) * F.count(y)
    return [
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
    ]


def evaluate(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """RMSE, MAE and R² over all scored rows, in one aggregate."""
    return predictions.agg(*error_metrics(label))


def evaluate_by(predictions: DataFrame, group: str = "crop", label: str = LABEL) -> DataFrame:
    """Held-out error per group: rows, RMSE, MAE and mean label. One grouped
    aggregate, combined map-side, so a group holding most rows stays cheap."""
    y = F.col(label)
    e = y - F.col("prediction")
    return predictions.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(y).alias(f"mean_{label}"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Stores the fitted pipeline, replacing what is at ``path``."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Reads a saved pipeline in the given session."""
    return PipelineModel.read().session(spark).load(path)


def feature_arrays(model: PipelineModel, df: DataFrame, scaled: bool = False) -> DataFrame:
    """Rows with their feature vector as ``array<double>`` (raw or scaled)."""
    indexer, assembler, scaler = model.stages[0], model.stages[1], model.stages[2]
    raw = assembler.transform(indexer.transform(df))
    if not scaled:
        return raw.withColumn("features", vector_to_array("raw_features"))
    return scaler.transform(raw).withColumn("scaled", vector_to_array("features"))


def crop_index_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted crop numbering: one row per training crop."""
    labels = model.stages[0].labels
    schema = T.StructType([T.StructField("crop", T.StringType()), T.StructField("crop_index", T.IntegerType())])
    return spark.createDataFrame([(c, i) for i, c in enumerate(labels)], schema)


def feature_statistics(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """The training mean and sample standard deviation of each feature."""
    scaler = model.stages[2]
    rows = [(i, f, float(scaler.mean[i]), float(scaler.std[i])) for i, f in enumerate(features)]
    schema = "position int, feature string, mean double, stddev double"
    return spark.createDataFrame(rows, schema)


def coefficients(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """One weight per standardised feature, then the intercept."""
    lr = model.stages[-1]
    rows = [(f, float(lr.coefficients[i])) for i, f in enumerate(features)]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def feature_drift(model: PipelineModel, train: DataFrame, readings: DataFrame, day: Column,
                  features: Sequence[str] = ENRICHED_FEATURES) -> DataFrame:
    """How each day's readings differ from the training rows, one row per day and feature.

    ``shift`` is the difference of the means in training standard deviations (null
    if a feature is constant there); ``outside_share`` is the share of readings
    beyond the training rows' smallest or largest value. Four numbers per feature
    reach the Spark driver.
    """
    indexer = model.stages[0]
    learned = indexer.transform(train).select(*[F.col(f).cast("double").alias(f) for f in features])
    measures = {"mean": F.avg, "std": F.stddev_samp, "low": F.min, "high": F.max}
    known = learned.agg(*[F.struct(*[how(f).alias(m) for m, how in measures.items()]).alias(f) for f in features]).first()
    daily = indexer.transform(readings).groupBy(day.alias("day")).agg(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(known[f]["mean"]).cast("double").alias("training_mean"),
                F.avg(f).alias("reading_mean"),
                F.try_divide(F.avg(f) - F.lit(known[f]["mean"]), F.lit(known[f]["std"])).cast("double").alias("shift"),
                F.avg((~F.col(f).between(known[f]["low"], known[f]["high"])).cast("int")).alias("outside_share"),
            ).alias(f"_{f}")
            for f in features
        ]
    )
    return daily.select("day", F.inline(F.array(*[f"_{f}" for f in features])))


@dataclass
class Fit:
    """A trained model with the rows it was trained and tested on."""

    model: PipelineModel
    train: DataFrame
    test: DataFrame
    features: list[str]
    path: str | None = None

    def predictions(self) -> DataFrame:
        return score(self.model, self.test)

    def metrics(self) -> DataFrame:
        return evaluate(self.predictions())
