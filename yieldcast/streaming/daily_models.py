"""A scoring stream that changes models while it runs: each reading gets the model of its day.

Every refresh adds its model to a small index table. A micro-batch reads the index anew,
so a new model is used without a restart, and a late reading still gets the one
that was current on the day it was sent.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldcast.functions.columns import utc_day
from yieldcast.operators.model import load_model, save_model, score
from yieldcast.operators.payloads import parse_readings
from yieldcast.streaming.scoring import apply_trigger, check_readings

FOLLOWED = "msg_partition int, msg_offset bigint, model_day date, prediction double"


def add_model(spark: SparkSession, model: PipelineModel, day: dt.date, index: str) -> None:
    """Saves the model that a day's refresh leaves, replacing that day's earlier one."""
    save_model(model, f"{index}-models/{day.isoformat()}")
    # named in the index only once it is stored whole
    spark.createDataFrame([(day,)], "model_day date").coalesce(1).write.mode("append").parquet(index)


def model_days(spark: SparkSession, index: str) -> list[dt.date]:
    """The days that have a model, one row a refresh."""
    try:
        return sorted({r["model_day"] for r in spark.read.schema("model_day date").parquet(index).collect()})
    except AnalysisException:  # no refresh yet
        return []


def with_model_day(messages: DataFrame, days: list[dt.date]) -> DataFrame:
    """Valid readings with ``model_day``, the newest of the days before their own ``msg_time``; null if none is."""
    known = F.lit(days).cast("array<date>")
    valid = check_readings(parse_readings(messages, keep=["msg_partition", "msg_offset", "msg_time"]), observe=False)
    return valid.withColumn("model_day", F.array_max(F.filter(known, lambda d: d < utc_day("msg_time"))))


def score_by_day(dated: DataFrame, index: str) -> DataFrame:
    """Readings scored with the model of their ``model_day``; without one ``prediction`` is null."""
    columns = ["msg_partition", "msg_offset", "model_day", "prediction"]
    parts = [dated.where("model_day is null").withColumn("prediction", F.lit(None).cast("double")).select(columns)]
    for row in dated.where("model_day is not null").select("model_day").distinct().collect():  # few in a batch
        day = row["model_day"]
        model = load_model(dated.sparkSession, f"{index}-models/{day.isoformat()}")
        parts.append(score(model, dated.where(F.col("model_day") == F.lit(day))).select(columns))
    return reduce(DataFrame.union, parts)


def start_following(stream: DataFrame, index: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Scores every micro-batch of reading messages into a folder of its own under ``path``,
    which a batch that is run again after a failure replaces."""

    def add(batch: DataFrame, batch_id: int) -> None:
        dated = with_model_day(batch, model_days(batch.sparkSession, index)).persist()
        try:
            score_by_day(dated, index).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            dated.unpersist()

    return apply_trigger(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger).start()


def followed_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The scored readings of all batches so far."""
    return spark.read.schema(FOLLOWED).parquet(path).select("msg_partition", "msg_offset", "model_day", "prediction")
