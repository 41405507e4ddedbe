"""Predictions per crop and hour, open to readings of any lateness.

Each micro-batch adds one small row per hour and crop that it touches, and a reader
adds these rows up. A late reading so lands in its own hour however late it comes,
and the stream keeps no state that would grow with the hours it has seen.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldcast.functions.columns import utc_hour
from yieldcast.operators.model import score
from yieldcast.operators.payloads import parse_readings
from yieldcast.streaming.scoring import apply_trigger, check_readings

PARTIAL_SUMS = "hour_start timestamp, crop string, readings bigint, total double"


def hourly_sums(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Valid readings and the sum of their predictions per UTC hour and crop."""
    valid = check_readings(parse_readings(messages, keep=["msg_time"]), observe=False)
    scored = score(model, valid)
    hours = scored.groupBy(utc_hour("msg_time").alias("hour_start"), "crop")
    return hours.agg(F.count(F.lit(1)).alias("readings"), F.sum("prediction").alias("total"))


def start_hourly(model: PipelineModel, stream: DataFrame, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Adds the sums of every micro-batch to the table at ``path``.

    A batch writes its own folder and replaces it when it is run again after a
    failure, so that each reading counts once.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        hourly_sums(model, batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return apply_trigger(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger).start()


def hourly_predictions(spark: SparkSession, path: str) -> DataFrame:
    """``hour_start``, ``crop``, ``readings`` and ``mean_prediction`` of all batches so far.

    Crops are told apart by their exact text; readings without one form a group.
    """
    sums = spark.read.schema(PARTIAL_SUMS).parquet(path)
    readings = F.sum("readings")
    return sums.groupBy("hour_start", "crop").agg(readings.alias("readings"), (F.sum("total") / readings).alias("mean_prediction"))
