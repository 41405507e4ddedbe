"""Scoring of readings from fields without a rain gauge: their crop's usual rainfall fills the gap."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.operators.model import score
from yieldcast.operators.payloads import READING_MEASURES, is_number, keep_parsed, parse_readings, value_kinds

RAINFALL = ["annual_rainfall", "kharif_rainfall"]
COMPLETED_COLUMNS = ["msg_partition", "msg_offset", "crop", *RAINFALL, "completed", "prediction"]


def usual_rainfall(train: DataFrame) -> DataFrame:
    """The mean rainfall of each crop's training rows, and over all of them where ``crop`` is null."""
    means = [F.avg(c).alias(f"usual_{c}") for c in RAINFALL]
    return train.where("crop is not null").groupBy("crop").agg(*means).unionByName(train.agg(*means).withColumn("crop", F.lit(None).cast("string")))


def score_completed(model: PipelineModel, messages: DataFrame, usual: DataFrame) -> DataFrame:
    """Scores reading messages (batch or stream) whose rainfall may be missing, null or NaN.

    ``usual`` comes from :func:`usual_rainfall`; a stream is joined with it as a stored
    table. A crop without a row there, or none, gets the overall mean. Rainfall of
    the wrong type, such as a quoted number, still makes a reading invalid, and so does
    any other missing measure. ``completed`` tells which rows were filled in.
    """
    parsed = parse_readings(messages, keep=["msg_partition", "msg_offset", "value"])
    # only a reading with a gap has the JSON types of its values looked up
    gap = ~is_number(RAINFALL[0]) | ~is_number(RAINFALL[1])
    parsed = parsed.withColumn("_kinds", F.when(gap, value_kinds(F.col("value").cast("string"), RAINFALL)))
    usable = F.col("is_object")
    for m in READING_MEASURES:
        if m in RAINFALL:
            kind = F.coalesce(F.col("_kinds")[m], F.lit("VOID"))
            absent = (kind == "VOID") | (F.isnan(m) & (kind != "STRING"))
            usable = usable & (is_number(m) | absent)
        else:
            usable = usable & is_number(m)
    accepted = keep_parsed(parsed, usable, [c for c in parsed.columns if c not in ("valid", "is_object", "value", "_kinds")])

    overall = usual.where("crop is null").first()
    known = usual.where("crop is not null").withColumnRenamed("crop", "_crop")
    joined = accepted.join(known, F.col("crop") == F.col("_crop"), "left")
    filled = [
        F.when(is_number(c), F.col(c)).otherwise(F.coalesce(f"usual_{c}", F.lit(overall[f"usual_{c}"]))).alias(c)
        for c in RAINFALL
    ]
    others = [c for c in accepted.columns if c not in RAINFALL]
    completed = ~(is_number(RAINFALL[0]) & is_number(RAINFALL[1]))
    return score(model, joined.select(*others, *filled, completed.alias("completed"))).select(*COMPLETED_COLUMNS)
