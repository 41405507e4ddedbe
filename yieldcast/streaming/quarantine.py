"""Readings that can't be scored, kept unchanged with the reason so that they can be mended and sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.operators.payloads import READING_MEASURES, is_number, keep_parsed, parse_readings
from yieldcast.sources.topic import MESSAGE_COLUMNS


def rejected_readings(messages: DataFrame) -> DataFrame:
    """The messages (batch or stream) that scoring drops as invalid, plus ``reason``.

    The reason is 'no payload', 'broken' for anything but one JSON object, or the
    names of the fields that are missing, null, NaN or of the wrong type, joined by
    commas. Every message is either here or scored, never both.
    """
    parsed = parse_readings(messages, keep=MESSAGE_COLUMNS)
    failing = F.concat_ws(",", *[F.when(~is_number(m), F.lit(m)) for m in READING_MEASURES])
    reason = F.when(F.col("value").isNull(), "no payload").when(~F.col("is_object"), "broken").otherwise(failing)
    return keep_parsed(parsed.withColumn("reason", reason), ~F.col("valid"), [*MESSAGE_COLUMNS, "reason"])
