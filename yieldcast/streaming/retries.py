"""Live readings stored once each, although producers send some again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.operators.payloads import READING_FIELDS, keep_parsed, parse_readings


def distinct_readings(messages: DataFrame) -> DataFrame:
    """The valid readings of a topic (batch or stream), one for each distinct payload.

    Readings carry no identifier, so payloads that are equal byte for byte are copies of
    one reading, however far apart they come. A stream keeps a digest of 32 bytes for
    every reading it has seen, dealt over the shuffle partitions; a long-running one
    should keep them on disk (``spark.sql.streaming.stateStore.providerClass`` set to
    the RocksDB provider).
    """
    parsed = parse_readings(messages, keep=["value"])
    valid = keep_parsed(parsed.withColumn("digest", F.unhex(F.sha2("value", 256))), F.col("valid"), [*READING_FIELDS, "digest"])
    return valid.dropDuplicates(["digest"]).select(*READING_FIELDS)
