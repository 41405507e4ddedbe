"""Message topics with two transports: Kafka, and a folder of Parquet files.

A folder topic holds the same five columns a Kafka read yields, under the
names the rest of the library uses: ``msg_partition``, ``msg_offset``,
``msg_time``, ``msg_key`` and ``value``. Each publish appends new files, so a
stream over the folder sees each publish as new input.

The Kafka transport needs the ``spark-sql-kafka`` connector on the classpath.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldcast.sources.tables import COMPRESSION

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


@dataclass(frozen=True)
class Topic:
    """Where messages live.

    ``Topic.kafka("agri", "broker:9092")`` names a Kafka topic;
    ``Topic.folder(path)`` names a folder of Parquet files standing in for one.
    """

    name: str
    servers: str | None = None
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(name: str, servers: str, **options: str) -> Topic:
        return Topic(name=name, servers=servers, options=dict(options))

    @staticmethod
    def folder(path: str) -> Topic:
        return Topic(name=path.rstrip("/").rsplit("/", 1)[-1], path=path)

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    def _kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers or "", **self.options}


def next_offset(spark: SparkSession, path: str) -> int:
    """One more than the largest offset in a topic folder; 0 if it has no messages."""
    try:
        largest = spark.read.schema(TOPIC_SCHEMA).parquet(path).agg(F.max("msg_offset")).first()[0]
    except AnalysisException:  # no such folder yet
        return 0
    return 0 if largest is None else largest + 1


def encode_json(df: DataFrame, nulls_as_empty: bool = False) -> DataFrame:
    """One ``value`` column: each row as a UTF-8 JSON object keyed by column name.

    With ``nulls_as_empty`` every null cell becomes the JSON string "" (the
    way a CSV reader that knows no nulls would send it); otherwise null
    fields are written as JSON null.
    """
    cols = [
        F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if nulls_as_empty else F.col(f"`{c}`")
        for c in df.columns
    ]
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(F.encode(text, "UTF-8").alias("value"))


def publish_json(
    df: DataFrame, topic: Topic, nulls_as_empty: bool = False, fresh: bool = True
) -> None:
    """Writes each row of ``df`` to ``topic`` as one keyless JSON message.

    The write is distributed: every task sends its own rows. With ``fresh`` a
    folder topic must not hold earlier messages, so re-runs never pile
    copies onto an old topic; for Kafka the caller must name a new topic.
    Otherwise the messages are added, with offsets after the topic's largest, so no
    two share partition and offset. Only one job at a time may add to a folder topic.
    """
    values = encode_json(df, nulls_as_empty)
    if topic.is_kafka:
        (
            values.select(F.lit(None).cast("binary").alias("key"), "value")
            .write.format("kafka")
            .options(**topic._kafka_options())
            .option("topic", topic.name)
            .save()
        )
        return
    spark = df.sparkSession
    start = next_offset(spark, topic.path)
    if fresh and start:
        raise ValueError(f"topic folder {topic.path} already holds messages")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # within the partition
    messages = values.select(
        F.spark_partition_id().alias("msg_partition"),
        (place + F.lit(start)).alias("msg_offset"),
        F.current_timestamp().alias("msg_time"),
        F.lit(None).cast("binary").alias("msg_key"),
        "value",
    )
    messages.write.mode("append").parquet(topic.path, compression=COMPRESSION)


def append_messages(messages: DataFrame, topic: Topic, rows_per_file: int | None = None) -> None:
    """Appends ready-made messages (the five topic columns) to a topic.

    ``rows_per_file`` bounds the files of a folder topic, so that a stream can take
    them in several micro-batches.
    """
    if topic.is_kafka:
        (
            messages.select(
                F.col("msg_key").alias("key"),
                "value",
                F.col("msg_partition").alias("partition"),
            )
            .write.format("kafka")
            .options(**topic._kafka_options())
            .option("topic", topic.name)
            .save()
        )
        return
    writer = messages.select(*MESSAGE_COLUMNS).write.mode("append").option("maxRecordsPerFile", rows_per_file or 0)
    writer.parquet(topic.path, compression=COMPRESSION)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_topic(spark: SparkSession, topic: Topic, starting: str = "earliest",
               min_partitions: int | None = None) -> DataFrame:
    """Bounded scan of every retained message, re-published copies included.

    ``min_partitions`` splits Kafka partitions into more Spark tasks, for
    topics with few partitions and many messages.
    """
    if topic.is_kafka:
        reader = (
            spark.read.format("kafka")
            .options(**topic._kafka_options())
            .option("subscribe", topic.name)
            .option("startingOffsets", starting)
            .option("endingOffsets", "latest")
        )
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return _from_kafka(reader.load())
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic.path)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting: str = "latest",
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Subscribes to a topic as a stream.

    ``starting="latest"`` (the default, as for a Kafka consumer without an
    offset) skips the backlog; ``"earliest"`` replays it. A folder topic has
    no offsets, so there "latest" keeps the messages whose files were written at
    or after ``since``, by default the moment the stream is defined; pass the
    moment of the first start (:func:`first_start`) when restarting a query. ``max_per_trigger`` bounds a
    micro-batch (Kafka offsets or folder files); ``min_partitions`` splits
    Kafka partitions into more tasks.
    """
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .options(**topic._kafka_options())
            .option("subscribe", topic.name)
            .option("startingOffsets", starting)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    stream = reader.parquet(topic.path)
    if starting == "latest":
        since = since or dt.datetime.now(dt.timezone.utc)
        arrived = F.col("_metadata.file_modification_time")
        stream = stream.filter(arrived >= F.lit(since)).select(*MESSAGE_COLUMNS)
    elif starting != "earliest":
        raise ValueError("a folder topic starts at 'earliest' or 'latest'")
    return stream


def first_start(spark: SparkSession, checkpoint: str) -> dt.datetime:
    """When the query with this checkpoint was first started.

    The moment is stored beside the checkpoint at the first call, so a restart
    also gets the messages that arrived while the query was stopped.
    """
    path = f"{checkpoint.rstrip('/')}-first-start"
    try:
        return dt.datetime.fromisoformat(spark.read.schema("moment string").parquet(path).first().moment)
    except AnalysisException:
        now = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(now.isoformat(),)], "moment string").coalesce(1).write.parquet(path)
        return now
