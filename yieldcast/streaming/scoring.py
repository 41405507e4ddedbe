"""Scoring field readings from a topic with a saved yield model.

The scoring is stateless: each reading is parsed, checked and scored on its
own, so micro-batches need no state store and any number of executors can
share a batch. Invalid readings are dropped and counted through
``observe`` (metric ``readings``), or stop the query in strict mode.
"""

from __future__ import annotations

import sys
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldcast.operators.model import load_model, score
from yieldcast.operators.payloads import keep_parsed, parse_readings
from yieldcast.sources.tables import COMPRESSION
from yieldcast.sources.topic import Topic, first_start, read_topic_stream

PREDICTION_COLUMNS = ["crop", "area", "production", "annual_rainfall", "soil_moisture_index", "prediction"]
METRIC_NAME = "readings"


def check_readings(parsed: DataFrame, on_invalid: str = "drop", observe: bool = True) -> DataFrame:
    """Valid parsed readings only.

    ``on_invalid="drop"`` removes invalid readings, counted as
    ``invalid_messages`` and ``valid_messages`` of the ``readings`` metric;
    ``"error"`` fails the query at the first invalid one.
    """
    if on_invalid not in ("drop", "error"):
        raise ValueError("on_invalid is 'drop' or 'error'")
    if observe:
        parsed = parsed.observe(
            METRIC_NAME,
            F.count(F.when(~F.col("valid"), 1)).alias("invalid_messages"),
            F.count(F.when(F.col("valid"), 1)).alias("valid_messages"),
        )
    cols = [c for c in parsed.columns if c not in ("valid", "is_object")]
    stop = None
    if on_invalid == "error":
        stop = F.raise_error(F.lit("invalid field reading: a measure or the year is missing, mistyped or NaN"))
    return keep_parsed(parsed, F.col("valid"), cols, stop)


def score_readings(model: PipelineModel, messages: DataFrame, on_invalid: str = "drop",
                   observe: bool = True) -> DataFrame:
    """Scores reading messages (batch or stream) into the prediction columns.

    A crop is matched to the training crops exactly; any other or a null
    crop is scored at the model's extra index.
    """
    valid = check_readings(parse_readings(messages), on_invalid, observe)
    return score(model, valid).select(*PREDICTION_COLUMNS)


def apply_trigger(writer, trigger: dict | None):
    """The stream writer with the given trigger, or Spark's default."""
    return writer.trigger(**trigger) if trigger else writer


def print_rows(rows: DataFrame, most: int | None = None) -> None:
    """Prints rows as comma-separated lines under their column names, cells untruncated.

    Cells aren't padded: in a table one long text would make every line as long.
    Quotes enclose a text with commas or line breaks. All rows reach the Spark driver.
    """
    lines = rows.select(F.to_csv(F.struct("*"), {"escape": '"'}).alias("line")).toArrow()
    known = sys.stdout.encoding or "utf-8"
    print(",".join(rows.columns))
    for part in lines.slice(0, most).to_batches():
        text = "\n".join(part.column("line").to_pylist())
        print(text.encode(known, "backslashreplace").decode(known))


def stream_to_console(sdf: DataFrame, checkpoint: str | None = None, trigger: dict | None = None,
                      num_rows: int | None = None) -> StreamingQuery:
    """Prints each micro-batch with cells untruncated, or its first ``num_rows`` rows.

    Each batch is brought to the Spark driver to print it, so
    bound batch sizes at the source. Pass a throw-away ``checkpoint`` folder
    the cluster can reach; it is never resumed.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        print_rows(batch, num_rows)

    writer = sdf.writeStream.outputMode("append").foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def stream_to_table(sdf: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends to a Parquet table exactly once; a restart with the same
    checkpoint resumes after the last committed batch. Read the result from
    ``path`` itself so that Spark honours the sink's manifest."""
    writer = (
        sdf.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("compression", COMPRESSION)
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, trigger).start()


def drain(query: StreamingQuery, timeout: float | None = None) -> bool:
    """Waits for a query to end; False (after stopping it) on timeout."""
    if timeout is None:
        query.awaitTermination()
        return True
    if query.awaitTermination(timeout):
        return True
    query.stop()
    return False


@dataclass
class ScoringQueries:
    """The two independent sink queries of the scoring stream."""

    console: StreamingQuery | None
    table: StreamingQuery

    def wait(self, timeout: float | None = None) -> None:
        """Waits for both queries to end (a drain with ``availableNow``);
        stops them and raises ``TimeoutError`` when ``timeout`` runs out."""
        for q in (self.table, self.console):
            if q is not None and not drain(q, timeout):
                self.stop()
                raise TimeoutError(f"streaming query {q.name or q.id} still running after {timeout} s")

    def stop(self) -> None:
        for q in (self.console, self.table):
            if q is not None and q.isActive:
                q.stop()


def start_scoring(
    spark: SparkSession,
    model_path: str,
    topic: Topic,
    sink_path: str,
    checkpoint: str,
    console_checkpoint: str | None = None,
    starting: str = "latest",
    trigger: dict | None = None,
    on_invalid: str = "drop",
    console: bool = True,
    max_per_trigger: int | None = None,
) -> ScoringQueries:
    """Loads the saved model once and starts the console and Parquet sinks
    as separate queries over the reading topic. Without ``console_checkpoint``
    the console query gets a new folder beside ``checkpoint`` (never reused),
    so no machine-local folder is involved."""
    model = load_model(spark, model_path)
    since = first_start(spark, checkpoint) if starting == "latest" and not topic.is_kafka else None
    console_checkpoint = console_checkpoint or f"{checkpoint.rstrip('/')}-console-{uuid.uuid4().hex}"

    def scored() -> DataFrame:
        stream = read_topic_stream(spark, topic, starting, max_per_trigger, since=since)
        return score_readings(model, stream, on_invalid)

    table = stream_to_table(scored(), sink_path, checkpoint, trigger)
    shown = stream_to_console(scored(), console_checkpoint, trigger) if console else None
    return ScoringQueries(console=shown, table=table)


def drain_observed(query: StreamingQuery, timeout: float | None = None,
                   metric: str = METRIC_NAME, poll_seconds: float = 0.1) -> dict[str, int]:
    """Waits for a query to end and sums its observed metric over every
    micro-batch. Progress reports are polled while the query runs and kept
    by batch id, so none is lost to the bounded progress history; stops the
    query and raises ``TimeoutError`` when ``timeout`` runs out, and raises
    the query's own error if it failed."""
    per_batch: dict[int, dict[str, int]] = {}
    deadline = time.monotonic() + timeout if timeout else None

    def sweep() -> None:
        for p in query.recentProgress:
            row = (p.observedMetrics or {}).get(metric)
            if row is not None:
                per_batch[p.batchId] = {k: int(v) for k, v in row.asDict().items()}

    while query.isActive:
        sweep()
        if deadline is not None and time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout} s")
        time.sleep(poll_seconds)
    sweep()
    error = query.exception()
    if error is not None:
        raise error
    totals: dict[str, int] = {}
    for counts in per_batch.values():
        for k, v in counts.items():
            totals[k] = totals.get(k, 0) + v
    return totals
