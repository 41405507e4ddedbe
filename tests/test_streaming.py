"""The scoring stream: stream equals batch, restarts add no duplicates,
invalid readings are dropped or stop the query in strict mode."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from yieldcast.operators.model import load_model
from yieldcast.plans import catalog
from yieldcast.sources.topic import TOPIC_SCHEMA, Topic, append_messages, read_topic_stream
from yieldcast.streaming.scoring import (
    drain_observed,
    drain_observed,
    score_readings,
    start_scoring,
    stream_to_table,
)
from yieldcast.workspace import fresh_path

GOOD = {"year": 2019, "crop": "RICE", "area": 10.5, "production": 20.0, "annual_rainfall": 900.0,
        "kharif_rainfall": 600.0, "soil_moisture_index": 0.7, "soil_quality_index": 0.5}


def _variants():
    # made-up readings for the test, valid and invalid
    good = json.dumps(GOOD)
    out = [good, good]  # a producer retry
    out.append(json.dumps({**GOOD, "device": "unit-1", "area": 12}))  # extra key, integer area
    out.append(json.dumps({**GOOD, "crop": "QUINOA"}))  # unseen crop, scored
    out.append(json.dumps({**GOOD, "crop": None}))  # null crop, scored
    out.append(json.dumps({k: v for k, v in GOOD.items() if k != "crop"}))  # no crop, scored
    out.append(json.dumps({**GOOD, "area": "10.5"}))  # quoted number: invalid
    out.append(json.dumps({**GOOD, "year": 2019.5}))  # fractional year: invalid
    out.append(json.dumps({k: v for k, v in GOOD.items() if k != "production"}))  # missing measure
    out.append(good.replace('"area": 10.5', '"area": NaN'))  # NaN measure: invalid
    out.append(json.dumps({**{k.upper(): v for k, v in GOOD.items()}}))  # wrong-case keys
    out.append(good[:40])  # truncated
    out.append(None)  # null payload
    out.append("[1, 2]")  # not an object
    return out


VALID = 6


@pytest.fixture(scope="module")
def model_path(spark, sf0001):
    return catalog.enriched_fit(spark, sf0001, save=True).path


def _messages(spark, copies: int = 1):
    now = dt.datetime.now(dt.timezone.utc)
    rows = []
    for c in range(copies):
        for i, v in enumerate(_variants()):
            rows.append((0, c * 100 + i, now, None, v.encode() if v is not None else None))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _topic(spark, copies=1, files=1):
    topic = Topic.folder(fresh_path(spark, "test-readings"))
    append_messages(_messages(spark, copies).repartition(files), topic)
    return topic


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_and_drops_invalid(spark, model_path):
    topic = _topic(spark)
    sink, ckpt = fresh_path(spark, "test-sink"), fresh_path(spark, "test-ckpt")
    q = start_scoring(spark, model_path, topic, sink, ckpt, starting="earliest",
                      trigger={"availableNow": True}, console=False)
    q.wait(300)
    streamed = spark.read.parquet(sink)
    batch = score_readings(load_model(spark, model_path), _messages(spark), observe=False)
    assert streamed.count() == VALID
    assert _rows(streamed) == _rows(batch)
    assert drain_observed(q.table) == {"invalid_messages": len(_variants()) - VALID, "valid_messages": VALID}


def test_unseen_and_missing_crops_share_the_extra_index(spark, model_path):
    scored = score_readings(load_model(spark, model_path), _messages(spark), observe=False).collect()
    by_crop = {r["crop"]: r["prediction"] for r in scored}
    assert by_crop["QUINOA"] == by_crop[None]
    assert by_crop["QUINOA"] != by_crop["RICE"]


def test_observed_counts_cover_every_micro_batch(spark, model_path):
    topic = _topic(spark, copies=5, files=5)
    scored = score_readings(load_model(spark, model_path), read_topic_stream(spark, topic, "earliest", max_per_trigger=1))
    q = stream_to_table(scored, fresh_path(spark, "test-sink"), fresh_path(spark, "test-ckpt"), {"availableNow": True})
    totals = drain_observed(q, 300)
    assert totals == {"invalid_messages": 5 * (len(_variants()) - VALID), "valid_messages": 5 * VALID}


def test_restart_from_checkpoint_adds_no_duplicates(spark, model_path):
    topic = _topic(spark, copies=6, files=6)
    sink, ckpt = fresh_path(spark, "test-sink"), fresh_path(spark, "test-ckpt")

    def run():
        return start_scoring(spark, model_path, topic, sink, ckpt, starting="earliest",
                             trigger={"availableNow": True}, console=False, max_per_trigger=1).table

    first = run()
    deadline = time.time() + 300
    while first.isActive and first.lastProgress is None and time.time() < deadline:
        time.sleep(0.05)
    first.stop()
    second = run()
    second.awaitTermination(300)
    batch = score_readings(load_model(spark, model_path), _messages(spark, 6), observe=False)
    assert _rows(spark.read.parquet(sink)) == _rows(batch)


def test_strict_mode_stops_the_query(spark, model_path):
    topic = _topic(spark)
    scored = score_readings(load_model(spark, model_path), read_topic_stream(spark, topic, "earliest"), on_invalid="error")
    q = stream_to_table(scored, fresh_path(spark, "test-sink"), fresh_path(spark, "test-ckpt"),
                        {"availableNow": True})
    with pytest.raises(Exception):
        q.awaitTermination(300)
    assert q.exception() is not None


def test_latest_skips_the_backlog(spark):
    topic = _topic(spark)
    sink, ckpt = fresh_path(spark, "test-sink"), fresh_path(spark, "test-ckpt")
    stream = read_topic_stream(spark, topic, "latest")
    time.sleep(0.01)
    append_messages(_messages(spark).limit(3), topic)  # produced after the stream was defined
    q = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt) \
        .trigger(availableNow=True).start()
    q.awaitTermination(300)
    assert spark.read.schema(TOPIC_SCHEMA).parquet(sink).count() == 3


def test_latest_gets_late_messages_and_those_sent_while_stopped(spark, model_path):
    topic = _topic(spark)
    sink, ckpt = fresh_path(spark, "test-sink"), fresh_path(spark, "test-ckpt")

    def run():
        start_scoring(spark, model_path, topic, sink, ckpt, trigger={"availableNow": True}, console=False).wait(300)
        return spark.read.schema("prediction double").parquet(sink).count()

    assert run() == 0  # all there is came before the first start
    time.sleep(0.01)
    # sent while the query is stopped, with producer times long past
    late = _messages(spark).withColumn("msg_time", F.lit(dt.datetime(2001, 1, 1)))
    append_messages(late, topic)
    assert run() == VALID


CONSOLE_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from yieldcast.operators.model import load_model
from yieldcast.sources.topic import Topic, read_topic_stream
from yieldcast.streaming.scoring import score_readings, stream_to_console
model_path, topic_path, checkpoint = sys.argv[1:4]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
scored = score_readings(load_model(spark, model_path), read_topic_stream(spark, Topic.folder(topic_path), "earliest"))
stream_to_console(scored, checkpoint, {"availableNow": True}).awaitTermination(300)
spark.stop()
"""


def test_console_sink_prints_cells_untruncated(spark, model_path):
    # a made-up reading whose crop name is longer than a truncated cell
    long_crop = "RICE-" + "X" * 60
    now = dt.datetime.now(dt.timezone.utc)
    value = json.dumps({**GOOD, "crop": long_crop}).encode()
    topic = Topic.folder(fresh_path(spark, "test-readings"))
    short = json.dumps({**GOOD, "crop": "MAIZE, \u00e4"}).encode()
    append_messages(spark.createDataFrame([(0, 1, now, None, value), (0, 2, now, None, short)], TOPIC_SCHEMA), topic)
    root = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([str(root), os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run(
        [sys.executable, "-c", CONSOLE_SCRIPT, model_path, topic.path, fresh_path(spark, "test-console")],
        capture_output=True, text=True, timeout=600, env=env, cwd=str(root),
    )
    assert run.returncode == 0, run.stderr[-2000:]
    assert long_crop in run.stdout
    # a long cell lengthens its own line alone
    assert [len(x) < 100 for x in run.stdout.splitlines() if "MAIZE" in x] == [True]
