"""CSV and topic round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yieldcast.sources.csv import read_csv, write_csv
from yieldcast.sources.tables import file_row_counts
from yieldcast.sources.topic import Topic, append_messages, publish_json, read_topic
from yieldcast.workspace import fresh_path


def test_csv_round_trip_keeps_text_exactly(spark):
    # made-up cells for the test: quotes, commas, tabs, a line break, nulls
    rows = [
        (' Orika, "North" ', "1990.0", "NA", None),
        ("\tState", " 12 ", "", "x\n\ny"),
        ("Zürich", "1", "2", "3"),
    ]
    df = spark.createDataFrame(rows, "`States/UTs` string, `YEAR` string, `JUN (mm)` string, note string")
    path = fresh_path(spark, "test-csv")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, multi_line=True)
    assert back.columns == df.columns
    got = sorted(tuple(r) for r in back.collect())
    # an empty field reads back as null, like a null
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert got == want


def test_publish_and_read_topic(spark):
    df = spark.createDataFrame([("a", None), ("b", "x")], "k string, v string")
    topic = Topic.folder(fresh_path(spark, "test-topic"))
    publish_json(df, topic, nulls_as_empty=True)
    msgs = read_topic(spark, topic)
    assert msgs.filter(F.col("msg_key").isNotNull()).count() == 0
    texts = sorted(r[0] for r in msgs.select(F.col("value").cast("string")).collect())
    assert texts == ['{"k":"a","v":""}', '{"k":"b","v":"x"}']
    assert msgs.select("msg_partition", "msg_offset").distinct().count() == 2


def test_appended_messages_fill_files_of_bounded_size(spark):
    topic = Topic.folder(fresh_path(spark, "test-files"))
    columns = ["0 AS msg_partition", "id AS msg_offset", "timestamp_seconds(id) AS msg_time", "CAST(null AS binary) AS msg_key"]
    numbered = spark.range(0, 95, 1, 1).selectExpr(*columns, "CAST(CAST(id AS string) AS binary) AS value")
    append_messages(numbered, topic, rows_per_file=10)
    messages = read_topic(spark, topic)
    assert sorted(r["rows"] for r in file_row_counts(messages).collect()) == [5] + [10] * 9
    assert sorted(r["msg_offset"] for r in messages.collect()) == list(range(95))


def test_publish_refuses_a_used_topic(spark):
    df = spark.createDataFrame([("a",)], "k string")
    topic = Topic.folder(fresh_path(spark, "test-topic"))
    publish_json(df, topic)
    with pytest.raises(ValueError):
        publish_json(df, topic)


def test_kafka_topic_options():
    topic = Topic.kafka("field_readings", "broker-1:9092,broker-2:9092", **{"kafka.security.protocol": "SSL"})
    assert topic.is_kafka
    assert topic._kafka_options() == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "kafka.security.protocol": "SSL",
    }
    folder = Topic.folder("/shared/topics/history-1/")
    assert not folder.is_kafka and folder.name == "history-1"


def test_csv_text_quotes_values_and_leaves_nulls_bare(spark):
    # made-up cells for the test
    df = spark.createDataFrame([('say "hi", then go', None, "")], "`a b` string, c string, d string")
    path = fresh_path(spark, "test-csv")
    write_csv(df.coalesce(1), path)
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert lines == ['"a b","c","d"', '"say ""hi"", then go",,""']


def test_refresh_job_runs_from_the_command_line(spark, sf0001, tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    from yieldcast.sources.topic import append_messages

    readings = Topic.folder(fresh_path(spark, "test-readings"))
    append_messages(spark.read.parquet(f"{sf0001}/field_readings.parquet"), readings)
    root = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([str(root), os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run(
        [sys.executable, str(root / "yieldcast/plans/refresh_job.py"),
         "--crop-file", f"{sf0001}/crop_stats.parquet",
         "--rainfall-file", f"{sf0001}/rainfall_monthly.parquet",
         "--root", str(tmp_path / "refresh"), "--readings-folder", readings.path,
         "--starting", "earliest", "--drain", "--no-console"],
        capture_output=True, text=True, timeout=900, env=env, cwd=str(root),
    )
    assert run.returncode == 0, run.stderr[-3000:]
    assert "held-out rmse=" in run.stdout
    scored = spark.read.parquet(str(tmp_path / "refresh" / "predictions"))
    assert scored.count() > 0


def test_file_row_counts(spark):
    from yieldcast.sources.tables import file_row_counts, read_table, write_table

    path = fresh_path(spark, "test-table")
    write_table(spark.range(0, 30, 1, 3), path)
    counts = sorted(r["rows"] for r in file_row_counts(read_table(spark, path)).collect())
    assert counts == [10, 10, 10]


def test_line_breaks_inside_values_survive(spark):
    rows = [("a\nb", "1"), ('"x",\r\ny', None), ("plain", "2")]
    path = fresh_path(spark, "test-csv")
    write_csv(spark.createDataFrame(rows, "name string, n string").repartition(2), path)
    assert sorted(map(tuple, read_csv(spark, path, multi_line=True).collect()), key=repr) == sorted(rows, key=repr)
