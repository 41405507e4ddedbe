"""Rejected, hourly and completed readings: every message in one place, whatever the batches."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from yieldcast.operators.model import fit_yield_model, load_model, score
from yieldcast.operators.payloads import READING_MEASURES, parse_readings
from yieldcast.plans import catalog, jobs
from yieldcast.sources.topic import TOPIC_SCHEMA, Topic, append_messages, publish_json, read_topic, read_topic_stream
from yieldcast.streaming.completion import score_completed, usual_rainfall
from yieldcast.streaming.daily_models import add_model, followed_predictions, start_following
from yieldcast.streaming.hourly import hourly_predictions, start_hourly
from yieldcast.streaming.quarantine import rejected_readings
from yieldcast.streaming.retries import distinct_readings
from yieldcast.streaming.scoring import check_readings, score_readings, stream_to_table
from yieldcast.workspace import fresh_path

GOOD = {"year": 2019, "crop": "RICE", "area": 10.5, "production": 20.0, "annual_rainfall": 900.0,
        "kharif_rainfall": 600.0, "soil_moisture_index": 0.7, "soil_quality_index": 0.5}


@pytest.fixture(scope="module")
def fit(spark, sf0001):
    return catalog.enriched_fit(spark, sf0001)


def _messages(spark, payloads):
    """Made-up messages with the given payloads."""
    now = dt.datetime(2026, 1, 24, 10, 59, 59, tzinfo=dt.timezone.utc)
    values = [p if isinstance(p, bytes) or p is None else (p if isinstance(p, str) else json.dumps(p)).encode() for p in payloads]
    return spark.createDataFrame([(0, i, now, None, v) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_each_rejected_reading_tells_its_reason(spark):
    without = {k: v for k, v in GOOD.items() if k != "area"}
    cases = [
        (GOOD, None), (GOOD | {"crop": None}, None),
        (None, "no payload"), ("", "broken"), ("[1]", "broken"), (json.dumps(GOOD)[:-3], "broken"), (json.dumps(GOOD) + "{}", "broken"), (b"\xff{}", "broken"),
        ({}, ",".join(READING_MEASURES)), (without | {"Area": 1.0}, "area"), (GOOD | {"year": 2019.5, "soil_quality_index": "0.5"}, "year,soil_quality_index"),
        (GOOD | {"annual_rainfall": float("nan")}, "annual_rainfall"), (GOOD | {"production": None, "kharif_rainfall": "NaN"}, "production,kharif_rainfall"),
    ]
    messages = _messages(spark, [p for p, _ in cases])
    got = {r["msg_offset"]: r for r in rejected_readings(messages).collect()}
    assert {i: r["reason"] for i, r in got.items()} == {i: why for i, (_, why) in enumerate(cases) if why}
    sent = {r["msg_offset"]: r for r in messages.collect()}
    assert all(tuple(r)[:5] == tuple(sent[i]) for i, r in got.items())


def test_every_message_is_rejected_or_scored(spark, odd):
    messages = catalog.table(spark, odd, "field_readings")
    place = ["msg_partition", "msg_offset"]
    valid = check_readings(parse_readings(messages, keep=place), observe=False).select(place)
    both = valid.union(rejected_readings(messages).select(place))
    assert sorted(both.collect()) == sorted(messages.select(place).collect())


def _hourly(spark, model, messages, files, per_batch):
    topic = Topic.folder(fresh_path(spark, "test-readings"))
    append_messages(messages.repartition(files), topic)
    path = fresh_path(spark, "test-hourly")
    stream = read_topic_stream(spark, topic, "earliest", per_batch)
    start_hourly(model, stream, path, fresh_path(spark, "test-ckpt"), {"availableNow": True}).awaitTermination(300)
    return {(r["hour_start"], r["crop"]): (r["readings"], r["mean_prediction"]) for r in hourly_predictions(spark, path).collect()}


def test_hours_are_the_same_for_any_order_and_batches(spark, fit, sf0001):
    messages = catalog.table(spark, sf0001, "field_readings")
    model = load_model(spark, fit.path)
    sums = defaultdict(list)
    for r in score(model, check_readings(parse_readings(messages, keep=["msg_time"]), observe=False)).collect():
        sums[r["msg_time"].replace(minute=0, second=0, microsecond=0), r["crop"]].append(r["prediction"])
    want = {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in sums.items()}
    assert _hourly(spark, model, messages, 1, 1) == want
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off
    try:
        assert _hourly(spark, model, messages.orderBy("value"), 5, 2) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_rainfall_is_filled_in_and_nothing_else(spark, fit):
    gone = {k: v for k, v in GOOD.items() if k != "annual_rainfall"}
    cases = [
        (GOOD, False), (gone, True), (GOOD | {"kharif_rainfall": None}, True), (GOOD | {"kharif_rainfall": float("nan")}, True),
        (gone | {"Annual_rainfall": 5.0, "crop": "QUINOA"}, True), (gone | {"crop": None, "kharif_rainfall": None}, True),
        (GOOD | {"annual_rainfall": "900"}, None), (GOOD | {"kharif_rainfall": "NaN"}, None), (gone | {"area": None}, None), (GOOD | {"kharif_rainfall": [1]}, None), ("{", None),
    ]
    usual = usual_rainfall(fit.train)
    messages = _messages(spark, [p for p, _ in cases])
    got = {r["msg_offset"]: r for r in score_completed(load_model(spark, fit.path), messages, usual).collect()}
    assert {i: r["completed"] for i, r in got.items()} == {i: c for i, (_, c) in enumerate(cases) if c is not None}
    train = fit.train.toPandas()
    rice, every = train[train.crop == "RICE"].annual_rainfall.mean(), train.annual_rainfall.mean()
    assert [got[i]["annual_rainfall"] for i in (1, 4, 5)] == pytest.approx([rice, every, every])
    assert got[3]["annual_rainfall"] == 900 and got[3]["kharif_rainfall"] == pytest.approx(train[train.crop == "RICE"].kharif_rainfall.mean())
    scored = score_readings(load_model(spark, fit.path), messages, observe=False).collect()
    assert [got[0]["prediction"]] == [r["prediction"] for r in scored]


def _drain(query):
    assert query.awaitTermination(300)


def test_retries_are_stored_once_across_restarts(spark, sf0001):
    messages = catalog.table(spark, sf0001, "field_readings")
    topic = Topic.folder(fresh_path(spark, "test-readings"))
    path, checkpoint = fresh_path(spark, "test-distinct"), fresh_path(spark, "test-ckpt")
    want = sorted(map(repr, distinct_readings(messages).collect()))
    assert len(want) == len({r["value"] for r in check_readings(parse_readings(messages, keep=["value"]), observe=False).collect()})
    for _ in range(2):  # the second time every message comes again
        append_messages(messages.repartition(3), topic)
        stream = distinct_readings(read_topic_stream(spark, topic, "earliest", 1))
        _drain(stream_to_table(stream, path, checkpoint, {"availableNow": True}))
        assert sorted(map(repr, spark.read.schema(stream.schema).parquet(path).collect())) == want


def test_daily_models_parse_each_message_once(spark, sf0001, monkeypatch):
    """A day's model is that of all messages so far, also if a crop's keys come later (made-up days)."""
    history = catalog.table(spark, sf0001, "crop_topic")
    text = F.col("value").cast("string")
    first = F.col("msg_offset") % 3 == 0
    day = F.when(first, F.timestamp_seconds(F.lit(86_400 * 2 - 1))).when(F.col("msg_offset") % 3 == 1, F.timestamp_seconds(F.lit(86_400 * 2)))
    value = F.when(first, F.regexp_replace(text, '"wheat_', '"other_wheat')).otherwise(text).cast("binary")
    # the last day has no crop at all
    history = history.withColumn("msg_time", F.coalesce(day, F.timestamp_seconds(F.lit(86_400 * 3))))
    history = history.withColumn("value", F.when(F.col("msg_offset") % 3 == 2, F.lit("{}").cast("binary")).otherwise(value))
    parsed = []
    families = jobs.history_families
    monkeypatch.setattr(jobs, "history_families", lambda messages: parsed.append(messages.count()) or families(messages))
    models = dict(catalog.daily_models(spark, sf0001, history))
    assert sum(parsed) == history.count()
    assert list(models) == [dt.date(1970, 1, d) for d in (2, 3, 4)]
    for at, model in models.items():
        fit = catalog.fit_history(spark, sf0001, history.where(F.col("msg_time") < F.timestamp_seconds(F.lit(86_400 * at.day))))
        assert model.stages[0].labels == fit.model.stages[0].labels
        assert list(model.stages[-1].coefficients) == pytest.approx(list(fit.model.stages[-1].coefficients), rel=1e-6)


def test_readings_follow_the_models_of_their_days(spark, fit, sf0001):
    other = fit_yield_model(fit.train.withColumn("yield", F.col("yield") + 1000), fit.features)
    index, path, checkpoint = fresh_path(spark, "test-index"), fresh_path(spark, "test-followed"), fresh_path(spark, "test-ckpt")
    topic = Topic.folder(fresh_path(spark, "test-readings"))

    def send(offset, *days):
        # made-up readings, equal but for their day
        rows = [(0, offset + i, dt.datetime(2026, 1, d, 0, 0, tzinfo=dt.timezone.utc), None, json.dumps(GOOD).encode()) for i, d in enumerate(days)]
        append_messages(spark.createDataFrame(rows, TOPIC_SCHEMA), topic)
        _drain(start_following(read_topic_stream(spark, topic, "earliest"), index, path, checkpoint, {"availableNow": True}))
        return {r["msg_offset"]: (r["model_day"] and r["model_day"].day, r["prediction"]) for r in followed_predictions(spark, path).collect()}

    assert send(0, 5) == {0: (None, None)}  # no model yet
    add_model(spark, fit.model, dt.date(2026, 1, 5), index)
    got = send(1, 5, 6)
    assert got[1] == (None, None) and got[2][0] == 5
    add_model(spark, other, dt.date(2026, 1, 8), index)
    got = send(3, 6, 8, 9)  # the first of them is late
    assert got[3] == got[4] == got[2]
    assert got[5] == (8, pytest.approx(got[2][1] + 1000))


def test_a_topic_is_continued_without_repeating_offsets(spark, sf0001):
    topic = Topic.folder(fresh_path(spark, "test-topic"))
    history = catalog.table(spark, sf0001, "crop_topic")
    append_messages(history, topic)
    wide = catalog.table(spark, sf0001, "crop_stats").repartition(3)
    with pytest.raises(ValueError):
        publish_json(wide, topic)
    for _ in range(2):
        publish_json(wide, topic, nulls_as_empty=True, fresh=False)
    messages = read_topic(spark, topic)
    assert messages.count() == history.count() + 2 * wide.count() == messages.select("msg_partition", "msg_offset").distinct().count()


def test_refresh_of_a_topic_without_new_rows_equals_training_on_it(spark, sf0001):
    topic = Topic.folder(fresh_path(spark, "test-topic"))
    append_messages(catalog.table(spark, sf0001, "crop_topic"), topic)
    nothing = catalog.table(spark, sf0001, "crop_stats").limit(0)
    rain = catalog.table(spark, sf0001, "rainfall_monthly")
    done = jobs.full_refresh(spark, nothing, rain, None, history=topic, append=True)
    assert tuple(done.metrics.first()) == pytest.approx(tuple(catalog.train_enriched(spark, sf0001).first()))
