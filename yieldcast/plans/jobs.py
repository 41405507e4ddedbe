"""The jobs of the daily refresh, each a composition of the operators.

    crop file ─► history topic ─► long rows ─► enriched rows ─► model ─► scoring stream
                                              ▲
                                rainfall file ┘

Every job that produces a table writes it as one Parquet dataset and reads
it back, so later stages start from stored data (short lineage, and a lost
executor costs a re-read rather than a re-parse of the topic).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.functions.columns import lenient_int
from yieldcast.operators.enrich import enrich, normalize_state, rainfall_seasonal
from yieldcast.operators.model import (
    BASELINE_FEATURES,
    ENRICHED_FEATURES,
    Fit,
    error_metrics,
    fit_yield_model,
    load_model,
    save_model,
    score,
    split_train_test,
    with_split,
)
from yieldcast.operators.partitioning import spread
from yieldcast.operators.payloads import keep_parsed, key_inventory, parse_text_fields
from yieldcast.operators.reshape import (
    AREA_SUFFIX,
    ID_FIELDS,
    PRODUCTION_SUFFIX,
    YIELD_SUFFIX,
    CropColumns,
    Family,
    drop_incomplete,
    keep_positive,
    unpivot_families,
    usable_families,
)
from yieldcast.sources.tables import read_table, write_table
from yieldcast.sources.topic import Topic, publish_json, read_topic
from yieldcast.streaming.scoring import ScoringQueries, start_scoring
from yieldcast.workspace import fresh_path


def history_families(messages: DataFrame) -> list[Family]:
    """The complete crop families named by the keys of any history message.

    One light pass that reads only the keys; its result (the key names) is
    the schema of the reshape. Only keys with a family suffix reach the
    Spark driver, so stray keys in the messages cannot grow what is
    collected. Raises when no family is complete.
    """
    text = spread(messages.select(F.col("value").cast("string").alias("json")))
    keys = key_inventory(text).filter(
        F.col("key").endswith(AREA_SUFFIX)
        | F.col("key").endswith(PRODUCTION_SUFFIX)
        | F.col("key").endswith(YIELD_SUFFIX)
    )
    return usable_families([r["key"] for r in keys.collect()])


def history_fields(messages: DataFrame, families: list[Family], extra: Sequence[str] = (),
                   keep: Sequence[str] = ()) -> tuple[DataFrame, list[CropColumns]]:
    """Each history message's identifying, ``extra`` and family fields as text, from
    one parse, and which columns hold which crop. Measures are named by position,
    as two keys may differ only in case. Other payloads give nulls."""
    ids = [*extra, *(source for source, _ in ID_FIELDS)]
    keys = [c for f in families for c in (f.area_column, f.production_column, f.yield_column)]
    measures = [f"measure_{i}" for i in range(len(keys))]
    fields = parse_text_fields(messages, F.col("value").cast("string"), [*ids, *keys], keep, [*ids, *measures])
    return fields, [CropColumns(f.crop, *measures[3 * i : 3 * i + 3]) for i, f in enumerate(families)]


def crop_long_from_messages(messages: DataFrame, families: list[Family] | None = None) -> DataFrame:
    """History messages (a ``value`` column of JSON bytes) to long crop rows.

    Keys are gathered over all messages first; then each message is parsed
    once into just the identifying and family fields and unpivoted with
    generated code. Non-object payloads give nothing; bad numbers become null
    and their row is dropped; repeated messages give repeated rows.
    """
    families = families if families is not None else history_families(messages)
    fields, crops = history_fields(spread(messages.select("value")), families)
    return drop_incomplete(unpivot_families(fields, crops, typed=True))


def newest_records(messages: DataFrame, families: list[Family]) -> tuple[DataFrame, list[CropColumns]]:
    """The fields of the newest history message of each district code and year.

    The newest has the latest ``msg_time``, then the highest partition and offset.
    Messages without a district code or a readable year are left out.
    """
    sent = ["msg_time", "msg_partition", "msg_offset"]
    fields, crops = history_fields(messages, families, ["dist_code"], sent)
    names = [c for c in fields.columns if c not in sent]
    dated = fields.withColumn("_year", lenient_int("year"))
    known = keep_parsed(dated, F.col("dist_code").isNotNull() & F.col("_year").isNotNull(), dated.columns)
    newest = known.groupBy(F.col("dist_code").alias("_code"), "_year").agg(F.max_by(F.struct(*names), F.struct(*sent)).alias("_d"))
    return newest.select("_d.*"), crops


def current_crop_long(messages: DataFrame, families: list[Family] | None = None) -> DataFrame:
    """Long crop rows of the newest history message of each district code and year.

    Repeated runs of the topic then count once: the newest message replaces older
    ones whole (see :func:`newest_records`).
    """
    families = families if families is not None else history_families(messages)
    records, crops = newest_records(messages, families)
    return drop_incomplete(unpivot_families(records, crops, typed=True, keep=["dist_code"]))


def crop_long_from_wide(wide: DataFrame) -> DataFrame:
    """The wide crop file straight to long crop rows, by its header."""
    return drop_incomplete(unpivot_families(wide, typed=True))


def build_crop_long(messages: DataFrame, path: str, families: list[Family] | None = None) -> DataFrame:
    """Writes the long rows of all history messages to ``path``, replacing
    any earlier table, and returns the stored table. Fails, before writing,
    when no message names a complete crop family.

    Pass ``families`` when the messages' keys are known in advance (a topic
    just published from a file with that header) to skip the key pass.
    """
    spark = messages.sparkSession
    write_table(crop_long_from_messages(messages, families), path)
    return read_table(spark, path)


def build_crop_enriched(crop_long: DataFrame, rain_raw: DataFrame, path: str) -> DataFrame:
    """Joins long rows to seasonal rainfall, adds the soil indices, drops
    incomplete rows, writes the result to ``path`` (replacing any earlier
    table) and returns the stored table."""
    spark = crop_long.sparkSession
    write_table(enrich(normalize_state(crop_long), rainfall_seasonal(rain_raw)), path)
    return read_table(spark, path)


def stored_split(rows: DataFrame, path: str | None) -> tuple[DataFrame, DataFrame]:
    """Training and test rows by the keyed hash. With ``path`` the rows are
    written once with ``is_train`` and both sides read back from there, so
    the hash is computed once per row instead of once per pass over it."""
    if path is None:
        return split_train_test(rows)
    write_table(with_split(rows), path)
    stored = read_table(rows.sparkSession, path)
    return (
        stored.filter(F.col("is_train")).drop("is_train"),
        stored.filter(~F.col("is_train")).drop("is_train"),
    )


def train_enriched(enriched: DataFrame, model_path: str | None = None,
                   features: list[str] = ENRICHED_FEATURES, split_path: str | None = None) -> Fit:
    """The eight-feature model over rows with positive yield, trained on the
    hashed 80% and saved (when ``model_path`` is given) as fitted: no refit.
    ``split_path`` stores the split first (see :func:`stored_split`)."""
    train, test = stored_split(keep_positive(enriched), split_path)
    model = fit_yield_model(train, features, unseen="keep")
    if model_path:
        save_model(model, model_path)
    return Fit(model, train, test, list(features), model_path)


def promote_if_better(fit: Fit, path: str) -> DataFrame:
    """Replaces the model stored at ``path`` only if the new fit predicts its held-out rows better.

    Returns one row: ``test_rows``, ``old_rmse``, ``new_rmse`` and ``replaced``. Without a
    stored model ``old_rmse`` is null and the new one is stored. A crop that a model has
    not seen gets its extra index.
    """
    spark = fit.test.sparkSession
    try:
        stored = load_model(spark, path)
    except AnalysisException:  # nothing is stored there yet
        stored = None
    errors = {name: score(model, fit.test).agg(*error_metrics()).first()["rmse"] if model else None for name, model in (("old", stored), ("new", fit.model))}
    better = stored is None or (errors["new"] is not None and errors["new"] < errors["old"])
    if better:
        save_model(fit.model, path)
    row = (fit.test.count(), errors["old"], errors["new"], better)
    return spark.createDataFrame([row], "test_rows bigint, old_rmse double, new_rmse double, replaced boolean")


def train_baseline(crop_long: DataFrame, model_path: str | None = None,
                   features: list[str] = BASELINE_FEATURES, split_path: str | None = None) -> Fit:
    """The four-feature model over all long rows (no label filter), where a
    held-out crop unseen in training fails scoring."""
    train, test = stored_split(crop_long, split_path)
    model = fit_yield_model(train, features, unseen="error")
    if model_path:
        save_model(model, model_path)
    return Fit(model, train, test, list(features), model_path)


@dataclass(frozen=True)
class RefreshLayout:
    """Where one refresh puts its topic, tables, model and stream outputs."""

    root: str

    @property
    def crop_long(self) -> str:
        return f"{self.root}/crop_long"

    @property
    def crop_enriched(self) -> str:
        return f"{self.root}/crop_enriched"

    @property
    def split(self) -> str:
        return f"{self.root}/split"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/predictions"

    def console_checkpoint(self, run: str) -> str:
        return f"{self.root}/checkpoints/console-{run}"

    def history_topic(self, run: str) -> Topic:
        return Topic.folder(f"{self.root}/topics/history-{run}")


@dataclass
class Refresh:
    """What a refresh produced."""

    crop_long: DataFrame
    crop_enriched: DataFrame
    fit: Fit
    metrics: DataFrame
    scoring: ScoringQueries | None


def full_refresh(
    spark: SparkSession,
    crop_wide: DataFrame,
    rain_raw: DataFrame,
    readings: Topic | None,
    layout: RefreshLayout | None = None,
    history: Topic | None = None,
    trigger: dict | None = None,
    starting: str = "latest",
    console: bool = True,
    running: ScoringQueries | None = None,
    max_per_trigger: int | None = None,
    append: bool = False,
) -> Refresh:
    """The daily refresh: publish the crop file to a new history topic,
    rebuild the long and enriched tables from it, retrain and save the
    model, then (re)start the scoring stream over ``readings``.

    With ``append`` the ``history`` topic may hold earlier runs: the crop file is
    added after them and the tables are rebuilt from the whole topic, where
    every copy counts and crop families come from old and new messages alike.

    ``running`` is the scoring stream of an earlier refresh; it is stopped
    once the new model is saved, and the new stream resumes from the same
    checkpoint when ``layout`` is the same. ``max_per_trigger`` bounds a
    micro-batch, and with it what the console brings to the Spark driver."""
    layout = layout or RefreshLayout(fresh_path(spark, "refresh"))
    run_id = uuid.uuid4().hex
    topic = history or layout.history_topic(run_id)
    publish_json(crop_wide, topic, nulls_as_empty=True, fresh=not append)
    # on a new topic every message carries every column of the file as a key
    families = None if append else usable_families(crop_wide.columns)
    long_rows = build_crop_long(read_topic(spark, topic), layout.crop_long, families)
    enriched = build_crop_enriched(long_rows, rain_raw, layout.crop_enriched)
    fit = train_enriched(enriched, layout.model, split_path=layout.split)
    metrics = fit.metrics()
    scoring = None
    if running is not None:
        running.stop()
    if readings is not None:
        scoring = start_scoring(
            spark,
            layout.model,
            readings,
            layout.predictions,
            layout.checkpoint,
            console_checkpoint=layout.console_checkpoint(run_id),
            starting=starting,
            trigger=trigger,
            console=console,
            max_per_trigger=max_per_trigger,
        )
    return Refresh(long_rows, enriched, fit, metrics, scoring)
