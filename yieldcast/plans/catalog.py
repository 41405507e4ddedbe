"""Ready-made queries over a folder of input tables.

The folder holds one Parquet dataset per input, named ``<table>.parquet``:

* ``crop_stats`` - the wide district crop file, every column text;
* ``crop_topic`` - the history topic: every crop-file message ever sent;
* ``rainfall_monthly`` - the monthly rainfall file, every column text;
* ``field_readings`` - the topic of live field observations.

Each function takes a session and that folder and returns a DataFrame. Jobs
that store tables or models put them in fresh folders under the session's
shared checkpoint folder (see :mod:`yieldcast.workspace`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.functions.columns import utc_day
from yieldcast.operators import enrich as en
from yieldcast.operators import model as md
from yieldcast.operators import payloads as pl
from yieldcast.operators import reshape as rs
from yieldcast.operators.forecast import backtest, forecast_next
from yieldcast.operators.spellings import match_states
from yieldcast.plans import jobs, revisions
from yieldcast.sources.csv import plain_headers
from yieldcast.sources.tables import read_table, write_table
from yieldcast.sources.topic import Topic, publish_json, read_topic
from yieldcast.streaming.scoring import check_readings, score_readings
from yieldcast.workspace import fresh_path

LONG_COLUMNS = rs.LONG_COLUMNS


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "crop_topic")


def _rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.rainfall_seasonal(table(spark, tables_dir, "rainfall_monthly"))


def _long_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.crop_long_from_messages(_history(spark, tables_dir))


# ---------------------------------------------------------------- reshape


def crop_header_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``*_area_1000_ha`` column of the crop file, its crop name, and
    whether the family has production and yield columns too."""
    fams = rs.header_families(table(spark, tables_dir, "crop_stats").columns)
    rows = [(f.area_column, f.crop, f.usable) for f in fams]
    return spark.createDataFrame(rows, "area_column string, crop string, usable boolean")


def unpivot_crop_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per crop-file row and usable family, before any cast."""
    return rs.unpivot_families(table(spark, tables_dir, "crop_stats"))


def cast_crop_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivoted crop text cast leniently; bad text is null, no row dropped."""
    return rs.cast_crop_long(rs.unpivot_families(table(spark, tables_dir, "crop_stats")))


def build_crop_long_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long crop rows straight from the wide crop file."""
    return jobs.crop_long_from_wide(table(spark, tables_dir, "crop_stats"))


def preview_crop_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten long crop rows from the history topic, in no order."""
    return rs.preview(_long_from_history(spark, tables_dir), 10)


def crop_yield_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long history rows whose yield is off from 1000 x production / area by
    more than a factor of two: unit slips and hundredfold yields."""
    return rs.yield_inconsistencies(_long_from_history(spark, tables_dir))


# --------------------------------------------------------------- payloads


def decode_history_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history message's bytes as UTF-8 text."""
    msgs = _history(spark, tables_dir).select("msg_partition", "msg_offset", "value")
    return pl.decode_payload(msgs, "value", "json")


def history_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct top-level key of the history messages' JSON objects."""
    return pl.key_inventory(decode_history_payloads(spark, tables_dir), "json")


def parse_history_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History messages as one text column per key seen, sorted by name."""
    return pl.parse_json_inferred(decode_history_payloads(spark, tables_dir), "json")


def parse_readings_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field readings parsed against the fixed eight-field schema."""
    msgs = table(spark, tables_dir, "field_readings")
    decoded = pl.decode_payload(msgs.select("msg_partition", "msg_offset", "value"))
    return pl.parse_json_typed(decoded, pl.READING_SCHEMA, "json", keep=["msg_partition", "msg_offset"])


def count_invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many field readings the scoring drops as invalid, and keeps."""
    parsed = pl.parse_readings(table(spark, tables_dir, "field_readings"))
    return parsed.agg(
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_messages"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_messages"),
    )


# ------------------------------------------------------ rainfall and join


def rainfall_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rainfall file cleaned to state, year, monsoon months and totals."""
    return _rain(spark, tables_dir)


def normalize_state_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw state spelling of both files and the join key it maps to."""
    return en.state_spellings(table(spark, tables_dir, "crop_stats"), table(spark, tables_dir, "rainfall_monthly"))


def state_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state key and which of the two files has it."""
    return en.state_match(table(spark, tables_dir, "crop_stats"), table(spark, tables_dir, "rainfall_monthly"))


def match_state_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state of the crop file and the rainfall state it means, however spelled."""
    return match_states(table(spark, tables_dir, "crop_stats"), table(spark, tables_dir, "rainfall_monthly"))


def fill_rainfall_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainfall of every state and year, with marked estimates for missing months and years."""
    return en.fill_rainfall_gaps(_rain(spark, tables_dir))


def yield_monsoon_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each district, year and crop of the crop file: yield and the
    state's monsoon rainfall (null where the state-year has no rainfall)."""
    crops = en.normalize_state(jobs.crop_long_from_wide(table(spark, tables_dir, "crop_stats")))
    joined = en.join_rainfall(crops, _rain(spark, tables_dir), how="left")
    return joined.select("state", "district", "year", "crop", "yield", "kharif_rainfall")


def join_rainfall_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long history rows left-joined to seasonal rainfall on state and year."""
    crops = en.normalize_state(_long_from_history(spark, tables_dir))
    return en.join_rainfall(crops, _rain(spark, tables_dir), how="left")


def unmatched_rainfall_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long history rows whose state and year have no rainfall row."""
    crops = en.normalize_state(_long_from_history(spark, tables_dir))
    return en.unmatched_rainfall(crops, _rain(spark, tables_dir)).select(*LONG_COLUMNS)


def rainfall_state_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state of the history rows: crop years with and without rainfall."""
    crops = en.normalize_state(_long_from_history(spark, tables_dir))
    return en.rainfall_coverage(crops, _rain(spark, tables_dir))


def soil_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two soil indices of every joined row, before incomplete rows go."""
    joined = join_rainfall_left(spark, tables_dir)
    return en.with_soil_indices(joined).select(
        "state", "district", "year", "crop", "soil_moisture_index", "soil_quality_index"
    )


# ------------------------------------------------------- stored tables


def build_crop_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long crop rows of every history message, stored as a Parquet table."""
    return jobs.build_crop_long(_history(spark, tables_dir), fresh_path(spark, "crop_long"))


def current_crop_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long crop rows of the newest message per district and year, stored as one
    table, so that repeated runs of the topic no longer multiply the rows."""
    path = fresh_path(spark, "crop_current")
    write_table(jobs.current_crop_long(_history(spark, tables_dir)), path)
    return read_table(spark, path)


def merge_crop_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current and superseded figures of each district, year and crop, from
    the history topic's daily runs merged one by one into a stored table."""
    path = fresh_path(spark, "crop_versions")
    revisions.merge_runs(_history(spark, tables_dir), path)
    return revisions.crop_versions(spark, path)


def monsoon_yield_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and crop, the yield that a millimetre of monsoon rain adds at a constant trend."""
    return en.monsoon_effect(rs.keep_positive(build_crop_enriched_from_csv(spark, tables_dir)))


def _enriched_path(spark: SparkSession, tables_dir: str, messages: DataFrame | None = None,
                   families: list[rs.Family] | None = None) -> str:
    msgs = messages if messages is not None else _history(spark, tables_dir)
    long_rows = jobs.build_crop_long(msgs, fresh_path(spark, "crop_long"), families)
    rain_raw = table(spark, tables_dir, "rainfall_monthly")
    path = fresh_path(spark, "crop_enriched")
    jobs.build_crop_enriched(long_rows, rain_raw, path)
    return path


def _enriched_table(spark: SparkSession, tables_dir: str, messages: DataFrame | None = None,
                    families: list[rs.Family] | None = None) -> DataFrame:
    return read_table(spark, _enriched_path(spark, tables_dir, messages, families))


def build_crop_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows (rainfall, soil indices, complete rows only), stored."""
    return _enriched_table(spark, tables_dir)


def _published_history(spark: SparkSession, tables_dir: str) -> Topic:
    topic = Topic.folder(fresh_path(spark, "history-topic"))
    publish_json(table(spark, tables_dir, "crop_stats"), topic, nulls_as_empty=True, fresh=True)
    return topic


def publish_crop_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every crop-file row to a new history topic as one keyless
    JSON message and returns the messages' text."""
    topic = _published_history(spark, tables_dir)
    return read_topic(spark, topic).select(F.col("value").cast("string").alias("value"))


def build_crop_enriched_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table as the daily refresh builds it: from the crop file
    published once to a new topic."""
    topic = _published_history(spark, tables_dir)
    # every published message carries every column of the crop file as a key
    families = rs.usable_families(table(spark, tables_dir, "crop_stats").columns)
    return _enriched_table(spark, tables_dir, read_topic(spark, topic), families)


def overwrite_crop_long_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes long rows from the crop file, then replaces them with the long
    rows of the history topic at the same path, and reads the path."""
    path = fresh_path(spark, "crop_long")
    write_table(jobs.crop_long_from_wide(table(spark, tables_dir, "crop_stats")), path)
    write_table(_long_from_history(spark, tables_dir), path)
    return read_table(spark, path)


def keep_positive_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows with yield above zero: the enriched model's input."""
    return rs.keep_positive(_enriched_table(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-yield enriched rows marked training or test by keyed hash."""
    return md.with_split(keep_positive_yield(spark, tables_dir))


# ------------------------------------------------------------------ model


def enriched_fit(spark: SparkSession, tables_dir: str, save: bool = True) -> md.Fit:
    """Trains the enriched model from the history topic and rainfall file."""
    path = fresh_path(spark, "model-enriched") if save else None
    return jobs.train_enriched(_enriched_table(spark, tables_dir), path, split_path=fresh_path(spark, "split"))


def fit_history(spark: SparkSession, tables_dir: str, messages: DataFrame) -> md.Fit | None:
    """The enriched model of some history messages; None if they give no training rows."""
    try:
        families = jobs.history_families(messages)
    except ValueError:  # no message names a whole crop family
        return None
    rows = rs.keep_positive(_enriched_table(spark, tables_dir, messages, families))
    if md.with_split(rows).where("is_train").isEmpty():
        return None
    return jobs.train_enriched(rows, split_path=fresh_path(spark, "split"))


def daily_models(spark: SparkSession, tables_dir: str, messages: DataFrame) -> Iterator[tuple[dt.date, PipelineModel]]:
    """For each UTC day of the history messages, the enriched model of all messages up to its end.

    A message gives rows only for crops of which it has all measures itself, so later
    messages don't change its rows: each day's are parsed, enriched and stored once, and
    every later model reads them from there. Days without training rows so far are left out.
    """
    dated = messages.withColumn("day", utc_day("msg_time"))
    paths: list[str] = []
    for day in sorted(row["day"] for row in dated.select("day").distinct().collect()):
        sent = dated.where(F.col("day") == F.lit(day)).drop("day")
        try:
            families = jobs.history_families(sent)
        except ValueError:  # no message of the day names a whole crop family
            families = None
        if families:
            paths.append(fresh_path(spark, "split"))
            write_table(md.with_split(rs.keep_positive(_enriched_table(spark, tables_dir, sent, families))), paths[-1])
        train = spark.read.parquet(*paths).where("is_train") if paths else None
        if train and not train.isEmpty():
            yield day, md.fit_yield_model(train, md.ENRICHED_FEATURES, unseen="keep")


def train_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE, MAE and R² of the enriched model, which is saved."""
    return enriched_fit(spark, tables_dir).metrics()


def backtest_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error of each year's forecast by a model of all earlier years, without production."""
    return backtest(rs.keep_positive(build_crop_enriched_from_csv(spark, tables_dir)))


def forecast_next_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yield each district and crop can expect next season under normal rainfall."""
    return forecast_next(rs.keep_positive(build_crop_enriched_from_csv(spark, tables_dir)), _rain(spark, tables_dir))


def promote_better_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the model of all runs but the newest, retrains with that run too, and
    replaces the stored model only if the new one predicts held-out rows better."""
    messages = _history(spark, tables_dir)
    newest = messages.agg(F.max(utc_day("msg_time"))).first()[0]
    path = fresh_path(spark, "model-promoted")
    earlier = fit_history(spark, tables_dir, messages.where(utc_day("msg_time") < F.lit(newest)))
    if earlier:
        md.save_model(earlier.model, path)
    return jobs.promote_if_better(enriched_fit(spark, tables_dir, save=False), path)


def _features(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The enriched model's feature stages and the training rows they were fitted on."""
    rows = rs.keep_positive(_enriched_table(spark, tables_dir))
    train, _ = jobs.stored_split(rows, fresh_path(spark, "split"))
    return md.fit_features(train, md.ENRICHED_FEATURES), train


def crop_index_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's crop numbering over enriched training rows."""
    return md.crop_index_table(spark, _features(spark, tables_dir)[0])


def enriched_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's eight model features as one ordered array."""
    rows = md.feature_arrays(*_features(spark, tables_dir))
    return rows.select("state", "district", "year", "crop", "yield", "features")


def feature_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mean and sample standard deviation of each model feature."""
    return md.feature_statistics(spark, _features(spark, tables_dir)[0], md.ENRICHED_FEATURES)


def standardized_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's features scaled by the training statistics."""
    rows = md.feature_arrays(*_features(spark, tables_dir), scaled=True)
    return rows.select("state", "district", "year", "crop", "yield", "scaled")


def enriched_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched model's weight per standardised feature and intercept."""
    return md.coefficients(spark, enriched_fit(spark, tables_dir, save=False).model, md.ENRICHED_FEATURES)


def enriched_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out enriched rows scored by the enriched model."""
    fit = enriched_fit(spark, tables_dir, save=False)
    return fit.predictions().select("state", "district", "year", "crop", "yield", "prediction")


def enriched_error_by_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the enriched model per crop: rows, RMSE, MAE and mean
    yield, to see which crops the shared crop-rank slope serves poorly."""
    return md.evaluate_by(enriched_fit(spark, tables_dir, save=False).predictions(), "crop")


def preview_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten held-out rows with crop, yield and prediction, in no order."""
    return rs.preview(enriched_test_predictions(spark, tables_dir), 10, ["crop", "yield", "prediction"])


def baseline_fit(spark: SparkSession, tables_dir: str, save: bool = True) -> md.Fit:
    """Trains the four-feature model on the stored long rows."""
    long_rows = build_crop_long(spark, tables_dir)
    path = fresh_path(spark, "model-baseline") if save else None
    return jobs.train_baseline(long_rows, path, split_path=fresh_path(spark, "split"))


def train_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out long rows scored by the saved baseline model."""
    return baseline_fit(spark, tables_dir).predictions().select(*LONG_COLUMNS, "prediction")


def baseline_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline model's weight per standardised feature and intercept."""
    return md.coefficients(spark, baseline_fit(spark, tables_dir, save=False).model, md.BASELINE_FEATURES)


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the enriched model, loads it in a separate session and scores
    the held-out rows there."""
    enriched_path = _enriched_path(spark, tables_dir)
    model_path = fresh_path(spark, "model-enriched")
    jobs.train_enriched(read_table(spark, enriched_path), model_path, split_path=fresh_path(spark, "split"))
    other = spark.newSession()
    loaded = md.load_model(other, model_path)
    _, test = md.split_train_test(rs.keep_positive(read_table(other, enriched_path)))
    return md.score(loaded, test).select("state", "district", "year", "crop", "yield", "prediction")


def batch_score_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field readings scored as a bounded table with the saved enriched model."""
    fit = enriched_fit(spark, tables_dir)
    model = md.load_model(spark, fit.path)
    return score_readings(model, table(spark, tables_dir, "field_readings"), observe=False)


def reading_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's valid readings against the enriched model's training rows, feature by feature."""
    fit = enriched_fit(spark, tables_dir, save=False)
    parsed = pl.parse_readings(table(spark, tables_dir, "field_readings"), keep=["msg_time"])
    return md.feature_drift(fit.model, fit.train, check_readings(parsed, observe=False), utc_day("msg_time"))


def enrich_files(crop_file: DataFrame, rainfall_file: DataFrame) -> DataFrame:
    """The enriched rows of a crop and a rainfall file as published, under
    headers such as 'State Name', 'RICE AREA (1000 ha)' and 'States/UTs'. An empty crop
    cell is empty text, as in the messages of a published file."""
    spark = crop_file.sparkSession
    long_path = fresh_path(spark, "crop_long")
    write_table(jobs.crop_long_from_wide(plain_headers(crop_file).fillna("")), long_path)
    long_rows = read_table(spark, long_path)
    return jobs.build_crop_enriched(long_rows, plain_headers(rainfall_file), fresh_path(spark, "crop_enriched"))
