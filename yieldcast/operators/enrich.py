"""Rainfall cleaning, the crop-rainfall join and the synthetic soil indices.

Rainfall is one row per state and year, so it stays small however large the
crop history grows. The joins below are plain equi-joins without hints:
Spark broadcasts the rainfall side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-plans at
run time from the real shuffle sizes, otherwise it sort-merge joins (and
splits skewed crop partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.functions.columns import (
    KHARIF_MONTHS,
    keyed_uniform,
    lenient_double,
    lenient_int,
    normalize_key,
    seasonal_total,
    soil_moisture_index,
    soil_quality_index,
)

JOIN_KEYS = ["state", "year"]
RAINFALL_COLUMNS = [*KHARIF_MONTHS, "annual_rainfall", "kharif_rainfall"]
# Columns of the enriched table, in order: the model's inputs and its label.
ENRICHED_COLUMNS = [
    "state",
    "district",
    "year",
    "crop",
    "area",
    "production",
    "annual_rainfall",
    "kharif_rainfall",
    "soil_moisture_index",
    "soil_quality_index",
    "yield",
]
# Key of a crop row: the hash salts below are applied to these.
ROW_KEY = ["state", "district", "year", "crop"]
MOISTURE_SALT = "moisture"
QUALITY_SALT = "quality"


def rainfall_seasonal(raw: DataFrame) -> DataFrame:
    """The rainfall file cleaned to state, year, monsoon months, annual total
    and the monsoon total. No row is dropped and repeats are kept."""
    return raw.select(
        normalize_key("states_uts").alias("state"),
        lenient_int("year").alias("year"),
        *[lenient_double(m).alias(m) for m in KHARIF_MONTHS],
        lenient_double("annual").alias("annual_rainfall"),
    ).withColumn("kharif_rainfall", seasonal_total(KHARIF_MONTHS))


def fill_rainfall_gaps(rain: DataFrame, years_around: int = 5) -> DataFrame:
    """One row per state and year of the cleaned rainfall, with estimates for what is missing.

    Repeated rows are averaged. A missing value becomes the mean of the state's own
    values up to ``years_around`` years before and after; estimates never feed
    others. ``estimated`` names the estimated columns, joined by commas. The result
    can take the place of the cleaned rainfall in every join here.
    """
    measures = [*KHARIF_MONTHS, "annual_rainfall"]
    known = rain.where("year is not null").groupBy(*JOIN_KEYS).agg(*[F.avg(m).alias(m) for m in measures])
    years = known.agg(F.collect_set("year")).scalar()
    every = known.select("state").distinct().select("state", F.explode(years).alias("year"))
    near = Window.partitionBy("state").orderBy("year").rangeBetween(-years_around, years_around)
    around = every.join(known, JOIN_KEYS, "left").withColumns({f"_{m}": F.avg(m).over(near) for m in measures})
    named = F.concat_ws(",", *[F.when(F.col(m).isNull() & F.col(f"_{m}").isNotNull(), F.lit(m)) for m in measures])
    filled = around.select(*JOIN_KEYS, *[F.coalesce(m, f"_{m}").alias(m) for m in measures], named.alias("estimated"))
    return filled.select(*JOIN_KEYS, *measures, seasonal_total(KHARIF_MONTHS).alias("kharif_rainfall"), "estimated")


def normalize_state(crops: DataFrame) -> DataFrame:
    """Crop rows with ``state`` replaced by its join key."""
    return crops.withColumn("state", normalize_key("state"))


def join_rainfall(crops: DataFrame, rain: DataFrame, how: str = "left") -> DataFrame:
    """Equi-join of crop rows to rainfall rows on state and year, keys once.

    Repeated rainfall rows multiply crop rows; a null rainfall value does not
    stop a match. ``how="inner"`` keeps only matched rows.
    """
    return crops.join(rain.select(*JOIN_KEYS, *RAINFALL_COLUMNS), JOIN_KEYS, how)


def unmatched_rainfall(crops: DataFrame, rain: DataFrame) -> DataFrame:
    """Crop rows whose state and year have no rainfall row at all."""
    return crops.join(rain.select(*JOIN_KEYS), JOIN_KEYS, "left_anti")


def rainfall_coverage(crops: DataFrame, rain: DataFrame) -> DataFrame:
    """Per crop state: how many of its crop years have a rainfall row and
    how many do not. Both sides are first reduced to distinct state-years
    (combined map-side), so a state holding most rows stays one small group."""
    crop_years = crops.select(*JOIN_KEYS).distinct()
    rain_years = rain.select(*JOIN_KEYS).distinct().withColumn("_matched", F.lit(1))
    joined = crop_years.join(rain_years, JOIN_KEYS, "left")
    return joined.groupBy("state").agg(
        F.count("*").alias("crop_years"),
        F.count("_matched").alias("matched_years"),
        F.count(F.when(F.col("_matched").isNull(), 1)).alias("missing_years"),
    )


def with_soil_indices(joined: DataFrame, key: list[str] = ROW_KEY,
                      moisture_u: Column | None = None, quality_u: Column | None = None) -> DataFrame:
    """Adds soil_moisture_index and soil_quality_index from the rainfall
    columns and a number on [0, 1) per index. By default that number is a
    keyed hash of each row, so copies of a row and re-runs agree; pass
    ``F.rand()`` columns for fresh noise on every run."""
    mu = moisture_u if moisture_u is not None else keyed_uniform(MOISTURE_SALT, *key)
    qu = quality_u if quality_u is not None else keyed_uniform(QUALITY_SALT, *key)
    return joined.withColumn(
        "soil_moisture_index", soil_moisture_index("kharif_rainfall", mu)
    ).withColumn("soil_quality_index", soil_quality_index("annual_rainfall", qu))


def enrich(crops: DataFrame, rain: DataFrame) -> DataFrame:
    """Crop rows (state already normalised) joined to rainfall, with soil
    indices, projected to the enriched columns and without incomplete rows.

    Unmatched rows would have null rainfall and be dropped anyway, so the
    join is inner: the optimizer cannot remove a left join on its own here.
    """
    joined = join_rainfall(crops, rain, how="inner")
    given = [c for c in ENRICHED_COLUMNS if c in joined.columns]
    return with_soil_indices(joined.dropna(how="any", subset=given)).select(*ENRICHED_COLUMNS)


def state_spellings(crop_wide: DataFrame, rain_raw: DataFrame) -> DataFrame:
    """Each distinct raw state spelling of both files and its join key."""
    crops = crop_wide.select(F.lit("crops").alias("source"), F.col("state_name").alias("raw"))
    rain = rain_raw.select(F.lit("rainfall").alias("source"), F.col("states_uts").alias("raw"))
    return (
        crops.union(rain)
        .filter(F.col("raw").isNotNull())
        .distinct()
        .withColumn("state_key", normalize_key("raw"))
    )


def state_match(crop_wide: DataFrame, rain_raw: DataFrame) -> DataFrame:
    """Every state key and whether the crop file, the rainfall file or both have it."""
    spellings = state_spellings(crop_wide, rain_raw)
    return spellings.groupBy(F.col("state_key").alias("state")).agg(
        F.max(F.col("source") == "crops").alias("in_crops"),
        F.max(F.col("source") == "rainfall").alias("in_rainfall"),
    )


def monsoon_effect(enriched: DataFrame) -> DataFrame:
    """Per state and crop, the yield that a millimetre of monsoon rain adds.

    ``rain_effect`` and ``year_trend`` are the weights of a least-squares fit of
    yield on monsoon rainfall and year within the group, from its variances in one
    aggregate. Both are null where rainfall and year lie on one line.
    """
    rain, year, crop_yield = F.col("kharif_rainfall"), F.col("year").cast("double"), F.col("yield")
    sums = enriched.groupBy("state", "crop").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.var_pop(rain).alias("_rr"),
        F.var_pop(year).alias("_tt"),
        F.covar_pop(rain, year).alias("_rt"),
        F.covar_pop(rain, crop_yield).alias("_ry"),
        F.covar_pop(year, crop_yield).alias("_ty"),
    )
    spread = F.expr("_rr * _tt - _rt * _rt")
    return sums.select(
        "state",
        "crop",
        "row_count",
        F.try_divide(F.expr("_ry * _tt - _ty * _rt"), spread).alias("rain_effect"),
        F.try_divide(F.expr("_ty * _rr - _ry * _rt"), spread).alias("year_trend"),
    )
