"""States matched between the crop and the rainfall file although their spelling differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names match if at most one in so many characters of the shorter one was changed.
CHARACTERS_PER_EDIT = 5


def clean_state(name: str | Column) -> Column:
    """A state's name in lower case, with 'and' for '&' and single spaces; null if nothing is left."""
    column = F.col(name) if isinstance(name, str) else name
    spaced = F.regexp_replace(F.replace(F.lower(column), F.lit("&"), F.lit(" and ")), r"(?U)\s+", " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def near_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``a``, ``b`` and their number of ``edits`` for the names ``a`` and ``b`` of two tables
    with at most a fifth of the longer name's characters edited.

    An edit changes at most two pairs of neighbouring letters, so such names share a
    pair. Names are joined on these pairs; no name is compared with all others.
    """

    def letter_pairs(names: DataFrame, name: str) -> DataFrame:
        at = F.sequence(F.lit(1), F.length(name) - 1)
        pairs = F.transform(at, lambda i: F.substring(name, i, F.lit(2)))
        return names.where(F.length(name) > 1).select(name, F.explode(F.array_distinct(pairs)).alias("pair"))

    met = letter_pairs(left, "a").join(letter_pairs(right, "b"), "pair").select("a", "b").distinct()
    edits = met.withColumn("edits", F.levenshtein("a", "b"))
    return edits.where(F.col("edits") * CHARACTERS_PER_EDIT <= F.greatest(F.length("a"), F.length("b")))


def match_states(crop_wide: DataFrame, rain_raw: DataFrame) -> DataFrame:
    """``state``, ``crop_rows``, ``rainfall_state`` and ``edits`` of each cleaned crop state.

    Equal names match first. Of those left over in both files, two match if each is
    the other's only nearest and few characters differ, so no rainfall state is
    used twice. Without a match the last two columns are null.
    """
    crops = crop_wide.select(clean_state("state_name").alias("state")).where("state is not null")
    crops = crops.groupBy("state").agg(F.count(F.lit(1)).alias("crop_rows"))
    rain = rain_raw.select(clean_state("states_uts").alias("rainfall_state")).where("rainfall_state is not null").distinct()
    paired = crops.join(rain, F.col("state") == F.col("rainfall_state"), "full_outer")
    left = paired.where("rainfall_state is null").select(F.col("state").alias("a"))
    right = paired.where("state is null").select(F.col("rainfall_state").alias("b"))

    near = near_names(left, right)
    only_nearest = F.lit(True)
    for side in ("a", "b"):
        nearest = F.min("edits").over(Window.partitionBy(side)) == F.col("edits")
        alone = F.count(F.lit(1)).over(Window.partitionBy(side, "edits")) == 1
        only_nearest = only_nearest & nearest & alone
    close = F.col("edits") * CHARACTERS_PER_EDIT <= F.least(F.length("a"), F.length("b"))
    matched = near.withColumn("_match", only_nearest & close).where("_match").select("a", "b", "edits")

    known = paired.where("state is not null").join(matched, F.col("state") == F.col("a"), "left")
    edits = F.when(F.col("rainfall_state").isNotNull(), F.lit(0)).otherwise(F.col("edits"))
    return known.select("state", "crop_rows", F.coalesce("rainfall_state", "b").alias("rainfall_state"), edits.alias("edits"))


def respell_states(crops: DataFrame, matches: DataFrame) -> DataFrame:
    """Rows with each ``state`` replaced by its matched rainfall state, or else by its cleaned name."""
    found = matches.select(F.col("state").alias("_clean"), "rainfall_state")
    joined = crops.withColumn("_state", clean_state("state")).join(found, F.col("_state") == F.col("_clean"), "left")
    named = joined.withColumn("state", F.coalesce("rainfall_state", "_state"))
    return named.select(*crops.columns)
