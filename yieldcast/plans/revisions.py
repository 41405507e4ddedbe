"""A crop table that follows the history topic run by run and keeps what each run superseded.

The table is a log: every run adds the versions it starts or ends, in a folder of
its own, and nothing written earlier is touched. A run costs a scan of the log and
a join on the districts and years it brings, and a repeated run replaces its folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldcast.functions.columns import lenient_int, utc_day
from yieldcast.operators.reshape import Family, drop_incomplete, unpivot_families
from yieldcast.plans.jobs import history_families, newest_records
from yieldcast.sources.tables import read_table, write_table
from yieldcast.workspace import fresh_path

CROP_KEY = ["dist_code", "year", "crop"]
VALUES = ["state", "district", "area", "production", "yield"]
LOG_SCHEMA = (
    "dist_code string, state string, district string, year int, crop string, "
    "area double, production double, yield double, ended boolean, run date"
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every version start and end so far; no rows before the first run."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def merge_run(messages: DataFrame, day: dt.date, path: str, families: list[Family] | None = None) -> None:
    """Merges the history messages of one day into the table at ``path``.

    The newest record of a district code and year replaces the stored one whole;
    records that the run lacks stay. Equal values start no new version, and a crop that
    the new record lacks or holds incompletely ends. Merge runs in the order of
    their days; merging the last one again changes nothing.
    """
    spark = messages.sparkSession
    records, crops = newest_records(messages, families if families is not None else history_families(messages))
    run_path = fresh_path(spark, "crop-run")
    write_table(records, run_path)
    records = read_table(spark, run_path)
    brought = drop_incomplete(unpivot_families(records, crops, typed=True, keep=["dist_code"]))
    touched = records.select("dist_code", lenient_int("year").alias("year"))

    before = read_log(spark, path).where(F.col("run") < F.lit(day))
    newest = before.groupBy(*CROP_KEY).agg(F.max_by(F.struct("ended", F.struct(*VALUES).alias("old")), "run").alias("_v"))
    stored = newest.where("not _v.ended").select(*CROP_KEY, "_v.old").join(touched, ["dist_code", "year"], "left_semi")

    both = brought.select(*CROP_KEY, F.struct(*VALUES).alias("new")).join(stored, CROP_KEY, "full_outer")
    changed = both.where(~F.col("new").eqNullSafe(F.col("old")))
    changes = changed.select(*CROP_KEY, "new.*", F.col("new").isNull().alias("ended"))
    columns = [c.split()[0] for c in LOG_SCHEMA.split(", ")[:-1]]
    write_table(changes.select(*columns), f"{path}/run={day.isoformat()}")


def merge_runs(messages: DataFrame, path: str) -> None:
    """Merges all messages of a history topic, one UTC day of ``msg_time`` after the other."""
    families = history_families(messages)
    days = [r["day"] for r in messages.select(utc_day("msg_time").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        # compared as a time, so that the scan can skip other days
        own = (F.col("msg_time") >= F.lit(start)) & (F.col("msg_time") < F.lit(start + dt.timedelta(days=1)))
        merge_run(messages.where(own), day, path, families)


def crop_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version of each district, year and crop with the days it was valid.

    ``valid_to`` is the day of the run that changed or ended it, null while current.
    """
    following = F.lead("run").over(Window.partitionBy(*CROP_KEY).orderBy("run"))
    dated = read_log(spark, path).withColumn("valid_to", following).where("not ended")
    return dated.select("dist_code", "state", "district", "year", "crop", "area", "production", "yield", F.col("run").alias("valid_from"), "valid_to")
