"""Parquet tables: the storage between the stages of the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPRESSION = "zstd"  # half the size of Spark's default for JSON messages


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scans a Parquet dataset; filters and column choices reach the scan."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replaces the whole, unpartitioned Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def file_row_counts(df: DataFrame) -> DataFrame:
    """Rows per data file of a scanned table: a small-files report (for a
    streaming sink, read through its manifest, one file per micro-batch
    task). Counted with a grouped aggregate, one partial row per file and
    task."""
    return df.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"))
