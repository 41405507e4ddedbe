"""Headed CSV files, read with every column kept as text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Reads a headed CSV with every column as a string under its exact header.

    Quotes inside quoted fields are doubled; an empty field is null; leading,
    trailing and inner spaces and tabs are kept, so 'NA' stays text for the
    lenient casts downstream. Names with spaces, slashes or parentheses are
    kept as they are. With ``multi_line`` fields may span lines, but each file is
    then read by a single task.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .csv(path)
    )


def _quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a headed UTF-8 CSV file set, replacing what is at ``path``:
    every value and header name quoted with inner quotes doubled, and a null
    as an empty unquoted field (it reads back as null). Each file starts
    with the header, so the write runs in as many tasks as ``df`` has
    partitions.

    Lines are built with column expressions because the CSV writer's
    quote-everything mode would quote nulls too. The first row of each
    partition brings the header along.
    """
    header = ",".join(_quoted(c) for c in df.columns)
    cells = [
        F.coalesce(
            F.concat(F.lit('"'), F.replace(F.col(f"`{c}`").cast("string"), F.lit('"'), F.lit('""')), F.lit('"')),
            F.lit(""),
        )
        for c in df.columns
    ]
    line = F.concat_ws(",", *cells)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(line.alias("line"), first.alias("first"))
    lines = lines.select(F.explode(F.when(F.col("first"), F.array(F.lit(header), "line")).otherwise(F.array("line"))))
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(header,)], "line string")
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def plain_headers(df: DataFrame) -> DataFrame:
    """Columns under lower-case names of letters and digits with ``_`` between.

    Published crop and rainfall files have headers such as 'RICE AREA (1000 ha)'
    and 'States/UTs'; the library's names are these in plain form.
    """
    return df.toDF(*[re.sub(r"[^0-9a-z]+", "_", c.lower()).strip("_") for c in df.columns])
