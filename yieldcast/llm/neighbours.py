"""The next row in the order of a key, found without sorting the whole table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 4096  # keys in one group


def with_next(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Add ``next_<value>`` from the row with the next larger ``key``; after the last comes the first.

    ``key`` is a whole number that never repeats. Rows are grouped by ranges of
    keys, so a group has a bounded number of rows; its last row takes the first
    row of the next group that has any.
    """
    item = F.struct(*values)
    rows = rows.withColumn("_span", F.floor(F.col(key) / SPAN))
    following = F.lead(item).over(Window.partitionBy("_span").orderBy(key))
    firsts = rows.groupBy("_span").agg(F.min_by(item, key).alias("_first"))
    # one small row per group
    spans = rows.select("_span").distinct()
    after = F.coalesce(F.lead("_span").over(Window.orderBy("_span")), F.first("_span").over(Window.orderBy("_span")))
    links = spans.select("_span", after.alias("_after"))
    firsts = links.join(firsts.withColumnRenamed("_span", "_after"), "_after").select(F.col("_span").alias("_own"), "_first")
    found = rows.withColumn("_next", following)
    joined = found.join(firsts, (F.col("_span") == F.col("_own")) & F.col("_next").isNull(), "left")
    chosen = F.coalesce("_next", "_first")
    names = [x for x in rows.columns if x != "_span"]
    return joined.select(*names, *[chosen[x].alias(f"next_{x}") for x in values])
