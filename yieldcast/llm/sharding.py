"""Shards of near-equal size whose groups stay whole, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OWN_ITEMS = 1024  # groups scheduled one by one
BUNDLES = 4096  # all smaller groups share these items
CELLS = 1024  # pieces of a shard whose rows are numbered in parallel


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: from the largest down, each goes to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + sizes[item], shard))
    return placed


def assign_shards(rows: DataFrame, shards: int, group: Column, size: Column) -> DataFrame:
    """Add ``shard`` (from 0) to each row, so that rows of equal ``group`` share
    one and the shards' sums of ``size`` are near equal.

    The largest groups are scheduled one by one. The others are first bundled by
    hash, so the schedule has a fixed number of items however many rows there
    are, each far smaller than a shard. Null groups are one group, null sizes
    count as 0, existing columns named ``shard`` are replaced, and an empty table
    stays empty. Groups are told apart by a 64-bit hash.
    """
    rows = rows.drop("shard")
    key, bundle = F.xxhash64(group), F.pmod(F.xxhash64(group), F.lit(BUNDLES))
    sizes = rows.groupBy(key.alias("key")).agg(F.sum(F.coalesce(size, F.lit(0))).alias("size"))
    largest = sizes.orderBy(F.desc("size"), "key").limit(OWN_ITEMS).collect()
    bundles = rows.groupBy(bundle.alias("key")).agg(F.sum(F.coalesce(size, F.lit(0))).alias("size")).collect()
    rest = {r.key: r.size for r in bundles}
    for r in largest:
        rest[r.key % BUNDLES] -= r.size
    items = [(r.key, r.size) for r in largest] + [(k, rest[k]) for k in sorted(rest)]
    placed = schedule([size for _, size in items], shards)

    spark = rows.sparkSession
    own = spark.createDataFrame([(k, s) for (k, _), s in zip(items, placed[: len(largest)])], "_key long, _own int")
    shared = [-1] * BUNDLES
    for (k, _), s in zip(items[len(largest) :], placed[len(largest) :], strict=True):
        shared[k] = s
    by_bundle = F.get(F.lit(shared), bundle.cast("int"))
    found = rows.withColumn("_key", key).withColumn("_shared", by_bundle).join(F.broadcast(own), "_key", "left")
    return found.withColumn("shard", F.coalesce("_own", "_shared").cast("int")).drop("_key", "_shared", "_own")


def number_slots(rows: DataFrame, key: str) -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``shard`` from 0 without gaps.

    Each shard is cut into cells by a hash of ``key``; a cell starts where the
    counts of those before it end, so no task sorts a whole shard. An existing
    column named ``slot`` is replaced.
    """
    rows = rows.drop("slot").withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int"))
    counts = rows.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_cell").orderBy(key)
    numbered = rows.withColumn("_place", F.row_number().over(within) - 1)
    joined = numbered.join(F.broadcast(starts), ["shard", "_cell"])  # at most shards * CELLS rows
    return joined.withColumn("slot", F.col("_start") + F.col("_place")).drop("_cell", "_start", "_place")
