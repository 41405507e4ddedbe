"""Exact groups of texts whose word or shingle sets are similar, without comparing all pairs.

1. Tokens get one global order: rare ones first, by a count table of fixed size.
2. Two sets as similar as asked share a token among the first few of each (their
   prefixes), so only texts that meet at such a token are candidates. Equal sets
   count as one.
3. A token's earliest holder is compared with the others first. Once most of a
   large group is joined through it, the pairs still in different groups are few,
   and all of those are compared. Only pairs already joined are left out, so the
   groups are those that comparing every pair would give.

``similar`` uses percent in whole numbers: sets match if
``100 * intersection >= percent * union``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldcast.llm import bloom
from yieldcast.llm.tables import stored
from yieldcast.llm.words import mix, read_words, shingle_sets, slices, sort_within

COUNTERS = 1 << 20
COUNTER_SLICES = 64
SINGLE = 7  # steps of the scale for each doubling of a count
Check = Callable[[np.ndarray, np.ndarray], bool]


def token_rarity(texts: DataFrame, n: int) -> np.ndarray:
    """How frequent tokens are, on a logarithmic scale, by slot of a table of fixed size.

    A token's slot counts at least the texts that hold it; up to ``SINGLE`` that is one text.
    """
    size = COUNTERS // COUNTER_SLICES

    def count(batches):
        counts = np.zeros(COUNTERS, np.int32)
        for part in slices(batches):
            tokens, _ = shingle_sets(read_words(part.column("text")), n)
            counts += np.bincount((tokens % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
        if counts.any():
            yield _slices(range(COUNTER_SLICES), counts.reshape(-1, size))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield _slices(sums, sums.values())

    schema = "slice int, counts binary"
    sums = texts.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    table = np.zeros((COUNTER_SLICES, size), np.int64)
    for k, counts in sums.collect():
        table[k] = np.frombuffer(counts, np.int64)
    return np.minimum(SINGLE * np.log2(table.ravel() + 1), 255).astype(np.uint8)


def _slices(numbers, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.int32()), pa.array([x.tobytes() for x in counts], pa.binary())], ["slice", "counts"])


def set_keys(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One signed 64-bit number for each sorted token set."""
    place = np.arange(1, len(tokens) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + place.astype(np.uint64)), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def parity_bits(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """64 bits for each set; every token flips one, so two sets differ in at least as many tokens as bits."""
    flips = np.bitwise_xor.accumulate(np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << (tokens >> np.uint64(58))]))
    return (flips[offsets[1:]] ^ flips[offsets[:-1]]).view(np.int64)


def prefix_length(size, percent: int):
    """So many of a set's first tokens must include one it shares with any similar set."""
    return size - -(-percent * size // 100) + 1


def ranked_prefixes(tokens: np.ndarray, offsets: np.ndarray, percent: int, rarity: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each set's tokens in the global order, their places in it, and which of them are its prefix."""
    sizes = np.diff(offsets)
    compared = (sizes >= least) & (100 * sizes >= percent * (sizes + 1))
    # the rarity leads, so sorted numbers are in the global order
    seen = rarity[tokens % np.uint64(COUNTERS)].astype(np.uint64)
    ranked = seen << np.uint64(56) | tokens >> np.uint64(8)
    sort_within(ranked, offsets)
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], sizes)
    return ranked, place, place < np.repeat(np.where(compared, prefix_length(sizes, percent), 0), sizes)


def describe_sets(texts: DataFrame, n: int, percent: int, rarity: np.ndarray, least: int = 1) -> DataFrame:
    """Replace ``text`` by ``size`` (of its token set), ``node`` (equal for equal sets), ``bits`` and ``prefix``.

    The prefix leaves out tokens that no other text has. They are its first, and
    ``skipped`` is their number. It is empty for sets so small that one more token
    makes them too different: only equal ones match. Sets with fewer than ``least``
    tokens have no node and match nothing.
    """
    keys = [x for x in texts.schema.fields if x.name != "text"]
    kinds = {"size": T.LongType(), "node": T.LongType(), "bits": T.LongType(), "skipped": T.IntegerType(), "prefix": T.ArrayType(T.LongType())}
    own = [T.StructField(name, kind) for name, kind in kinds.items()]

    def describe(batches):
        for part in slices(batches):
            tokens, offsets = shingle_sets(read_words(part.column("text")), n)
            sizes = np.diff(offsets)
            used = sizes >= least
            ranked, place, within = ranked_prefixes(tokens, offsets, percent, rarity, least)
            shared = within & (ranked >> np.uint64(56) > SINGLE)
            count = lambda chosen: np.concatenate([[0], np.cumsum(chosen)])[offsets]
            skipped = np.diff(count(within)) - np.diff(count(shared))
            prefix = pa.ListArray.from_arrays(pa.array(count(shared), pa.int32()), pa.array(ranked[shared].view(np.int64)))
            nodes = pa.array(set_keys(tokens, offsets), pa.int64(), mask=~used)
            columns = [pa.array(sizes, pa.int64()), nodes, pa.array(parity_bits(tokens, offsets)), pa.array(skipped, pa.int32()), prefix]
            yield pa.RecordBatch.from_arrays([*(part.column(x.name) for x in keys), *columns], [x.name for x in [*keys, *own]])

    return texts.select(*[x.name for x in keys], "text").mapInArrow(describe, T.StructType([*keys, *own]))


def shared_tokens(sets: DataFrame) -> DataFrame:
    """``token``, ``node``, ``size``, ``bits`` and ``place``, for prefix tokens that different sets have.

    Most tokens turn out to be in one set alone, so they are exchanged without the
    set's data, which only the others get.
    """
    known = sets.where("node is not null and size(prefix) > 0").groupBy("node")
    described = known.agg(F.first("size").cast("int").alias("size"), F.first("bits").alias("bits"))
    prefixes = known.agg(F.first("skipped").alias("skipped"), F.first("prefix").alias("prefix"))
    tokens = prefixes.select("node", "skipped", F.posexplode("prefix").alias("at", "token"))
    tokens = tokens.select("token", "node", (F.col("skipped") + F.col("at")).alias("place"))
    same = Window.partitionBy("token")
    found = tokens.withColumn("_low", F.min("node").over(same)).withColumn("_high", F.max("node").over(same))
    found = found.where("_low < _high").drop("_low", "_high")
    return found.join(described, "node").select("token", "node", "size", "bits", "place")


def texts_of(nodes: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """One text for each node, read again from the input rather than kept for all."""
    table = bloom.build(nodes, "node")

    def pick(batches):
        for part in slices(batches):
            keys = set_keys(*shingle_sets(read_words(part.column("text")), n))
            kept = np.flatnonzero(bloom.holds(table, keys.view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), part.column("text").take(pa.array(kept))], ["node", "text"])

    found = texts.select("text").mapInArrow(pick, "node long, text string")
    return found.groupBy("node").agg(F.first("text").alias("text")).join(nodes, "node", "left_semi")


def verify(pairs: DataFrame, texts: DataFrame, n: int, check: Check) -> DataFrame:
    """The pairs ``a``, ``b`` whose token sets pass ``check``.

    ``texts`` comes from :func:`texts_of` and isn't stored: it is already dealt by node, as
    both joins need it, and Spark reuses its one exchange for the second.
    """

    def sets_of(texts: pa.Array) -> list[np.ndarray]:
        tokens, offsets = shingle_sets(read_words(texts), n)
        return np.split(tokens, offsets[1:-1])

    def compare(batches):
        for part in slices(batches, "text"):
            # neighbouring rows often have the same second text, so one set serves many
            other = part.column("other").dictionary_encode()
            right = sets_of(other.dictionary)
            good = [bool(check(x, right[i])) for x, i in zip(sets_of(part.column("text")), other.indices.to_pylist(), strict=True)]
            yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    first = pairs.join(texts.withColumnRenamed("node", "a"), "a")
    both = first.join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
    return both.select("a", "b", "text", "other").mapInArrow(compare, "a long, b long")


def components(links: DataFrame, steps: int | None = None) -> DataFrame:
    """``node`` and ``group``, the smallest node it is linked with, directly or not.

    Every node takes the smallest group among its neighbours, then the group of
    its group, until nothing changes. Each round is stored. With ``steps`` it
    stops after so many rounds; equal groups are then still linked, but linked nodes
    may have different ones.
    """
    edges = stored(links.union(links.select("b", "a")).distinct(), "links")
    groups = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("group")), "groups")
    for step in itertools.count(1):
        near = edges.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "node").select("node", F.col("group").alias("was"), F.least("group", "near").alias("group"))
        heads = groups.select(F.col("node").alias("group"), F.col("group").alias("head"))
        moved = stored(lower.join(heads, "group").select("node", "was", F.least("group", "head").alias("group")), "groups")
        groups = moved.select("node", "group")
        if step == steps or moved.where("was <> group").isEmpty():
            return groups


def group_similar(texts: DataFrame, sets: DataFrame, n: int, percent: int, check: Check) -> DataFrame:
    """``node`` and ``group`` of every node linked with another one.

    ``sets`` comes from :func:`describe_sets` and is stored. Texts are read again for
    the candidates of each of the two rounds alone.
    """
    tokens = stored(shared_tokens(sets), "shared-tokens")
    links = tokens.sparkSession.createDataFrame([], "a long, b long")
    tested = links
    groups = tokens.sparkSession.createDataFrame([], "node long, group long")
    for last in (False, True):
        placed = tokens.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        same = Window.partitionBy("token")
        placed = placed.withColumn("_low", F.min("group").over(same)).withColumn("_high", F.max("group").over(same))
        mixed = placed.where("_low < _high").select("token", "node", "size", "bits", "place", "group")
        if last:
            x, y = mixed.alias("x"), mixed.alias("y")
            other = (F.col("x.token") == F.col("y.token")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.group") != F.col("y.group"))
            pairs = x.join(y, other & may_match("x", "y", percent))
        else:
            first = F.min_by(F.struct("node", "size", "bits", "place", "group"), F.struct("place", "node")).over(same)
            pairs = mixed.select(F.struct("node", "size", "bits", "place", "group").alias("x"), first.alias("y"))
            pairs = pairs.where((F.col("x.group") != F.col("y.group")) & may_match("x", "y", percent))
        ends = [f(F.col("x.node"), F.col("y.node")).alias(name) for f, name in ((F.least, "a"), (F.greatest, "b"))]
        pairs = stored(pairs.select(*ends).distinct().join(tested, ["a", "b"], "left_anti"), "candidates")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        found = stored(verify(pairs, texts_of(ends, texts, n), n, check), "similar-pairs")
        tested, links = tested.union(pairs), links.union(found)
        groups = components(links, None if last else 1)
    return groups


def may_match(x: str, y: str, percent: int) -> Column:
    """Whether two different sets can be similar if this is the first token they share.

    Sizes and places bound the intersection: what stands before the token on either
    side isn't shared. The bits bound the number of tokens that only one of them has.
    """
    c = lambda side, name: F.col(f"{side}.{name}")
    most = F.least(c(x, "size") - c(x, "place"), c(y, "size") - c(y, "place"))
    sizes = c(x, "size") + c(y, "size")
    differing = F.bit_count(c(x, "bits").bitwiseXOR(c(y, "bits")))
    return ((100 + percent) * differing <= (100 - percent) * sizes) & (100 * most >= percent * (sizes - most))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
