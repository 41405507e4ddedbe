"""A Merkle tree over the records of a dataset: one digest for all, and a short proof for each.

Records are leaves of their group's tree, and the groups' roots are leaves of one more.
A parent's digest is the SHA-256 of its up to three children's digests as text.
While a parent is hashed, the state before each child is copied. To see what a
changed child does to the root, hashing resumes from that copy with the new digest
and the siblings to its right alone; those to its left are not hashed again.

Trees are built in blocks of a fixed number of leaves, one task a block, and the blocks'
roots form the next round. So no group has to fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.llm.tables import stored

CHILDREN = 3
LEVELS = 7  # of a block
BLOCK = CHILDREN**LEVELS
PATH = "array<struct<left: string, right: string>>"


class Step(NamedTuple):
    """A child's place under its parent: the hash state before the child, and its siblings."""

    before: object
    left: bytes
    right: bytes

    def parent_of(self, digest: bytes) -> bytes:
        state = self.before.copy()
        state.update(digest + self.right)
        return state.hexdigest().encode()


def steps_of(children: list[bytes]) -> tuple[bytes, list[Step]]:
    """The parent's digest, and each child's step, from hashing every child once."""
    state, steps = hashlib.sha256(), []
    for i, child in enumerate(children):
        steps.append(Step(state.copy(), b"".join(children[:i]), b"".join(children[i + 1 :])))
        state.update(child)
    return state.hexdigest().encode(), steps


def build_block(nodes: list[bytes], whole: bool) -> tuple[bytes, list[list[Step]]]:
    """The digest above a block's nodes, and by level the steps that lead there.

    A block that is its ``whole`` tree ends when one node is left, any other after a
    fixed number of levels.
    """
    levels: list[list[Step]] = []
    while len(nodes) > 1 if whole else len(levels) < LEVELS:
        parents = [steps_of(nodes[i : i + CHILDREN]) for i in range(0, len(nodes), CHILDREN)]
        nodes = [digest for digest, _ in parents]
        levels.append([step for _, steps in parents for step in steps])
    return nodes[0], levels


def path_of(place: int, levels: list[list[Step]]) -> Iterator[Step]:
    """The steps from a block's node up to its top."""
    for steps in levels:
        yield steps[place]
        place //= CHILDREN


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values as text, each with its length in bytes before it; '-' is null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Store the rows with their ``place`` in the order of their ``tree``, and the tree's ``size``.

    Rows are sorted in ranges over all trees, so that a large tree spans many tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = stored(ranged.withColumns({"_part": F.spark_partition_id(), "_at": at}), "ordered-leaves")
    # one row for each range and tree in it
    parts = ranged.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("_before", before).withColumn("size", F.sum("_rows").over(Window.partitionBy("tree")))
    placed = ranged.join(parts, ["tree", "_part"]).withColumn("place", F.expr("_at - _first + _before"))
    return stored(placed.select(*rows.columns, "place", "size"), "numbered-leaves")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _sorted(nodes: pa.Table) -> tuple[pa.Table, list[bytes], bool]:
    nodes = nodes.sort_by("place")
    return nodes, [d.encode() for d in nodes.column("digest").to_pylist()], nodes.column("size")[0].as_py() <= BLOCK


def build_rounds(leaves: DataFrame) -> list[DataFrame]:
    """Stored nodes (``tree``, ``place``, ``size``, ``digest``), from the leaves to one root a tree."""

    def top(key, nodes):
        _, digests, whole = _sorted(nodes)
        digest, _ = build_block(digests, whole)
        size = -(-nodes.column("size")[0].as_py() // BLOCK)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [size], "digest": [digest.decode()]})

    rounds = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(rounds) == 1:
        nodes = _blocks(rounds[-1].select("tree", "place", "size", "digest"))
        rounds.append(stored(nodes.applyInArrow(top, "tree string, place long, size long, digest string"), "tree-round"))
        largest = -(-largest // BLOCK)
    return rounds


def _above(upper: pa.Table) -> list[Step]:
    """The steps from a block's top to the root; the state before each is hashed once a block."""
    path = upper.column("path")[0].as_py()
    return [Step(hashlib.sha256(s["left"].encode()), s["left"].encode(), s["right"].encode()) for s in path]


def find_paths(rounds: list[DataFrame], paths: DataFrame) -> DataFrame:
    """``paths`` (``tree``, ``place``, ``path`` to the root) of the nodes above, continued down these rounds."""

    def lengthen(nodes, upper):
        nodes, digests, whole = _sorted(nodes)
        _, levels = build_block(digests, whole)
        above = upper.column("path")[0].as_py()
        found = [[{"left": s.left.decode(), "right": s.right.decode()} for s in path_of(i, levels)] + above for i in range(len(digests))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": nodes.column("tree"), "place": nodes.column("place"), "path": pa.array(found, kind)})

    for nodes in reversed(rounds):
        pairs = _blocks(nodes).cogroup(paths.groupBy("tree", F.col("place").alias("block")))
        paths = stored(pairs.applyInArrow(lengthen, f"tree string, place long, path {PATH}"), "tree-paths")
    return paths


def prove_records(rows: DataFrame, group: str, key: str) -> DataFrame:
    """A proof for each record, and the root that a changed record would give.

    ``rows`` has the ``group``, the ``key`` that orders a group's records (a whole
    number), the record's ``digest`` and ``changed``, another digest to put in
    its place or null. Groups are ordered by name, null first. Records with equal
    keys are ordered by digest; a null key comes first. The result has the key, ``digest``,
    ``subroot`` (of the group), ``root``, ``proof`` (SHA-256 of all siblings up to
    the root) and ``folded_root``, found from the changed or else the own digest and
    the siblings. Without rows there is no root and the result is empty.
    """
    # a mark before each name tells a null group from an empty one and keeps their order
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group)))
    leaves = number_leaves(rows.select(F.col(key).cast("long").alias("key"), tree.alias("tree"), "digest", "changed"), ["key", "digest"])
    rounds = build_rounds(leaves)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = number_leaves(subroots, ["name"])
    tops = build_rounds(groups)
    found = tops[-1].first()
    root = found.digest if found else ""

    paths = find_paths(tops[:-1], tops[-1].select("tree", "place", F.array().cast(PATH).alias("path")))
    named = groups.select("place", F.col("name").alias("tree"), F.col("digest").alias("subroot")).join(paths.drop("tree"), "place")
    blocks = find_paths(rounds[1:-1], named.select("tree", F.lit(0).cast("long").alias("place"), "path"))
    blocks = blocks.join(named.select("tree", "subroot"), "tree")

    def prove(nodes, upper):
        nodes, digests, whole = _sorted(nodes)
        _, levels = build_block(digests, whole)
        above = _above(upper)
        siblings_above = b"".join(s.left + s.right for s in above)
        proofs, folded = [], []
        for i, changed in enumerate(nodes.column("changed").to_pylist()):
            path = list(path_of(i, levels))
            proofs.append(hashlib.sha256(b"".join(s.left + s.right for s in path) + siblings_above).hexdigest())
            digest = changed.encode() if changed else digests[i]
            for step in [*path, *above]:
                digest = step.parent_of(digest)
            folded.append(digest.decode())
        subroot = pa.repeat(upper.column("subroot")[0], len(digests))
        columns = {"key": nodes.column("key"), "digest": nodes.column("digest"), "subroot": subroot, "root": pa.repeat(root, len(digests))}
        return pa.table(columns | {"proof": proofs, "folded_root": folded})

    pairs = _blocks(leaves).cogroup(blocks.groupBy("tree", F.col("place").alias("block")))
    schema = "key long, digest string, subroot string, root string, proof string, folded_root string"
    return pairs.applyInArrow(prove, schema).withColumnRenamed("key", key)
