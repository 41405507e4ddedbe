"""Remove lines that repeat, exactly or nearly, a line that came before, in any document.

Similar lines share one of their rarest words. Each line therefore sends a short
record for each of its rarest words to the bucket of that word, many records to a row. Within a
bucket, lines with the same word are compared by size and by a digest of their words, and only
the few pairs that pass have their texts read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm import bloom
from yieldcast.llm.similar_sets import SINGLE, parity_bits, ranked_prefixes, set_keys, similar, texts_of, token_rarity, verify
from yieldcast.llm.tables import stored
from yieldcast.llm.words import mix, read_words, shingle_sets, slices

PLACE = ["doc_id", "line"]
BUCKETS = 1024
FIRST_PAIRS = 8  # earlier lines to try for each word before all others
NO_DOC = np.iinfo(np.int64).min  # stands for a null doc_id, which comes first
RECORD = np.dtype([("word", "u4"), ("node", "i8"), ("bits", "u8", 2), ("doc", "i8"), ("line", "i4"), ("size", "i4"), ("place", "i4")])


def digests(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two times 64 parity bits for each set, each over half of the tokens: enough for sets of some 250 words."""
    halves = []
    for side in (0, 1):
        own = tokens % np.uint64(2) == side
        halves.append(parity_bits(tokens[own], np.concatenate([[0], np.cumsum(own)])[offsets]).view(np.uint64))
    return np.stack(halves, axis=1)


def word_records(lines: DataFrame, percent: int, rarity: np.ndarray, least: int, words: np.ndarray | None = None) -> DataFrame:
    """``bucket`` and ``records``: the rarest words of every line, dealt by word.

    ``words`` is a filter of words: others are left out.
    """

    def deal(batches):
        for part in slices(batches):
            tokens, offsets = shingle_sets(read_words(part.column("text")), 1)
            ranked, place, within = ranked_prefixes(tokens, offsets, percent, rarity, least)
            # sets too small to resemble a different one still meet their copies at their first word
            within |= (place == 0) & np.repeat(np.diff(offsets) >= least, np.diff(offsets))
            kept = within & (ranked >> np.uint64(56) > SINGLE)
            if words is not None:
                kept[kept] = bloom.holds(words, mix(ranked[kept] % np.uint64(BUCKETS << 32)))
            kept = np.flatnonzero(kept)
            kept = kept[np.argsort((ranked[kept] % np.uint64(BUCKETS)).astype(np.uint16), kind="stable")]
            own = np.searchsorted(offsets, kept, "right") - 1
            records = np.empty(len(kept), RECORD)
            records["word"] = ranked[kept] // np.uint64(BUCKETS) % np.uint64(1 << 32)
            records["node"] = set_keys(tokens, offsets)[own]
            records["bits"] = digests(tokens, offsets)[own]
            records["doc"] = part.column("doc_id").fill_null(NO_DOC).to_numpy()[own]
            records["line"] = part.column("line").to_numpy()[own]
            records["size"], records["place"] = np.diff(offsets)[own], place[kept]
            buckets, starts = np.unique(ranked[kept] % np.uint64(BUCKETS), return_index=True)
            packed = [pack(x) for x in np.split(records, starts[1:])] if len(kept) else []
            yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.array(packed, pa.binary())], ["bucket", "records"])

    return lines.select(F.col("doc_id").cast("long").alias("doc_id"), "line", "text").mapInArrow(deal, "bucket int, records binary")


def pack(records: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: the many zeros then stand together and compress well."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(RECORD.itemsize, -1).T).view(RECORD).ravel()


def matches(records: DataFrame, percent: int, most: int | None = None, nodes: np.ndarray | None = None) -> DataFrame:
    """Lines (``doc_id``, ``line``) that may repeat an earlier one, and how.

    A line whose word set an earlier line has comes without ``a``. For other lines ``a`` is their
    set and ``b`` one that may be similar and comes first. With ``most`` a set gets
    so many of the earliest for each word; if there may be others, the last has the word's
    hash as ``word``. ``nodes`` is a filter of the sets ``a``.
    """

    def compare(table: pa.Table) -> pa.Table:
        rows = np.concatenate([unpack(x.as_py()) for x in table.column("records")])
        copies, x, y, more = earlier_matches(rows, percent, most, nodes)
        words = mix(x["word"].astype(np.uint64) * np.uint64(BUCKETS) + np.uint64(table.column("bucket")[0].as_py())).view(np.int64)
        own = np.concatenate([copies, x])
        none = pa.nulls(len(copies), pa.int64())
        columns = [pa.array(x["node"]), pa.array(y["node"]), pa.array(words, mask=~more)]
        places = [pa.array(own["doc"], mask=own["doc"] == NO_DOC), pa.array(own["line"])]
        return pa.table([*places, *(pa.concat_arrays([none, c]) for c in columns)], [*PLACE, "a", "b", "word"])

    return records.groupBy("bucket").applyInArrow(compare, "doc_id long, line int, a long, b long, word long")


def earlier_matches(rows: np.ndarray, percent: int, most: int | None, nodes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Among the records of one bucket: later copies of a set, sets that may be similar to an earlier
    one with the same word, that one, and whether there may be more (see :func:`matches`)."""
    rows = rows[np.argsort(rows["word"])]
    same = rows["word"][1:] == rows["word"][:-1]
    rows = rows[np.append(same, False) | np.insert(same, 0, False)]
    rows = rows[np.lexsort((rows["line"], rows["doc"], rows["word"]))]
    # equal sets count once, at their first place
    keys = mix(rows["node"].view(np.uint64) + mix(rows["word"].astype(np.uint64)))
    _, first, own = np.unique(keys, return_index=True, return_inverse=True)
    first_doc, first_line = rows["doc"][first][own], rows["line"][first][own]
    copies = rows[(rows["place"] == 0) & ((rows["doc"] > first_doc) | (rows["line"] > first_line))]
    rows = rows[np.sort(first)]
    word, node, bits, doc, line, size, place = (np.ascontiguousarray(rows[name]) for name in RECORD.names)
    at = np.arange(len(rows))
    start = np.maximum.accumulate(np.where(np.insert(word[1:] != word[:-1], 0, True)[: len(at)], at, 0))
    left = at if nodes is None else at[bloom.holds(nodes, node.view(np.uint64))]
    hits = np.zeros(len(rows), np.int64)
    found = [(at[:0], at[:0], at[:0] > 0)]
    other = start[left]
    while True:
        open_ = other < left
        left, other = left[open_], other[open_]
        if not len(left):
            x, y, more = (np.concatenate(part) for part in zip(*found, strict=True))
            return copies, rows[x], rows[y], more
        sizes = size[left] + size[other]
        shared = np.minimum(size[left] - place[left], size[other] - place[other])
        good = (100 + percent) * np.bitwise_count(bits[left] ^ bits[other]).sum(axis=1, dtype=np.int64) <= (100 - percent) * sizes
        good &= (100 * shared >= percent * (sizes - shared)) & ((doc[other] < doc[left]) | (line[other] < line[left]))
        x, y = left[good], other[good]
        hits[x] += 1
        found.append((x, y, (hits[x] == most) & (y + 1 < x)))
        other = other + 1
        if most:
            going = hits[left] < most
            left, other = left[going], other[going]


def alike(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """The sets ``a`` (as ``node``) that are similar to one of their ``b``; texts are read for candidates alone."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), lines, 1)
    return verify(pairs, texts, 1, lambda a, b: similar(a, b, percent)).select(F.col("a").alias("node")).distinct()


def repeated_lines(docs: DataFrame, percent: int = 80, least_words: int = 1) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line to remove.

    A line goes if an earlier one, by ``doc_id`` (a whole number) and place, is alike: the Jaccard similarity
    of their distinct words is at least ``percent``. Whether the earlier line goes
    itself doesn't matter, but likeness to a third line does not count. Lines with fewer
    different words than ``least_words`` always stay; by default those are the lines
    without words. Rows that repeat a ``doc_id`` have equal places, of which none is earlier.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    rarity = token_rarity(lines, 1)
    # A set is first compared with the earliest few for each rare word that it has. That settles
    # most members of a large group of near copies; those left are then compared with all.
    found = stored(matches(word_records(lines, percent, rarity, least_words), percent, FIRST_PAIRS), "line-matches")
    tried = found.where("a is not null").select("a", "b").distinct()
    similar_sets = stored(alike(tried, lines, percent), "similar-lines")
    left = found.where("word is not null").select(F.col("a").alias("node"), "word").join(similar_sets, "node", "left_anti")
    left = stored(left, "open-lines")
    if not left.isEmpty():
        records = word_records(lines, percent, rarity, least_words, bloom.build(left, "word"))
        others = matches(records, percent, nodes=bloom.build(left, "node")).select("a", "b").distinct()
        others = others.join(left.select(F.col("node").alias("a")), "a", "left_semi").join(tried, ["a", "b"], "left_anti")
        similar_sets = similar_sets.union(alike(stored(others, "other-pairs"), lines, percent))
    places = found.where("a is not null").select(*PLACE, F.col("a").alias("node")).distinct()
    gone = found.where("a is null").select(*PLACE).union(places.join(similar_sets, "node", "left_semi").select(*PLACE))
    return gone.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given lines from each ``text`` and add ``removed_lines``, their number.

    Texts without such lines, null ones included, are unchanged. An existing column
    of that name is replaced.
    """
    gone = lines.groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    found = docs.drop("removed_lines").join(gone, "doc_id", "left")
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("_gone", at))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))
    return found.withColumn("text", text).withColumn("removed_lines", removed).select(*docs.drop("removed_lines").columns, "removed_lines")
