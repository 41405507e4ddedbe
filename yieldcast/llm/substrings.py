"""Passages that repeat across a corpus, found in suffix trees that are split by prefix.

A suffix tree over the words of all documents holds every repeated passage: a node
``n`` words deep with two suffixes below it is a passage of ``n`` words that occurs
twice. The tree is far larger than memory, so it is never built whole:

1. Suffixes are dealt out by a prefix: of all runs of five words in a suffix's
   first ``n`` words, the one with the smallest hash. Neighbouring suffixes mostly
   agree on it, so they travel together, and equal passages always meet.
2. Each task reads its prefixes in order and cuts them into groups that fit in
   memory. A prefix that would be too large for that is lengthened to all ``n`` words
   before the exchange: of equal suffixes in one batch of texts only the first travels.
3. In each group, the suffixes below one node at depth ``n`` are equal passages.
   Deeper nodes are chains of these, so longer repeats come out as runs of starts.

Words are compared by hashes: 64 bits for the prefix and 48 for the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.words import EXACT_VALUES, Words, mix, ngrams, read_words, slices

PREFIX_WORDS = 5
LABEL_BYTES = 6
BATCH_BYTES = 8 << 20  # of text, in which equal suffixes are found before the exchange
GROUP_ROWS = 100_000  # rows of neighbouring prefixes whose suffixes are compared at once
SUFFIXES = "prefix long, doc_id long, start int, windows int, labels binary"


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """For each place with ``width`` values from there on, the first place of the smallest one."""
    best, reach = np.arange(len(values)), 1

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    while 2 * reach <= width:
        best, reach = merge(best[:-reach], best[reach:]), 2 * reach
    return merge(best[: len(best) - width + reach], best[width - reach :]) if reach < width else best


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run begins: a column changes, or the last one, a place, doesn't go on by one."""
    *same, place = columns
    begins = np.ones(len(place), bool)
    if len(place):
        begins[1:] = np.diff(place) != 1
        for column in same:
            begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def repeats(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which suffixes equal one that comes before them; they are in order of document and start."""
    order = np.argsort(keys, kind="stable")
    begins = np.ones(len(keys), bool)
    begins[1:] = keys[order[1:]] != keys[order[:-1]]
    first = order[np.maximum.accumulate(np.where(begins, np.arange(len(keys)), 0))]
    later = np.zeros(len(keys), bool)
    later[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return later


def _rows(prefix, docs, starts, windows, labels) -> pa.RecordBatch:
    arrays = [pa.array(prefix, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(windows, pa.int32()), labels]
    return pa.RecordBatch.from_arrays(arrays, ["prefix", "doc_id", "start", "windows", "labels"])


def suffixes(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring suffixes with one prefix, and without labels those already known to repeat."""
    for part in slices(batches, size=BATCH_BYTES):
        part = part.take(pa.compute.sort_indices(part.column("doc_id")))
        words = read_words(part.column("text"), EXACT_VALUES)
        counts = np.diff(words.offsets)
        places = np.arange(len(words.hashes))
        within = places - np.repeat(words.offsets[:-1], counts)
        chosen = places[within + n <= np.repeat(counts, counts)]
        if not len(chosen):
            continue
        docs = np.repeat(part.column("doc_id").to_numpy(), counts)[chosen]
        starts = within[chosen]
        everywhere = np.array([0, len(words.hashes)])
        labels = ngrams(words.hashes, everywhere, n)[0][chosen]
        grams, _ = ngrams(words.hashes, everywhere, min(PREFIX_WORDS, n))
        prefix = grams[smallest_within(grams, n - min(PREFIX_WORDS, n) + 1)[chosen]].view(np.int64)

        known = repeats(labels, docs, starts)
        begins = runs(docs[known], starts[known])
        lengths = np.diff(np.append(begins, known.sum()))
        found = docs[known][begins], starts[known][begins]
        yield _rows(mix(found[0].astype(np.uint64)).view(np.int64), *found, lengths, pa.nulls(len(begins), pa.binary()))

        docs, starts, prefix, labels = docs[~known], starts[~known], prefix[~known], labels[~known]
        begins = runs(docs, prefix, starts)
        ends = np.append(begins, len(docs))
        short = np.ascontiguousarray(labels).view(np.uint8).reshape(-1, 8)[:, :LABEL_BYTES].tobytes()
        bounds = pa.array(ends * LABEL_BYTES, pa.int32())
        packed = pa.Array.from_buffers(pa.binary(), len(begins), [None, bounds.buffers()[1], pa.py_buffer(short)])
        yield _rows(prefix[begins], docs[begins], starts[begins], np.diff(ends), packed)


def compare_group(rows: pa.Table) -> pa.RecordBatch:
    """``doc_id``, ``start`` and ``windows`` of the suffixes that repeat an earlier one."""
    open_ones = rows.column("labels").is_valid()
    done, rows = rows.filter(pa.compute.invert(open_ones)), rows.filter(open_ones).combine_chunks()
    windows = rows.column("windows").to_numpy()
    which = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(which)) - np.repeat(np.cumsum(windows) - windows, windows)
    docs, starts = rows.column("doc_id").to_numpy()[which], rows.column("start").to_numpy()[which] + place
    labels = np.zeros((len(which), 8), np.uint8)
    packed = b"".join(rows.column("labels").to_pylist())
    labels[:, :LABEL_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, LABEL_BYTES)
    prefix = rows.column("prefix").to_numpy().view(np.uint64)[which]
    later = repeats(mix(labels.view(np.uint64).ravel() ^ mix(prefix)), docs, starts)
    docs, starts, which = docs[later], starts[later], which[later]
    begins = runs(which, starts)
    columns = [pa.array(docs[begins], pa.int64()), pa.array(starts[begins], pa.int32()), pa.array(np.diff(np.append(begins, len(docs))), pa.int32())]
    names = ["doc_id", "start", "windows"]
    known = done.select(names).combine_chunks()
    merged = [pa.concat_arrays([*known.column(name).chunks, column]) for name, column in zip(names, columns, strict=True)]
    return pa.RecordBatch.from_arrays(merged, names)


def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts rows sorted by prefix into groups that fit in memory, and compares the suffixes of each."""
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows < GROUP_ROWS or not batch.num_rows:
            continue
        group = pa.Table.from_batches(waiting)
        prefix = group.column("prefix").to_numpy()
        whole = int(np.searchsorted(prefix, prefix[-1]))  # the last prefix may go on in the next batch
        if whole:
            yield compare_group(group.slice(0, whole))
            waiting, rows = group.slice(whole).to_batches(), len(prefix) - whole
    if waiting:
        yield compare_group(pa.Table.from_batches(waiting))


def repeated_passages(docs: DataFrame, n: int = 20) -> DataFrame:
    """``doc_id`` and ``passages``, for documents that repeat ``n`` or more words of an earlier place.

    A passage has its first word's ``start`` and the number of ``windows``: so many
    passages of ``n`` words begin there, one word apart, and each also begins at a
    smaller ``doc_id`` or earlier in the same document. Words are compared unchanged.
    Rows with a null ``doc_id`` are left out, and rows that repeat a ``doc_id`` count
    as one document, whose equal places don't repeat each other.
    """
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt = known.mapInArrow(lambda batches: suffixes(batches, n), SUFFIXES).repartition("prefix")
    found = dealt.sortWithinPartitions("prefix", "doc_id", "start").mapInArrow(compare_suffixes, "doc_id long, start int, windows int")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("passages"))


def kept_words(words: Words, passages: pa.Array, n: int) -> np.ndarray:
    """Which words are in none of their text's passages."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    lists = passages.fill_null([])
    counts = lists.value_lengths().to_numpy()
    spans = lists.flatten()
    if len(spans):
        start = spans.field("start").to_numpy() + np.repeat(words.offsets[:-1], counts)
        np.add.at(change, start, 1)
        np.add.at(change, start + spans.field("windows").to_numpy() + n - 1, -1)
    return np.cumsum(change[:-1]) == 0


def joined_words(words: Words, kept: np.ndarray) -> Iterator[bytes]:
    """The kept words of each text, joined by one space."""
    starts, lengths = words.starts[kept], (words.ends - words.starts)[kept] + 1
    ends = np.cumsum(lengths)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    data = np.append(words.data, np.uint8(32))[source]
    data[ends - 1] = 32
    bounds = np.append(0, ends)[np.append(0, np.cumsum(kept))[words.offsets]]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield data[a : max(b - 1, a)].tobytes()


def without_passages(docs: DataFrame, passages: DataFrame, n: int = 20, hashed: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    ``passages`` comes from :func:`repeated_passages`. With ``hashed`` the kept text is
    given as its SHA-256. A null text has no words.
    """

    def cut(batches):
        for part in slices(batches):
            words = read_words(part.column("text"), EXACT_VALUES)
            kept = kept_words(words, part.column("passages"), n)
            n_words = np.diff(words.offsets)
            left = np.diff(np.append(0, np.cumsum(kept))[words.offsets])
            texts = [hashlib.sha256(t).hexdigest() if hashed else t.decode() for t in joined_words(words, kept)]
            columns = [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_words - left, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(passages, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
