"""Word n-gram language model as a weighted backoff automaton, over a corpus of any size.

Each n-gram seen in training is an arc out of the state of its context, weighted
with its smoothed probability; a failure arc leads from each state to that of the
shorter context. Scoring follows a text from left to right: the state is the last
few words, and where it has no arc for the next word, the failure arc's weight is
added and the shorter context is tried.

The automaton of a whole corpus fits no machine, so documents are dealt into
blocks of bounded size, each with the part of the automaton that its own texts can
reach. A block counts its n-grams, the counts are added up by n-gram, and the
totals are sent back to it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.words import ngrams, read_words, slices

END = np.uint64(0x1F83D9ABFB41BD6B)  # the token after a text's last word
BLOCK_BYTES = 16 << 20


class Totals(NamedTuple):
    """Tokens and distinct tokens of the training texts."""

    tokens: int
    vocabulary: int


def failure_share(count: np.ndarray) -> np.ndarray:
    """The probability that a context seen ``count`` times leaves to the shorter one.

    Frequent contexts have shown most of what follows them, so the share falls with
    the logarithm of the count. Any value between 0 and 1 gives a distribution.
    """
    return np.clip(0.85 - 0.035 * np.log2(np.maximum(count, 1)), 0.1, 0.85)


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by ``END``, and the offsets of the texts."""
    words = read_words(texts)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


def deal_keys(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Buckets of sorted hashes by their first ``bits`` bits: number, begin and end. None is empty."""
    numbers = keys >> np.uint64(64 - bits)
    begins = np.flatnonzero(np.diff(numbers, prepend=~numbers[:1])).tolist()
    return list(zip(numbers[begins].tolist(), begins, [*begins[1:], len(keys)]))


def pack_keys(keys: np.ndarray, bits: int) -> bytes:
    """One bucket's hashes, packed without loss.

    Each hash is kept as its distance from the one before it, or from the bucket's
    lower end, in as many bytes as the largest distance needs. The first byte is
    that number.
    """
    steps = np.diff((keys << np.uint64(bits)) >> np.uint64(bits), prepend=np.uint64(0))
    size = max(1, -(-int(steps.max(initial=0)).bit_length() // 8))
    return bytes([size]) + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    """The hashes of one bucket, counted from its lower end."""
    width = packed[0]
    steps = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, width)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def training_totals(docs: DataFrame, bits: int) -> Totals:
    """Count the tokens and the different tokens of the rows with ``train``."""

    def distinct(batches):
        for part in slices(batches, size=BLOCK_BYTES):
            tokens, _ = read_tokens(part.column("text"))
            keys = np.unique(tokens)
            rows = [{"bucket": k, "tokens": 0 if a else len(tokens), "keys": pack_keys(keys[a:b], bits)} for k, a, b in deal_keys(keys, bits)]
            yield from pa.Table.from_pylist(rows, schema=VOCABULARY).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([unpack_keys(x.as_py()) for x in table["keys"]]))
        return pa.table({"tokens": [sum(table["tokens"].to_pylist())], "vocabulary": [len(keys)]})

    parts = docs.where("train").select("text").mapInArrow(distinct, "bucket int, tokens long, keys binary")
    sums = parts.groupBy("bucket").applyInArrow(merge, "tokens long, vocabulary long").agg(F.sum("tokens"), F.sum("vocabulary")).first()
    return Totals(sums[0] or 0, sums[1] or 0)


def _block_counts(table: pa.Table, order: int):
    """The block's n-grams up to ``order``, their training counts, and which one ends at each token.

    ``ends[k - 1][i]`` is the number of the k-gram ending at token i, or -1 at a text's start.
    """
    tokens, offsets = read_tokens(table["text"].combine_chunks())
    train = np.repeat(np.array(table["train"].to_pylist(), bool), np.diff(offsets))
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = [ngrams(tokens, offsets, k)[0] for k in range(1, order + 1)]
    keys, number = np.unique(np.concatenate(grams), return_inverse=True)
    ends, at, counts = [], 0, np.zeros(len(keys), np.int64)
    for k, own in enumerate(grams):
        where = np.flatnonzero(place >= k)
        end = np.full(len(tokens), -1, np.int32)
        end[where] = number[at : at + len(own)]
        ends.append(end)
        counts += np.bincount(end[where[train[where]]], minlength=len(keys))
        at += len(own)
    return keys, counts, ends, offsets


def score_texts(docs: DataFrame, train: Column, order: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where ``train`` holds, and scores all. Scores are
    log10 probabilities of the whole text and its end: ``base_score`` by single
    tokens with one added to each count, ``score`` by the automaton. A null text
    counts as empty: it has the end token alone.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    bits = max(blocks - 1, 1).bit_length()  # about as many buckets as blocks
    totals = training_totals(docs, bits)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def count(table: pa.Table) -> pa.Table:
        keys, counts, _, _ = _block_counts(table, order)
        block, counts = table["block"][0].as_py(), counts.astype(np.uint32)
        rows = [{"bucket": k, "block": block, "keys": pack_keys(keys[a:b], bits), "counts": counts[a:b].tobytes()} for k, a, b in deal_keys(keys, bits)]
        return pa.Table.from_pylist(rows, schema=COUNTED)

    def add_up(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(x.as_py()) for x in table["keys"]]
        counts = [np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]]
        _, number = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(number, np.concatenate(counts)).astype(np.int64)[number]
        cuts = np.cumsum([0, *map(len, counts)])
        # numbers that fit 32 bits compress to about a byte
        kind = np.uint32 if sums.max(initial=0) < 1 << 32 else np.int64
        found = [sums[a:b].astype(kind).tobytes() for a, b in zip(cuts, cuts[1:])]
        width = pa.array([np.dtype(kind).itemsize] * len(found), pa.int32())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "width": width, "totals": pa.array(found, pa.binary())})

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return SCORES.empty_table()
        _, _, ends, offsets = _block_counts(table, order)
        rows = replies.sort_by("bucket").to_pylist()
        counts = np.concatenate([np.frombuffer(r["totals"], f"u{r['width']}").astype(np.int64) for r in rows])
        base, own = walk(counts, ends, totals)
        known = counts[ends[0]] > 0
        first = offsets[:-1]
        columns = [np.diff(offsets), np.add.reduceat(known, first, dtype=np.int64), np.full(len(first), totals.tokens)]
        columns += [np.add.reduceat(base, first), np.add.reduceat(own, first)]
        return pa.Table.from_arrays([table["doc_id"].cast(pa.int64()), *map(pa.array, columns)], schema=SCORES)

    texts = dealt.groupBy("block")
    counted = texts.applyInArrow(count, "bucket int, block int, keys binary, counts binary")
    replies = counted.groupBy("bucket").applyInArrow(add_up, "block int, bucket int, width int, totals binary")
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.cogroup(replies.groupBy("block")).applyInArrow(score, schema)


VOCABULARY = pa.schema([("bucket", pa.int32()), ("tokens", pa.int64()), ("keys", pa.binary())])
COUNTED = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
SCORES = pa.schema(
    [(x, pa.int64()) for x in ("doc_id", "n_tokens", "n_known", "train_tokens")] + [(x, pa.float64()) for x in ("base_score", "score")]
)


def walk(counts: np.ndarray, ends: list[np.ndarray], totals: Totals) -> tuple[np.ndarray, np.ndarray]:
    """The log10 weight of each token, by single tokens and along the automaton's path.

    A token's state is the n-gram that ends before it, so the steps of all texts can
    be taken at once: ``ends`` names the arc of each order for every token.
    """
    arc = (counts[ends[0]] + 1) / (totals.tokens + totals.vocabulary + 1)
    base = np.log10(arc)
    arcs, failures = [arc], []
    for shorter, end in zip(ends, ends[1:]):
        state = np.where(end >= 0, counts[np.roll(shorter, 1)], 0)
        share = np.where(state > 0, failure_share(state), 1.0)
        seen = np.where(end >= 0, counts[end], 0)
        arc = (1 - share) * seen / np.maximum(state, 1) + share * arc
        arcs.append(np.where(seen > 0, arc, 0))
        failures.append(share)
    score, moving = np.zeros(len(base)), np.ones(len(base), bool)
    for k in reversed(range(len(arcs))):
        taken = moving & (arcs[k] > 0)
        score[taken] += np.log10(arcs[k][taken])
        moving &= ~taken
        if k:
            score[moving] += np.log10(failures[k - 1][moving])
    return base, score
