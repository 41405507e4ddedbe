"""Find benchmark passages in documents, tolerating substituted words.

Fixed masks slide over the words of both sides and hash only the positions
marked 1, so a passage is still hit where words at the other positions differ.
The hits are joined on the hash and then verified: from each hit the aligned
words on both sides are compared, and the best stretch must be long enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm import bloom
from yieldcast.llm.words import BASE, mix, read_words, slices

MASKS = ("11011011", "1110010111", "11001010011")
AROUND = 64  # words kept on either side of a hit for verification
MISMATCH = -3  # against 1 for a match: a stretch may have one substitution in four words

REGION = "doc_id long, region long, first long, words binary, seeds array<long>, places array<long>"


def masked_hashes(hashes: np.ndarray, offsets: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the mask fits within one text, as positions of its first word, and the hashes there."""
    room = max(len(hashes) - len(mask) + 1, 0)
    seeds = np.full(room, int(mask, 2), np.uint64)
    for k in (k for k, bit in enumerate(mask) if bit == "1"):
        seeds = seeds * np.uint64(BASE) + hashes[k : k + room]
    places = np.flatnonzero(np.arange(room) + len(mask) <= np.repeat(offsets[1:], np.diff(offsets))[:room])
    return places, mix(seeds[places])


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Columns ``item_id``, ``seed`` and ``at``, for every place of every mask."""

    def seeds(batches):
        for part in slices(batches):
            words = read_words(part.column("text"))
            items = np.array(part.column("item_id").to_pylist(), np.int64)
            for mask in MASKS:
                places, found = masked_hashes(words.hashes, words.offsets, mask)
                item = np.searchsorted(words.offsets, places, "right") - 1
                columns = [items[item], found.view(np.int64), places - words.offsets[item]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["item_id", "seed", "at"])

    rows = benchmark.where("item_id is not null").select("item_id", "text")
    return rows.mapInArrow(seeds, "item_id long, seed long, at long").distinct()


def hit_regions(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Stretches of the documents with likely hits, their word hashes, and the seeds in them.

    ``table`` is a Bloom filter over the benchmark's seeds.
    """

    def regions(batches):
        for part in slices(batches):
            words = read_words(part.column("text"))
            ids = part.column("doc_id").to_pylist()
            found = [masked_hashes(words.hashes, words.offsets, mask) for mask in MASKS]
            places = np.concatenate([x for x, _ in found])
            seeds = np.concatenate([x for _, x in found])
            hit = bloom.holds(table, seeds)
            order = np.flatnonzero(hit)[np.argsort(places[hit], kind="stable")]
            places, seeds = places[order], seeds[order]
            text = np.searchsorted(words.offsets, places, "right") - 1
            cuts = np.flatnonzero((np.diff(places) > AROUND) | (np.diff(text) > 0)) + 1
            rows = []
            for at, own in zip(np.split(places, cuts), np.split(seeds, cuts), strict=True):
                if len(at):
                    doc = int(np.searchsorted(words.offsets, at[0], "right")) - 1
                    start, end = int(words.offsets[doc]), int(words.offsets[doc + 1])
                    low, high = max(start, int(at[0]) - AROUND), min(end, int(at[-1]) + 2 * AROUND)
                    rows.append((ids[doc], int(at[0]) - start, low - start, words.hashes[low:high].tobytes(), own.view(np.int64), at - start))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(KINDS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "region", "first", "words", "seeds", "places"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(regions, REGION)


KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Start, end and matches of the stretch with the highest score."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, MISMATCH))])
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    start = int(np.argmin(sums[: end + 1]))
    return start, end, int(same[start:end].sum())


def find_leaks(regions: DataFrame, seeds: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``first_word`` (where the shared stretch
    begins in the document), ``n_words`` (its length) and ``n_same`` (words equal
    there). A stretch counts from ``min_words`` words, or from four fifths of an
    item shorter than that. Null and empty texts, and items too short for every
    mask, are never found. ``regions`` is read twice, so store it first.
    """
    hits = regions.select("doc_id", "region", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    hits = hits.select("doc_id", "region", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    aligned = hits.join(seeds, "seed").select("doc_id", "region", "item_id", (F.col("place") - F.col("at")).alias("shift")).distinct()
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    pairs = aligned.join(regions.select("doc_id", "region", "first", "words"), ["doc_id", "region"]).join(items, "item_id")

    def verify(batches):
        for part in slices(batches):
            words = read_words(part.column("text"))
            rows = []
            for i, r in enumerate(part.drop_columns(["text"]).to_pylist()):
                item = words.hashes[words.offsets[i] : words.offsets[i + 1]]
                own = np.frombuffer(r["words"], np.uint64)
                # word k of the item stands beside word k + shift of the document
                low = max(0, r["first"] - r["shift"])
                high = min(len(item), r["first"] + len(own) - r["shift"])
                if high <= low:
                    continue
                at = low + r["shift"] - r["first"]
                start, end, same = best_stretch(item[low:high] == own[at : at + high - low])
                if end - start >= min(min_words, 0.8 * len(item)):
                    rows.append((r["doc_id"], r["item_id"], low + start + r["shift"], end - start, same))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "n_same"])

    found = pairs.mapInArrow(verify, "doc_id long, item_id long, first_word long, n_words long, n_same long")
    best = F.max_by(F.struct("first_word", "n_words", "n_same"), F.struct("n_same", -F.col("first_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
