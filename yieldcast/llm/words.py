"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

The functions take an Arrow string array, as ``mapInArrow`` hands it over, and
work on its byte buffer, so the cost is a few nanoseconds a byte and no Python
object is made per word. A word is a run of bytes other than the space and the
control characters 9 to 13; the letters A to Z count as lower case. A null
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at once, so that temporary arrays stay small
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
EXACT_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)  # tell A from a
BYTE_VALUES = EXACT_VALUES[FOLD]

_step = np.full(BLOCK, BASE, np.uint64)
_step[0] = 1
POWERS = np.cumprod(_step)
_step[1:] = UNBASE
UNPOWERS = np.cumprod(_step)
del _step


class Words(NamedTuple):
    """The words of text i are those from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``size`` bytes of text (a longer text stays whole)."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins and ends."""
    texts = texts.fill_null("")
    _, bounds, data = texts.buffers()
    if not len(texts) or bounds is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(bounds, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def read_words(texts: pa.Array, values: np.ndarray = BYTE_VALUES) -> Words:
    """All words of the texts, in order. ``values`` maps each byte to a number for the hashes."""
    data, bounds = text_bytes(texts)
    inside = ~SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(hash_spans(data, starts, ends, values), starts, ends, np.searchsorted(starts, bounds), data)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One hash per span of bytes; spans are sorted. ``values`` maps each byte to a number."""
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        if ends[first] - low > BLOCK:
            hashes[first] = _hash_long(data[low : ends[first]], values)
            first += 1
            continue
        last = int(np.searchsorted(ends, low + BLOCK, "right"))
        sums = np.zeros(ends[last - 1] - low + 1, np.uint64)
        np.cumsum(values[data[low : ends[last - 1]]] * POWERS[: len(sums) - 1], out=sums[1:])
        at = starts[first:last] - low
        at_end = ends[first:last] - low
        hashes[first:last] = (sums[at_end] - sums[at]) * UNPOWERS[np.minimum(at, BLOCK - 1)]
        first = last
    return mix(hashes)


def _hash_long(data: np.ndarray, values: np.ndarray) -> int:
    total = 0
    for at in range(0, len(data), BLOCK):
        part = values[data[at : at + BLOCK]]
        total += int((part * POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(BASE, at, 1 << 64)
    return total % (1 << 64)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n words in a row within one text, and their offsets by text."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    room = max(len(hashes) - n + 1, 0)
    grams = np.full(room, n, np.uint64)
    for k in range(n):
        grams = grams * np.uint64(BASE) + hashes[k : k + room]
    whole = np.arange(room) + n <= np.repeat(offsets[1:], np.diff(offsets))[:room]
    return mix(grams[whole]), np.concatenate([[0], np.cumsum(counts)])


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of every text's n-word shingles, and their offsets by text.

    A text of fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    grams, offsets = ngrams(words.hashes, words.offsets, n)
    counts = np.diff(words.offsets)
    short = (counts > 0) & (counts < n)
    if short.any():
        whole = np.zeros(len(counts), np.uint64)
        for length in range(1, n):
            own = np.flatnonzero(counts == length)
            parts = words.hashes[words.offsets[own][:, None] + np.arange(length)].ravel()
            whole[own] = ngrams(parts, np.arange(len(own) + 1) * length, length)[0]
        grams = np.insert(grams, offsets[:-1][short], whole[short])
        offsets = offsets + np.concatenate([[0], np.cumsum(short)])
    sort_within(grams, offsets)
    kept = np.ones(len(grams), bool)
    kept[1:] = grams[1:] != grams[:-1]
    kept[offsets[:-1][np.diff(offsets) > 0]] = True
    return grams[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def sort_within(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort the values of each text in place."""
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
