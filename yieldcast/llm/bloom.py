"""Bloom filters of a fixed size over 64-bit hashes, built by Spark and used inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
SHIFTS = (0, 32)  # each hash sets one bit for each of its two halves


def build(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter's bytes: two megabytes however many hashes there are."""
    bit = F.explode(F.array(*[F.shiftrightunsigned(column, shift).bitwiseAND(F.lit(BITS - 1)) for shift in SHIFTS]))
    byte = F.bit_or(F.expr("shiftleft(1, int(bit & 7))")).alias("byte")
    filled = hashes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("at")).agg(byte)
    table = np.zeros(BITS // 8, np.uint8)
    for at, value in filled.toLocalIterator():
        table[at] = value
    return table


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; False is certain."""
    found = np.ones(len(hashes), bool)
    for shift in SHIFTS:
        at = (hashes >> np.uint64(shift)) % np.uint64(BITS)
        found &= (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found
