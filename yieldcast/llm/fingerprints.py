"""I-Match fingerprints: hashes of a document's mid-frequency terms over random parts of the lexicon.

The lexicon holds the terms whose share of documents lies in a band: common
words say nothing about a document and rare ones are lost by the smallest edit.
A fingerprint has one hash for each of several random, disjoint subsets of the
lexicon, taken over the document's sorted distinct terms in it. Subsets come in
three sizes, so that short and long documents both have some with few terms,
which survive an edit elsewhere in the text. All of it is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (16, 64, 256)  # a subset of each size holds one term in so many
SUBSETS = 16  # of each size
EMPTY = 42  # Spark's xxhash64 of an array without elements
SLOTS = 1 << 21
PACKED = 7  # slots in one byte of the lexicon's table, so that each byte is an ASCII character


def terms(text: Column) -> Column:
    """Sorted distinct hashes of a text's lower-case words.

    A text without words is a term by itself; null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed == "", F.array(text)).otherwise(F.split(F.lower(trimmed), r"[ \t-\r]+"))
    return F.sort_array(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))))


def build_lexicon(docs: DataFrame, text: str = "text", low: float = 0.002, high: float = 0.05) -> Column:
    """The terms that stand in a share of the documents between ``low`` and ``high``.

    Their number is at most the mean number of terms of a document divided by
    ``low``, whatever the corpus, so they are sent to every task: as one bit per
    slot of a fixed table, looked up by hash. The result is a literal of that table.
    """
    n = docs.count()
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    chosen = counts.where(F.col("count").between(low * n, high * n))
    slots = chosen.select(_slot(F.col("term")).alias("slot")).distinct().collect()
    table = bytearray(SLOTS // PACKED + 1)
    for r in slots:
        table[r.slot // PACKED] |= 1 << (r.slot % PACKED)
    return F.lit(bytes(table))


def _slot(term: Column) -> Column:
    return term.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def _holds(lexicon: Column, term: Column) -> Column:
    byte = F.substring(lexicon, F.floor(_slot(term) / PACKED).cast("int") + 1, F.lit(1))
    return F.getbit(F.ascii(byte.cast("string")), _slot(term) % PACKED) == 1


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The hashes of all subsets, as an array. Equal texts have equal fingerprints.

    A text without terms in the lexicon is described by all of its terms, so that
    different texts of this kind don't look alike.
    """

    def subsets(term_list: Column, level: int) -> Column:
        def subset(term):  # each level reads other bits of the hash
            return F.shiftrightunsigned(term, 24 + 12 * level).bitwiseAND(F.lit(SIZES[level] - 1))

        own = F.filter(term_list, lambda term: subset(term) < SUBSETS)
        return F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.xxhash64(F.filter(own, lambda term: subset(term) == k))
        )

    def levels(found):
        return F.concat(*[subsets(found, level) for level in range(len(SIZES))])

    def known_or_all(own):
        known = F.array(F.filter(own, lambda term: _holds(lexicon, term)))
        return F.transform(known, lambda found: levels(F.when(F.size(found) > 0, found).otherwise(own)))[0]

    # the one-element arrays keep the terms from being found again for every use
    return F.transform(F.array(terms(text)), known_or_all)[0]


def fingerprint_text(parts: Column) -> Column:
    """A fingerprint as text: the hashes in hexadecimal, with a dot between them; empty subsets have none."""
    return F.array_join(F.transform(parts, lambda x: F.when(x == EMPTY, "").otherwise(F.hex(x))), ".")


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: 1 for equal fingerprints, else the share of equal hashes among
    the subsets with terms, at the size of subset where it is largest.

    Two is added to the number of subsets, so that one chance match says little.
    """

    def share(level):
        own = F.sequence(F.lit(level * SUBSETS), F.lit((level + 1) * SUBSETS - 1))
        same = F.size(F.filter(own, lambda k: (F.get(a, k) == F.get(b, k)) & (F.get(a, k) != EMPTY)))
        filled = F.size(F.filter(own, lambda k: (F.get(a, k) != EMPTY) | (F.get(b, k) != EMPTY)))
        return same / (filled + 2)

    return F.when(a == b, 1.0).otherwise(F.greatest(*[share(level) for level in range(len(SIZES))]))
