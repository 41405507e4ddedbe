"""Near-duplicate documents and lines against comparing every pair."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from yieldcast.llm.jaccard_join import link_documents
from yieldcast.llm.line_dedup import BUCKETS, drop_lines, repeated_lines, word_records
from yieldcast.llm.similar_sets import parity_bits, set_keys, token_rarity
from yieldcast.llm.words import read_words, shingle_sets


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def groups(sets, least=1):
    """The smallest number each set is linked with, by comparing all pairs until nothing changes."""
    first = list(range(len(sets)))
    pairs = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if min(len(a), len(b)) >= least and 100 * len(a & b) >= 80 * len(a | b)
    ]
    for _ in sets:
        for i, j in pairs:
            first[i] = first[j] = min(first[i], first[j])
    return first


def made_up_texts():
    """Copies with more and more edits, a passage that many texts share, and odd texts."""
    rng = random.Random(3)
    word = lambda: "w" + str(rng.randrange(300))
    shared = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "one", "One", "one two", "one two three four five", "a a a a a a a a"]
    for _ in range(8):
        own = [word() for _ in range(rng.choice([8, 40, 120]))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(own)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(shared + [word() for _ in range(k)]) for k in (0, 5, 9, 14, 20, 30, 200)]
    return texts


@pytest.mark.parametrize("n", [1, 5])
def test_sets_of_a_batch(n):
    texts = made_up_texts()
    tokens, offsets = shingle_sets(read_words(pa.array(texts)), n)
    hashed = [set(tokens[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    wanted = [shingles(t, n) for t in texts]
    keys, bits = set_keys(tokens, offsets).tolist(), parity_bits(tokens, offsets).tolist()
    for i in range(len(texts)):
        assert len(hashed[i]) == len(wanted[i])
        for j in range(i):
            differing = len(wanted[i] ^ wanted[j])
            assert len(hashed[i] ^ hashed[j]) == differing
            assert (keys[i] == keys[j]) == (differing == 0)
            assert ((bits[i] ^ bits[j]) % (1 << 64)).bit_count() <= differing


def test_components_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    sets = [shingles(t, 5) for t in texts]
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, groups(sets), strict=True))}


@pytest.mark.parametrize(("options", "least"), [({}, 1), ({"least_words": 5}, 5)])
def test_later_lines_go(spark, options, least):
    lines = [t for t in made_up_texts() if t is None or "\n" not in t]
    lines += ["Read more", "Share", "one two three four", "read  more", "", "Share", "more", "Read more", " ", "two one"]
    docs = [(i // 7, t) for i, t in enumerate(lines)]
    texts = {d: "\n".join(t or "" for k, t in docs if k == d) for d, _ in docs}
    table = spark.createDataFrame([*texts.items(), (99, None)], "doc_id long, text string").repartition(3)
    sets = [shingles(t, 1) for t in lines]
    alike = lambda a, b: len(a) >= least and len(b) >= least and 100 * len(a & b) >= 80 * len(a | b)
    removed = {(i // 7, i % 7) for i, own in enumerate(sets) if any(alike(own, earlier) for earlier in sets[:i])}
    gone = repeated_lines(table, **options)
    assert {tuple(r) for r in gone.collect()} == removed
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_lines(table, gone).collect()}
    for d, text in texts.items():
        kept = [t for i, t in enumerate(text.split("\n")) if (d, i) not in removed]
        assert got[d] == ("\n".join(kept), len(text.split("\n")) - len(kept))
    assert got[99] == (None, 0)


def test_a_line_like_none_before_it_stays(spark):
    common = "a b c d e f g h"
    first, last, between = f"{common} 1 2", f"{common} 3 4", f"{common} 1 3"
    docs = spark.createDataFrame([(1, first), (2, last), (3, between)], "doc_id long, text string")
    # the third is like both others, which are not alike
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(3, 0)]


def test_a_late_match_in_a_large_group_is_found(spark):
    """Made-up near copies: all share their rarest words and look alike, but only the last is similar enough to one."""
    common = [f"c{i}" for i in range(40)]
    lines = [" ".join([*common, *(f"own{k}x{i}" for i in range(6))]) for k in range(40)]
    lines.append(lines[-1] + " more")
    # these make the other words more frequent than the shared ones
    lines += [" ".join(f"own{k}x{i}" for k in range(40) for i in range(6))] * 60
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [set(t.split()) for t in lines]
    wanted = {(i, 0) for i, a in enumerate(sets) if any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i])}
    assert min(wanted) == (40, 0)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == wanted


def test_lines_are_compared_within_buckets_of_packed_records(spark):
    """Rows exchanged grow with the buckets, not with the words of the lines."""
    lines = [(i, " ".join(f"w{i * k % 97}" for k in range(1, 60))) for i in range(3000)]
    docs = spark.createDataFrame(lines, "doc_id long, text string").coalesce(1).withColumn("line", F.lit(0))
    records = word_records(docs, 80, token_rarity(docs, 1), 1)
    assert 0 < records.count() <= BUCKETS


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_compare(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in link_documents(docs).collect()] == [(1, 0, 1)] * len(rows)
    assert repeated_lines(docs).where(F.lit(True)).count() == 0
