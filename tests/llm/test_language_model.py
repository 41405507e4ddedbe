"""The distributed language model against counts held in one dictionary."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldcast.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")] + [None]


def expected(rows, text, order):
    grams = [Counter(), Counter(), Counter()]
    for row_text, train in rows:
        own = tokens(row_text)
        for k in range(order):
            if train:
                grams[k].update(tuple(own[i : i + k + 1]) for i in range(len(own) - k))
    total, words = sum(grams[0].values()), len(grams[0])
    own, base, score = tokens(text), 0.0, 0.0
    for i, w in enumerate(own):
        p = (grams[0][w,] + 1) / (total + words + 1)
        base += math.log10(p)
        for k in range(1, order):
            if i >= k:
                state = grams[k - 1][tuple(own[i - k : i])]
                if state:
                    share = float(lm.failure_share(np.array(state)))
                    p = (1 - share) * grams[k][tuple(own[i - k : i + 1])] / state + share * p
        score += math.log10(p)
    return len(own), sum(grams[0][w,] > 0 for w in own), total, base, score


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 1 << 24), (2, 60), (3, 100), (3, 1)])
def test_scores_equal_a_model_in_memory(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block_bytes)
    texts = ["a b a b c", "A b\tC d", "", None, "  \n ", "a b a b c", "é Ü x", "x " * 300, "unseen words only", "a"]
    rows = [(i, t, i % 4 != 0, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean, block string")
    got = {r.doc_id: tuple(r)[1:] for r in lm.score_texts(docs, F.col("train"), order).collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows:
        assert got[i] == pytest.approx(expected([(t, x) for _, t, x, _ in rows], text, order))


@pytest.mark.parametrize("bits", [1, 3, 11])
def test_packed_hashes_stay_apart(bits):
    keys = np.array([0, 1, 2, 1 << 23, (1 << 23) + 1, 1 << 62, (1 << 62) + 1, (1 << 64) - 2, (1 << 64) - 1], np.uint64)
    found = []
    for number, a, b in lm.deal_keys(keys, bits):
        assert a < b
        found += [(number << 64 - bits) + int(x) for x in lm.unpack_keys(lm.pack_keys(keys[a:b], bits))]
    assert found == keys.tolist()


def test_no_documents_and_no_training(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = lm.score_texts(one, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)


def test_probabilities_of_the_next_word_add_up_to_one():
    texts = [("a b a c a b", True), ("b a", True)]
    # what "a" adds to the score of each continuation, over all known tokens and one unseen
    start = expected(texts, "a", 2)[4]
    words = ["a", "b", "c", "unseen"]
    end = 10 ** (start - expected(texts, "a", 1)[4] + single(texts, None))
    total = end
    for w in words:
        whole = expected(texts, f"a {w}", 2)[4]
        closing = expected(texts, f"{w}", 2)[4] - single(texts, w)
        total += 10 ** (whole - single(texts, "a") - closing)
    assert total == pytest.approx(1)


def single(texts, word):
    counts = Counter(w for text, _ in texts for w in tokens(text))
    return math.log10((counts[word] + 1) / (sum(counts.values()) + len(counts) + 1))
