"""The ready-made queries as they are, against plain versions of what their columns mean."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from test_merkle import by_hand as proofs_by_hand
from test_merkle import sha
from test_substrings import by_hand as passages_by_hand

from yieldcast.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return sorted(queries.table(spark, sf0001, "documents").collect(), key=lambda r: r.doc_id)


def remainder(key, divisor):
    return zlib.crc32(str(key).encode()) % divisor


def folded(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def test_proofs_notice_lost_line_breaks(spark, sf0001, docs):
    def digest(r, text):
        values = [r.doc_id, r.source, r.lang, r.n_chars, text]
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    rows = []
    for r in docs:
        lost = r.text is not None and "\n" in r.text and remainder(r.doc_id, 2) == 0
        rows.append((r.source, r.doc_id, digest(r, r.text), digest(r, r.text.replace("\n", "")) if lost else None))
    want = [(*row, row[-1] == row[3]) for row in proofs_by_hand(rows)]
    got = queries.document_proofs(spark, sf0001).collect()
    assert sorted(tuple(r) for r in got) == want
    assert {r.verified for r in got} == {True, False}


def test_passages_of_twenty_words_go(spark, sf0001, docs):
    want = passages_by_hand({r.doc_id: r.text for r in docs}, 20)
    got = {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeated_passages(spark, sf0001).collect()}
    assert got == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in want.items()}


def test_whitened_embeddings(spark, sf0001):
    rows = queries.table(spark, sf0001, "embeddings").collect()
    good = {r.vec_id: r.embedding for r in rows if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)}
    x = np.floor(np.array(list(good.values()), float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    largest = np.argsort(-values)[:8]
    want = np.abs((x - sums / n) @ directions[:, largest] / np.sqrt(values[largest]))
    place = {vec_id: i for i, vec_id in enumerate(good)}
    got = queries.whitened_embeddings(spark, sf0001).collect()
    assert len(got) == 8 * n
    for r in got:
        i, k = place[r.vec_id], r.component - 1
        assert (r.n, r.deviation) == (n, int(((n * x[i] - sums) ** 2).sum()))
        assert abs(r.whitened) == pytest.approx(want[i, k], abs=1e-7)
        assert r.explained == pytest.approx(values[largest[k]] / values.sum()) and r.identity_error < 1e-8


def test_shards_are_balanced_and_keep_equal_texts_together(spark, sf0001, docs):
    got = {r.doc_id: r for r in queries.balanced_shards(spark, sf0001).collect()}
    texts = {r.doc_id: (r.text or "").encode() for r in docs}
    assert {i: (r.size, r.text_crc32) for i, r in got.items()} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len({(texts[i], r.shard) for i, r in got.items()}) == len(set(texts.values()))
    sizes = Counter()
    for r in got.values():
        sizes[r.shard] += r.size
    largest_group = max(len(t) + 1 for t in texts.values()) * max(Counter(texts.values()).values())
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= largest_group
    for shard in sizes:
        assert sorted(r.slot for r in got.values() if r.shard == shard) == list(range(sum(r.shard == shard for r in got.values())))


def test_language_model_counts(spark, sf0001, docs):
    words = {r.doc_id: [*folded(r.text), None] for r in docs}
    counts = Counter(w for i, own in words.items() if remainder(i, 7) != 2 for w in own)
    total = sum(counts.values())
    for r in queries.language_model_scores(spark, sf0001).collect():
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(r.doc_id, 7) == 2, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0


def test_fingerprints_of_edited_texts(spark, sf0001, docs):
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, sf0001).collect()}
    by_text = {}
    for r, following in zip(docs, [*docs[1:], docs[0]], strict=True):
        text, other = r.text or "", following.text or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + other[:cut]
        row = got[r.doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1


@pytest.mark.parametrize(("query", "threshold"), [(queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)])
def test_scores_are_judged_and_a_fifth_is_held_out(spark, sf0001, docs, query, threshold):
    got = query(spark, sf0001).collect()
    assert sorted(r.doc_id for r in got) == [r.doc_id for r in docs]
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold) and r.held_out == (remainder(r.doc_id, 5) == 0)
