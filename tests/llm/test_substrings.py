"""Repeated passages against comparing every window with all earlier ones."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from yieldcast.llm import substrings
from yieldcast.llm.substrings import repeated_passages, smallest_within, without_passages


def by_hand(texts, n):
    """Words, removed words and kept text of each document, from a list of all windows."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - n + 1):
            window = tuple(words[i : i + n])
            if window in seen:
                gone |= set(range(i, i + n))
            seen.add(window)
        result[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def made_up_texts():
    """Copies, near copies, a passage that many share, repeats within one text, and odd texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghijklmnop") + str(rng.randrange(9))
    shared = [word() for _ in range(30)]
    texts = [None, "", " \n", "one", "é Ü ß " * 15, "a " * 50, "A " * 50, "a b " * 30, "x" * 5000]
    for k in range(40):
        own = [word() for _ in range(rng.choice([5, 19, 20, 21, 60, 200]))]
        texts += [" ".join(own), "\n ".join(own)]
        own[rng.randrange(len(own))] = "Changed"
        texts.append("  ".join(own))
        texts.append(" ".join([word() for _ in range(k % 7)] + shared[k % 5 :] + [word()]))
    rng.shuffle(texts)
    return {3 * i - 50: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("n", [3, 20])
def test_later_passages_go(spark, n):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, kept string, start int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_passages(docs, repeated_passages(docs, n), n).collect()}
    assert got == by_hand(texts, n)


def test_groups_cut_by_their_limit_give_the_same(monkeypatch):
    texts = made_up_texts()
    batch = pa.RecordBatch.from_arrays([pa.array(list(texts)), pa.array(list(texts.values()), pa.string())], ["doc_id", "text"])
    rows = pa.Table.from_batches(substrings.suffixes(iter([batch.slice(0, 60), batch.slice(60)]), 20))
    rows = rows.sort_by([("prefix", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])

    def found(limit):
        monkeypatch.setattr(substrings, "GROUP_ROWS", limit)
        table = pa.Table.from_batches(substrings.compare_suffixes(iter(rows.to_batches(max_chunksize=11))))
        return sorted(map(tuple, (r.values() for r in table.to_pylist())))

    assert found(7) == found(10**9)


def test_hashes_extra_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "b a " * 20), (None, "b a " * 20), (7, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in without_passages(docs, repeated_passages(docs), hashed=True).collect()}
    assert rows[None].n_removed == 0 and rows[2].n_removed == 38
    assert rows[2].kept == hashlib.sha256(b"b a").hexdigest() and rows[7].kept == hashlib.sha256(b"").hexdigest()
    assert without_passages(docs.limit(0), repeated_passages(docs.limit(0))).count() == 0


def test_smallest_within_takes_the_first():
    values = np.random.default_rng(1).integers(0, 5, 200).astype(np.uint64)
    for width in (1, 2, 3, 16, 17):
        assert smallest_within(values, width).tolist() == [i + int(np.argmin(values[i : i + width])) for i in range(200 - width + 1)]
