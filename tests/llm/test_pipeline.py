"""Each stage of the corpus pipeline by itself, over documents with extra columns."""

import random
from collections import Counter

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

from yieldcast.llm import queries


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    """All documents, with columns named like those that the stages work with."""
    extra = {"copies": F.lit("x"), "score": F.lit(-1), "_score": F.lit(None).cast("int"), "group": F.col("doc_id"), "shard": F.lit("old")}
    return queries.table(spark, sf0001, "documents").withColumns(extra)


def made_up(docs, texts):
    """Rows like those of ``docs`` with invented texts, numbered from 1."""
    rows = docs.sparkSession.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    return docs.limit(0).unionByName(rows, allowMissingColumns=True)


def ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def words(seed, count):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=6)) for _ in range(count)]


def test_quality_filter_follows_the_labels(spark, sf0001, docs):
    kept = pipeline.keep_good(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert {r.score for r in kept.collect()} == {-1}
    good = {r.doc_id: r.quality for r in queries.table(spark, sf0001, "labels").where("quality is not null").collect()}
    found = set(ids(kept))
    right = [(i in found) == (label == 1) for i, label in good.items() if i in set(ids(docs))]
    assert sum(right) >= 0.95 * len(right)


def test_one_near_duplicate_stays(spark, sf0001, docs):
    text = words(1, 200)
    near, far = [*text[:-1], "other"], [w if k % 10 else "other" for k, w in enumerate(text)]
    rows = made_up(docs, [" ".join(x) for x in (text, near, far, text, words(2, 200))] + [None, None, "", ""])
    kept = pipeline.keep_one_of_each(spark, rows, sf0001)
    assert kept.columns == docs.columns
    assert ids(kept) == [1, 3, 5, 6, 7, 8, 9]


def test_documents_with_benchmark_passages_go(spark, sf0001, docs):
    item = max((r.text for r in queries.table(spark, sf0001, "benchmark").where("text is not null").collect()), key=len)
    clean = " ".join(words(3, 300))
    kept = pipeline.drop_leaks(spark, made_up(docs, [clean, f"{clean} {item} {clean}", None, ""]), sf0001)
    assert kept.columns == docs.columns
    assert ids(kept) == [1, 3, 4]


def test_language_mix_repeats_documents_and_drops_none(spark, sf0001, docs):
    mixed = pipeline.mix_languages(spark, docs, sf0001)
    assert mixed.columns == docs.columns
    assert {r.copies for r in mixed.collect()} == {"x"}
    assert set(ids(mixed)) == set(ids(docs))

    def miss(rows):
        tokens = Counter()
        for r in rows.select("lang", "text").collect():
            tokens[r.lang] += len((r.text or "").split())
        return sum(abs(tokens[x] / tokens.total() - share) for x, share in queries.DOMAIN_WEIGHTS.items())

    assert miss(mixed) < miss(docs)


def test_shards_keep_equal_texts_together(spark, sf0001, docs):
    placed = pipeline.shard(spark, docs, sf0001).collect()
    assert sorted(r.doc_id for r in placed) == ids(docs)
    assert len({(r.text or "", r.shard) for r in placed}) == len({r.text or "" for r in placed})
    assert {r.shard for r in placed} == set(range(queries.SHARDS))
