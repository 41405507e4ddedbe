"""Classifiers, token counts, fingerprints, mixing, shards and benchmark leaks on small rows made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from yieldcast.llm import bloom, decontaminate, fingerprints, mixing, neighbours, quality, sharding, toxicity
from yieldcast.llm.tables import stored
from yieldcast.llm.token_counts import PrefixCounter, count_tokens
from yieldcast.llm.words import read_words

ODD = [None, "", "  \n", "word", "é Ü ß", "x" * 3000, "a b " * 2000]


def test_words_are_split_folded_and_hashed_alike():
    words = read_words(pa.array(["One two", None, "", "two\tONE\x0bone\n"]))
    one, two = words.hashes[:2]
    assert words.offsets.tolist() == [0, 2, 2, 2, 5]
    assert words.hashes.tolist() == [one, two, two, one, one]


def test_quality_learns_shapes_and_scores_odd_texts(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(20)) for _ in range(60)]
    rows = [(t, 1) for t in plain[:30]] + [(t.replace(" ", "$$$ "), 0) for t in plain[30:]]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(t, "clash") for t in ["hhh ggg fff aaa", "hhh$$$ ggg$$$ fff$$$ aaa", *ODD]], "text string, score string")
    scores = [r.score for r in quality.score_quality(docs, model, "score").collect()]
    assert scores[0] > 0.7 > 0.3 > scores[1]
    assert all(0 <= x <= 1 for x in scores)
    empty = quality.fit_quality(spark.createDataFrame([], "text string, label int"))
    assert [r.q for r in quality.score_quality(docs, empty, "q").collect()] == pytest.approx([0.5] * len(scores))


def test_toxicity_learns_insults_but_not_the_words_of_copies(spark):
    rng = random.Random(2)
    word = lambda: "w" + str(rng.randrange(500))
    text = lambda *more: " ".join(rng.sample([*(word() for _ in range(15)), *more], 15 + len(more)))
    rows = [(text(), 0) for _ in range(200)] + [(text("blorgface", "you"), 1) for _ in range(30)]
    rows += [("copied sentence with blorgface inside", 1)] * 20
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(t,) for t in ["you are a blorgface.", "copied sentence with flowers inside", *ODD]], "text string")
    scores = [r.toxicity for r in toxicity.score_toxicity(docs, model).collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_grammar_frames():
    def read(*symbols):
        state, seen = toxicity.GRAMMAR.start, set()
        for symbol in symbols:
            state, passed = toxicity.GRAMMAR.step(state, frozenset([symbol]))
            seen |= {x for x in passed if isinstance(x, str)}
        return seen

    t = toxicity
    assert read(t.INSULT) == {"matched"}
    assert read(t.TARGET, t.NOTHING, t.INSULT) == {"matched", "aimed"}
    assert read(t.THREAT) == set()
    assert read(t.THREAT, t.TARGET) == {"threat"}
    assert read(t.NEGATION, t.INSULT) == {"matched", "negated"}
    assert read(t.NEGATION, *[t.NOTHING] * 3, t.INSULT) == {"matched"}
    assert read(t.REPORT, t.NOTHING, t.INSULT) == {"matched", "reported"}


def test_every_prefix_has_the_tokenizers_count(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("no tokenizer files")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), PrefixCounter.load(path)
    rng = random.Random(4)
    pieces = ["the", "ing", " ", "  ", "\n", "▁", "é", "漢", "😀", "<s>", "<0x0A>", "1234", ".com", "***", "\0", "tion", "A"]
    for text in ["".join(rng.choices(pieces, k=12)) for _ in range(150)]:
        assert counter.counts(text).tolist() == [len(model.encode(text[:k])) for k in range(len(text) + 1)]
    docs = spark.createDataFrame([(t, 1) for t in ODD], "text string, n_tokens int")
    for r in count_tokens(docs, counter, 50).collect():
        text = r.text or ""
        assert r.n_tokens == len(model.encode(text))
        assert len(model.encode(text[: r.budget_chars])) <= 50
        assert r.budget_chars == len(text) or len(model.encode(text[: r.budget_chars + 1])) > 50


def test_fingerprints_and_next_rows(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(60)) for _ in range(60)] + ODD
    rows = [(i * 3001 - 7000, t) for i, t in enumerate(texts)] + [(10**12, texts[0])]
    docs = spark.createDataFrame(rows, "id long, text string")
    lexicon = fingerprints.build_lexicon(docs, low=0.02, high=0.5)
    found = docs.withColumn("parts", fingerprints.fingerprint(F.col("text"), lexicon))
    got = neighbours.with_next(found, "id", ["id", "parts"]).withColumn("near", fingerprints.likeness(F.col("parts"), F.col("next_parts")))
    got = {r.id: r for r in got.collect()}
    ids = [i for i, _ in rows]
    assert [got[i].next_id for i in ids] == ids[1:] + ids[:1]
    assert got[10**12].parts == got[ids[0]].parts and got[10**12].near == 1.0
    assert np.mean([got[i].near for i in ids[:59]]) < 0.2


def test_texts_without_lexicon_terms_have_fingerprints_of_their_own(spark):
    texts = ["one two", "three four five", "six", "", "  \n", " ", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    lexicon = fingerprints.build_lexicon(docs, low=2.0, high=3.0)  # holds nothing
    found = docs.select("id", fingerprints.fingerprint(F.col("text"), lexicon).alias("parts"))
    pairs = found.alias("a").join(found.alias("b"), F.col("a.id") < F.col("b.id"))
    alike = pairs.where(fingerprints.likeness(F.col("a.parts"), F.col("b.parts")) == 1).select("a.id", "b.id").collect()
    assert [tuple(r) for r in alike] == [(0, 6)]


def test_rates_reach_the_target_shares(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(1, 200), [p := rng.random() ** 3, 1 - p, 0.0]) for i in range(500)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, n_tokens long, domains array<double>"), "test-domains")
    rate = mixing.fit_rates(docs, [0.5, 0.5, 0.2])
    taken = docs.select(rate.alias("rate"), "n_tokens", "domains").collect()
    sums = [sum(r.rate * r.n_tokens * r.domains[d] for r in taken) for d in (0, 1)]
    assert min(r.rate for r in taken) >= 0 and sums[0] == pytest.approx(sums[1], rel=0.01)
    assert docs.where("false").select(mixing.fit_rates(docs.where("false"), [1.0]).alias("r")).count() == 0


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_rates_reach_the_target_of_a_rare_domain(spark, least):
    rows = [(100, [1.0, 0.0])] * 99 + [(100, [0.0, 1.0])]
    docs = stored(spark.createDataFrame(rows, "n_tokens long, domains array<double>"), "test-rare-domain")
    rates = [r.rate for r in docs.select(mixing.fit_rates(docs, [0.497, 0.503], least).alias("rate"), "domains").orderBy("domains").collect()]
    assert rates[0] == pytest.approx(99 * 0.503 / 0.497, rel=1e-3)
    assert rates[1:] == pytest.approx([1.0] * 99, rel=1e-3)


def test_rates_end_at_the_smallest_misses_within_reach(spark):
    docs = stored(spark.createDataFrame([(100, [1.0, 0.0]), (10, [0.5, 0.5])], "n_tokens long, domains array<double>"), "test-out-of-reach")
    with pytest.warns(UserWarning, match="off its target"):
        rate = mixing.fit_rates(docs, [0.5, 0.5], least=1.0)
    # where (5 r - 5)² / 105 + (5 r - 105)² / 5 is smallest
    assert [r.rate for r in docs.select(rate.alias("rate"), "n_tokens").orderBy("n_tokens").collect()] == pytest.approx([2210 / 110, 1.0], rel=1e-4)


def test_shards_keep_groups_and_balance(spark):
    rows = [(i, f"g{i % 700}" if i % 3 else "hot", 1 + i % 50, "x") for i in range(5000)] + [(5000, None, None, "x")]
    docs = stored(spark.createDataFrame(rows, "id long, name string, size long, shard string"), "test-shards")
    placed = sharding.number_slots(sharding.assign_shards(docs, 3, F.col("name"), F.col("size")), "id").collect()
    assert len(placed) == len(rows)
    assert len({(r.name, r.shard) for r in placed}) == len({r.name for r in placed})
    sizes = [sum(r.size or 0 for r in placed if r.shard == k) for k in range(3)]
    assert max(sizes) - min(sizes) <= 50 * 8
    for k in range(3):
        slots = sorted(r.slot for r in placed if r.shard == k)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.where("false"), 3, F.col("name"), F.col("size")).count() == 0


def test_leaks_with_substituted_words(spark):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(30) for _ in range(4)]
    edited = [w if i % 6 else "other" for i, w in enumerate(items[1])]
    texts = [words(50) + items[0] + words(9), words(5) + edited, items[2][:8] + words(40), words(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, ""), (None, "x")], "item_id long, text string")
    seeds = stored(decontaminate.benchmark_seeds(bench), "test-seeds")
    regions = stored(decontaminate.hit_regions(docs, bloom.build(seeds, "seed")), "test-hits")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in decontaminate.find_leaks(regions, seeds, bench).collect()}
    assert set(found) == {(0, 0), (1, 1)}
    assert found[0, 0] == (50, 30)
