"""Ready-made queries over a folder of input tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each function takes a session and the folder and returns a DataFrame with one
row per document, from whole texts and with the settings meant for production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.llm import (
    bloom,
    decontaminate,
    fingerprints,
    jaccard_join,
    language_model,
    line_dedup,
    merkle,
    mixing,
    neighbours,
    quality,
    sharding,
    substrings,
    token_counts,
    toxicity,
    whitening,
)
from yieldcast.llm.labelled import key_remainder, labelled_texts
from yieldcast.llm.tables import stored

TRAINING_ROWS = 20_000  # labelled documents a classifier is fitted on, at most
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.17, "es": 0.13}
GOOD_QUALITY, TOXIC = 0.3, 0.5  # scores from which a document counts as such
TOKEN_LIMIT = 4096
COMPONENTS = 8  # of whitened embeddings
REPEATED_WORDS = 20  # in a row make a passage that later places lose
SHARDS = 8


def whole_text() -> Column:
    """The text, empty where it is null."""
    return F.coalesce("text", F.lit(""))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = key_remainder("doc_id", 5) == 0
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _training(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Labelled texts outside the held-out fifth."""
    labels = table(spark, tables_dir, "labels").where(key_remainder("doc_id", 5) != 0)
    return labelled_texts(table(spark, tables_dir, "documents"), labels, label, TRAINING_ROWS)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; 0.3 and more counts as good."""
    model = quality.fit_quality(_training(spark, tables_dir, "quality"))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return _judged(quality.score_quality(docs, model, "score"), GOOD_QUALITY)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; 0.5 and more counts as toxic."""
    model = toxicity.fit_toxicity(_training(spark, tables_dir, "toxic"))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return _judged(toxicity.score_toxicity(docs, model, "score"), TOXIC)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and how many of its characters fit a context of 4096 tokens."""
    counter = token_counts.PrefixCounter.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, counter, TOKEN_LIMIT)
    over = F.col("n_tokens") > TOKEN_LIMIT
    return counted.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), "n_tokens", over.alias("over_limit"), "budget_chars")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes; documents of equal text share one."""
    docs = table(spark, tables_dir, "documents")
    size = F.octet_length(whole_text()).cast("long") + 1
    rows = docs.select("doc_id", size.alias("size"), F.crc32(whole_text()).alias("text_crc32"), F.xxhash64(whole_text()).alias("same"))
    rows = stored(rows, "document-sizes")
    placed = sharding.number_slots(sharding.assign_shards(rows, SHARDS, F.col("same"), F.col("size")), "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to that of the next
    document and of the text after a quarter of it was replaced."""
    docs = table(spark, tables_dir, "documents").select("doc_id", whole_text().alias("text"))
    lexicon = fingerprints.build_lexicon(docs)
    own = docs.withColumn("parts", fingerprints.fingerprint(F.col("text"), lexicon))
    pairs = neighbours.with_next(own, "doc_id", ["text", "parts"])
    n_chars = F.length("text")
    replaced = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - replaced), F.substring("next_text", F.lit(1), replaced))
    pairs = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "parts", "next_parts", edited.alias("edited"))
    pairs = pairs.withColumn("edited_parts", fingerprints.fingerprint(F.col("edited"), lexicon))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("parts")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_parts")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        fingerprints.likeness(F.col("parts"), F.col("next_parts")).alias("near_next"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document for the wanted shares of tokens by language.

    Membership comes from a classifier fitted on the labelled documents.
    """
    docs = table(spark, tables_dir, "documents")
    return language_rates(docs, labelled_languages(docs, table(spark, tables_dir, "labels")))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of labelled documents with their language as ``label``."""
    return labelled_texts(docs, docs.select("doc_id", "lang").join(labels.select("doc_id"), "doc_id"), "lang", TRAINING_ROWS)


def language_rates(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domain`` (the likeliest), ``rate`` and whole ``copies`` of each document."""
    model = mixing.fit_domains(sample.withColumnRenamed("label", "domain"))
    names = mixing.domain_names(model)
    scored = mixing.add_domains(docs.select("doc_id", "text", F.size(F.filter(mixing.text_words(), lambda w: w != "")).alias("n_tokens")), model)
    scored = stored(scored.select("doc_id", "n_tokens", "domains"), "document-domains")
    rate = mixing.fit_rates(scored, [DOMAIN_WEIGHTS.get(x, 0.0) for x in names], least=1.0)
    likeliest = F.get(F.lit(names), F.array_position("domains", F.array_max("domains")).cast("int") - 1)
    rated = scored.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), likeliest.alias("domain"), rate.alias("rate"))
    return rated.withColumn("copies", mixing.whole_copies(F.col("rate"), "doc_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and which one."""
    return leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in any documents with ``doc_id`` and ``text``."""
    seeds = stored(decontaminate.benchmark_seeds(benchmark), "benchmark-seeds")
    regions = stored(decontaminate.hit_regions(docs, bloom.build(seeds, "seed")), "benchmark-hits")
    return decontaminate.find_leaks(regions, seeds, benchmark)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents: the component of each by shared five-word shingles."""
    return jaccard_join.link_documents(table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that an earlier line, of any document, already had."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of each document under a model of the corpus, without a held-out seventh."""
    docs = table(spark, tables_dir, "documents")
    scores = language_model.score_texts(docs, key_remainder("doc_id", 7) != 2)
    held_out = (key_remainder("doc_id", 7) == 2).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that came before, in any document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    passages = substrings.repeated_passages(docs, REPEATED_WORDS)
    left = substrings.without_passages(docs, passages, REPEATED_WORDS, hashed=True)
    return left.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents with a proof for each, tried out on lost line breaks.

    Half of the documents are hashed again without their line breaks; ``verified`` tells
    whether the root found from that still equals the manifest's.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    docs = table(spark, tables_dir, "documents").select(*fields, "text")
    lost = F.when((key_remainder("doc_id", 2) == 0) & F.contains("text", F.lit("\n")), merkle.record_digest(*fields, F.replace("text", F.lit("\n"), F.lit(""))))
    records = docs.select("doc_id", "source", merkle.record_digest(*fields, "text").alias("digest"), lost.alias("changed"))
    proofs = merkle.prove_records(records, "source", "doc_id")
    return proofs.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of each embedding, in steps of 1/1024.

    ``deviation`` is the squared distance from the mean in whole numbers, null where it
    exceeds a long. Embeddings with missing or infinite entries are left out.
    """
    rows = table(spark, tables_dir, "embeddings").where(whitening.is_finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = stored(whitening.of_one_length(rows, "embedding").select("vec_id", steps.alias("steps")), "embedding-steps")
    model = whitening.fit_whitening(rows, "steps", COMPONENTS)
    error = whitening.whitened_error(rows, "steps", model)
    count = F.lit(model.count).cast("long")
    away = F.zip_with("steps", F.lit(model.sums.tolist()).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(count, x), s))
    squared = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.lit((model.deviations**2 / (model.variance or 1.0)).tolist()).cast("array<double>")
    whole = whitening.whiten(rows.withColumn("key", F.struct("vec_id", squared.alias("deviation"))), "key", "steps", model)
    each = whole.select("key.*", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
