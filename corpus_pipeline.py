"""Prepare a document corpus for training: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns unchanged; the last adds ``shard``. A stage's result is stored
before the next one reads it. Rows that repeat a ``doc_id`` count as one document:
after the first stage they stay or go together. Rows with a null ``doc_id`` can't be
told apart, so only the first stage can remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.llm import jaccard_join, quality, queries, sharding
from yieldcast.llm.labelled import labelled_texts
from yieldcast.llm.tables import stored


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``docs`` already has such a column."""
    taken = {x.lower() for x in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = queries.table(spark, tables_dir, "labels")
    model = quality.fit_quality(labelled_texts(docs, labels, "quality", queries.TRAINING_ROWS))
    score = unused(docs, "score")
    return quality.score_quality(docs, model, score).where(F.col(score) >= queries.GOOD_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its shingles."""
    groups = jaccard_join.link_documents(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = queries.leaks(docs, queries.table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of under-represented languages until tokens have the wanted shares."""
    labels = queries.table(spark, tables_dir, "labels")
    rates = queries.language_rates(docs, queries.labelled_languages(docs, labels))
    copies = unused(docs, "copies")
    again = rates.where("copies > 1").select("doc_id", F.col("copies").alias(copies))
    times = F.explode(F.sequence(F.lit(1), F.coalesce(copies, F.lit(1))))
    return docs.join(again, "doc_id", "left").withColumn(copies, times).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of near-equal bytes; equal texts stay together."""
    return sharding.assign_shards(docs, queries.SHARDS, F.xxhash64(queries.whole_text()), F.octet_length(queries.whole_text()).cast("long") + 1)


STAGES = [
    ("quality filter", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("language mix", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
