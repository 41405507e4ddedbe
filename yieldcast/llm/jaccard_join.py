"""Documents that share most of their word shingles, found with several token orders."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.similar_sets import describe_sets, group_similar, prefix_length, similar, token_rarity
from yieldcast.llm.tables import stored
from yieldcast.llm.words import mix

ORDERS = (0x51ED270B9F1C2A6D, 0x2545F4914F6CDD1D)  # besides the rarest first: by two hashes of the tokens


def share_prefixes(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two token sets share a prefix token under every further order.

    Similar sets do under any order. Sets that meet by chance at one token rarely
    do under all, and a prefix is far smaller than the set.
    """
    for order in ORDERS:
        prefixes = []
        for tokens in (a, b):
            ranks, length = mix(tokens ^ np.uint64(order)), prefix_length(len(tokens), percent)
            prefixes.append(np.partition(ranks, length - 1)[:length])
        if not len(np.intersect1d(*prefixes)):
            return False
    return True


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Two documents are linked if the Jaccard similarity of their distinct n-word
    shingles is at least ``percent``. A component is named by its smallest
    ``doc_id``. A text of fewer words is one shingle; a null text or one without
    words has none and is linked with nothing.

    The result is components, not links: pairs already in one component are not
    compared, so neither all links nor their number per document can be had from it.
    """
    texts = docs.select("doc_id", "text")
    sets = stored(describe_sets(texts, n, percent, token_rarity(texts, n)), "shingles")

    def check(a, b):
        return share_prefixes(a, b, percent) and similar(a, b, percent)

    groups = group_similar(texts, sets, n, percent, check)
    placed = sets.select("doc_id", "size", "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    placed = stored(placed.select("doc_id", "size", "group"), "document-groups")
    firsts = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    named = placed.join(firsts, "group", "left")
    return named.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))
