"""Bounded samples of labelled documents for fitting the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_remainder(key: str, divisor: int):
    """The CRC-32 of a key's decimal text, modulo ``divisor``: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``max_rows`` labelled documents.

    Rows are chosen by a hash of ``doc_id``, so the choice is random but
    repeatable. The bound on the label side is what allows the broadcast.
    """
    chosen = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
