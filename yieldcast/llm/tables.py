"""Intermediate results kept as files in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yieldcast.workspace import fresh_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new place in the shared folder and read them back.

    Later passes then neither compute them again nor depend on the executors that did.
    """
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
