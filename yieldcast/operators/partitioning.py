"""Spreading CPU-heavy work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartitions ``df`` to the session's default parallelism
    when its scan yields fewer partitions than that, so per-row parsing uses
    every core. A large input already splits into at least that many
    partitions and is returned unchanged, without a shuffle."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    return df if current >= target else df.repartition(target)
