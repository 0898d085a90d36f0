"""Partition sizing for expensive per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Redistribute rows round-robin when the source yields fewer partitions
    than the cluster has cores (a file with one row group, a topic with six
    partitions), so costly per-row work such as JSON parsing runs on every
    core.  Larger inputs are returned unchanged.  A stream's files aren't known before
    they arrive, so its rows are always redistributed."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(target)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
