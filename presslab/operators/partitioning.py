"""Spreading small inputs over every core before CPU-heavy per-row work.

A small table stored as one Parquet row group is read by a single task, so
regex tokenisation or HTML parsing of its rows would use one core.  When a
frame has fewer partitions than twice the default parallelism it is
round-robin repartitioned to that many; a large input, with far more
partitions than cores, is left untouched, so this never adds a shuffle at scale.
Column pruning passes through the repartition, so only the columns the job uses
are moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    target = df.sparkSession.sparkContext.defaultParallelism * factor
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spread_like(stream: DataFrame, stored: DataFrame, factor: int = 2) -> DataFrame:
    """Spread a stream replaying ``stored`` when the stored table itself reads as too few partitions."""
    target = stored.sparkSession.sparkContext.defaultParallelism * factor
    if stored.rdd.getNumPartitions() < target:
        return stream.repartition(target)
    return stream
