"""Seeded train/test assignment from a hash of each row's key.

``randomSplit`` depends on partitioning and row order; a hash of (seed, key)
gives every row a fixed point in [0, 1), so reruns and repartitioning give the
same split and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_draw(seed: int, *keys) -> Column:
    """A value in [0, 1) fixed by the seed and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def assign_split(df: DataFrame, key: str | list[str], seed: int = 42, fractions=(0.9, 0.1),
                 names=("train", "test"), out: str = "split") -> DataFrame:
    """Add ``out`` naming each row's side; ``fractions`` are normalised to sum to 1."""
    total = float(sum(fractions))
    u = unit_draw(seed, *([key] if isinstance(key, str) else key))
    edge = 0.0
    expr = None
    for frac, name in zip(fractions[:-1], names[:-1]):
        edge += frac / total
        expr = F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))
