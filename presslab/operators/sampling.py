"""Exactly-n uniform samples that do not depend on partitioning.

``DataFrame.sample`` draws a fraction, so its size varies.  Ordering by a seeded
hash of the row key and keeping the first n gives exactly ``min(n, rows)`` rows,
each row equally likely, the same rows for the same seed, and only n rows per
partition are moved (a per-partition top-n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_exact(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    draw = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(draw, F.col(key)).limit(n)
