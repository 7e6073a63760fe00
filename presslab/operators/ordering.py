"""Exact positions in a total order without funnelling rows through one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves every
row into a single task.  Here rows are range-partitioned on the order keys,
sorted inside each partition and numbered with ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33 bits).  That
numbering depends on the range bounds, which Spark samples anew on every
execution, so it is frozen once with a reliable ``checkpoint()`` into the shared
checkpoint folder; the per-partition row counts (one row per partition, a table
bounded by the partition count) then give each partition its offset.  Range
partitioning on keys that end with a unique column splits even a value held by
a third of all rows across many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslab.session import checkpoint_root

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def global_position(df: DataFrame, order_by: list[str], name: str = "position",
                    ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    ``order_by`` lists columns forming a total order (end it with a unique column).
    Building the result runs one job: the range shuffle and the checkpoint write.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
                .withColumn("_mid", F.monotonically_increasing_id())).checkpoint(eager=True)
    tagged = (numbered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))).drop("_mid"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # One row per range partition: bounded by ``parts``.
    joined = tagged.join(F.broadcast(offsets), "_part")
    return (joined.withColumn(name, F.col("_off") + F.col("_local") + F.lit(1))
            .drop("_part", "_local", "_off"))


def position_within(df: DataFrame, group_by: list, order_col: str, name: str = "position",
                    chunk_size: int = 1 << 20) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group, in ``order_col`` order.

    Same result as ``row_number().over(Window.partitionBy(group_by).orderBy(order_col))``
    for an integral ``order_col`` unique within each group, but no window holds a
    whole group: rows are numbered inside (group, chunk) where a chunk is a run of
    ``chunk_size`` consecutive order values, and each chunk is offset by the row
    counts of the group's earlier chunks (a table of one row per group and chunk).
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_size))
    keyed = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*group_by, "_chunk").orderBy(order_col)
    ranked = keyed.withColumn("_r", F.row_number().over(in_chunk))
    counts = ranked.groupBy(*group_by, "_chunk").agg(F.max("_r").alias("_cnt"))
    earlier = Window.partitionBy(*group_by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_by, "_chunk", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"))
    joined = ranked.join(offsets, list(group_by) + ["_chunk"])
    return joined.withColumn(name, F.col("_off") + F.col("_r")).drop("_chunk", "_r", "_off")


def top_k_ranked(df: DataFrame, order_by: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with a 1-based ``rank`` column.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k (TakeOrderedAndProject),
    so only k rows per partition move; the rank window then sees at most k rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
