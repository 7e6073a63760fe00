"""Carrying a caller's columns past an operator's own working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslab.session import scratch_path


def boxed(rows: DataFrame, **named) -> DataFrame:
    """``rows`` packed into one struct column ``row`` beside the named columns.

    An operator can then add columns of any name; ``unboxed`` restores the caller's
    columns untouched, whatever they are called.
    """
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                       *[F.col(f"`{c}`").alias(n) for n, c in named.items()])


def unboxed(rows: DataFrame, **replaced) -> DataFrame:
    """The packed columns again; ``replaced`` gives new values for some of them."""
    fields = rows.schema["row"].dataType.fieldNames()
    return rows.select(*[(replaced[c] if c in replaced else F.col("row").getField(c)).alias(c) for c in fields])


def settled(rows: DataFrame, **values) -> DataFrame:
    """Add columns whose values are computed once per row.

    The optimizer copies the expression of an ordinary derived column into every later
    filter and expression that uses it, lambda bodies included, where it would run again
    for each element.  Columns that come out of a generator stay as they are.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[v.alias(n) for n, v in values.items()]))))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    Like a checkpoint, this cuts the lineage and survives lost executors, but the files are
    columnar and compressed.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
