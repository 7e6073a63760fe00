"""Column profiles of tables: how many rows, nulls and different values, and how large they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from presslab.sources.views import sql_over_views


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per text or number column of ``df``; an empty table has rows too.

    Every value becomes a row of its own, and equal values are counted together before they
    are shuffled, so that one scan serves all columns and a frequent value costs little.
    """
    cells = []
    for field in df.schema.fields:
        text = isinstance(field.dataType, StringType)
        # Adding zero makes -0.0 and 0.0 one value.
        value = F.col(f"`{field.name}`") if text else F.col(f"`{field.name}`") + F.lit(0)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"),
                              F.lit(None if text else 0).cast("int").alias("number")))
    values = (df.select(F.inline(F.array(*cells))).groupBy("column_name", "value", "number")
              .agg(F.count(F.lit(1)).alias("n")))
    number = F.when(F.col("number").isNotNull(), F.col("value").cast("double"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        F.sum(F.col("n") * F.length("value")).alias("chars"))
    columns = df.sparkSession.createDataFrame(
        [(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields], "column_name string, text boolean")

    def counted(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    # Both sides have one row per column.
    return columns.join(F.broadcast(found), "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[counted(c).alias(c) for c in ("row_count", "null_count", "distinct_count")], "min_value", "max_value",
        F.when(F.col("text"), counted("chars")).alias("char_count"))


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Offer each table to SQL under its name, and return the profiles of all."""
    profiles = [profile_columns(sql_over_views(spark, {name: df}, f"SELECT * FROM `{name}`"), name)
                for name, df in tables.items()]
    return reduce(DataFrame.unionByName, profiles)
