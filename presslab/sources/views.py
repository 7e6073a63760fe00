"""Queries in SQL over registered DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each frame as a temporary view under its name and run ``statement``.

    The views and the statement are planned together by Catalyst, so filters and
    column pruning reach the underlying scans exactly as with the DataFrame API.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
