"""Equal-width histograms with empty bins and a closed last bin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(values: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Bins ``0..bins-1`` over [min, max]; the maximum falls in the last bin.

    When min equals max the range is widened by 0.5 on each side.  The bin table
    has exactly ``bins`` rows; the counts are a partial aggregation by bin.
    """
    v = F.col(value_col).cast("double")
    stats = values.agg(F.min(v).alias("lo0"), F.max(v).alias("hi0"))
    stats = stats.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((v - lo) / width).cast("int")
    # Guard against rounding at bin edges: bin i holds [lo + i*w, lo + (i+1)*w).
    fixed = (F.when(v < lo + raw * width, raw - 1)
             .when(v >= lo + (raw + 1) * width, raw + 1).otherwise(raw))
    binned = values.where(F.col(value_col).isNotNull()).select(
        F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("article_count"))
    spark = values.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = (grid.join(F.broadcast(counts), "bin", "left")
           .select("bin",
                   (lo + F.col("bin") * width).alias("lower"),
                   (lo + (F.col("bin") + 1) * width).alias("upper"),
                   F.coalesce(F.col("article_count"), F.lit(0)).cast("bigint").alias("article_count")))
    return out.where(F.col("lower").isNotNull())
