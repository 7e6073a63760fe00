"""Dataset splits of the ratings table in load order (``rating_id``).

* k-fold: contiguous blocks ``floor(k * p / n) + 1`` of the global position p;
* per-user holdout: each user's ratings numbered ``start..stop`` go to test, until
  a global cap on test rows is reached (earliest rating ids first).

Positions come from :mod:`presslab.operators.ordering`, so neither the global
order nor a user with a third of all ratings is handled by a single task.  The
sets are written as tab-separated files sorted by user and movie: one range
shuffle on (split, role, user, movie) sorts all fourteen sets at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.operators.ordering import global_position, position_within
from presslab.session import checkpoint_root, scratch_path
from presslab.sources.tables import read_table

RATING_COLS = ["user_id", "movie_id", "rating", "rated_at"]


def kfold_blocks(ratings: DataFrame, folds: int = 5) -> DataFrame:
    """Each rating with ``block`` in 1..folds, contiguous in rating_id order."""
    pos = global_position(ratings, ["rating_id"], name="_p")
    n = ratings.agg(F.count(F.lit(1))).scalar()
    return pos.withColumn("block", (F.floor(F.lit(folds) * (F.col("_p") - 1) / n) + 1).cast("int")).drop("_p")


def kfold_split(ratings: DataFrame, folds: int = 5) -> DataFrame:
    """One row per fold and rating: in fold f, block f is the test set."""
    blocks = kfold_blocks(ratings, folds)
    fold = F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold")
    exploded = blocks.select(fold, "rating_id", "block", *RATING_COLS)
    return exploded.select(
        "fold", "rating_id",
        F.when(F.col("block") == F.col("fold"), "test").otherwise("base").alias("split"), *RATING_COLS)


def held_out(numbered: DataFrame, start: int, stop: int, max_test: int) -> Column:
    """Whether a rating is one of its user's ratings start..stop and among the first ``max_test`` of these overall."""
    candidate = (F.col("number") >= start) & (F.col("number") <= stop)
    if not max_test or max_test < 0:
        return candidate
    ranked = global_position(numbered.where(candidate).select("rating_id"), ["rating_id"], name="_k")
    cutoff = ranked.where(F.col("_k") == max_test).agg(F.max("rating_id")).scalar()
    return candidate & (cutoff.isNull() | (F.col("rating_id") <= cutoff))


def per_user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 100_000) -> DataFrame:
    """Hold out each user's ratings numbered start..stop; at most ``max_test`` test rows overall."""
    numbered = position_within(ratings, ["user_id"], "rating_id", name="number")
    return numbered.select("rating_id", "user_id", "number",
                           F.when(held_out(numbered, start, stop, max_test), "test").otherwise("base").alias("split"),
                           *[c for c in RATING_COLS if c != "user_id"])


HOLDOUTS = (("ua", 1, 10, 100_000), ("ub", 11, 20, 100_000))


def tested_splits(ratings: DataFrame, folds: int = 5, holdouts=HOLDOUTS) -> DataFrame:
    """Each rating once, with ``tests``: the splits that have it in their test set.

    ``counted`` tells whether the rating has a user and an id, without which no holdout has it.
    """
    blocks = kfold_blocks(ratings, folds).withColumn(
        "counted", F.col("user_id").isNotNull() & F.col("rating_id").isNotNull())
    # Kept, because each holdout looks for its last test row first.
    numbered = (position_within(blocks.where("counted"), ["user_id"], "rating_id", name="number")
                .unionByName(blocks.where("not counted").withColumn("number", F.lit(None).cast("bigint")))
                .checkpoint())
    tests = [F.concat(F.lit("u"), F.col("block").cast("string"))]
    tests += [F.when(held_out(numbered, start, stop, cap), name) for name, start, stop, cap in holdouts]
    return numbered.select("rating_id", *RATING_COLS, "counted", F.array_compact(F.array(*tests)).alias("tests"))


def every_role(tested: DataFrame, folds: int = 5, holdouts=HOLDOUTS) -> DataFrame:
    """The rows of :func:`tested_splits` once for each split, with ``split_name`` and ``role``."""
    blocks = [F.lit(f"u{fold}") for fold in range(1, folds + 1)]
    names = F.when(F.col("counted"), F.array(*blocks, *[F.lit(h[0]) for h in holdouts])).otherwise(F.array(*blocks))
    return (tested.select("*", F.explode(names).alias("split_name"))
            .withColumn("role", F.when(F.array_contains("tests", F.col("split_name")), "test").otherwise("base"))
            .drop("counted", "tests"))


def rating_splits(ratings: DataFrame, folds: int = 5, holdouts=HOLDOUTS) -> DataFrame:
    """All splits as (split_name, rating_id, role) plus the rating columns."""
    return every_role(tested_splits(ratings, folds, holdouts), folds, holdouts).select(
        "split_name", "rating_id", "role", *RATING_COLS)


def write_split_sets(splits: DataFrame, out_dir: str, name_col: str = "split_name", role_col: str = "role") -> None:
    """Write every (split, role) set as tab-separated user, movie, rating, time, sorted by user then movie.

    The folders are ``<out>/<split>/<role>``-style partitions; part files read in
    name order give each set in sorted order.
    """
    n = int(splits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (splits.repartitionByRange(n, name_col, role_col, "user_id", "movie_id", "rating_id")
     .sortWithinPartitions(name_col, role_col, "user_id", "movie_id", "rating_id")
     .select(name_col, role_col, *RATING_COLS)
     .write.mode("overwrite").partitionBy(name_col, role_col).option("sep", "\t").csv(out_dir))


LINE_ORDER = ["user_id", "movie_id", "rating", "rated_at"]


def write_set_files(tested: DataFrame, out_dir: str) -> None:
    """Write each set, such as ``u1.base``, as sorted tab-separated lines in its own folder.

    ``tested`` comes from :func:`tested_splits`.  A rating is moved once, to the task of its
    place in the order of lines, and only there becomes one line per split.
    """
    n = int(tested.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = tested.select(*LINE_ORDER, "counted", "tests").repartitionByRange(n, *LINE_ORDER)
    (every_role(moved).select(F.concat_ws(".", "split_name", "role").alias("set_name"), *LINE_ORDER)
     .sortWithinPartitions("set_name", *LINE_ORDER)
     .write.partitionBy("set_name").option("sep", "\t").csv(out_dir))


def sets_out_of_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names of sets in which a line comes before the line above it in the same ``piece``."""
    last = None
    for batch in batches:
        rows = pd.concat([last, batch])
        now, above = rows.iloc[1:], rows.iloc[:-1]
        lower = np.zeros(len(now), bool)
        for name in reversed(LINE_ORDER):
            a, b = now[name].to_numpy(), above[name].to_numpy()
            lower = (a < b) | (a == b) & lower
        yield now.loc[lower & (now["piece"].to_numpy() == above["piece"].to_numpy()), ["set_name"]].drop_duplicates()
        last = rows.iloc[-1:]


def read_set_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all sets with their position in their set; raises ValueError if a set is not sorted.

    Lines are numbered inside each piece of a file that Spark reads at once; the table of
    pieces, one row each, says how many lines of the set stand before a piece.
    """
    checkpoint_root(spark)
    piece = ["set_name", "part", "file", "block"]
    # The numbering follows the reading order, so it is kept before anything moves the lines.
    lines = (spark.read.schema("user_id bigint, movie_id bigint, rating int, rated_at bigint")
             .option("sep", "\t").csv(folder)
             .select("set_name", *LINE_ORDER, F.monotonically_increasing_id().alias("line"),
                     F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("part"),
                     F.col("_metadata.file_name").alias("file"),
                     F.col("_metadata.file_block_start").alias("block")).checkpoint())
    values = F.struct(*LINE_ORDER)
    before = Window.partitionBy("set_name").orderBy("part", "file", "block")
    pieces = (lines.groupBy(*piece).agg(F.min("line").alias("first_line"), F.count(F.lit(1)).alias("size"),
                                        F.min(values).alias("least"), F.max(values).alias("greatest"))
              .withColumn("earlier", F.coalesce(
                  F.sum("size").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("greatest_before", F.lag("greatest").over(before)))
    # The kept lines still stand in reading order, so neighbours are compared where they lie; null comes first.
    inside = lines.select("set_name", F.xxhash64(*piece).alias("piece"), *[
        F.coalesce(F.col(c).cast("bigint"), F.lit(-1 << 63)).alias(c) for c in LINE_ORDER]).mapInPandas(sets_out_of_order, "set_name string")
    between = pieces.where(F.col("least") < F.col("greatest_before")).select("set_name")
    unsorted = [r["set_name"] for r in inside.unionByName(between).distinct().collect()]
    if unsorted:
        raise ValueError(f"sets out of order: {', '.join(sorted(unsorted))}")
    return (lines.join(F.broadcast(pieces.select(*piece, "first_line", "earlier")), piece)
            .select("set_name", (F.col("earlier") + F.col("line") - F.col("first_line") + 1).alias("line_no"),
                    *LINE_ORDER))


# ---------------------------------------------------------------- jobs

def rating_set_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fourteen base and test sets and read them back, checked."""
    out = out_dir or scratch_path(spark, "rating-sets")
    write_set_files(tested_splits(read_table(spark, data_dir, "ratings")), out)
    return read_set_files(spark, out)


def kfold_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    checkpoint_root(spark)
    # Checkpointed (to the shared checkpoint folder) so writing the sets and
    # returning the rows do not compute the split twice.
    k = kfold_split(read_table(spark, data_dir, "ratings")).checkpoint()
    out = out_dir or scratch_path(spark, "kfold")
    write_split_sets(k.withColumn("split_name", F.concat(F.lit("u"), F.col("fold").cast("string"))),
                     out, "split_name", "split")
    return k


def per_user_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_user_holdout(read_table(spark, data_dir, "ratings")).select("rating_id", "user_id", "number", "split")


def rating_splits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    checkpoint_root(spark)
    splits = rating_splits(read_table(spark, data_dir, "ratings")).checkpoint()
    out = out_dir or scratch_path(spark, "rating-splits")
    write_split_sets(splits, out)
    return splits.select("split_name", "rating_id", "role")


# ---------------------------------------------------------------- DuckDB statements of the results

KFOLD_SPLIT_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY rating_id) - 1 AS p, count(*) OVER () AS n FROM ratings),
     b AS (SELECT *, (floor(5 * p / n) + 1)::INT AS block FROM p),
     f AS (SELECT unnest(range(1, 6))::INT AS fold)
SELECT fold, rating_id, CASE WHEN block = fold THEN 'test' ELSE 'base' END AS split,
       user_id, movie_id, rating, rated_at
FROM b, f
"""

PER_USER_HOLDOUT_SQL = """
WITH n AS (SELECT rating_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating_id) AS number
           FROM ratings),
     c AS (SELECT rating_id, row_number() OVER (ORDER BY rating_id) AS k FROM n WHERE number BETWEEN 1 AND 10)
SELECT n.rating_id, n.user_id, n.number,
       CASE WHEN c.k IS NOT NULL AND c.k <= 100000 THEN 'test' ELSE 'base' END AS split
FROM n LEFT JOIN c USING (rating_id)
"""

RATING_SPLITS_SQL = """
WITH p AS (SELECT rating_id, user_id, row_number() OVER (ORDER BY rating_id) - 1 AS p,
                  count(*) OVER () AS n FROM ratings),
     b AS (SELECT rating_id, user_id, (floor(5 * p / n) + 1)::INT AS block FROM p),
     f AS (SELECT unnest(range(1, 6))::INT AS fold),
     nr AS (SELECT rating_id, row_number() OVER (PARTITION BY user_id ORDER BY rating_id) AS number FROM ratings),
     ca AS (SELECT rating_id, row_number() OVER (ORDER BY rating_id) AS k FROM nr WHERE number BETWEEN 1 AND 10),
     cb AS (SELECT rating_id, row_number() OVER (ORDER BY rating_id) AS k FROM nr WHERE number BETWEEN 11 AND 20)
SELECT 'u' || fold AS split_name, rating_id, CASE WHEN block = fold THEN 'test' ELSE 'base' END AS role FROM b, f
UNION ALL
SELECT 'ua', nr.rating_id, CASE WHEN ca.k <= 100000 THEN 'test' ELSE 'base' END FROM nr LEFT JOIN ca USING (rating_id)
UNION ALL
SELECT 'ub', nr.rating_id, CASE WHEN cb.k <= 100000 THEN 'test' ELSE 'base' END FROM nr LEFT JOIN cb USING (rating_id)
"""

RATING_SET_FILES_SQL = f"""
WITH s AS ({RATING_SPLITS_SQL}),
     l AS (SELECT split_name || '.' || role AS set_name, user_id, movie_id, rating, rated_at
           FROM s JOIN ratings USING (rating_id))
SELECT set_name, row_number() OVER (PARTITION BY set_name ORDER BY user_id, movie_id, rating, rated_at) AS line_no,
       user_id, movie_id, rating, rated_at
FROM l
"""
