"""Movie recommendations from ratings: similar movies, movies for each user, and the test of a rating predictor.

Similar movies compare the ratings of users who rated both.  Pairs arise per
user, so a user with very many ratings is cut into slots: each rating stands in
one slot and meets the user's other ratings there, which bounds the pairs that a
single task makes.  Pair sums are combined before they are shuffled.

The predictor adds a movie's and a user's usual distance from the mean rating,
both pulled towards zero when few ratings support them, and factors learned by
alternating least squares on what these leave over.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.plans.rating_splits import kfold_blocks
from presslab.sources.tables import read_table

CV_SCHEMA = ("fold int, base_rows bigint, test_rows bigint, rmse double, mae double, baseline_rmse double, "
             "mean_rmse double, mean_mae double")
# Alternating least squares takes ids up to this number.
MAX_FACTOR_ID = 2**31 - 1


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per user and movie: the latest, of equally late ones that with the greatest id."""
    return ratings.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", F.struct("rated_at", "rating_id")).alias("rating"))


def reduced_ratings(latest: DataFrame) -> DataFrame:
    """Each rating less its user's mean, as ``x``, with the number of ratings of the user."""
    users = latest.groupBy("user_id").agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("user_ratings"))
    return latest.join(users, "user_id").select(
        "user_id", "movie_id", (F.col("rating") - F.col("mean")).alias("x"), "user_ratings")


def similar_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, min_common: int = 10,
                   slot_size: int = 1000) -> DataFrame:
    """For each movie, the ``k`` movies that the same users rated most alike.

    The similarity is the cosine of both movies' ratings, each less its user's mean,
    over the users who rated both.
    """
    reduced = (reduced_ratings(latest_ratings(ratings)).join(movies.select("movie_id"), "movie_id", "left_semi")
               .withColumn("slots", F.ceil(F.col("user_ratings") / slot_size).cast("int")))
    left = reduced.select("user_id", F.col("movie_id").alias("a"), F.col("x").alias("xa"),
                          F.pmod(F.xxhash64("movie_id"), "slots").cast("int").alias("slot"))
    right = reduced.select("user_id", F.col("movie_id").alias("b"), F.col("x").alias("xb"),
                           F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
    pairs = (left.join(right, ["user_id", "slot"]).where(F.col("a") < F.col("b")).groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("common_users"), F.sum(F.col("xa") * F.col("xb")).alias("ab"),
                  F.sum(F.col("xa") * F.col("xa")).alias("aa"), F.sum(F.col("xb") * F.col("xb")).alias("bb"))
             .where((F.col("common_users") >= min_common) & (F.col("aa") > 0) & (F.col("bb") > 0))
             .withColumn("similarity", F.round(F.col("ab") / F.sqrt(F.col("aa") * F.col("bb")), 6))
             .where(F.col("similarity") > 0))
    measures = ["similarity", "common_users"]
    both_ways = (pairs.select(F.col("a").alias("movie_id"), F.col("b").alias("similar_id"), *measures)
                 .unionByName(pairs.select(F.col("b").alias("movie_id"), F.col("a").alias("similar_id"), *measures)))
    order = Window.partitionBy("movie_id").orderBy(
        F.col("similarity").desc(), F.col("common_users").desc(), "similar_id")
    best = both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = movies.select(F.col("movie_id").alias("similar_id"), F.col("name").alias("similar_name"))
    return best.join(names, "similar_id").select(
        "movie_id", "rank", "similar_id", "similar_name", "similarity", "common_users")


def recommend_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For each user, the ``k`` movies they haven't rated that are most like those they liked.

    A movie scores the sum, over the user's rated movies in its list of similar ones, of the
    similarity times the user's rating less their mean.  Movies without a positive score are
    not recommended, so a user who rates everything alike gets none.  A rating meets only the
    movies that list its movie; the sums are combined before they are shuffled.
    """
    reduced = reduced_ratings(latest_ratings(ratings)).select("user_id", F.col("movie_id").alias("similar_id"), "x")
    alike = similar_movies(ratings, movies).select("movie_id", "similar_id", "similarity")
    scores = (reduced.join(alike, "similar_id").groupBy("user_id", "movie_id")
              .agg(F.round(F.sum(F.col("similarity") * F.col("x")), 9).alias("score")).where(F.col("score") > 0))
    unrated = scores.join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "movie_id")
    best = unrated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(movies.select("movie_id", "name"), "movie_id").select("user_id", "rank", "movie_id", "name", "score")


def usual_distance(rows: DataFrame, key: str, damping: float) -> DataFrame:
    """Mean of ``rest`` per key, as if ``damping`` further ratings had been exactly as expected."""
    return rows.groupBy(key).agg((F.sum("rest") / (F.count(F.lit(1)) + damping)).alias(f"{key}_distance"))


def predict_ratings(base: DataFrame, test: DataFrame, damping: float = 10.0, rank: int = 8,
                    iterations: int = 5, penalty: float = 0.3, seed: int = 42) -> DataFrame:
    """``test`` with a ``prediction`` learned from ``base``; ``base`` must have rows.

    Unknown users and movies count as average ones.  Ids beyond the range of the factor
    model share factors with a smaller id there; the usual distances always keep ids apart.
    """
    scale = base.agg(F.avg("rating").alias("mean"), F.min("rating").alias("low"), F.max("rating").alias("high")).first()
    rest = base.withColumn("rest", F.col("rating") - scale["mean"])
    by_movie = usual_distance(rest, "movie_id", damping)
    rest = rest.join(by_movie, "movie_id").withColumn("rest", F.col("rest") - F.col("movie_id_distance"))
    by_user = usual_distance(rest, "user_id", damping)
    rest = rest.join(by_user, "user_id").withColumn("rest", F.col("rest") - F.col("user_id_distance"))

    def with_factor_ids(rows: DataFrame) -> DataFrame:
        return rows.withColumns({c: F.pmod(F.col(of), F.lit(MAX_FACTOR_ID)).cast("int")
                                 for c, of in (("user", "user_id"), ("item", "movie_id"))})

    factors = ALS(userCol="user", itemCol="item", ratingCol="rest", rank=rank, maxIter=iterations,
                  regParam=penalty, seed=seed, coldStartStrategy="nan").fit(
        with_factor_ids(rest).select("user", "item", F.col("rest").cast("float").alias("rest")))
    known = with_factor_ids(test.join(by_movie, "movie_id", "left").join(by_user, "user_id", "left"))
    expected = (F.lit(scale["mean"]) + F.coalesce("movie_id_distance", F.lit(0.0))
                + F.coalesce("user_id_distance", F.lit(0.0))
                + F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)))
    within = F.greatest(F.lit(float(scale["low"])), F.least(F.lit(float(scale["high"])), expected))
    return factors.transform(known).select(*test.columns, within.alias("prediction"),
                                           F.lit(scale["mean"]).alias("mean_rating"))


def cross_validation(ratings: DataFrame, folds: int = 5) -> DataFrame:
    """Errors of the predictor, one row per fold, with their means over the folds that have any.

    A fold without base or test rows has null errors.
    """
    blocks = kfold_blocks(ratings, folds).select("block", "user_id", "movie_id", "rating").checkpoint()
    sizes = {r["block"]: r["count"] for r in blocks.groupBy("block").count().collect()}
    total = sum(sizes.values())
    rows = []
    for fold in range(1, folds + 1):
        tested = sizes.get(fold, 0)
        errors = (None, None, None)
        if 0 < tested < total:
            predicted = predict_ratings(blocks.where(F.col("block") != fold), blocks.where(F.col("block") == fold))
            miss = F.col("prediction") - F.col("rating")
            plain = F.col("mean_rating") - F.col("rating")
            errors = tuple(predicted.agg(F.sqrt(F.avg(miss * miss)), F.avg(F.abs(miss)),
                                         F.sqrt(F.avg(plain * plain))).first())
        rows.append((fold, total - tested, tested, *errors))
    measured = [r for r in rows if r[3] is not None]
    means = tuple(sum(r[i] for r in measured) / len(measured) if measured else None for i in (3, 4))
    return ratings.sparkSession.createDataFrame([r + means for r in rows], CV_SCHEMA)


# ---------------------------------------------------------------- jobs

def similar_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def recommend_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validation(read_table(spark, data_dir, "ratings"))


# ---------------------------------------------------------------- DuckDB statements of the results

SIMILAR_MOVIES_SQL = """
WITH l AS (SELECT user_id, movie_id, rating FROM ratings
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) = 1),
     m AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM l),
     r AS (SELECT * FROM m WHERE movie_id IN (SELECT movie_id FROM movies)),
     p AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users,
                  round(sum(a.x * b.x) / nullif(sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 0), 6) AS similarity
           FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
     k AS (SELECT *, row_number() OVER (PARTITION BY movie_id
                                        ORDER BY similarity DESC, common_users DESC, similar_id)::INT AS rank
           FROM p WHERE common_users >= 10 AND similarity > 0)
SELECT k.movie_id, rank, similar_id, name AS similar_name, similarity, common_users
FROM k JOIN movies ON movies.movie_id = similar_id WHERE rank <= 10
"""

RECOMMEND_MOVIES_SQL = f"""
WITH s AS ({SIMILAR_MOVIES_SQL}),
     l AS (SELECT user_id, movie_id, rating FROM ratings
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) = 1),
     m AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM l),
     c AS (SELECT m.user_id, s.movie_id, round(sum(s.similarity * m.x), 9) AS score
           FROM m JOIN s ON s.similar_id = m.movie_id GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, name, score
FROM c JOIN movies USING (movie_id)
WHERE score > 0 AND NOT EXISTS (FROM ratings r WHERE r.user_id = c.user_id AND r.movie_id = c.movie_id)
QUALIFY rank <= 10
"""
