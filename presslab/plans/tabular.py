"""Keyed reductions over plain tables: ratings, movies, weather readings, orders and people.

All of them are one scan plus a grouped aggregation (partial aggregation on the
map side, so a hot key such as a movie with a tenth of all ratings or a station
with a tenth of all readings costs one pre-aggregated row per task), followed
where needed by a join on the aggregated, one-row-per-key side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.operators.ordering import top_k_ranked
from presslab.sources.tables import read_table


def rating_histogram(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))
            .orderBy("rating"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10,
                     exact_average: bool = False) -> DataFrame:
    """Movies with the most five-star ratings, with name and average rating.

    One scan of ratings feeds both aggregates (conditional count and sum/count).
    By default the average is the integer quotient sum div count returned as a
    double, as an integer-typed average gives; ``exact_average`` gives the mean.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.count_if(F.col("rating") == 5).alias("five_star_count"),
        F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    avg = (F.col("_sum") / F.col("_n")) if exact_average else F.expr("_sum div _n")
    scored = (per_movie.where(F.col("five_star_count") > 0)
              .join(movies.select("movie_id", "name"), "movie_id")
              .select("movie_id", "name", "five_star_count", avg.cast("double").alias("rating_avg")))
    ranked = top_k_ranked(scored, [F.col("five_star_count").desc(), F.col("movie_id").asc()], k)
    return ranked.select("rank", "movie_id", "name", "five_star_count", "rating_avg")


def station_extremes(readings: DataFrame, entry_type: str = "TMAX", extreme: str = "max",
                     scale: float = 0.1) -> DataFrame:
    """Per station, the extreme of ``value * scale`` over readings whose type contains ``entry_type``."""
    rows = readings.where(F.col("entry_type").contains(entry_type) & F.col("value").isNotNull())
    agg = F.max if extreme == "max" else F.min
    return rows.groupBy("station_id").agg(agg(F.col("value") * F.lit(scale)).alias(f"{extreme}_temp"))


def station_yearly_extremes(readings: DataFrame, scale: float = 0.1) -> DataFrame:
    """Per station and year: the highest maximum and the lowest minimum temperature, in degrees.

    One scan feeds both conditional aggregates; the sentinel -9999 is not treated specially.
    """
    rows = readings.where(F.col("value").isNotNull())
    year = (F.col("obs_date") / 10000).cast("int")
    return rows.groupBy("station_id", year.alias("year")).agg(
        F.max(F.when(F.col("entry_type").contains("TMAX"), F.col("value") * F.lit(scale))).alias("max_temp"),
        F.min(F.when(F.col("entry_type").contains("TMIN"), F.col("value") * F.lit(scale))).alias("min_temp"),
    ).where(F.col("max_temp").isNotNull() | F.col("min_temp").isNotNull())


def heat_waves(readings: DataFrame, min_temp: float = 30.0, min_days: int = 3, scale: float = 0.1) -> DataFrame:
    """Per station, the runs of at least ``min_days`` days in a row whose maximum reached ``min_temp`` degrees.

    Missing values (null, NaN, -9999), readings that failed a quality check and impossible
    dates are left out; a day without a valid reading ends a run.  Readings are reduced to one
    row per station and day first, so a station's window never holds more rows than days.
    """
    day = F.try_to_date(F.lpad(F.col("obs_date").cast("string"), 8, "0"), "yyyyMMdd")
    valid = (F.col("entry_type").contains("TMAX") & F.col("q_flag").isNull() & F.col("value").isNotNull()
             & ~F.isnan("value") & (F.col("value") != -9999))
    hot = (readings.where(valid).groupBy("station_id", day.alias("day"))
           .agg(F.max(F.col("value") * F.lit(scale)).alias("temp"))
           .where(F.col("day").isNotNull() & (F.col("temp") >= min_temp)))
    # Days in a row lie equally far from their number in the station's list of hot days.
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (hot.withColumn("run", F.date_sub("day", number)).groupBy("station_id", "run")
            .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("day_count"), F.max("temp").alias("peak_temp"))
            .where(F.col("day_count") >= min_days).drop("run"))


def customer_spend(orders: DataFrame, customer_col: str = "o_custkey",
                   amount_col: str = "o_totalprice") -> DataFrame:
    """Exact decimal total per customer, rounded half away from zero to cents, largest first.

    Each double is read as the decimal of its shortest text form, so 2.675 stays 2.675
    and rounds to 2.68 instead of the binary neighbour's 2.67.
    """
    amount = F.col(amount_col).cast("string").cast("decimal(28,10)")
    totals = (orders.where(F.col(amount_col).isNotNull())
              .groupBy(F.col(customer_col).alias("customer_id"))
              .agg(F.round(F.sum(amount), 2).cast("double").alias("total_spent")))
    return totals.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())


def average_by_group(df: DataFrame, group_col: str, value_col: str, out: str | None = None) -> DataFrame:
    """Mean of ``value_col`` per ``group_col``, ordered by the group."""
    return (df.groupBy(group_col).agg(F.avg(value_col).alias(out or f"avg_{value_col}"))
            .orderBy(group_col))


def union_periods(frames: list[DataFrame]) -> DataFrame:
    """Concatenate tables of the same shape (for example one per year), keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def whole_number(text_col: str) -> Column:
    """The integer that a text or number column states; null for anything else, such as ``NA``."""
    text = F.trim(F.col(text_col).cast("string"))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def flight_history(years: list[DataFrame]) -> DataFrame:
    """All rows of the yearly flight tables, whether a year stores elapsed times as text or as numbers."""
    return union_periods([y.withColumn("CRSElapsedTime", whole_number("CRSElapsedTime")) for y in years])


# ---------------------------------------------------------------- jobs

def flight_history_job(spark: SparkSession, data_dir: str, years=(2006, 2007, 2008)) -> DataFrame:
    return flight_history([read_table(spark, data_dir, f"flights_{year}") for year in years])


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(read_table(spark, data_dir, "ratings"))


def top_rated_movies_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank once, write the ten rows as CSV and return them.

    The ranking is a top-k, so its ten rows are the only data brought to the driver.
    """
    from presslab.session import scratch_path
    result = top_rated_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))
    rows = spark.createDataFrame(result.collect(), result.schema)
    rows.coalesce(1).write.mode("overwrite").option("header", "true").csv(out_dir or scratch_path(spark, "top-rated"))
    return rows


def station_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_extremes(read_table(spark, data_dir, "readings"))


def station_yearly_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_yearly_extremes(read_table(spark, data_dir, "readings"))


def heat_waves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_waves(read_table(spark, data_dir, "readings"))


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend(read_table(spark, data_dir, "orders"))


# ---------------------------------------------------------------- DuckDB statements of the results

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating ORDER BY rating"

TOP_RATED_MOVIES_SQL = """
WITH p AS (SELECT movie_id, count(*) FILTER (WHERE rating = 5) AS five_star_count,
                  sum(rating)::BIGINT AS s, count(*) AS n FROM ratings GROUP BY movie_id),
     j AS (SELECT p.movie_id, m.name, five_star_count, (s // n)::DOUBLE AS rating_avg
           FROM p JOIN movies m USING (movie_id) WHERE five_star_count > 0)
SELECT row_number() OVER (ORDER BY five_star_count DESC, movie_id)::INT AS rank, movie_id, name,
       five_star_count, rating_avg
FROM j ORDER BY five_star_count DESC, movie_id LIMIT 10
"""

STATION_EXTREMES_SQL = """
SELECT station_id, max(value * 0.1) AS max_temp FROM readings
WHERE contains(entry_type, 'TMAX') AND value IS NOT NULL GROUP BY station_id
"""

HEAT_WAVES_SQL = """
WITH d AS (SELECT station_id, try_strptime(lpad(obs_date::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS day,
                  max(value * 0.1) AS temp
           FROM readings WHERE contains(entry_type, 'TMAX') AND value IS NOT NULL AND NOT isnan(value)
                           AND value <> -9999 AND q_flag IS NULL GROUP BY 1, 2),
     r AS (SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day)::INT AS run
           FROM d WHERE day IS NOT NULL AND temp >= 30)
SELECT station_id, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS day_count, max(temp) AS peak_temp
FROM r GROUP BY station_id, run HAVING count(*) >= 3
"""

CUSTOMER_SPEND_SQL = """
SELECT o_custkey AS customer_id,
       round(sum(CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(28, 10))), 2)::DOUBLE AS total_spent
FROM orders WHERE o_totalprice IS NOT NULL GROUP BY o_custkey
"""

STATION_YEARLY_EXTREMES_SQL = """
SELECT station_id, (obs_date // 10000)::INT AS year,
       max(CASE WHEN contains(entry_type, 'TMAX') THEN value * 0.1 END) AS max_temp,
       min(CASE WHEN contains(entry_type, 'TMIN') THEN value * 0.1 END) AS min_temp
FROM readings WHERE value IS NOT NULL GROUP BY 1, 2
HAVING max(CASE WHEN contains(entry_type, 'TMAX') THEN value END) IS NOT NULL
    OR min(CASE WHEN contains(entry_type, 'TMIN') THEN value END) IS NOT NULL
"""

_YEAR_OF_FLIGHTS = """
SELECT * REPLACE (CASE WHEN regexp_matches(trim(CRSElapsedTime::VARCHAR), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(trim(CRSElapsedTime::VARCHAR) AS INT) END AS CRSElapsedTime)
FROM flights_{}
"""

FLIGHT_HISTORY_SQL = " UNION ALL ".join(_YEAR_OF_FLIGHTS.format(year) for year in (2006, 2007, 2008))
