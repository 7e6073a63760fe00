"""Co-appearance degrees from adjacency lines (``id n1 n2 ...``).

A hero may head many lines; each line adds its neighbour count to the hero, so
the degree is a sum per id -- a partial aggregation that a hero heading a third
of all lines does not skew.  Name lookups join only the few selected heroes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.session import scratch_path
from presslab.sources.tables import read_table


def hero_degrees(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Trim spaces, split at every single space; the first piece is the hero id."""
    trimmed = F.trim(F.col(line_col))
    pieces = F.split(trimmed, " ", -1)
    rows = lines.where(trimmed != "").select(
        F.element_at(pieces, 1).try_cast("bigint").alias("hero_id"),
        (F.size(pieces) - 1).cast("bigint").alias("n"))
    return rows.groupBy("hero_id").agg(F.sum("n").cast("bigint").alias("connections"))


def most_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """The hero with the most connections (ties to the smallest id), name by id or null."""
    top = degrees.orderBy(F.col("connections").desc(), F.col("hero_id").asc()).limit(1)
    # One row at most: the name lookup is a broadcast semi-join, then a join of two tiny sides.
    name = names.join(F.broadcast(top.select("hero_id")), "hero_id", "left_semi")
    return top.join(name, "hero_id", "left").select("hero_id", "name", "connections")


def heroes_with_degree(degrees: DataFrame, names: DataFrame, degree: int = 1) -> DataFrame:
    return (degrees.where(F.col("connections") == degree)
            .join(names, "hero_id").select("hero_id", "name", "connections"))


def least_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Named heroes tied at the least positive degree, taken before the name join."""
    m = degrees.where(F.col("connections") > 0).agg(F.min("connections")).scalar()
    return (degrees.where(F.col("connections") == m)
            .join(names, "hero_id").select("hero_id", "name", "connections"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Number of heroes per co-appearance count: the spread behind the most and least connected."""
    return degrees.groupBy("connections").agg(F.count(F.lit(1)).alias("heroes"))


def separations(lines: DataFrame, start: int, line_col: str = "line") -> DataFrame:
    """Fewest co-appearance links from ``start`` to every hero that can be reached.

    The first hero of a line is linked with each other one on it, in both directions.
    Each step joins only the heroes reached last with the links and is written before
    the next begins, so a lost executor costs one step and no plan grows.
    """
    spark = lines.sparkSession
    root = scratch_path(spark, "hero-separation")
    ids = F.transform(F.split(F.trim(F.col(line_col)), " +"), lambda p: p.try_cast("bigint"))
    heroes = lines.select(ids.alias("ids")).where(F.col("ids")[0].isNotNull())
    pairs = heroes.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b")).where(F.col("a") != F.col("b"))
    (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
     .write.parquet(f"{root}/links"))
    links = spark.read.parquet(f"{root}/links")
    found = heroes.where(F.array_contains("ids", F.lit(start).cast("bigint"))).limit(1)
    newest = found.select(F.lit(start).cast("bigint").alias("hero_id"))
    step = 0
    while True:
        newest.write.parquet(f"{root}/reached/separation={step}")
        reached = spark.read.parquet(f"{root}/reached")
        last = reached.where(F.col("separation") == step)
        if last.isEmpty():
            return reached.select("hero_id", F.col("separation").cast("int").alias("separation"))
        newest = (last.join(links, F.col("hero_id") == F.col("a")).select(F.col("b").alias("hero_id")).distinct()
                  .join(reached.select("hero_id"), "hero_id", "left_anti"))
        step += 1


def _inputs(spark, data_dir):
    return hero_degrees(read_table(spark, data_dir, "hero_lines")), read_table(spark, data_dir, "hero_names")


def hero_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_degrees(read_table(spark, data_dir, "hero_lines"))


def degree_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_distribution(read_table(spark, data_dir, "hero_lines").transform(hero_degrees))


def hero_separation_job(spark: SparkSession, data_dir: str, start: int = 859) -> DataFrame:
    names = read_table(spark, data_dir, "hero_names")
    return (separations(read_table(spark, data_dir, "hero_lines"), start).join(names, "hero_id", "left")
            .select("hero_id", "name", "separation"))


def most_connected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_connected(*_inputs(spark, data_dir))


def heroes_with_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heroes_with_degree(*_inputs(spark, data_dir))


def least_connected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_connected(*_inputs(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the results

_DEGREES = """
WITH p AS (SELECT string_split(trim(line, ' '), ' ') AS parts FROM hero_lines WHERE trim(line, ' ') <> ''),
     d AS (SELECT TRY_CAST(parts[1] AS BIGINT) AS hero_id, sum(len(parts) - 1)::BIGINT AS connections
           FROM p GROUP BY 1)
"""

HERO_DEGREES_SQL = _DEGREES + "SELECT hero_id, connections FROM d"

MOST_CONNECTED_SQL = _DEGREES + """
SELECT t.hero_id, n.name, t.connections
FROM (SELECT * FROM d ORDER BY connections DESC, hero_id LIMIT 1) t LEFT JOIN hero_names n USING (hero_id)
"""

HEROES_WITH_DEGREE_SQL = _DEGREES + """
SELECT d.hero_id, n.name, d.connections FROM d JOIN hero_names n USING (hero_id) WHERE connections = 1
"""

LEAST_CONNECTED_SQL = _DEGREES + """
SELECT d.hero_id, n.name, d.connections FROM d JOIN hero_names n USING (hero_id)
WHERE connections = (SELECT min(connections) FROM d WHERE connections > 0)
"""

DEGREE_DISTRIBUTION_SQL = _DEGREES + "SELECT connections, count(*) AS heroes FROM d GROUP BY connections"

HERO_SEPARATION_SQL = """
WITH RECURSIVE
     p AS (SELECT regexp_split_to_array(trim(line, ' '), ' +') AS parts FROM hero_lines WHERE trim(line, ' ') <> ''),
     e AS (SELECT parts[1]::BIGINT AS a, unnest(parts)::BIGINT AS b FROM p),
     l AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
     r AS (SELECT DISTINCT a AS hero_id, 0 AS separation FROM l WHERE a = 859
           UNION
           SELECT b, separation + 1 FROM r JOIN l ON a = hero_id WHERE separation < 12)
SELECT hero_id, any_value(name) AS name, min(separation)::INT AS separation
FROM r LEFT JOIN hero_names USING (hero_id) GROUP BY hero_id
"""
