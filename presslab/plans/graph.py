"""Property-graph reads and writes on a vertex table and an edge table.

``nodes(node_id, labels, name, born, sex, title, released, tagline)`` and
``edges(edge_id, src, dst, type, earnings, roles, count)``.  Pattern matches are
equi-joins between edges and label-filtered nodes; the selective side (a name
or a title) is joined first, and AQE turns the join into a broadcast at run
time when that side is small and splits a hot endpoint (a node on a third of
all edges) across tasks.  Writes never mutate: they return new node or edge
frames, which the jobs write as new tables.  Matches keep duplicates, as
pattern matching does (parallel edges give repeated rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.operators.ordering import global_position
from presslab.session import scratch_path
from presslab.sources.tables import read_table

ACTED_IN = "ACTED_IN"
HAS_CONTACT = "HAS_CONTACT"


def with_label(nodes: DataFrame, label: str) -> DataFrame:
    return nodes.where(F.array_contains("labels", label))


def _people(nodes: DataFrame, cond: Column | None = None) -> DataFrame:
    p = with_label(nodes, "Person")
    p = p.where(cond) if cond is not None else p
    return p.select(F.col("node_id").alias("person_id"), "name", "born")


def _films(nodes: DataFrame, cond: Column | None = None) -> DataFrame:
    m = with_label(nodes, "Movie")
    m = m.where(cond) if cond is not None else m
    return m.select(F.col("node_id").alias("movie_id"), "title")


def acting_matches(nodes: DataFrame, edges: DataFrame, person_cond: Column | None = None,
                   movie_cond: Column | None = None) -> DataFrame:
    """ACTED_IN edges between a Person and a Movie in either direction.

    Returns edge_id, person_id, name, born, movie_id, title, one row per edge.
    """
    acted = edges.where(F.col("type") == ACTED_IN).select("edge_id", "src", "dst", "earnings")
    people, films = _people(nodes, person_cond), _films(nodes, movie_cond)

    def oriented(person_end: str, movie_end: str) -> DataFrame:
        if person_cond is not None or movie_cond is None:
            j = acted.join(people, acted[person_end] == people["person_id"])
            j = j.join(films, j[movie_end] == films["movie_id"])
        else:
            j = acted.join(films, acted[movie_end] == films["movie_id"])
            j = j.join(people, j[person_end] == people["person_id"])
        return j.select("edge_id", "person_id", "name", "born", "movie_id", "title", "earnings")

    return oriented("src", "dst").unionByName(oriented("dst", "src"))


def scan_nodes(nodes: DataFrame, n: int = 10) -> DataFrame:
    """Any n nodes; a plain limit stops scanning as soon as n rows are found."""
    return nodes.limit(n)


def nodes_by_label(nodes: DataFrame, label: str = "Movie", n: int = 10) -> DataFrame:
    return with_label(nodes, label).limit(n)


def cast_of_movie(nodes: DataFrame, edges: DataFrame, title: str = "Stín nad přehradou") -> DataFrame:
    m = acting_matches(nodes, edges, movie_cond=F.col("title") == title)
    return m.select("edge_id", "person_id", "name", "movie_id").orderBy("name", "edge_id")


def films_of_person(nodes: DataFrame, edges: DataFrame, name: str = "Arlen Moravec") -> DataFrame:
    m = acting_matches(nodes, edges, person_cond=F.col("name") == name)
    return m.select("edge_id", "person_id", "movie_id", "title")


def count_person_films(nodes: DataFrame, edges: DataFrame, name: str = "Arlen Moravec") -> DataFrame:
    return films_of_person(nodes, edges, name).agg(F.count(F.lit(1)).alias("movie_count"))


def common_films(nodes: DataFrame, edges: DataFrame, name_a: str = "Arlen Moravec",
                 name_b: str = "Kvido Havránek") -> DataFrame:
    """One row per pair of acting edges of the two people on the same movie node."""
    a = films_of_person(nodes, edges, name_a).select(F.col("edge_id").alias("edge_a"), "movie_id", "title")
    b = films_of_person(nodes, edges, name_b).select(F.col("edge_id").alias("edge_b"), "movie_id")
    return a.join(b, "movie_id").select("edge_a", "edge_b", "movie_id", "title")


def _person_to_movie(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """ACTED_IN edges directed from a Person to a Movie (semi-joins: no row multiplication)."""
    acted = edges.where(F.col("type") == ACTED_IN)
    people = with_label(nodes, "Person").select(F.col("node_id").alias("src"))
    films = with_label(nodes, "Movie").select(F.col("node_id").alias("dst"))
    return acted.join(people, "src", "left_semi").join(films, "dst", "left_semi")


def average_edge_earnings(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Mean earnings per edge (not per actor) over Person-to-Movie acting edges."""
    return _person_to_movie(nodes, edges).agg(
        F.avg("earnings").alias("avg_earnings"), F.count("earnings").alias("edge_count"))


def contacts_top_earnings(nodes: DataFrame, edges: DataFrame, name: str = "Arlen Moravec",
                          born: int = 1956, min_born: int = 1960,
                          min_earnings: int = 10_000_000) -> DataFrame:
    """People with a contact edge to the target, born on or after ``min_born``, with their
    best Person-to-Movie role paying at least ``min_earnings``; grouped by (name, born)."""
    target = _people(nodes, (F.col("name") == name) & (F.col("born") == born)).select(
        F.col("person_id").alias("dst"))
    contact_edges = edges.where(F.col("type") == HAS_CONTACT).join(target, "dst", "left_semi")
    contacts = (_people(nodes, F.col("born") >= min_born)
                .join(contact_edges.select(F.col("src").alias("person_id")), "person_id", "left_semi"))
    roles = (_person_to_movie(nodes, edges).where(F.col("earnings") >= min_earnings)
             .select(F.col("src").alias("person_id"), "earnings"))
    return (contacts.join(roles, "person_id").groupBy("name", "born")
            .agg(F.max("earnings").alias("max_earnings"))
            .orderBy(F.col("max_earnings").desc(), "name", "born"))


def suggest_costars(nodes: DataFrame, edges: DataFrame, name: str = "Kvido Havránek") -> DataFrame:
    """People who never acted with a person named ``name`` but share co-stars with them, most shared first.

    A suggested person linked through one film shares everyone of the person's co-stars in it,
    so the film's count is enough.  Only people linked through several films need the
    co-stars themselves, to count each once.  No film's cast is paired with itself.
    """
    cast = acting_matches(nodes, edges).select("person_id", "movie_id").distinct()
    named = _people(nodes, F.col("name") == name).select("person_id")
    others = cast.withColumnRenamed("person_id", "other_id")
    costars = (cast.join(named, "person_id", "left_semi").join(others, "movie_id")
               .where(F.col("other_id") != F.col("person_id")).select("person_id", "other_id").distinct())
    films = costars.join(others, "other_id")
    film_sizes = films.groupBy("person_id", "movie_id").agg(F.count(F.lit(1)).alias("in_film"))
    strangers = (film_sizes.join(others, "movie_id").where(F.col("other_id") != F.col("person_id"))
                 .join(costars, ["person_id", "other_id"], "left_anti")
                 .withColumnRenamed("other_id", "suggested_id"))
    pair = ["person_id", "suggested_id"]
    linked = strangers.groupBy(*pair).agg(F.count(F.lit(1)).alias("films"), F.max("in_film").alias("shared_costars"))
    through_one = linked.where(F.col("films") == 1).select(*pair, "shared_costars")
    through_more = (strangers.join(linked.where(F.col("films") > 1).select(*pair), pair, "left_semi")
                    .join(films, ["person_id", "movie_id"]).groupBy(*pair)
                    .agg(F.count_distinct("other_id").alias("shared_costars")))
    names = nodes.select(F.col("node_id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    return (through_one.unionByName(through_more).join(names, "suggested_id")
            .select("person_id", "suggested_id", "suggested_name", "shared_costars")
            .orderBy(F.col("shared_costars").desc(), "suggested_id", "person_id"))


def rich_people(nodes: DataFrame, edges: DataFrame, threshold: int = 50_000_000) -> DataFrame:
    totals = (_person_to_movie(nodes, edges).groupBy(F.col("src").alias("person_id"))
              .agg(F.sum("earnings").alias("total_earnings")))
    return (_people(nodes).join(totals, "person_id")
            .where(F.col("total_earnings") > threshold)
            .select("person_id", "name", "total_earnings"))


def add_label(nodes: DataFrame, ids: DataFrame, label: str, id_col: str = "person_id") -> DataFrame:
    """Nodes with ``label`` appended once to the labels of the nodes in ``ids``."""
    flagged = nodes.join(ids.select(F.col(id_col).alias("node_id")).withColumn("_hit", F.lit(True)),
                         "node_id", "left")
    labels = F.when(F.col("_hit") & ~F.array_contains("labels", label),
                    F.concat(F.col("labels"), F.array(F.lit(label)))).otherwise(F.col("labels"))
    return flagged.withColumn("labels", labels).drop("_hit").select(*nodes.columns)


def set_node_property(nodes: DataFrame, name: str = "Arlen Moravec", prop: str = "sex",
                      value="male") -> DataFrame:
    """Set ``prop`` on every Person node named ``name``; a new property becomes a new column."""
    hit = F.array_contains("labels", "Person") & (F.col("name") == name)
    if prop in nodes.columns:
        dtype = dict(nodes.dtypes)[prop]
        return nodes.withColumn(prop, F.when(hit, F.lit(value).cast(dtype)).otherwise(F.col(prop)))
    return nodes.withColumn(prop, F.when(hit, F.lit(value)))


def add_movie_with_actor(nodes: DataFrame, edges: DataFrame, title: str = "Nový film",
                         released: int = 2014, tagline: str = "Nikdo nečekal.",
                         name: str = "Arlen Moravec", earnings: int = 22_000_000,
                         roles=("Hlavní role",)):
    """Create one Movie node and an ACTED_IN edge from every Person named ``name``.

    Returns (new_edges_report, nodes_after, edges_after).  The movie is created even
    when nobody matches.  Fresh ids continue after the current maxima.
    """
    spark = nodes.sparkSession
    new_id = F.coalesce(nodes.agg(F.max("node_id")).scalar(), F.lit(0)) + 1
    edge_base = F.coalesce(edges.agg(F.max("edge_id")).scalar(), F.lit(0))
    movie = spark.range(1).select(
        new_id.cast("bigint").alias("node_id"), F.array(F.lit("Movie")).alias("labels"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("born"),
        F.lit(None).cast("string").alias("sex"), F.lit(title).alias("title"),
        F.lit(released).cast("int").alias("released"), F.lit(tagline).alias("tagline"))
    actors = _people(nodes, F.col("name") == name).select("person_id")
    numbered = global_position(actors, ["person_id"], name="_n")
    new_edges = numbered.select(
        (edge_base + F.col("_n")).cast("bigint").alias("edge_id"),
        F.col("person_id").alias("src"), new_id.cast("bigint").alias("dst"),
        F.lit(ACTED_IN).alias("type"), F.lit(earnings).cast("bigint").alias("earnings"),
        F.array(*[F.lit(r) for r in roles]).alias("roles"), F.lit(None).cast("bigint").alias("count"))
    report = new_edges.select(
        F.col("src").alias("person_id"), F.col("dst").alias("movie_id"), F.lit(title).alias("title"),
        F.lit(released).cast("int").alias("released"), "earnings", "roles")
    nodes_after = nodes.unionByName(movie.select(*nodes.columns))
    edges_after = edges.unionByName(new_edges.select(*edges.columns))
    return report, nodes_after, edges_after


def endpoint_pairs(nodes: DataFrame, name: str, title: str) -> DataFrame:
    """Every (person, movie) pair of a Person named ``name`` and a Movie titled ``title``.

    This is the statement's own semantics -- one edge per matched pair -- and both
    sides are exact-match selections, usually one node each.
    """
    people = _people(nodes, F.col("name") == name).select("person_id")
    films = _films(nodes, F.col("title") == title).select("movie_id")
    return people.crossJoin(films)


def merge_edge_counter(edges: DataFrame, pairs: DataFrame, edge_type: str = "Viewed",
                       views: int = 1):
    """Create the typed edge with ``count = views`` for pairs without one, or add ``views``
    to the count of every existing typed edge of the pair (a null count stays null).

    ``pairs`` has columns person_id, movie_id.  Returns (report, edges_after).
    """
    typed = edges.where(F.col("type") == edge_type)
    keyed = pairs.select(F.col("person_id").alias("src"), F.col("movie_id").alias("dst")).distinct()
    hits = typed.join(keyed, ["src", "dst"], "left_semi").select("edge_id")
    missing = keyed.join(typed.select("src", "dst"), ["src", "dst"], "left_anti")
    edge_base = F.coalesce(edges.agg(F.max("edge_id")).scalar(), F.lit(0))
    created = global_position(missing, ["src", "dst"], name="_n").select(
        (edge_base + F.col("_n")).cast("bigint").alias("edge_id"), "src", "dst",
        F.lit(edge_type).alias("type"), F.lit(None).cast("bigint").alias("earnings"),
        F.lit(None).cast("array<string>").alias("roles"), F.lit(views).cast("bigint").alias("count"))
    flagged = edges.join(hits.withColumn("_hit", F.lit(True)), "edge_id", "left")
    updated = flagged.withColumn(
        "count", F.when(F.col("_hit"), F.col("count") + F.lit(views)).otherwise(F.col("count"))
    ).drop("_hit").select(*edges.columns)
    edges_after = updated.unionByName(created.select(*edges.columns))
    report = (edges_after.where(F.col("type") == edge_type).join(keyed, ["src", "dst"], "left_semi")
              .select(F.col("src").alias("person_id"), F.col("dst").alias("movie_id"), "edge_id", "count"))
    return report, edges_after


# ---------------------------------------------------------------- jobs

def _graph(spark, data_dir):
    return read_table(spark, data_dir, "graph_nodes"), read_table(spark, data_dir, "graph_edges")


def _write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def scan_nodes_job(spark, data_dir): return scan_nodes(read_table(spark, data_dir, "graph_nodes"))
def nodes_by_label_job(spark, data_dir): return nodes_by_label(read_table(spark, data_dir, "graph_nodes"))
def cast_of_movie_job(spark, data_dir): return cast_of_movie(*_graph(spark, data_dir))
def films_of_person_job(spark, data_dir): return films_of_person(*_graph(spark, data_dir))
def count_person_films_job(spark, data_dir): return count_person_films(*_graph(spark, data_dir))
def common_films_job(spark, data_dir): return common_films(*_graph(spark, data_dir))
def average_edge_earnings_job(spark, data_dir): return average_edge_earnings(*_graph(spark, data_dir))
def suggest_costars_job(spark, data_dir): return suggest_costars(*_graph(spark, data_dir))
def contacts_top_earnings_job(spark, data_dir): return contacts_top_earnings(*_graph(spark, data_dir))


def label_rich_people_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          threshold: int = 50_000_000, label: str = "Rich") -> DataFrame:
    nodes, edges = _graph(spark, data_dir)
    rich = rich_people(nodes, edges, threshold)
    out = out_dir or scratch_path(spark, "graph-rich")
    _write_table(add_label(nodes, rich, label), f"{out}/graph_nodes")
    return rich


def set_node_property_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    nodes = read_table(spark, data_dir, "graph_nodes")
    out = out_dir or scratch_path(spark, "graph-property")
    _write_table(set_node_property(nodes), f"{out}/graph_nodes")
    return spark.read.parquet(f"{out}/graph_nodes")


def add_movie_with_actor_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    nodes, edges = _graph(spark, data_dir)
    report, nodes_after, edges_after = add_movie_with_actor(nodes, edges)
    out = out_dir or scratch_path(spark, "graph-add-movie")
    _write_table(nodes_after, f"{out}/graph_nodes")
    _write_table(edges_after, f"{out}/graph_edges")
    return report


def merge_view_counter_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           name: str = "Arlen Moravec", title: str = "Stín nad přehradou",
                           edge_type: str = "Viewed", views: int = 1) -> DataFrame:
    nodes, edges = _graph(spark, data_dir)
    report, edges_after = merge_edge_counter(edges, endpoint_pairs(nodes, name, title), edge_type, views)
    out = out_dir or scratch_path(spark, "graph-merge-view")
    _write_table(edges_after, f"{out}/graph_edges")
    written = spark.read.parquet(f"{out}/graph_edges")
    keyed = endpoint_pairs(nodes, name, title).select(F.col("person_id").alias("src"),
                                                      F.col("movie_id").alias("dst"))
    return (written.where(F.col("type") == edge_type).join(keyed, ["src", "dst"], "left_semi")
            .select(F.col("src").alias("person_id"), F.col("dst").alias("movie_id"), "edge_id", "count"))


# ---------------------------------------------------------------- DuckDB statements of the results

_ACTING = """
WITH p AS (SELECT node_id AS person_id, name, born FROM graph_nodes WHERE list_contains(labels, 'Person')),
     m AS (SELECT node_id AS movie_id, title FROM graph_nodes WHERE list_contains(labels, 'Movie')),
     e AS (SELECT edge_id, src, dst, earnings FROM graph_edges WHERE type = 'ACTED_IN'),
     acting AS (SELECT edge_id, person_id, name, born, movie_id, title, earnings
                FROM e JOIN p ON e.src = p.person_id JOIN m ON e.dst = m.movie_id
                UNION ALL
                SELECT edge_id, person_id, name, born, movie_id, title, earnings
                FROM e JOIN m ON e.src = m.movie_id JOIN p ON e.dst = p.person_id),
     directed AS (SELECT e.* FROM e WHERE src IN (SELECT person_id FROM p) AND dst IN (SELECT movie_id FROM m))
"""

CAST_OF_MOVIE_SQL = _ACTING + """
SELECT edge_id, person_id, name, movie_id FROM acting WHERE title = 'Stín nad přehradou'
"""

FILMS_OF_PERSON_SQL = _ACTING + """
SELECT edge_id, person_id, movie_id, title FROM acting WHERE name = 'Arlen Moravec'
"""

COUNT_PERSON_FILMS_SQL = _ACTING + """
SELECT count(*) AS movie_count FROM acting WHERE name = 'Arlen Moravec'
"""

COMMON_FILMS_SQL = _ACTING + """
SELECT a.edge_id AS edge_a, b.edge_id AS edge_b, a.movie_id, a.title
FROM acting a JOIN acting b ON a.movie_id = b.movie_id
WHERE a.name = 'Arlen Moravec' AND b.name = 'Kvido Havránek'
"""

SUGGEST_COSTARS_SQL = _ACTING + """
, pairs AS (SELECT DISTINCT a.person_id, a.name, b.person_id AS other_id
            FROM acting a JOIN acting b ON a.movie_id = b.movie_id AND a.person_id <> b.person_id)
SELECT a.person_id, b.other_id AS suggested_id, n.name AS suggested_name, count(*) AS shared_costars
FROM pairs a JOIN pairs b ON b.person_id = a.other_id JOIN graph_nodes n ON n.node_id = b.other_id
WHERE a.name = 'Kvido Havránek' AND b.other_id <> a.person_id
  AND NOT EXISTS (FROM pairs c WHERE c.person_id = a.person_id AND c.other_id = b.other_id)
GROUP BY ALL
"""

AVERAGE_EDGE_EARNINGS_SQL = _ACTING + """
SELECT avg(earnings) AS avg_earnings, count(earnings) AS edge_count FROM directed
"""

CONTACTS_TOP_EARNINGS_SQL = _ACTING + """
, target AS (SELECT person_id FROM p WHERE name = 'Arlen Moravec' AND born = 1956),
  contacts AS (SELECT * FROM p WHERE born >= 1960 AND person_id IN (
      SELECT src FROM graph_edges WHERE type = 'HAS_CONTACT' AND dst IN (SELECT person_id FROM target)))
SELECT c.name, c.born, max(d.earnings) AS max_earnings
FROM contacts c JOIN directed d ON d.src = c.person_id
WHERE d.earnings >= 10000000 GROUP BY c.name, c.born
"""

LABEL_RICH_PEOPLE_SQL = _ACTING + """
SELECT p.person_id, p.name, t.total_earnings FROM p
JOIN (SELECT src, sum(earnings)::BIGINT AS total_earnings FROM directed GROUP BY src) t ON t.src = p.person_id
WHERE t.total_earnings > 50000000
"""

SET_NODE_PROPERTY_SQL = """
SELECT node_id, labels, name, born,
       CASE WHEN list_contains(labels, 'Person') AND name = 'Arlen Moravec' THEN 'male' ELSE sex END AS sex,
       title, released, tagline
FROM graph_nodes
"""
