"""Graph writes on an invented graph: creation without matches, merges, labels and properties."""

import pytest

from presslab.plans import graph as G
from presslab.sources.tables import SCHEMAS


@pytest.fixture()
def graph(spark):
    nodes = [
        (1, ["Person"], "Ana", 1956, None, None, None, None),
        (2, ["Person"], "Bob", 1965, "m", None, None, None),
        (3, ["Person"], "Bob", 1970, None, None, None, None),
        (4, ["Movie"], None, None, None, "Film", 2000, "t"),
        (5, ["Movie"], None, None, None, "Film", 2001, None),
        (6, ["Person", "Rich"], "Cid", 1980, None, None, None, None),
    ]
    edges = [
        (10, 2, 4, "ACTED_IN", 30_000_000, ["r"], None),
        (11, 2, 4, "ACTED_IN", 25_000_000, ["r2"], None),
        (12, 5, 3, "ACTED_IN", 50_000_000, ["rev"], None),
        (13, 3, 5, "ACTED_IN", None, None, None),
        (14, 2, 1, "HAS_CONTACT", None, None, None),
        (15, 3, 1, "HAS_CONTACT", None, None, None),
        (16, 1, 4, "Viewed", None, None, 2),
        (17, 1, 4, "VIEWED", None, None, 7),
        (18, 6, 4, "ACTED_IN", 50_000_000, None, None),
    ]
    return (spark.createDataFrame(nodes, SCHEMAS["graph_nodes"]),
            spark.createDataFrame(edges, SCHEMAS["graph_edges"]))


def test_reads_follow_edges_both_ways(graph):
    nodes, edges = graph
    assert sorted(r["edge_id"] for r in G.films_of_person(nodes, edges, "Bob").collect()) == [10, 11, 12, 13]
    assert G.count_person_films(nodes, edges, "Nobody").first()[0] == 0
    assert sorted((r[0], r[1]) for r in G.common_films(nodes, edges, "Bob", "Bob").collect())[:2] == [(10, 10), (10, 11)]
    avg = G.average_edge_earnings(nodes, edges).first()
    assert avg["edge_count"] == 3 and avg["avg_earnings"] == pytest.approx(35_000_000)


def test_contacts_and_rich(graph):
    nodes, edges = graph
    got = [tuple(r) for r in G.contacts_top_earnings(nodes, edges, "Ana", 1956).collect()]
    assert got == [("Bob", 1965, 30_000_000)]
    rich = {r["person_id"]: r["total_earnings"] for r in G.rich_people(nodes, edges).collect()}
    assert rich == {2: 55_000_000}
    labelled = {r["node_id"]: r["labels"] for r in G.add_label(nodes, G.rich_people(nodes, edges), "Rich").collect()}
    assert labelled[2] == ["Person", "Rich"] and labelled[6] == ["Person", "Rich"] and labelled[1] == ["Person"]


def test_add_movie_even_without_actor(graph):
    nodes, edges = graph
    report, nodes_after, edges_after = G.add_movie_with_actor(nodes, edges, name="Nobody")
    assert report.count() == 0
    assert nodes_after.count() == nodes.count() + 1 and edges_after.count() == edges.count()
    report, nodes_after, edges_after = G.add_movie_with_actor(nodes, edges, name="Bob")
    rows = report.collect()
    assert sorted(r["person_id"] for r in rows) == [2, 3] and {r["movie_id"] for r in rows} == {7}
    new_ids = sorted(r["edge_id"] for r in edges_after.where("dst = 7").collect())
    assert new_ids == [19, 20]


def test_merge_counter_twice_and_missing_endpoint(graph):
    nodes, edges = graph
    pairs = G.endpoint_pairs(nodes, "Ana", "Film")
    report, after = G.merge_edge_counter(edges, pairs, "Viewed", 1)
    got = sorted((r["movie_id"], r["count"]) for r in report.collect())
    assert got == [(4, 3), (5, 1)]
    report2, after2 = G.merge_edge_counter(after, pairs, "Viewed", 1)
    assert sorted((r["movie_id"], r["count"]) for r in report2.collect()) == [(4, 4), (5, 2)]
    assert after2.where("type = 'VIEWED'").first()["count"] == 7
    none, same = G.merge_edge_counter(edges, G.endpoint_pairs(nodes, "Nobody", "Film"))
    assert none.count() == 0 and same.count() == edges.count()


def test_set_property(graph):
    nodes, _ = graph
    out = {r["node_id"]: r["sex"] for r in G.set_node_property(nodes, "Bob", "sex", "male").collect()}
    assert out == {1: None, 2: "male", 3: "male", 4: None, 5: None, 6: None}
