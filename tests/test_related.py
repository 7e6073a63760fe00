"""Related articles on invented texts in which many articles share tags, against the plain statement."""

import random

import duckdb

from presslab.plans import related
from presslab.plans.related import RELATED_ARTICLES_SQL, related_articles
from presslab.sources.tables import SCHEMAS
from tests.oracle_compare import assert_same


def test_large_groups_give_the_same_list(spark, tmp_dir):
    draw = random.Random(5)
    # A third of the articles are copies of one text; the others draw few words, some very often.
    texts = ["a a a b b c"] * 30 + [" ".join(draw.choices("abcdefghij", [9, 7, 5, 3, 2, 1, 1, 1, 1, 1], k=draw.randint(1, 9)))
                                    for _ in range(60)] + [None, "", "..."]
    rows = [(i * 37 % 101, f"t{i}", text, None, None, None, None, None) for i, text in enumerate(texts)]
    articles = spark.createDataFrame(rows, SCHEMAS["articles"])
    articles.write.parquet(f"{tmp_dir}/articles")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW articles AS FROM read_parquet('{tmp_dir}/articles/*.parquet')")
    for limit, slot in ((200, 5000), (3, 7)):
        assert_same(related_articles(articles, group_limit=limit, slot_size=slot), con, RELATED_ARTICLES_SQL)


def test_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    draw = random.Random(7)
    rows = [(i, f"t{i}", " ".join(draw.choices("abcdefghijklmnop", k=7)), None, None, None, None, None) for i in range(60)]
    articles = spark.createDataFrame(rows, SCHEMAS["articles"])
    want = sorted(related_articles(articles).collect())
    asked, moved = [], type(articles).repartition
    monkeypatch.setattr(related, "TASK_ENTRIES", 50)
    monkeypatch.setattr(type(articles), "repartition", lambda rows, n, *by: asked.append((n, by)) or moved(rows, n, *by))
    assert sorted(related_articles(articles, slot_size=9).collect()) == want
    assert min(n for n, by in asked if by) > 20
