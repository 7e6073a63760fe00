"""Article statistics on invented rows: nulls in every field, ties, equal lengths, no rows."""

import datetime as dt

import pytest

from presslab.plans import article_stats as A
from presslab.sources.tables import SCHEMAS


def _arts(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["articles"])


D = dt.datetime


@pytest.fixture()
def arts(spark):
    return _arts(spark, [
        (1, "Same", "a b c", ["X", "Y"], 1, "o", D(2021, 3, 1), 100),
        (2, "Same", "a b", [], None, None, D(2021, 3, 2), 101),
        (3, "Same", None, ["X", " X"], 5, None, None, None),
        (4, None, "", ["X"], 5, None, D(2022, 1, 1), 101),
        (5, "same", "x y z", ["X", "X"], 0, None, D(2021, 4, 1), 7),
    ])


def test_summary_counts_titles_once_and_breaks_ties(arts):
    r = A.summary_stats(arts).first()
    assert (r["article_count"], r["duplicate_titles"], r["max_comments"], r["max_comments_title"]) == (5, 1, 101, "Same")
    assert (r["max_images"], r["total_comments"], r["total_words"]) == (5, 309, 8)
    assert r["oldest_date"] == D(2021, 3, 1)


def test_extremes_and_months(arts):
    rows = {r["kind"]: (r["article_id"], r["word_count"]) for r in A.shortest_longest_article(arts).collect()}
    assert rows == {"shortest": (3, 0), "longest": (5, 3)}
    months = {r["kind"]: (r["month"], r["article_count"]) for r in A.busiest_quietest_month(arts).collect()}
    assert months == {"busiest": ("2021-3", 2), "quietest": ("2021-4", 1)}


def test_busy_threshold_and_categories(arts):
    assert sorted(r["article_id"] for r in A.busy_articles(arts).collect()) == [2, 4]
    cats = {r["category"]: (r["element_count"], r["percent"]) for r in A.category_counts(arts).collect()}
    # Seven elements in all; an empty breadcrumb adds none; " X" is its own element.
    assert cats == {"X": (5, pytest.approx(500 / 7)), "Y": (1, pytest.approx(100 / 7)),
                    " X": (1, pytest.approx(100 / 7))}


def test_histogram_with_equal_lengths(spark):
    df = _arts(spark, [(i, None, "a b", [], None, None, None, None) for i in range(3)])
    bins = A.word_count_histogram(df).orderBy("bin").collect()
    assert len(bins) == 10 and bins[0]["lower"] == 1.5 and bins[9]["upper"] == 2.5
    assert [b["article_count"] for b in bins] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]


def test_empty_collection(spark):
    df = _arts(spark, [])
    r = A.summary_stats(df).first()
    assert (r["article_count"], r["duplicate_titles"], r["total_comments"], r["total_words"]) == (0, 0, 0, 0)
    assert r["oldest_date"] is None and r["max_comments_title"] is None
    assert A.shortest_longest_article(df).count() == 0
    assert A.busiest_quietest_month(df).count() == 0
    assert A.word_count_histogram(df).count() == 0
    assert A.image_stats(df).first()["images_rows"] == 0
    assert A.cumulative_articles(df).count() == 0
    assert A.sample_articles(df, 3).count() == 0
