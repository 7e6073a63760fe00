import pytest

from presslab.plans import article_stats as A
from presslab.sources.tables import read_table
from tests.oracle_compare import assert_same, duck_connection

CASES = [
    (A.summary_stats, A.SUMMARY_STATS_SQL),
    (A.image_stats, A.IMAGE_STATS_SQL),
    (A.average_word_length, A.AVERAGE_WORD_LENGTH_SQL),
    (A.articles_by_year, A.ARTICLES_BY_YEAR_SQL),
    (A.articles_by_weekday, A.ARTICLES_BY_WEEKDAY_SQL),
    (A.category_counts, A.CATEGORY_COUNTS_SQL),
    (A.category_paths_in_year, A.CATEGORY_PATHS_IN_YEAR_SQL),
    (A.word_count_histogram, A.WORD_COUNT_HISTOGRAM_SQL),
    (A.word_length_histogram, A.WORD_LENGTH_HISTOGRAM_SQL),
    (A.keyword_timeline, A.KEYWORD_TIMELINE_SQL),
    (A.word_counts, A.WORD_COUNTS_SQL),
    (A.length_vs_comments, A.LENGTH_VS_COMMENTS_SQL),
    (A.busy_articles, A.BUSY_ARTICLES_SQL),
    (A.cumulative_articles, A.CUMULATIVE_ARTICLES_SQL),
    (A.top_words, A.TOP_WORDS_SQL),
    (A.top_words_in_year, A.TOP_WORDS_IN_YEAR_SQL),
    (A.top_long_words, A.TOP_LONG_WORDS_SQL),
    (A.top_keyword_articles, A.TOP_KEYWORD_ARTICLES_SQL),
    (A.shortest_longest_article, A.SHORTEST_LONGEST_ARTICLE_SQL),
    (A.busiest_quietest_month, A.BUSIEST_QUIETEST_MONTH_SQL),
    (A.repeated_articles, A.REPEATED_ARTICLES_SQL),
    (A.category_monthly_counts, A.CATEGORY_MONTHLY_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, data_root, folder, op, sql):
    d = f"{data_root}/{folder}"
    con = duck_connection(d, ["articles"])
    assert_same(op(read_table(spark, d, "articles")), con, sql)
