"""Spark jobs over the stored tables against DuckDB statements of the same results."""

import pytest

from presslab.plans import graph as G
from presslab.plans import heroes as H
from presslab.plans import keywords as K
from presslab.plans import rating_splits as RS
from presslab.plans import recommend as R
from presslab.plans import related as RA
from presslab.plans import tabular as T
from presslab.plans import word_counts as W
from tests.oracle_compare import assert_same, duck_connection

CASES = [
    ("rating_histogram", T.rating_histogram_job, T.RATING_HISTOGRAM_SQL, ["ratings"]),
    ("top_rated_movies", T.top_rated_movies_job, T.TOP_RATED_MOVIES_SQL, ["ratings", "movies"]),
    ("station_extremes", T.station_extremes_job, T.STATION_EXTREMES_SQL, ["readings"]),
    ("customer_spend", T.customer_spend_job, T.CUSTOMER_SPEND_SQL, ["orders"]),
    ("hero_degrees", H.hero_degrees_job, H.HERO_DEGREES_SQL, ["hero_lines"]),
    ("most_connected", H.most_connected_job, H.MOST_CONNECTED_SQL, ["hero_lines", "hero_names"]),
    ("heroes_with_degree", H.heroes_with_degree_job, H.HEROES_WITH_DEGREE_SQL, ["hero_lines", "hero_names"]),
    ("hero_degree_distribution", H.degree_distribution_job, H.DEGREE_DISTRIBUTION_SQL, ["hero_lines"]),
    ("station_yearly_extremes", T.station_yearly_extremes_job, T.STATION_YEARLY_EXTREMES_SQL, ["readings"]),
    ("least_connected", H.least_connected_job, H.LEAST_CONNECTED_SQL, ["hero_lines", "hero_names"]),
    ("hero_separation", H.hero_separation_job, H.HERO_SEPARATION_SQL, ["hero_lines", "hero_names"]),
    ("similar_movies", R.similar_movies_job, R.SIMILAR_MOVIES_SQL, ["ratings", "movies"]),
    ("recommend_movies", R.recommend_movies_job, R.RECOMMEND_MOVIES_SQL, ["ratings", "movies"]),
    ("related_articles", RA.related_articles_job, RA.RELATED_ARTICLES_SQL, ["articles"]),
    ("heat_waves", T.heat_waves_job, T.HEAT_WAVES_SQL, ["readings"]),
    ("trending_words", K.trending_words_job, K.TRENDING_WORDS_SQL, ["articles"]),
    ("suggest_costars", G.suggest_costars_job, G.SUGGEST_COSTARS_SQL, ["graph_nodes", "graph_edges"]),
    ("article_keywords", K.article_keywords_job, K.ARTICLE_KEYWORDS_SQL, ["articles"]),
    ("rating_set_files", RS.rating_set_files_job, RS.RATING_SET_FILES_SQL, ["ratings"]),
    ("flight_history", T.flight_history_job, T.FLIGHT_HISTORY_SQL, ["flights_2006", "flights_2007", "flights_2008"]),
    ("cast_of_movie", G.cast_of_movie_job, G.CAST_OF_MOVIE_SQL, ["graph_nodes", "graph_edges"]),
    ("films_of_person", G.films_of_person_job, G.FILMS_OF_PERSON_SQL, ["graph_nodes", "graph_edges"]),
    ("count_person_films", G.count_person_films_job, G.COUNT_PERSON_FILMS_SQL, ["graph_nodes", "graph_edges"]),
    ("common_films", G.common_films_job, G.COMMON_FILMS_SQL, ["graph_nodes", "graph_edges"]),
    ("average_edge_earnings", G.average_edge_earnings_job, G.AVERAGE_EDGE_EARNINGS_SQL,
     ["graph_nodes", "graph_edges"]),
    ("contacts_top_earnings", G.contacts_top_earnings_job, G.CONTACTS_TOP_EARNINGS_SQL,
     ["graph_nodes", "graph_edges"]),
    ("label_rich_people", G.label_rich_people_job, G.LABEL_RICH_PEOPLE_SQL, ["graph_nodes", "graph_edges"]),
    ("set_node_property", G.set_node_property_job, G.SET_NODE_PROPERTY_SQL, ["graph_nodes"]),
    ("word_count_files", W.word_count_files_job, W.WORD_COUNT_FILES_SQL, ["documents"]),
    ("top_book_words", W.top_book_words_job, W.TOP_BOOK_WORDS_SQL, ["documents"]),
    ("letter_count_files", W.letter_count_files_job, W.LETTER_COUNT_FILES_SQL, ["documents"]),
    ("initial_letter_counts", W.initial_letter_counts_job, W.INITIAL_LETTER_COUNTS_SQL, ["articles"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_statement(spark, data_root, folder, name, job, sql, tables):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck_connection(d, tables), sql)
