"""Results do not depend on how the input is partitioned."""

import pytest

from presslab.operators.ordering import global_position
from presslab.operators.splits import assign_split
from presslab.plans import article_stats as A
from presslab.plans import rating_splits as RS
from presslab.sources.tables import read_table
from tests.oracle_compare import spark_rows


@pytest.mark.parametrize("op", [A.word_counts, A.category_counts, A.cumulative_articles, A.top_long_words,
                                A.shortest_longest_article, A.sample_articles])
def test_article_ops_ignore_partitioning(spark, sf001, op):
    arts = read_table(spark, sf001, "articles")
    assert spark_rows(op(arts)) == spark_rows(op(arts.repartition(13, "title")))


def test_splits_and_positions_ignore_partitioning(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    shuffled = ratings.repartition(11, "user_id")
    assert spark_rows(RS.per_user_holdout(ratings)) == spark_rows(RS.per_user_holdout(shuffled))
    assert spark_rows(global_position(ratings.select("rating_id"), ["rating_id"])) == \
        spark_rows(global_position(shuffled.select("rating_id"), ["rating_id"], ranges=3))
    assert spark_rows(assign_split(ratings, "rating_id")) == spark_rows(assign_split(shuffled, "rating_id"))


def test_kfold_blocks_are_contiguous_and_complete(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    blocks = {r["rating_id"]: r["block"] for r in RS.kfold_blocks(ratings).collect()}
    ids = sorted(blocks)
    seq = [blocks[i] for i in ids]
    assert seq == sorted(seq) and set(seq) == {1, 2, 3, 4, 5}
    sizes = [seq.count(b) for b in range(1, 6)]
    assert max(sizes) - min(sizes) <= 1
