"""Related articles: for each article, the others whose tags are most alike.

Two articles meet under every set of tags that both have.  Where many articles share a
set, most can be suggested to nobody: a few others have each of these tags at least as
strongly and come first in a tie.  Only the rest of such a group are candidates, so the
work doesn't grow with the square of the group, and the result stays exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.plans.keywords import ARTICLE_KEYWORDS_SQL, article_keywords
from presslab.session import checkpoint_root
from presslab.sources.tables import read_table

TASK_ENTRIES = 100_000  # sets of tags per task


def _unbeaten(entries: DataFrame, group_by: list[str], allowed: int) -> DataFrame:
    """Entries that fewer than ``allowed`` others of their group beat in every weight and by id."""
    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("article_id")
        weights = np.array(rows["weights"].tolist())
        kept: list[int] = []
        for i, own in enumerate(weights):
            if (weights[kept] >= own).all(axis=1).sum() < allowed:
                kept.append(i)
        return rows.iloc[kept]

    return entries.groupBy(*group_by).applyInPandas(keep, entries.schema)


def related_articles(articles: DataFrame, k: int = 5, group_limit: int = 200, slot_size: int = 5000) -> DataFrame:
    """The ``k`` articles per article with the greatest cosine of tag scores.

    Articles of equal content are copies: all get the same list, and only the one with the
    smallest id is suggested to others.  An article without tags gives no rows.  Groups of more
    than ``group_limit`` articles are cut down to candidates, first in slots of about ``slot_size``.
    """
    checkpoint_root(articles.sparkSession)
    content = articles.where(F.col("content").isNotNull()).select("article_id", F.sha2("content", 256).alias("content"))
    copies = content.join(content.groupBy("content").agg(F.min("article_id").alias("first_id")), "content").drop("content")
    tags = (article_keywords(articles).groupBy("article_id")
            .agg(F.sort_array(F.collect_list(F.struct("word", "score"))).alias("tags"),
                 F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("length"))
            .join(copies.where(F.col("article_id") == F.col("first_id")).select("article_id"), "article_id"))
    # Each number from 1 on stands for a set of tags by its binary digits.
    every_set = F.explode(F.sequence(F.lit(1), F.power(F.lit(2), F.size("tags")).cast("int") - 1)).alias("chosen")
    chosen = F.filter("tags", lambda tag, i: F.floor(F.col("chosen") / F.power(F.lit(2), i)) % 2 == 1)
    entries = (tags.select("article_id", "tags", "length", every_set)
               .select("article_id", "length", chosen.alias("tags"))
               .select("article_id", F.array_join("tags.word", " ").alias("tag_set"),
                       F.transform("tags.score", lambda s: s / F.col("length")).alias("weights"))).checkpoint()

    # More entries make more tasks, not larger ones.
    tasks = max(int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-entries.count() // TASK_ENTRIES))
    slots = F.ceil(F.col("articles") / slot_size).cast("int")
    sizes = entries.groupBy("tag_set").agg(F.count(F.lit(1)).alias("articles")).where(F.col("articles") > 1)
    shared = entries.join(sizes, "tag_set").withColumn("slot", F.pmod(F.xxhash64("article_id"), slots).cast("int"))
    large = shared.where(F.col("articles") > group_limit).repartition(tasks, "tag_set", "slot")
    # An article is in its own group, so one more than k may come before a candidate.
    candidates = (_unbeaten(_unbeaten(large, ["tag_set", "slot"], k + 1), ["tag_set"], k + 1)
                  .unionByName(shared.where(F.col("articles") <= group_limit))
                  .select("tag_set", F.col("article_id").alias("related_id"), F.col("weights").alias("other_weights"),
                          F.explode(F.sequence(F.lit(0), slots - 1)).alias("slot")))
    product = F.aggregate(F.zip_with("weights", "other_weights", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    place = ["tag_set", "slot"]
    met = (shared.repartition(tasks, *place).join(candidates.repartition(tasks, *place), place)
           .where(F.col("article_id") != F.col("related_id"))
           .select("article_id", "related_id", product.alias("product")).repartition(tasks, "article_id"))
    # The largest set that a pair shares gives the greatest sum.
    pairs = met.groupBy("article_id", "related_id").agg(F.round(F.max("product"), 6).alias("relatedness"))
    order = Window.partitionBy("article_id").orderBy(F.col("relatedness").desc(), "related_id")
    best = (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .withColumnRenamed("article_id", "first_id"))
    titles = articles.select(F.col("article_id").alias("related_id"), F.col("title").alias("related_title"))
    return (best.join(titles, "related_id").join(copies, "first_id")
            .select("article_id", "rank", "related_id", "related_title", "relatedness"))


def related_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_articles(read_table(spark, data_dir, "articles"))


RELATED_ARTICLES_SQL = f"""
WITH k AS ({ARTICLE_KEYWORDS_SQL}),
     c AS (SELECT article_id, min(article_id) OVER (PARTITION BY content) AS first_id FROM articles
           WHERE content IS NOT NULL),
     t AS (SELECT article_id, first_id, word, score, sqrt(sum(score * score) OVER (PARTITION BY article_id)) AS length
           FROM k JOIN c USING (article_id)),
     p AS (SELECT a.article_id, b.article_id AS related_id,
                  round(sum(a.score * b.score) / (a.length * b.length), 6) AS relatedness
           FROM t a JOIN t b ON a.word = b.word AND a.first_id <> b.first_id AND b.article_id = b.first_id
           GROUP BY a.article_id, b.article_id, a.length, b.length)
SELECT p.article_id, row_number() OVER (PARTITION BY p.article_id ORDER BY relatedness DESC, related_id)::INT AS rank,
       related_id, title AS related_title, relatedness
FROM p JOIN articles ON articles.article_id = related_id QUALIFY rank <= 5
"""
