"""Keywords: the words that set an article apart from the rest, and a month apart from those before it.

A keyword stands often in its article and in few others; a trending word stands in
far more of a month's articles than earlier months suggest.  Words are first counted
per article or month; everything after works on these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.functions.text import WORD_CHAR, word_tokens
from presslab.operators.partitioning import spread
from presslab.sources.tables import read_table


def article_keywords(articles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words per article with the highest occurrences x ln(articles / articles with the word).

    Words that stand in every article score 0 and drop out; an article without other
    words gives no rows.
    """
    with_words = articles.where(F.lower("content").rlike(WORD_CHAR))
    total = with_words.agg(F.count(F.lit(1))).scalar()
    counts = (with_words.select("article_id", F.explode(word_tokens("content")).alias("word"))
              .groupBy("article_id", "word").agg(F.count(F.lit(1)).alias("occurrences")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("article_count"))
    scored = (counts.join(spread, "word")
              .withColumn("score", F.round(F.col("occurrences") * F.log(total / F.col("article_count")), 6))
              .where(F.col("score") > 0))
    order = Window.partitionBy("article_id").orderBy(F.col("score").desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("article_id", "rank", "word", "occurrences", "article_count", "score"))


def trending_words(articles: DataFrame, k: int = 10, min_articles: int = 3) -> DataFrame:
    """The ``k`` words per month that stand in far more articles than earlier months suggest.

    A word's expected number of articles is its share of all earlier articles (with one
    article added to both sides) times the month's articles.  The windows over time hold one
    row per month, or per month and word.  The first month has nothing to compare with.
    """
    dated = (articles.where(F.col("content").isNotNull() & F.col("formatted_created_date").isNotNull())
             .select(F.trunc("formatted_created_date", "month").alias("month"), "content"))

    def before(*group: str):
        return Window.partitionBy(*group).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    months = (dated.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("earlier", F.sum("n").over(before())).where(F.col("earlier") > 0))
    counts = (spread(dated).select("month", F.explode(F.array_distinct(word_tokens("content"))).alias("word"))
              .groupBy("month", "word").agg(F.count(F.lit(1)).alias("article_count"))
              .withColumn("seen", F.coalesce(F.sum("article_count").over(before("word")), F.lit(0))))
    expected = F.col("n") * (F.col("seen") + 1) / (F.col("earlier") + 1)
    scored = (counts.where(F.col("article_count") >= min_articles).join(months, "month")
              .withColumn("expected", expected)
              .withColumn("score", F.round((F.col("article_count") - F.col("expected")) / F.sqrt("expected"), 6))
              .where(F.col("score") > 0))
    order = Window.partitionBy("month").orderBy(F.col("score").desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("month", "rank", "word", "article_count", "expected", "score"))


def trending_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_words(read_table(spark, data_dir, "articles"))


def article_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_keywords(read_table(spark, data_dir, "articles"))


ARTICLE_KEYWORDS_SQL = r"""
WITH t AS (SELECT article_id, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+')) AS word FROM articles),
     c AS (SELECT article_id, word, count(*) AS occurrences FROM t GROUP BY ALL),
     s AS (SELECT *, count(*) OVER (PARTITION BY word) AS article_count,
                  (SELECT count(DISTINCT article_id) FROM t) AS n FROM c),
     r AS (SELECT *, round(occurrences * ln(n / article_count), 6) AS score FROM s)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, word)::INT AS rank,
       word, occurrences, article_count, score
FROM r WHERE score > 0
QUALIFY rank <= 5
"""

TRENDING_WORDS_SQL = r"""
WITH a AS (SELECT article_id, date_trunc('month', formatted_created_date)::DATE AS month, content FROM articles
           WHERE content IS NOT NULL AND formatted_created_date IS NOT NULL),
     n AS (SELECT month, count(*) AS n, (SELECT count(*) FROM a b WHERE b.month < a.month) AS earlier FROM a GROUP BY month),
     t AS (SELECT month, unnest(list_distinct(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+'))) AS word FROM a),
     c AS (SELECT month, word, count(*) AS article_count FROM t GROUP BY ALL),
     e AS (SELECT *, coalesce(sum(article_count) OVER (PARTITION BY word ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seen FROM c),
     s AS (SELECT month, word, article_count, n * (seen + 1) / (earlier + 1) AS expected,
                  round((article_count - expected) / sqrt(expected), 6) AS score
           FROM e JOIN n USING (month) WHERE earlier > 0 AND article_count >= 3)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY score DESC, word)::INT AS rank,
       word, article_count, expected, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
