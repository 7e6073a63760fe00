"""Statistics over the stored article collection.

Every operator takes the ``articles`` DataFrame (``article_id``, the seven article
fields) and returns a small DataFrame.  Token counts and character totals are
computed per row with regex built-ins (``regexp_count``), so most statistics
need no explode; frequency tables explode tokens and rely on map-side partial
aggregation, which keeps a hot key (for example a breadcrumb held by a third of
all articles) from overloading one task.  Ties are broken on ``article_id`` or on
the group key so every result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.functions.text import (count_occurrences, word_tokens, ws_token_chars,
                                     ws_token_count, ws_tokens)
from presslab.operators.histogram import equal_width_histogram
from presslab.operators.ordering import global_position, top_k_ranked
from presslab.operators.partitioning import spread
from presslab.operators.sampling import sample_exact
from presslab.sources.tables import read_table

DATE = "formatted_created_date"


def _year_range(year: int):
    """A range predicate on the date, so Parquet statistics can skip row groups."""
    c = F.col(DATE)
    return (c >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")) & \
           (c < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz"))


def summary_stats(articles: DataFrame) -> DataFrame:
    """One row: count, repeated titles, oldest date, most-commented article, most images,
    total comments and total words."""
    repeated = (articles.where(F.col("title").isNotNull()).groupBy("title").count()
                .where(F.col("count") > 1).agg(F.count(F.lit(1))))
    dc = F.col("discussion_count")
    most = F.when(dc.isNotNull(), F.struct(dc, (-F.col("article_id")).alias("neg_id")))
    return articles.agg(
        F.count(F.lit(1)).alias("article_count"),
        F.coalesce(repeated.scalar(), F.lit(0)).cast("bigint").alias("duplicate_titles"),
        F.min(DATE).alias("oldest_date"),
        F.max(dc).alias("max_comments"),
        F.max_by(F.col("title"), most).alias("max_comments_title"),
        F.max("img_count").alias("max_images"),
        F.coalesce(F.sum(dc), F.lit(0)).cast("bigint").alias("total_comments"),
        F.coalesce(F.sum(ws_token_count("content")), F.lit(0)).cast("bigint").alias("total_words"),
    )


def image_stats(articles: DataFrame) -> DataFrame:
    return articles.agg(
        F.max("img_count").alias("max_images"),
        F.avg("img_count").alias("avg_images"),
        F.count("img_count").alias("images_rows"),
    )


def average_word_length(articles: DataFrame) -> DataFrame:
    rows = articles.where(F.col("content").isNotNull())
    agg = rows.agg(
        F.coalesce(F.sum(ws_token_count("content")), F.lit(0)).cast("bigint").alias("token_count"),
        F.coalesce(F.sum(ws_token_chars("content")), F.lit(0)).cast("bigint").alias("total_chars"),
    )
    return agg.withColumn("avg_length", F.try_divide(F.col("total_chars").cast("double"),
                                                     F.col("token_count")))


def articles_by_year(articles: DataFrame) -> DataFrame:
    return (articles.where(F.col(DATE).isNotNull())
            .groupBy(F.year(DATE).alias("year")).agg(F.count(F.lit(1)).alias("article_count")))


def articles_by_weekday(articles: DataFrame) -> DataFrame:
    """Monday is 0 (``weekday``), unlike ``dayofweek`` which starts on Sunday at 1."""
    return (articles.where(F.col(DATE).isNotNull())
            .groupBy(F.weekday(DATE).alias("weekday")).agg(F.count(F.lit(1)).alias("article_count")))


def category_counts(articles: DataFrame) -> DataFrame:
    """Count and share of every breadcrumb element; shares are of elements, not articles."""
    elements = articles.select(F.explode("category").alias("category"))
    counts = elements.groupBy("category").agg(F.count(F.lit(1)).alias("element_count"))
    total = counts.agg(F.sum("element_count")).scalar()
    distinct = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "category", "element_count",
        (F.lit(100.0) * F.col("element_count") / total).alias("percent"),
        distinct.cast("bigint").alias("distinct_categories"),
    )


def category_paths_in_year(articles: DataFrame, year: int = 2022) -> DataFrame:
    return (articles.where(_year_range(year)).groupBy("category")
            .agg(F.count(F.lit(1)).alias("article_count")))


def word_count_histogram(articles: DataFrame, bins: int = 10) -> DataFrame:
    lengths = articles.where(F.col("content").isNotNull()).select(ws_token_count("content").alias("n"))
    return equal_width_histogram(lengths, "n", bins)


def word_length_histogram(articles: DataFrame) -> DataFrame:
    """Token lengths are computed inside the array, so only integers are exploded."""
    lengths = (articles.where(F.col("content").isNotNull() & (F.col("content") != ""))
               .select(F.explode(F.transform(ws_tokens("content"), lambda t: F.length(t))).alias("length")))
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("token_count"))


def keyword_timeline(articles: DataFrame, keywords=("koronavirus", "vakcína")) -> DataFrame:
    """Monthly substring occurrences of each keyword in lower-cased titles, in one pass."""
    rows = articles.where(F.col("title").isNotNull() & F.col(DATE).isNotNull())
    sums = [F.sum(count_occurrences("title", k)).alias(f"k{i}") for i, k in enumerate(keywords)]
    monthly = rows.groupBy(F.trunc(F.to_date(DATE), "month").alias("month")).agg(*sums)
    pairs = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").cast("bigint").alias("occurrences"))
                      for i, k in enumerate(keywords)])
    return monthly.select("month", F.inline(pairs))


def word_counts(articles: DataFrame) -> DataFrame:
    words = articles.where(F.col("content").isNotNull()).select(F.explode(ws_tokens("content")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def length_vs_comments(articles: DataFrame) -> DataFrame:
    return (articles.where(F.col("content").isNotNull() & F.col("discussion_count").isNotNull())
            .select("article_id", ws_token_count("content").cast("int").alias("word_count"),
                    "discussion_count"))


def busy_articles(articles: DataFrame, threshold: int = 100) -> DataFrame:
    return (articles.where(F.col("discussion_count") > F.lit(threshold))
            .select("article_id", "title", "discussion_count"))


def cumulative_articles(articles: DataFrame) -> DataFrame:
    """Running count in (date, article_id) order, computed without a single-task window."""
    dated = articles.where(F.col(DATE).isNotNull()).select("article_id", DATE)
    return global_position(dated, [DATE, "article_id"], name="cumulative_count")


def _ranked_counts(tokens: DataFrame, k: int) -> DataFrame:
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_ranked(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "occurrences")


def top_words(articles: DataFrame, k: int = 20, min_length: int = 6, text_col: str = "content") -> DataFrame:
    """Most frequent lower-cased word tokens of at least ``min_length`` code points."""
    words = (articles.where(F.col(text_col).isNotNull())
             .select(F.explode(word_tokens(text_col)).alias("word"))
             .where(F.length("word") >= min_length))
    return _ranked_counts(words, k)


def top_words_in_year(articles: DataFrame, year: int = 2021, k: int = 5) -> DataFrame:
    rows = articles.where(_year_range(year) & F.col("content").isNotNull())
    return _ranked_counts(rows.select(F.explode(ws_tokens("content")).alias("word")), k)


def top_long_words(articles: DataFrame, k: int = 8, min_length: int = 6) -> DataFrame:
    words = (articles.where(F.col("content").isNotNull())
             .select(F.explode(ws_tokens("content")).alias("word"))
             .where(F.length("word") >= min_length))
    return _ranked_counts(words, k)


def top_keyword_articles(articles: DataFrame, keyword: str = "covid-19", k: int = 3) -> DataFrame:
    scored = articles.select("article_id", "title",
                             count_occurrences("content", keyword).alias("occurrences"))
    ranked = top_k_ranked(scored, [F.col("occurrences").desc(), F.col("article_id").asc()], k)
    return ranked.select("rank", "article_id", "title", "occurrences")


def shortest_longest_article(articles: DataFrame) -> DataFrame:
    """Fewest words (ties to the smallest id) and most words (ties to the largest id)."""
    wc = F.coalesce(ws_token_count("content"), F.lit(0)).cast("bigint")
    rows = articles.select("article_id", "title", wc.alias("word_count"))
    payload = F.struct("article_id", "title", "word_count")
    agg = rows.agg(
        F.min_by(payload, F.struct("word_count", "article_id")).alias("s"),
        F.max_by(payload, F.struct("word_count", "article_id")).alias("l"),
    )
    both = agg.select(F.explode(F.array(
        F.struct(F.lit("shortest").alias("kind"), F.col("s").alias("a")),
        F.struct(F.lit("longest").alias("kind"), F.col("l").alias("a")))).alias("r"))
    return (both.where(F.col("r.a").isNotNull())
            .select(F.col("r.kind").alias("kind"), F.col("r.a.article_id").alias("article_id"),
                    F.col("r.a.title").alias("title"), F.col("r.a.word_count").alias("word_count")))


def busiest_quietest_month(articles: DataFrame) -> DataFrame:
    """Months with the most and the fewest articles; ties go to the earliest month."""
    monthly = (articles.where(F.col(DATE).isNotNull())
               .groupBy(F.year(DATE).alias("y"), F.month(DATE).alias("m"))
               .agg(F.count(F.lit(1)).alias("article_count")))
    ym = F.col("y") * 100 + F.col("m")
    label = F.concat_ws("-", F.col("y").cast("string"), F.col("m").cast("string"))
    payload = F.struct(label.alias("month"), F.col("article_count"))
    agg = monthly.agg(
        F.max_by(payload, F.struct(F.col("article_count"), -ym)).alias("b"),
        F.min_by(payload, F.struct(F.col("article_count"), ym)).alias("q"),
    )
    both = agg.select(F.explode(F.array(
        F.struct(F.lit("busiest").alias("kind"), F.col("b").alias("v")),
        F.struct(F.lit("quietest").alias("kind"), F.col("q").alias("v")))).alias("r"))
    return (both.where(F.col("r.v").isNotNull())
            .select(F.col("r.kind").alias("kind"), F.col("r.v.month").alias("month"),
                    F.col("r.v.article_count").alias("article_count")))


def sample_articles(articles: DataFrame, n: int = 1, seed: int = 7) -> DataFrame:
    return sample_exact(articles, n, seed, "article_id")


def repeated_articles(articles: DataFrame) -> DataFrame:
    """Groups of articles saved more than once under different ids.

    Articles are the same when title, content, breadcrumb and date are all equal
    (nulls equal to nulls).  One row per group of two or more: the first id, the
    number of copies and the title.  Grouping is a partial aggregation on the
    exact values, so a very large group still costs one row per task.
    """
    keys = ["title", "content", "category", DATE]
    groups = articles.groupBy(*keys).agg(F.min("article_id").alias("first_article_id"),
                                         F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("first_article_id", "copies", "title")


def category_monthly_counts(articles: DataFrame) -> DataFrame:
    """Articles per calendar month and top-level breadcrumb element (null for an empty one)."""
    dated = articles.where(F.col(DATE).isNotNull())
    return (dated.groupBy(F.trunc(F.to_date(DATE), "month").alias("month"),
                          F.try_element_at("category", F.lit(1)).alias("section"))
            .agg(F.count(F.lit(1)).alias("article_count")))


# ---------------------------------------------------------------- whole reports
# The three report jobs gather several statistics into one long table
# (section, item, value) so that a single DataFrame carries the whole report.

def _section(df: DataFrame, name: str, item, value) -> DataFrame:
    return df.select(F.lit(name).alias("section"), item.cast("string").alias("item"),
                     value.cast("string").alias("value"))


def collection_report(articles: DataFrame, threshold: int = 100, year: int = 2022,
                      seed: int = 7) -> DataFrame:
    """Document-store report: total, one random article, mean images, busy count, paths in a year."""
    parts = [
        _section(articles.agg(F.count(F.lit(1)).alias("n")), "article_count", F.lit(None), F.col("n")),
        _section(sample_articles(articles, 1, seed), "sample_article", F.col("article_id"), F.col("title")),
        _section(image_stats(articles), "avg_images", F.lit(None), F.col("avg_images")),
        _section(busy_articles(articles, threshold).agg(F.count(F.lit(1)).alias("n")),
                 "busy_count", F.lit(threshold), F.col("n")),
        _section(category_paths_in_year(articles, year), f"category_paths_{year}",
                 F.to_json(F.col("category")), F.col("article_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bonus_report(articles: DataFrame, keyword: str = "covid-19") -> DataFrame:
    """Bonus statistics: long words, keyword articles, extremes, mean word length, months."""
    parts = [
        _section(top_long_words(articles), "top_long_words", F.col("word"), F.col("occurrences")),
        _section(top_keyword_articles(articles, keyword), "top_keyword_articles",
                 F.col("article_id"), F.col("occurrences")),
        _section(shortest_longest_article(articles), "shortest_longest",
                 F.concat_ws(":", F.col("kind"), F.col("article_id").cast("string")), F.col("word_count")),
        _section(average_word_length(articles), "average_word_length", F.lit(None), F.col("avg_length")),
        _section(busiest_quietest_month(articles), "busiest_quietest_month",
                 F.concat_ws(":", F.col("kind"), F.col("month")), F.col("article_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_series(articles: DataFrame, keywords=("koronavirus", "vakcína")) -> DataFrame:
    """The eight plotted series as (series, x, y) points."""
    def series(df, name, x, y):
        return df.select(F.lit(name).alias("series"), x.cast("string").alias("x"), y.cast("double").alias("y"))
    parts = [
        series(cumulative_articles(articles), "growth", F.col(DATE), F.col("cumulative_count")),
        series(length_vs_comments(articles), "length_vs_comments", F.col("word_count"), F.col("discussion_count")),
        series(category_counts(articles), "categories", F.col("category"), F.col("element_count")),
        series(word_count_histogram(articles), "word_count_histogram", F.col("bin"), F.col("article_count")),
        series(word_length_histogram(articles), "word_length_histogram", F.col("length"), F.col("token_count")),
        series(keyword_timeline(articles, keywords), "keyword_timeline",
               F.concat_ws(" ", F.col("month").cast("string"), F.col("keyword")), F.col("occurrences")),
        series(articles_by_year(articles), "years", F.col("year"), F.col("article_count")),
        series(articles_by_weekday(articles), "weekdays", F.col("weekday"), F.col("article_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "articles"))


def summary_stats_job(spark, data_dir): return summary_stats(_articles(spark, data_dir))
def image_stats_job(spark, data_dir): return image_stats(_articles(spark, data_dir))
def average_word_length_job(spark, data_dir): return average_word_length(_articles(spark, data_dir))
def articles_by_year_job(spark, data_dir): return articles_by_year(_articles(spark, data_dir))
def articles_by_weekday_job(spark, data_dir): return articles_by_weekday(_articles(spark, data_dir))
def category_counts_job(spark, data_dir): return category_counts(_articles(spark, data_dir))
def category_paths_in_year_job(spark, data_dir): return category_paths_in_year(_articles(spark, data_dir))
def word_count_histogram_job(spark, data_dir): return word_count_histogram(_articles(spark, data_dir))
def word_length_histogram_job(spark, data_dir): return word_length_histogram(_articles(spark, data_dir))
def keyword_timeline_job(spark, data_dir): return keyword_timeline(_articles(spark, data_dir))
def word_counts_job(spark, data_dir): return word_counts(_articles(spark, data_dir))
def length_vs_comments_job(spark, data_dir): return length_vs_comments(_articles(spark, data_dir))
def busy_articles_job(spark, data_dir): return busy_articles(_articles(spark, data_dir))
def cumulative_articles_job(spark, data_dir): return cumulative_articles(_articles(spark, data_dir))
def top_words_job(spark, data_dir): return top_words(_articles(spark, data_dir))
def top_words_in_year_job(spark, data_dir): return top_words_in_year(_articles(spark, data_dir))
def top_long_words_job(spark, data_dir): return top_long_words(_articles(spark, data_dir))
def top_keyword_articles_job(spark, data_dir): return top_keyword_articles(_articles(spark, data_dir))
def shortest_longest_article_job(spark, data_dir): return shortest_longest_article(_articles(spark, data_dir))
def busiest_quietest_month_job(spark, data_dir): return busiest_quietest_month(_articles(spark, data_dir))
def sample_articles_job(spark, data_dir): return sample_articles(_articles(spark, data_dir))
def collection_report_job(spark, data_dir): return collection_report(_articles(spark, data_dir))
def bonus_report_job(spark, data_dir): return bonus_report(_articles(spark, data_dir))
def chart_series_job(spark, data_dir): return chart_series(_articles(spark, data_dir))
def repeated_articles_job(spark, data_dir): return repeated_articles(_articles(spark, data_dir))
def category_monthly_counts_job(spark, data_dir): return category_monthly_counts(_articles(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the results
# DuckDB statements over a view named ``articles`` that state what each
# statistic returns; the tests compare the Spark jobs with them.

_WS = r"'[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+'"
_WORD = r"'[\p{L}\p{N}_]+'"

SUMMARY_STATS_SQL = f"""
SELECT count(*) AS article_count,
  (SELECT count(*) FROM (SELECT title FROM articles WHERE title IS NOT NULL
                         GROUP BY title HAVING count(*) > 1)) AS duplicate_titles,
  min(formatted_created_date) AS oldest_date,
  max(discussion_count) AS max_comments,
  (SELECT title FROM articles WHERE discussion_count IS NOT NULL
   ORDER BY discussion_count DESC, article_id ASC LIMIT 1) AS max_comments_title,
  max(img_count) AS max_images,
  coalesce(sum(discussion_count), 0)::BIGINT AS total_comments,
  coalesce(sum(len(regexp_extract_all(content, {_WS}))), 0)::BIGINT AS total_words
FROM articles
"""

IMAGE_STATS_SQL = """
SELECT max(img_count) AS max_images, avg(img_count) AS avg_images, count(img_count) AS images_rows
FROM articles
"""

AVERAGE_WORD_LENGTH_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(content, {_WS})) AS tok FROM articles WHERE content IS NOT NULL)
SELECT count(*) AS token_count, coalesce(sum(length(tok)), 0)::BIGINT AS total_chars,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(length(tok)) / count(*) END AS avg_length
FROM t
"""

ARTICLES_BY_YEAR_SQL = """
SELECT year(formatted_created_date)::INT AS year, count(*) AS article_count
FROM articles WHERE formatted_created_date IS NOT NULL GROUP BY 1
"""

ARTICLES_BY_WEEKDAY_SQL = """
SELECT (isodow(formatted_created_date) - 1)::INT AS weekday, count(*) AS article_count
FROM articles WHERE formatted_created_date IS NOT NULL GROUP BY 1
"""

CATEGORY_COUNTS_SQL = """
WITH e AS (SELECT unnest(category) AS category FROM articles),
     c AS (SELECT category, count(*) AS element_count FROM e GROUP BY category)
SELECT category, element_count,
       100.0 * element_count / (SELECT sum(element_count) FROM c) AS percent,
       (SELECT count(*) FROM c) AS distinct_categories
FROM c
"""

CATEGORY_PATHS_IN_YEAR_SQL = """
SELECT category, count(*) AS article_count FROM articles
WHERE formatted_created_date >= TIMESTAMP '2022-01-01' AND formatted_created_date < TIMESTAMP '2023-01-01'
GROUP BY category
"""

WORD_COUNT_HISTOGRAM_SQL = f"""
WITH n AS (SELECT len(regexp_extract_all(content, {_WS}))::DOUBLE AS v FROM articles WHERE content IS NOT NULL),
     s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                  CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM n),
     b AS (SELECT least(greatest(floor((v - lo) / ((hi - lo) / 10)), 0), 9)::INT AS bin FROM n, s),
     g AS (SELECT range::INT AS bin FROM range(10))
SELECT g.bin, lo + g.bin * (hi - lo) / 10 AS lower, lo + (g.bin + 1) * (hi - lo) / 10 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS article_count
FROM g, s WHERE lo IS NOT NULL
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(content, {_WS})) AS tok FROM articles
           WHERE content IS NOT NULL AND content <> '')
SELECT length(tok)::INT AS length, count(*) AS token_count FROM t GROUP BY 1
"""

KEYWORD_TIMELINE_SQL = """
WITH a AS (SELECT date_trunc('month', formatted_created_date)::DATE AS month, lower(title) AS t
           FROM articles WHERE title IS NOT NULL AND formatted_created_date IS NOT NULL),
     k AS (SELECT unnest(['koronavirus', 'vakcína']) AS keyword)
SELECT month, keyword,
       sum((length(t) - length(replace(t, keyword, ''))) // length(keyword))::BIGINT AS occurrences
FROM a, k GROUP BY month, keyword
"""

WORD_COUNTS_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(content, {_WS})) AS word FROM articles WHERE content IS NOT NULL)
SELECT word, count(*) AS occurrences FROM t GROUP BY word
"""

LENGTH_VS_COMMENTS_SQL = f"""
SELECT article_id, len(regexp_extract_all(content, {_WS}))::INT AS word_count, discussion_count
FROM articles WHERE content IS NOT NULL AND discussion_count IS NOT NULL
"""

BUSY_ARTICLES_SQL = """
SELECT article_id, title, discussion_count FROM articles WHERE discussion_count > 100
"""

CUMULATIVE_ARTICLES_SQL = """
SELECT article_id, formatted_created_date,
       row_number() OVER (ORDER BY formatted_created_date, article_id) AS cumulative_count
FROM articles WHERE formatted_created_date IS NOT NULL
"""

TOP_WORDS_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(content), {_WORD})) AS word FROM articles
           WHERE content IS NOT NULL),
     c AS (SELECT word, count(*) AS occurrences FROM t WHERE length(word) >= 6 GROUP BY word)
SELECT row_number() OVER (ORDER BY occurrences DESC, word)::INT AS rank, word, occurrences
FROM c ORDER BY occurrences DESC, word LIMIT 20
"""

TOP_WORDS_IN_YEAR_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(content, {_WS})) AS word FROM articles
           WHERE content IS NOT NULL AND formatted_created_date >= TIMESTAMP '2021-01-01'
             AND formatted_created_date < TIMESTAMP '2022-01-01'),
     c AS (SELECT word, count(*) AS occurrences FROM t GROUP BY word)
SELECT row_number() OVER (ORDER BY occurrences DESC, word)::INT AS rank, word, occurrences
FROM c ORDER BY occurrences DESC, word LIMIT 5
"""

TOP_LONG_WORDS_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(content, {_WS})) AS word FROM articles WHERE content IS NOT NULL),
     c AS (SELECT word, count(*) AS occurrences FROM t WHERE length(word) >= 6 GROUP BY word)
SELECT row_number() OVER (ORDER BY occurrences DESC, word)::INT AS rank, word, occurrences
FROM c ORDER BY occurrences DESC, word LIMIT 8
"""

TOP_KEYWORD_ARTICLES_SQL = """
WITH s AS (SELECT article_id, title,
                  coalesce((length(lower(content)) - length(replace(lower(content), 'covid-19', ''))) // 8, 0)::BIGINT
                    AS occurrences FROM articles)
SELECT row_number() OVER (ORDER BY occurrences DESC, article_id)::INT AS rank, article_id, title, occurrences
FROM s ORDER BY occurrences DESC, article_id LIMIT 3
"""

SHORTEST_LONGEST_ARTICLE_SQL = f"""
WITH w AS (SELECT article_id, title,
                  coalesce(len(regexp_extract_all(content, {_WS})), 0)::BIGINT AS word_count FROM articles)
SELECT * FROM (SELECT 'shortest' AS kind, article_id, title, word_count FROM w
               ORDER BY word_count, article_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'longest' AS kind, article_id, title, word_count FROM w
               ORDER BY word_count DESC, article_id DESC LIMIT 1)
"""

BUSIEST_QUIETEST_MONTH_SQL = """
WITH m AS (SELECT year(formatted_created_date) AS y, month(formatted_created_date) AS mo, count(*) AS article_count
           FROM articles WHERE formatted_created_date IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT 'busiest' AS kind, y || '-' || mo AS month, article_count FROM m
               ORDER BY article_count DESC, y, mo LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'quietest' AS kind, y || '-' || mo AS month, article_count FROM m
               ORDER BY article_count, y, mo LIMIT 1)
"""

REPEATED_ARTICLES_SQL = """
SELECT min(article_id) AS first_article_id, count(*) AS copies, title FROM articles
GROUP BY title, content, category, formatted_created_date HAVING count(*) > 1
"""

CATEGORY_MONTHLY_COUNTS_SQL = """
SELECT date_trunc('month', formatted_created_date)::DATE AS month, category[1] AS section, count(*) AS article_count
FROM articles WHERE formatted_created_date IS NOT NULL GROUP BY 1, 2
"""
