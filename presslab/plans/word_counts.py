"""Word and initial-letter counts over stored text (documents and article contents).

These are the word-count jobs: tokenise, explode, count with map-side partial
aggregation, and optionally write the counts as text lines.  Tokenising the
whole text gives the same tokens as tokenising each line, because every line
break is itself white space or a non-word character, so the jobs skip the
line split and explode only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.functions.text import letter_tokens, word_tokens, ws_tokens
from presslab.operators.ordering import top_k_ranked
from presslab.operators.partitioning import spread
from presslab.session import scratch_path
from presslab.sources.files import read_counts, write_lines
from presslab.sources.tables import read_table


def ws_word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Case-sensitive whitespace-token frequencies."""
    words = texts.where(F.col(text_col).isNotNull()).select(F.explode(ws_tokens(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_normalised_words(texts: DataFrame, text_col: str = "text", k: int = 20,
                         min_length: int = 1) -> DataFrame:
    """Top ``k`` lower-cased word tokens, ties by word."""
    words = texts.where(F.col(text_col).isNotNull()).select(F.explode(word_tokens(text_col)).alias("word"))
    if min_length > 1:
        words = words.where(F.length("word") >= min_length)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_ranked(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "occurrences")


def initial_letter_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Letter tokens counted by their first character; only first characters are exploded."""
    firsts = F.transform(letter_tokens(text_col), lambda t: F.substring(t, 1, 1))
    letters = texts.where(F.col(text_col).isNotNull()).select(F.explode(firsts).alias("letter"))
    return letters.groupBy("letter").agg(F.count(F.lit(1)).alias("word_count"))


def write_and_reload_counts(spark: SparkSession, counts: DataFrame, out_dir: str, key: str,
                            value: str, max_records: int = 100_000) -> DataFrame:
    """Write counts as ``key<TAB>count`` lines in rolling part files and read them back."""
    write_lines(counts, out_dir, [key, value], max_records=max_records)
    return read_counts(spark, out_dir, key, value)


# ---------------------------------------------------------------- jobs

def word_count_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    out = out_dir or scratch_path(spark, "word-counts")
    return write_and_reload_counts(spark, ws_word_counts(docs), out, "word", "occurrences")


def top_book_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    return top_normalised_words(docs, "text", k=20)


def letter_count_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    out = out_dir or scratch_path(spark, "letter-counts")
    return write_and_reload_counts(spark, initial_letter_counts(docs), out, "letter", "word_count")


def initial_letter_counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    arts = spread(read_table(spark, data_dir, "articles").select("content"))
    out = out_dir or scratch_path(spark, "article-letter-counts")
    return write_and_reload_counts(spark, initial_letter_counts(arts, "content"), out, "letter", "word_count")


# ---------------------------------------------------------------- DuckDB statements of the results

WORD_COUNT_FILES_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(text, '[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+')) AS word
           FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS occurrences FROM t GROUP BY word
"""

TOP_BOOK_WORDS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word
           FROM documents WHERE text IS NOT NULL),
     c AS (SELECT word, count(*) AS occurrences FROM t GROUP BY word)
SELECT row_number() OVER (ORDER BY occurrences DESC, word)::INT AS rank, word, occurrences
FROM c ORDER BY occurrences DESC, word LIMIT 20
"""

LETTER_COUNT_FILES_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:÷+[\p{L}\p{N}_]+)*')) AS w
           FROM documents WHERE text IS NOT NULL)
SELECT substring(w, 1, 1) AS letter, count(*) AS word_count FROM t GROUP BY 1
"""

INITIAL_LETTER_COUNTS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+(?:÷+[\p{L}\p{N}_]+)*')) AS w
           FROM articles WHERE content IS NOT NULL)
SELECT substring(w, 1, 1) AS letter, count(*) AS word_count FROM t GROUP BY 1
"""
