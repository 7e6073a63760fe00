"""Counts over text arriving as a stream of lines.

The stored documents are read as a file stream and split at ``\\n`` into lines
(so per-line rules, such as the empty edge pieces of the ASCII tokenizer, hold).

* running ASCII word counts, re-emitted whole in descending order (complete mode);
* word counts in 30 s windows sliding by 15 s of arrival time, ordered by window
  start then count (complete mode; ``watermark`` switches to append mode with
  state eviction);
* running counts by first letter, emitting only the letters a batch changed
  (update mode).

Outputs go through a per-batch snapshot sink; the final result is the last
snapshot (complete mode) or each key's latest update (update mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.functions.dates import as_instant, as_local
from presslab.functions.text import ascii_tokens, letter_tokens, split_lines
from presslab.operators.partitioning import spread_like
from presslab.session import scratch_path
from presslab.sources.messages import decode_messages, message_stream, table_stream
from presslab.sources.tables import read_table
from presslab.streaming.runner import (StreamPaths, await_all, latest_per_key, latest_snapshot,
                                       start_snapshot_sink)


def lines_of(texts: DataFrame, text_col: str = "text") -> DataFrame:
    return texts.where(F.col(text_col).isNotNull()).select(F.explode(split_lines(text_col)).alias("line"))


def running_word_counts(lines: DataFrame) -> DataFrame:
    words = lines.select(F.explode(ascii_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")).orderBy(F.col("occurrences").desc())


def windowed_word_counts(lines: DataFrame, time_col: str | None, size: str = "30 seconds",
                         slide: str = "15 seconds", watermark: str | None = None) -> DataFrame:
    """Word counts per sliding window; ``time_col=None`` windows by processing time (the clock
    when each micro-batch runs, in UTC), otherwise by the given zoneless arrival time."""
    t = F.current_timestamp() if time_col is None else as_instant(F.col(time_col))
    words = lines.select(t.alias("t"), F.explode(ascii_tokens("line")).alias("word"))
    if watermark:
        words = words.withWatermark("t", watermark)
    counts = words.groupBy(F.window("t", size, slide), "word").agg(F.count(F.lit(1)).alias("occurrences"))
    out = counts.select(as_local(F.col("window.start")).alias("window_start"),
                        as_local(F.col("window.end")).alias("window_end"), "word", "occurrences")
    return out if watermark else out.orderBy("window_start", F.col("occurrences").desc())


def running_letter_counts(lines: DataFrame) -> DataFrame:
    firsts = F.transform(letter_tokens("line"), lambda t: F.substring(t, 1, 1))
    return (lines.select(F.explode(firsts).alias("letter"))
            .groupBy("letter").agg(F.count(F.lit(1)).alias("word_count")))


# ---------------------------------------------------------------- jobs

def _doc_lines(spark, data_dir, files_per_trigger=None):
    stream = table_stream(spark, data_dir, "documents", files_per_trigger).select("text")
    stored = read_table(spark, data_dir, "documents").select("text")
    return lines_of(spread_like(stream, stored))


def stream_word_counts_job(spark: SparkSession, data_dir: str, root: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    paths = StreamPaths(root or scratch_path(spark, "stream-word-counts"))
    lines = _doc_lines(spark, data_dir, files_per_trigger)
    await_all([start_snapshot_sink(running_word_counts(lines), paths, "complete")])
    return latest_snapshot(spark.read.parquet(paths.output)).orderBy(F.col("occurrences").desc())


def stream_windowed_word_counts_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    paths = StreamPaths(root or scratch_path(spark, "stream-windowed-words"))
    decoded = decode_messages(message_stream(spark, data_dir))
    msgs = decoded.where(F.col("valid") & F.col("content").isNotNull())
    lines = msgs.select("msg_ts", F.explode(split_lines("content")).alias("line"))
    await_all([start_snapshot_sink(windowed_word_counts(lines, "msg_ts"), paths, "complete")])
    return (latest_snapshot(spark.read.parquet(paths.output))
            .orderBy("window_start", F.col("occurrences").desc()))


def stream_letter_counts_job(spark: SparkSession, data_dir: str, root: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    paths = StreamPaths(root or scratch_path(spark, "stream-letter-counts"))
    lines = _doc_lines(spark, data_dir, files_per_trigger)
    await_all([start_snapshot_sink(running_letter_counts(lines), paths, "update", keys=["letter"])])
    return latest_per_key(spark.read.parquet(paths.output), ["letter"])


# ---------------------------------------------------------------- DuckDB statements of the results

STREAM_WORD_COUNTS_SQL = r"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
     w AS (SELECT unnest(regexp_split_to_array(lower(regexp_replace(line, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')),
                                               '[ \t\n\x0B\f\r]+')) AS word FROM l)
SELECT word, count(*) AS occurrences FROM w GROUP BY word
"""

STREAM_LETTER_COUNTS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:÷+[\p{L}\p{N}_]+)*')) AS w
           FROM documents WHERE text IS NOT NULL)
SELECT substring(w, 1, 1) AS letter, count(*) AS word_count FROM t GROUP BY 1
"""
