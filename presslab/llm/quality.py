"""Quality rules for documents, run as a short-circuit cascade.

Every document gets exact counts over its whole text (words, characters in words,
symbols, repeated lines, words inside repeated three-word windows).  A document that
fails the two base rules is rejected at once; the others pass through a cascade of
further rules.  The cascade stops at the first rule that rejects, so its order decides
what it costs: a sample gives each rule's rejection rate and running time, and the
rules with the most rejections per second run first.  The order never changes a verdict.

Words are maximal runs of characters other than ASCII white space.  A null text counts
as empty.  Everything runs in Spark's own expressions, without a shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.llm.frames import boxed, settled, unboxed
from presslab.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
SAMPLE_ROWS = 2000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_word_count(windows: Column) -> Column:
    """Words covered by three-word windows that occur more than once.

    ``windows`` holds one hash per window in text order.  Sorting (hash, position)
    pairs puts equal windows side by side; the positions of those that have an equal
    neighbour, sorted again, cover three words each less what the next one covers.
    """
    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1), p + 3) - p))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(pairs: Column) -> Column:
        def has_twin(pair, i):
            before = F.when(i > 0, F.get(pairs, i - 1).getField("h"))
            after = F.get(pairs, i + 1).getField("h")
            return F.coalesce(before == pair.getField("h"), F.lit(False)) | F.coalesce(after == pair.getField("h"), F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, has_twin), lambda pair: pair.getField("i")))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    bound = F.transform(F.array(pairs), lambda p: F.transform(F.array(repeated(p)), covered)[0])[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), bound).otherwise(F.lit(0))


def with_counts(rows: DataFrame) -> DataFrame:
    """Add the counts named in ``COUNTS`` (long) and ``n_lines`` to rows that have a ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    none = F.array().cast("array<string>")
    words = settled(rows, words=F.when(trimmed != "", F.split(trimmed, GAP)).otherwise(none),
                    lines=F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    hashed = settled(words, hashes=F.transform("words", lambda w: F.xxhash64(w)))
    h = F.col("hashes")
    windows = settled(hashed, windows=F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    return settled(windows, n_words=F.size("words").cast("long"),
                   word_chars=F.length(F.array_join("words", "")).cast("long"),
                   n_symbols=F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                   n_lines=F.size("lines").cast("long"),
                   n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                   n_repeat_words=repeated_word_count(F.col("windows")).cast("long")
                   ).drop("words", "hashes", "windows", "lines")


def base_failed(min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED_SHARE) -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(max_repeated * 100))


def default_rules() -> dict[str, Column]:
    """Rules that reject a document, over ``text`` and its counts.

    symbols: more than one mark-up or table symbol per ten words.  repeated_lines: over
    half of the lines repeat an earlier one.  word_length: the mean word is shorter than
    3 or longer than 15 characters.  capitals: over half of the words are runs of
    capitals.  letters: under 70% of the words hold a letter.
    """
    words = F.col("n_words")
    return {
        "symbols": F.col("n_symbols") * 10 > words,
        "repeated_lines": F.col("n_dup_lines") * 2 > F.col("n_lines"),
        "word_length": (F.col("word_chars") < words * 3) | (F.col("word_chars") > words * 15),
        "capitals": F.regexp_count("text", F.lit(r"(?<!\p{L})\p{Lu}{2,}+(?!\p{L})")) * 2 > words,
        "letters": F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D\p{L}]*+\p{L}[^\x20\x09-\x0D]*+")) * 10 < words * 7,
    }


def rank_rules(texts: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS,
               seed: int = 17) -> list[tuple[str, float, float]]:
    """(rule, share rejected, seconds), the most rejections per second first.

    Rates are among texts that pass the base rules.  The sample holds about
    ``sample_rows`` rows whatever the size of the input.  An empty one keeps the given order.
    """
    share = min(1.0, sample_rows / max(texts.count(), 1))
    sample = with_counts(texts.sample(share, seed)).where(~base_failed()).persist()
    try:
        sample.count()
        found = []
        for name, rule in rules.items():
            began = time.perf_counter()
            share = sample.agg(F.avg(F.coalesce(rule, F.lit(False)).cast("int"))).first()[0]
            found.append((name, float(share or 0.0), time.perf_counter() - began))
    finally:
        sample.unpersist()
    return sorted(found, key=lambda rule: -rule[1] / max(rule[2], 1e-9))


def cascade(rules: Mapping[str, Column], order: list[str]) -> Column:
    """The name of the first rule that rejects a document, null if none does."""
    verdict = None
    for name in order:
        rejected = F.coalesce(rules[name], F.lit(False))
        verdict = F.when(rejected, F.lit(name)) if verdict is None else verdict.when(rejected, F.lit(name))
    return F.lit(None).cast("string") if verdict is None else verdict


def judged(docs: DataFrame, text: str = "text", rules: Mapping[str, Column] | None = None,
           sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` boxed (see ``frames``) with counts, ``base_failed``, ``rejected_by`` and ``kept``."""
    rules = default_rules() if rules is None else rules
    scored = settled(with_counts(boxed(docs, text=text)), base_failed=base_failed())
    ranked = rank_rules(docs.select(F.col(text).alias("text")), rules, sample_rows)
    verdict = F.when(F.col("base_failed"), F.lit("base")).otherwise(cascade(rules, [name for name, _, _ in ranked]))
    return settled(scored, rejected_by=verdict).withColumn("kept", F.col("rejected_by").isNull())


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns as they came."""
    return unboxed(judged(docs, text).where("kept"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs).select(F.col("row.doc_id").alias("doc_id"), *COUNTS, "base_failed", "kept", "rejected_by")
