"""Mixing documents so that each source takes a wanted share of all words.

Words are counted once per document and summed per source.  The sum over all sources is
shared out by weight; no source gets more than ``MOST_COPIES`` times its own words, and
what it leaves is shared among the others.  A source's rate is its target over its words:
every document is taken as often as the rate is whole, and once more with a probability
equal to the rest of the rate.

That last draw comes from a hash of the document's id and a seed, so reruns agree and no
text is moved to decide on it.  Few or very uneven documents can land far from a target by
chance; each source therefore tries ``SEEDS`` seeds and keeps the one that comes nearest.

A null text has no words; rows without a source form a source of their own.  A repeated
row is drawn like its twin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.llm.frames import boxed, unboxed
from presslab.operators.ordering import global_position
from presslab.operators.splits import unit_draw
from presslab.session import checkpoint_root
from presslab.sources.tables import read_table

MOST_COPIES = 3
SEEDS = 32
SMALL_TABLE_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """(source, weight): 1, 2, 3, 1, ... for the distinct sources by code point, null last."""
    ranked = global_position(sources.select("source", F.isnull("source").alias("missing")).distinct(), ["missing", "source"])
    return ranked.select("source", (1 + (F.col("position") - 1) % 3).alias("weight"))


def targets(totals: DataFrame) -> DataFrame:
    """(source, weight, source_size) with the ``target`` of each source.

    The shares are the weights times one common level, cut at the cap.  The level rises
    with every source found above its cap, until none is left.
    """
    level, capped = None, -1
    share = F.col("weight").cast("double")
    cap = (MOST_COPIES * F.col("source_size")).cast("double")
    while True:
        over = F.lit(False) if level is None else cap <= level * share
        words, held, rest, now = totals.agg(
            F.sum("source_size"), F.sum(F.when(over, cap).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(share)), F.count_if(over)).first()
        if now == capped or not rest:
            return totals.withColumn("target", cap if level is None or not rest else F.least(cap, level * share))
        level, capped = (words - held) / rest, now


def copies(rate: Column, seed: Column, key: str | Column) -> Column:
    """How often a document is taken: the whole part of the rate, and the rest by chance."""
    whole = F.floor(rate)
    return whole + (unit_draw(seed, key) < rate - whole).cast("long")


def source_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """(source, source_size, target, rate, seed) from documents (id, source, size) and the weights of their sources."""
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).join(
        weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named").checkpoint())
    rates = targets(totals).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    taken = [F.sum(copies(F.col("rate"), F.lit(k), "id") * F.col("size")).alias(f"taken_{k}") for k in range(SEEDS)]
    tried = with_rates(sizes, rates).groupBy("source").agg(F.first("target").alias("target"), *taken)
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    seeds = tried.select(F.col("source").alias("named"), nearest.seed.alias("seed"))
    return (rates.join(seeds, F.col("source").eqNullSafe(F.col("named"))).select("source", "source_size", "target", "rate", "seed").checkpoint())


def with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Each row with the columns of its source; a table of few sources goes to every task whole."""
    named = rates.withColumnRenamed("source", "named")
    if rates.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS:
        named = F.broadcast(named)
    return rows.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")


def document_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(id, source, size) of every document, stored, so that texts are read once."""
    checkpoint_root(docs.sparkSession)
    return docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")).checkpoint()


def mixed(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    ``weights`` (source, weight) names every source, each once; without it, weights are cyclic.
    """
    sizes = document_sizes(docs, key, text, source)
    rates = source_rates(sizes, weights or cyclic_weights(sizes))
    drawn = with_rates(boxed(docs, id=key, source=source), rates)
    times = copies(F.col("rate"), F.col("seed"), "id").cast("int")
    return unboxed(drawn.select("row", F.explode(F.array_repeat(F.lit(1), times))))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored document: its words, its source's words and target, and the words that the mix takes from it."""
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    drawn = with_rates(sizes, source_rates(sizes, cyclic_weights(sizes)))
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * copies(F.col("rate"), F.col("seed"), "id")).alias("taken"))
