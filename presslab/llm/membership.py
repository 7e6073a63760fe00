"""Telling most rows outside of a set of ids before they are moved.

The set becomes a Bloom filter of fixed size, held as a table of 64-bit words, so it can be
sent to every task whatever the size of the corpus.  Rows that it lets through may still be
outside; an exact join settles those.  Null ids are never let through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def place_of(key: str) -> tuple[Column, Column]:
    """The word and the bit that stand for an id."""
    draw = F.xxhash64(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(draw, F.lit(64)).cast("int"))
    return F.pmod(F.shiftright(draw, 6), F.lit(WORDS)), bit


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """``rows`` that may be among ``ids``, and rows that surely are not."""
    word, bit = place_of(key)
    words = ids.select(word.alias("word_"), bit.alias("bit_")).groupBy("word_").agg(F.bit_or("bit_").alias("bits_")).checkpoint()
    marked = rows.join(F.broadcast(words), (word == F.col("word_")) & F.col(key).isNotNull(), "left")  # WORDS rows at most
    inside = F.coalesce(F.col("bits_").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(inside).select(*rows.columns), marked.where(~inside).select(*rows.columns)
