"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the stage before it wrote, so a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslab.llm.jaccard import keep_one_of_each
from presslab.llm.packing import pack, word_tokenizer
from presslab.llm.pii import hide_personal_data
from presslab.llm.quality import keep_good_documents
from presslab.llm.suffix_dedup import remove_repeats
from presslab.session import scratch_path
from presslab.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return keep_good_documents(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of over 50 words that stand in several places."""
    return remove_repeats(docs, length=51, words=True)


def hide_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    return hide_personal_data(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training windows."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", hide_personal),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        kept = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
