"""Article records as JSON files.

Writing: one UTF-8 JSON object per line (JSON Lines, the splittable layout),
non-ASCII characters written as themselves, timestamps as ISO-8601 local text
with microseconds, at most ``max_records`` rows per file, appended through
Spark's committed file output.

Reading: files may hold a JSON array of objects, JSON Lines, or indented objects
concatenated without separators, and records cut off in the middle; ``json_records``
finds the records.  Spark's ``from_json`` then applies the declared schema and flags
malformed records, which are kept and counted instead of dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.sources.json_records import json_record_texts
from presslab.sources.messages import text_kinds_ok
from presslab.sources.tables import SCHEMAS

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
ARTICLE_SCHEMA = SCHEMAS["articles"]


def write_articles_jsonl(df: DataFrame, path: str, max_records: int = 3600, mode: str = "append") -> None:
    (df.write.mode(mode).option("maxRecordsPerFile", max_records)
     .option("timestampNTZFormat", TS_FORMAT).option("encoding", "UTF-8")
     .option("ignoreNullFields", "false").json(path))


def read_articles_jsonl(spark: SparkSession, path: str, schema: str = ARTICLE_SCHEMA) -> DataFrame:
    """Splittable reader for JSON Lines written by :func:`write_articles_jsonl`."""
    return spark.read.schema(schema).option("timestampNTZFormat", TS_FORMAT).json(path)


def read_articles_json(spark: SparkSession, path: str, schema: str = ARTICLE_SCHEMA):
    """Read article JSON in any of the three layouts.

    Returns ``(records, rejects)``: well-formed records with the declared schema,
    and (path, record) of every malformed one.
    """
    names = [f.split()[0] for f in schema.split(", ")]
    parsed = json_record_texts(spark, path, names).withColumn("j", F.from_json(
        "record", schema + ", _corrupt string",
        {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "timestampNTZFormat": TS_FORMAT}))
    variant = F.try_parse_json("record")
    bad = (F.col("j").isNull() | F.col("j._corrupt").isNotNull() | ~F.trim("record").startswith("{")
           | variant.isNull() | ~text_kinds_ok(variant))
    records = parsed.where(~bad).select(*[F.col(f"j.{c}").alias(c) for c in names])
    rejects = parsed.where(bad).select("path", "record")
    return records, rejects


def load_articles(spark: SparkSession, path: str, report_dir: str) -> DataFrame:
    """The well-formed records at ``path``; malformed ones and their number per file go to ``report_dir``."""
    records, rejects = read_articles_json(spark, path)
    rejects.write.parquet(f"{report_dir}/rejects")
    spark.read.parquet(f"{report_dir}/rejects").groupBy("path").agg(F.count(F.lit(1)).alias("malformed")).write.parquet(f"{report_dir}/report")
    return records


def repair_article_store(spark: SparkSession, path: str, store_dir: str) -> DataFrame:
    """A new store of the whole records at ``path``; each row also tells how many records were lost.

    Whole records are written to ``store_dir``/articles, the rest of each broken one with
    its file to ``store_dir``/rejects.
    """
    write_articles_jsonl(load_articles(spark, path, store_dir), f"{store_dir}/articles")
    lost = spark.read.parquet(f"{store_dir}/rejects").agg(F.count(F.lit(1))).scalar()
    return read_articles_jsonl(spark, f"{store_dir}/articles").withColumn("lost_records", lost)


def export_articles(spark: SparkSession, articles: DataFrame, folder: str, max_records: int = 3600) -> DataFrame:
    """Append the collection to ``folder`` as JSON Lines and return the folder read back."""
    write_articles_jsonl(articles, folder, max_records=max_records, mode="append")
    return read_articles_jsonl(spark, folder)


def export_articles_json_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    from presslab.session import scratch_path
    from presslab.sources.tables import read_table
    return export_articles(spark, read_table(spark, data_dir, "articles"),
                           folder or scratch_path(spark, "article-export"))


# The export must give back exactly the collection's rows.
EXPORT_ARTICLES_JSON_SQL = "SELECT * FROM articles"
