"""Batch checks over the stored article topic.

Out-of-order detection compares each message with the previous taking-part
message of its topic partition in offset order.  A window partitioned by topic
partition alone would put a whole partition -- possibly a third of the topic --
into one task, so offsets are cut into fixed-size chunks: ``lag`` runs inside
each (partition, chunk), and the first row of a chunk takes its predecessor from
the last row of the nearest earlier non-empty chunk, found on the table of
chunk tails (one row per chunk).  Only late messages and the two ends of each
chunk leave the first pass, which is the only one that decodes the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.session import checkpoint_root
from presslab.sources.messages import DECODED_MESSAGES_CTE, decode_messages
from presslab.sources.tables import read_table

DATE = "formatted_created_date"


def out_of_order_articles(decoded: DataFrame, chunk_size: int = 1 << 20) -> DataFrame:
    rows = (decoded.where(F.col("valid") & F.col(DATE).isNotNull())
            .select("topic_partition", "msg_offset", "title", DATE,
                    F.floor(F.col("msg_offset") / chunk_size).alias("_chunk")))
    in_chunk = Window.partitionBy("topic_partition", "_chunk").orderBy("msg_offset")
    checkpoint_root(decoded.sparkSession)
    # Late articles and the ends of each chunk are few; storing them means decoding only once.
    kept = (rows.withColumns({"prev_date": F.lag(DATE).over(in_chunk), "_next": F.lead("msg_offset").over(in_chunk)})
            .where(F.col("prev_date").isNull() | F.col("_next").isNull() | (F.col(DATE) < F.col("prev_date"))).checkpoint())
    earlier = Window.partitionBy("topic_partition").orderBy("_chunk")
    tails = (kept.where(F.col("_next").isNull()).select("topic_partition", "_chunk", F.col(DATE).alias("_tail"))
             .withColumn("prev_tail", F.lag("_tail").over(earlier)).drop("_tail"))
    firsts = (kept.where(F.col("prev_date").isNull()).drop("prev_date")
              .join(tails, ["topic_partition", "_chunk"]).withColumnRenamed("prev_tail", "prev_date"))
    both = kept.where(F.col("prev_date").isNotNull()).unionByName(firsts)
    return (both.where(F.col(DATE) < F.col("prev_date"))
            .select("topic_partition", "msg_offset", "title", DATE, "prev_date"))


def out_of_order_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_of_order_articles(decode_messages(read_table(spark, data_dir, "article_messages")))


OUT_OF_ORDER_ARTICLES_SQL = DECODED_MESSAGES_CTE + """
, v AS (SELECT * FROM decoded WHERE valid AND formatted_created_date IS NOT NULL),
  l AS (SELECT *, lag(formatted_created_date) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS prev_date
        FROM v)
SELECT topic_partition, msg_offset, title, formatted_created_date, prev_date FROM l
WHERE formatted_created_date < prev_date
"""
