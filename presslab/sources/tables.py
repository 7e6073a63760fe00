"""Declared schemas of the stored tables and a reader that applies them.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files).  Reading with the declared schema, rather than trusting whatever the
files carry, pins column types for every job and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The article record shared by the collection, the page extractor and the stream.
ARTICLE_FIELDS_DDL = (
    "title string, content string, category array<string>, img_count int, "
    "original_created_date string, formatted_created_date timestamp_ntz, discussion_count int"
)

SCHEMAS: dict[str, str] = {
    "articles": "article_id bigint, " + ARTICLE_FIELDS_DDL,
    "article_messages": "topic_partition int, msg_offset bigint, msg_ts timestamp_ntz, payload string",
    "web_pages": "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "movies": "movie_id bigint, name string, release_date string",
    "readings": (
        "station_id string, obs_date int, entry_type string, value double, "
        "m_flag string, q_flag string, s_flag string, obs_time string"
    ),
    "flights": (
        "flight_id bigint, Year int, Month int, DayofMonth int, DayOfWeek int, CRSDepTime int, "
        "CRSArrTime int, UniqueCarrier string, FlightNum int, CRSElapsedTime string, ArrDelay int, "
        "DepDelay int, Origin string, Dest string, Distance int, Cancelled int, CancellationCode string"
    ),
    "estates": (
        "No bigint, TransactionDate double, HouseAge double, DistanceToMRT double, "
        "NumberConvenienceStores int, Latitude double, Longitude double, PriceOfUnitArea double"
    ),
    "graph_nodes": (
        "node_id bigint, labels array<string>, name string, born int, sex string, "
        "title string, released int, tagline string"
    ),
    "graph_edges": (
        "edge_id bigint, src bigint, dst bigint, type string, earnings bigint, "
        "roles array<string>, count bigint"
    ),
    "hero_lines": "line string",
    "hero_names": "hero_id bigint, name string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
