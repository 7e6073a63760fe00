"""Resolving "not modified" captures of a web archive.

A crawler that hears 304 Not Modified stores a revisit without content.  Its content is
that of the latest earlier full response for the same address.  Addresses are compared in
canonical form.  The revisit counts as resolved when its validators (ETag, Last-Modified)
agree with that response; its headers then update those of the response, apart from the
ones that describe the stored bytes.

Captures of one address are looked at day by day, and each day starts from the last
response of the days before, so no task holds the whole history of a busy address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FULL, NOT_MODIFIED = 200, 304
# Headers that describe the stored bytes; those of a revisit never replace them.
ABOUT_THE_BYTES = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                   "keep-alive", "proxy-authenticate", "trailer", "transfer-encoding", "upgrade")
# Query parameters that name where a visitor came from.
TRACKING = r"^(?:utm_[a-z]+|ref|fbclid|gclid)(?:=|$)"


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.`` or ``m.``, default port, fragment and tracking parameters.

    Host names are lower-cased and query parameters sorted.  Null for a null address.
    """
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    name = F.regexp_replace(F.lower(host), r"^(?:www|m)\.|:(?:80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(F.substring(bare, F.length(host) + 1, F.length(bare)), r"^[^?]*", 0), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(name, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(F.lit("")))


def lower_names(headers: Column) -> Column:
    """Headers as (name, value) entries with lower-case names; none for null."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))


def header(entries: Column, name: str) -> Column:
    return F.get(F.filter(entries, lambda e: e["name"] == name), F.lit(0))["value"]


def latest_response(captures: DataFrame) -> DataFrame:
    """(capture_id, response_id) for every revisit; null where no full response came before.

    Equal times follow ``capture_id``.
    """
    mark = F.struct("at", "capture_id")
    seen = captures.select("address", "at", "capture_id", "status", F.to_date("at").alias("day")).where("address is not null and at is not null")
    seen = seen.withColumn("full", F.when(F.col("status") == FULL, mark))
    earlier = Window.partitionBy("address", "day").orderBy("at", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    days = seen.groupBy("address", "day").agg(F.max("full").alias("last"))
    before = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("address", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    found = seen.withColumn("today", F.last("full", ignorenulls=True).over(earlier)).where(F.col("status") == NOT_MODIFIED)
    return found.join(carried, ["address", "day"]).select("capture_id", F.coalesce("today", "carried")["capture_id"].alias("response_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit with the response it stands for.

    ``captures`` has ``capture_id`` (unique), ``url``, ``at``, ``status``, ``headers`` and
    ``digest`` (of the content, null for revisits).  ``outcome`` is ``resolved``,
    ``changed`` (a validator disagrees) or ``missing`` (no earlier response); only resolved
    revisits get a digest and merged headers.
    """
    known = captures.withColumn("address", canonical_url(F.col("url")))
    full = known.where(F.col("status") == FULL).select(F.col("capture_id").alias("response_id"), F.col("digest").alias("content"),
                                                       lower_names(F.col("headers")).alias("stored"))
    revisits = known.where(F.col("status") == NOT_MODIFIED).select("capture_id", "url", "address", "at", lower_names(F.col("headers")).alias("sent"))
    joined = revisits.join(latest_response(known), "capture_id", "left").join(full, "response_id", "left")
    # A weak validator (W/"...") agrees with a strong one of the same value.
    said = lambda side, name: F.regexp_replace(header(F.col(side), name), "^W/", "")
    agrees = [said("sent", v).isNull() | said("sent", v).eqNullSafe(said("stored", v)) for v in ("etag", "last-modified")]
    outcome = F.when(F.col("response_id").isNull(), "missing").when(agrees[0] & agrees[1], "resolved").otherwise("changed")
    new = F.filter("sent", lambda e: ~e["name"].isin(*ABOUT_THE_BYTES))
    kept = F.filter("stored", lambda e: ~F.exists(new, lambda n: n["name"] == e["name"]))
    merged = F.array_sort(F.array_distinct(F.concat(kept, new)))
    resolved = joined.withColumn("outcome", outcome)
    good = F.col("outcome") == "resolved"
    return resolved.select("capture_id", "url", "address", "at", "response_id", "outcome",
                           F.when(good, F.col("content")).alias("digest"), F.when(good, merged).alias("headers"))
