"""Near-duplicate documents: an exact Jaccard join over word n-grams.

A document is the set of its distinct n-grams, as hashes in rising order.  Equal sets are
joined first, and only one of them goes on.  Two sets that share most of their members
also share most of their smallest hashes, in the same order, so each set is listed under
every run of four neighbours among its ``PREFIX`` smallest.  At a similarity of 0.85 a pair
misses all common runs with a chance below one in 10^10; short sets cannot miss.

Lists overlap, so each list belongs to its best-connected set, the leader, and the sets of
all lists of one leader are compared together.  The set relations save most of the work:

* the leader's overlaps are counted first, and every set that links to it needs no further
  comparison with the others that do, because they are in one component already;
* for the rest, one walk over the index lists of a set's members gives its overlap with
  all other sets at once.  Sets are numbered by size, so each list is entered at the first
  set that is large enough and left at the last that is small enough;
* the overlaps of a set that links to it follow from these: the lists of members that only
  the first set has are taken off, those of members that only the second has are added.

Large groups are cut into blocks that meet pairwise, so memory does not grow with a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.llm.components import components
from presslab.llm.hashing import U64, in_row, word_hashes
from presslab.llm.tokens import spans
from presslab.session import checkpoint_root
from presslab.sources.tables import read_table

PREFIX, RUN = 80, 4
BLOCK = 2000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingles(text: str | None, n: int) -> np.ndarray:
    """The distinct n-grams of a text as rising hashes; a shorter text counts as one n-gram."""
    words, _, _ = word_hashes(LOWER[np.frombuffer((text or "").encode(), np.uint8)])
    return np.unique(in_row(words, min(n, len(words)))) if len(words) else np.zeros(0, U64)


def list_keys(members: np.ndarray) -> np.ndarray:
    """The index lists of a set.

    Similar sets under 16 members may only have runs of three in common, and one of four
    members and one of five only runs of two.
    """
    smallest = members[:PREFIX]
    runs = [in_row(smallest, RUN)] if len(members) >= RUN else []
    if 4 <= len(members) < 16:
        runs.append(in_row(smallest, RUN - 1))
    if 4 <= len(members) <= 5:
        runs.append(in_row(smallest, RUN - 2))
    return np.concatenate([np.zeros(0, U64), *runs])


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect the same sets as all pairs with at least ``percent`` similarity.

    The first set is the leader.
    """
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    ranked = [sets[i] for i in by_size]
    sizes = np.fromiter(map(len, ranked), np.int64, len(ranked))
    members, value = np.unique(np.concatenate(ranked), return_inverse=True)
    # One sorted array holds all index lists; an entry is the number of the list and the set.
    lists = np.sort(value * len(ranked) + np.repeat(np.arange(len(ranked)), sizes))
    group = np.arange(len(ranked))
    links = []

    def listed(values: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the values each set has, for the sets from ``low`` to ``high``."""
        start = np.searchsorted(members, values) * len(ranked)
        first, last = np.searchsorted(lists, start + low), np.searchsorted(lists, start + high)
        return np.bincount(lists[spans(first, last - first)] % len(ranked), minlength=len(ranked))

    def join(i: int, overlap: np.ndarray) -> np.ndarray:
        found = np.flatnonzero(overlap * 100 >= percent * (sizes + sizes[i] - overlap))
        for j in found[group[found] != group[i]]:
            if group[j] != group[i]:
                links.append((int(by_size[i]), int(by_size[j])))
                group[group == group[j]] = group[i]
        return found

    def answer(i: int) -> None:
        """Join a set to all that it links to, and those still waiting to theirs."""
        # Wide enough for the partners of every partner.
        low = int(np.searchsorted(sizes, sizes[i] * percent ** 2 // 10000))
        high = int(np.searchsorted(sizes, -(-sizes[i] * 10000 // percent ** 2), "right"))
        overlap = listed(ranked[i], low, high)
        waiting[i] = False
        for j in join(i, overlap):
            if waiting[j]:
                waiting[j] = False
                join(j, overlap - listed(np.setdiff1d(ranked[i], ranked[j], True), low, high) + listed(np.setdiff1d(ranked[j], ranked[i], True), low, high))

    leader = int(np.flatnonzero(by_size == 0)[0])
    waiting = np.zeros(len(ranked), bool)
    answer(leader)
    waiting = group != group[leader]
    for i in range(len(ranked)):
        if waiting[i]:
            answer(i)
    return links


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): documents linked, directly or not, at ``percent`` similarity or more.

    ``component_id`` is the smallest key of the component.  Null and wordless texts link to nothing.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t, n) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_shingles": [len(s) for s in found],
                                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found],
                                "lists": [list_keys(s).view(np.int64) for s in found]})

    sets = source.mapInPandas(described, f"id {kind}, n_shingles long, digest binary, lists array<long>").checkpoint()
    same = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"))
    firsts = sets.join(same, (sets["digest"] == same["digest"]) & (sets["id"] == same["first"]), "left_semi")

    entries = firsts.select("id", F.explode("lists").alias("list"))
    shared = entries.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = entries.join(shared, "list").checkpoint()
    weight = listed.groupBy("id").agg(F.sum("n").alias("weight"))
    leaders = listed.join(weight, "id").groupBy("list").agg(F.max(F.struct("weight", F.col("id").alias("leader"))).alias("top"))
    member = listed.join(leaders.select("list", "top.leader"), "list").select("leader", "id").distinct()

    blocks = member.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    placed = member.join(blocks, "leader").select("leader", "id", F.explode(meetings).alias("meeting"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "members": [shingles(t, n).tobytes() for t in batch["text"]]})

    wanted = source.join(member.select("id").distinct(), "id", "left_semi").mapInPandas(packed, f"id {kind}, members binary")

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(other=group["id"] != group["leader"]).sort_values(["other", "id"])
        ids = group["id"].tolist()
        found = linked([np.frombuffer(m, U64) for m in group["members"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"])

    links = placed.join(wanted, "id").groupBy("leader", "meeting").applyInPandas(compared, f"a {kind}, b {kind}")
    reached = components(links)
    of_set = same.join(reached, same["first"] == reached["id"], "left").select(
        "digest", F.coalesce("component_id", "first").alias("component_id"))
    return (sets.join(of_set, "digest", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all stored documents at a similarity of 0.85 over four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), n=4, percent=85)


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first document of each near-duplicate component."""
    first = similar_documents(docs, key, text).where(F.col(key) == F.col("component_id")).select(key)
    return docs.join(first, key, "left_semi").select(*docs.columns)
