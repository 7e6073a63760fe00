"""Removing long passages that repeat byte for byte, by sorting suffixes.

A suffix that starts at one of two equal passages of ``length`` bytes sorts next to the
other one, so neighbours in a suffix array show every repeat.  Sorting all suffixes of a
corpus would move many times its size; most of them need no sorting:

* every window of ``length`` bytes names an anchor near its start, chosen by content
  alone, so equal windows have equal anchors.  An anchor whose following ``length`` / 2
  bytes are unique in the corpus settles all its windows: none repeats;
* an anchor that occurs elsewhere with the same bytes around it, as far as its windows
  reach, settles them too: all repeat;
* the remaining windows lie around the ends of repeated passages.  They are sorted
  together with one of each group of equal surroundings.  Each of these suffixes is cut to two leading tokens, the names (64-bit hashes) of its first and second half.
  Sampled splitters range-partition them by these tokens, each partition sorts its own
  suffixes and compares neighbours, and the outermost suffixes of all partitions are
  compared across the boundaries.  A passage that a third of all documents share is
  spread over many partitions.

Matches never cross documents.  A null text counts as empty.  ``remove_repeats`` can also
measure passages in words: the same search then runs over the hashes of the words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslab.llm.frames import boxed, stored, unboxed
from presslab.llm.hashing import U64, mixed, running, running_words, stretch, word_hashes
from presslab.llm.membership import split_by_ids
from presslab.llm.tokens import spans
from presslab.session import checkpoint_root
from presslab.sources.tables import read_table

LENGTH = 400
GRAM = 16


def utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(U64).max, U64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def unit_sums(text: str | None, words: bool) -> np.ndarray:
    """Running sums over the bytes of a text, or over its words."""
    return running_words(word_hashes(utf8(text))[0]) if words else running(utf8(text))


def anchors(sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): each anchor with the range of windows that name it."""
    windows = len(sums) - length
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3
    reach = length // 2 + 1
    at = np.arange(windows + reach - 1)
    value = (mixed(stretch(sums, at, at + GRAM)) & ~U64(0xFFFFFFFF)) | at.astype(U64)
    chosen = (sliding_least(value, reach) & U64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return chosen[first], first, np.append(first[1:], windows) - 1


def described_anchors(text: str | None, length: int, words: bool = False) -> tuple[np.ndarray, ...]:
    """(lead, around, first, last) of each anchor: names of what follows it and of all its windows, and their range."""
    sums = unit_sums(text, words)
    at, first, last = anchors(sums, length)
    lead = mixed(stretch(sums, at, at + length // 2))
    around = mixed(stretch(sums, first, last + length) + mixed(((at - first) << 32) | (last - first)))
    return lead.view(np.int64), around.view(np.int64), first.astype(np.int32), last.astype(np.int32)


def suffix_tokens(text: str | None, ranges: list, length: int, words: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two leading tokens of every suffix that starts in one of the ranges, and where it starts."""
    sums = unit_sums(text, words)
    first, last = np.array([(r["first"], r["last"]) for r in ranges], np.int64).T
    at = spans(first, last - first + 1)
    half = length // 2
    return (mixed(stretch(sums, at, at + half)).view(np.int64),
            mixed(stretch(sums, at + half, at + length)).view(np.int64), at.astype(np.int32))


def equal_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sorted suffixes, those equal to a neighbour, and the partition's outermost two (``edge``)."""
    held, opening = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        same = (rows["token"].values[1:] == rows["token"].values[:-1]) & (rows["next"].values[1:] == rows["next"].values[:-1])
        start = np.append(held["repeats"].values if held is not None else False, same)
        repeats = start | np.append(same, False)
        rows = rows.assign(repeats=repeats, edge=False)
        if opening:
            rows.loc[0, "edge"], opening = True, False
        if held is not None and held["edge"].iloc[0]:
            rows.loc[0, "edge"] = True
        out = rows.iloc[:-1]
        out = out[out["repeats"] | out["edge"]]
        # Only the outermost suffixes are compared again, so only they keep their names.
        yield out.assign(token=out["token"].where(out["edge"], 0), next=out["next"].where(out["edge"], 0))
        held = rows.iloc[-1:]
    if held is not None:
        yield held.assign(edge=True)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   words: bool = False) -> DataFrame:
    """(id, spans): per document, the ranges (start, end) of bytes, or of words, covered by repeats; they may overlap."""
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = [described_anchors(t, length, words) for t in batch["text"]]
                columns = dict(zip(("lead", "around", "first", "last"), map(np.concatenate, zip(*found))))
                yield pd.DataFrame(columns).assign(id=np.repeat(batch["id"].values, [len(f[0]) for f in found]))

    every = source.mapInPandas(find_anchors, f"lead long, around long, first int, last int, id {kind}")
    # Stored on its own, so that Spark may split a lead that many anchors share.
    leads = every.groupBy("lead").count().where("count > 1").select("lead").checkpoint()
    likely = stored(every.join(leads, "lead", "left_semi"), "repeated-anchors")
    # Stored too: the join below can then split surroundings that a third of all anchors share.
    classes = stored(likely.groupBy("lead", "around").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "first", "last")).alias("one")), "anchor-classes")
    whole = (likely.join(classes.where("copies > 1").select("lead", "around"), ["lead", "around"], "left_semi")
             .select("id", "first", F.col("last").alias("final")))
    contested = classes.groupBy("lead").count().where("count > 1").select("lead")
    open_ranges = (classes.join(contested, "lead", "left_semi").select("one.*").groupBy("id")
                   .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    open_ranges = stored(open_ranges, "open-ranges")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def together(ids, found) -> pd.DataFrame:
            token, following, at = map(np.concatenate, zip(*found))
            return pd.DataFrame({"token": token, "next": following, "at": at, "id": np.repeat(ids, [len(f[2]) for f in found])})

        ids, found, held = [], [], 0
        for batch in batches:
            for i, t, ranges in zip(batch["id"], batch["text"], batch["ranges"]):
                ids.append(i)
                found.append(suffix_tokens(t, ranges, length, words))
                held += len(found[-1][2])
                if held > 1 << 20:
                    yield together(ids, found)
                    ids, found, held = [], [], 0
        if ids:
            yield together(ids, found)

    concerned, _ = split_by_ids(source, open_ranges)
    suffixes = concerned.join(open_ranges, "id").mapInPandas(cut, f"token long, next long, at int, id {kind}")
    order = ["token", "next", "id", "at"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = stored(suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                      .mapInPandas(equal_neighbours, f"token long, next long, at int, id {kind}, repeats boolean, edge boolean"), "equal-suffixes")
    edges = compared.where("edge")
    across = edges.groupBy("token", "next").count().where("count > 1")
    met = edges.where("not repeats").join(across, ["token", "next"], "left_semi")
    single = compared.where("repeats").select("id", "at").unionByName(met.select("id", "at"))
    found = whole.unionByName(single.select("id", F.col("at").alias("first"), F.col("at").alias("final")))
    return found.groupBy("id").agg(F.collect_list(F.struct(F.col("first").alias("start"), (F.col("final") + length).alias("end"))).alias("spans"))


def covered_bytes(size: int, ranges) -> np.ndarray:
    """Which bytes of a text the ranges cover."""
    depth = np.zeros(size + 1, np.int32)
    if ranges is not None and len(ranges):
        start, end = np.array([(r["start"], r["end"]) for r in ranges], np.int64).T
        np.add.at(depth, start, 1)
        np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def without_words(data: np.ndarray, ranges) -> np.ndarray:
    """The bytes of a text without the words that the ranges cover and the white space after them."""
    _, starts, ends = word_hashes(data)
    gone = covered_bytes(len(starts), ranges)
    until = np.append(starts[1:], ends[-1:])
    return data[~covered_bytes(len(data), [{"start": a, "end": b} for a, b in zip(starts[gone], until[gone])])]


def removal_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: its bytes, how many go in how many runs, a digest of what stays, and the text that stays.

    Characters of which a part goes are left out of the text, not of the digest.  Only
    documents with repeats are moved and cut; the others are read once more where they lie.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t, ranges in zip(batch["text"], batch["spans"]):
                data = utf8(t)
                gone = covered_bytes(len(data), ranges)
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                             hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]).assign(id=batch["id"].values)

    source = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    repeats = stored(repeated_spans(docs, key, text, length), "repeats")
    concerned, others = split_by_ids(source, repeats)
    cut = concerned.join(repeats, "id", "left").mapInPandas(digested, f"id {kind}, {columns}")
    whole = others.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                          F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), "text")
    return whole.unionByName(cut).withColumnRenamed("id", key)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passages of 400 bytes or more that occur twice take from each stored document."""
    return removal_digests(read_table(spark, data_dir, "documents"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   size: str | None = "n_chars", words: bool = False) -> DataFrame:
    """``docs`` without repeated passages of ``length`` bytes, or words, or more; a character cut in two goes as well.

    Where ``docs`` has the column ``size``, it takes the new number of characters.
    """
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        data = [utf8(t) for t in texts]
        kept = [without_words(d, r) if words else d[~covered_bytes(len(d), r)] for d, r in zip(data, spans)]
        return pd.Series([k.tobytes().decode("utf-8", "ignore") for k in kept], dtype=object)

    def renewed(rows: DataFrame, new: Column) -> DataFrame:
        made = rows.withColumn("new", new)
        values = {text: F.col("new")}
        if size in docs.columns:
            values[size] = F.length("new").cast(docs.schema[size].dataType)
        return unboxed(made, **values)

    repeats = stored(repeated_spans(docs, key, text, length, words), "repeats")
    concerned, others = split_by_ids(boxed(docs, id=key, text=text), repeats)
    matched = concerned.join(repeats, "id", "left")
    return renewed(others, F.col("text")).unionByName(
        renewed(matched, F.when(F.col("spans").isNull(), F.col("text")).otherwise(cleaned("text", "spans"))))
