"""Finding words that repeat with a fixed period, such as loops of a text generator.

A run is a stretch of words in which words ``period`` apart are equal.  Every run of at
least four periods holds squares (a stretch followed by itself), and squares are caught
as words arrive:

* each completed block of 1, 2, 4, ... words becomes a catcher that waits for its words to
  come again, at a distance of about two to four block lengths;
* each appended word ends one suffix of every block length, which is compared with the two
  catchers whose distance fits;
* catchers in a row that meet their words at the same distance have caught overlapping
  squares, which merge into one run.  The run is then extended, word by word, both ways.

A comparison needs nothing but the words up to the appended one, so those of many appended
words are made at once.  A text of n words costs O(n log n).  Texts are joined into one
sequence with a word of its own after each, so no square reaches across; longer texts come
first, since long blocks concern only them.

Null texts and texts without words have no runs and an empty collapsed text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslab.llm.hashing import BASE, mixed

LEAST_WORDS, LEAST_PERIODS = 6, 4
HELD_WORDS = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def equal_until(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """The first place from ``at`` on, in the direction of ``step``, whose word differs from the one ``period`` later."""
    width = 64
    while True:
        stop = min(max(at + step * width, -1), len(codes) - period)
        places = np.arange(at, stop, step)
        differ = codes[places] != codes[places + period]
        if differ.any():
            return int(places[differ.argmax()])
        if stop in (-1, len(codes) - period):
            return stop
        at, width = stop, 2 * width


def caught_squares(codes: np.ndarray, sizes: np.ndarray, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(start, period, end) of stretches in which catchers in a row met their words, shorter periods first.

    ``sizes`` are the lengths of the texts in ``codes``, falling.
    """
    ends = np.cumsum(sizes)
    names, factor, block = mixed(codes), np.array([BASE]), 1
    while len(sizes) and periods * (2 * block - 1) <= sizes[0]:
        concerned = ends[np.searchsorted(-sizes, -periods * (2 * block - 1), "right") - 1]
        names = names[:concerned]
        catchers = np.repeat(names[::block], block)
        for back in (2, 3):  # distances from back * block - 1 on, one for each place in a block
            nearest = back * block - 1
            met = names[nearest:] == catchers[:max(0, len(names) - nearest)]
            in_a_row = max(1, ((periods - 1) * nearest - block + 1) // block)
            found = met[:max(0, len(met) - (in_a_row - 1) * block)].copy()
            for later in range(1, in_a_row):
                found &= met[later * block:later * block + len(found)]
            place = np.flatnonzero(found)
            place = place[(place < block) | ~found[np.maximum(place - block, 0)]]
            period = place % block + nearest
            start = place - place % block
            yield start, period, start + in_a_row * block + period
        names = names[:-block] * factor + names[block:] if len(names) > block else names[:0]
        factor, block = factor * factor, 2 * block


def runs_of(codes: np.ndarray, sizes: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``least`` words and ``periods`` (4 or more) periods, by start, then period."""
    runs, starts, reach = [], np.zeros(1, np.int64), np.zeros(1, np.int64)
    for start, period, end in caught_squares(codes, sizes, periods):
        # A stretch inside a known run only repeats that run's period several times.
        new = reach[np.searchsorted(starts, start, "right") - 1] < end
        for a, p in zip(start[new].tolist(), period[new].tolist()):
            first, last = equal_until(codes, a, p, -1) + 1, equal_until(codes, a, p, 1) + p
            if last - first >= periods * p:
                runs.append((first, last - first, p))
        if new.any() and runs:
            known = np.array(sorted(runs), np.int64)
            starts = np.append(0, known[:, 0])
            reach = np.append(0, np.maximum.accumulate(known[:, 0] + known[:, 1]))
    return np.array(sorted(r for r in runs if r[1] >= least), np.int64).reshape(-1, 3)


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by spaces, without what each run repeats after its first period."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, np.cumsum(depth[:-1]) == 0)
    return b" ".join(words).decode()


def searched(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given its words."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    codes = {w: i for i, w in enumerate(set().union(*texts))}
    sizes = np.array([len(texts[i]) + 1 for i in order], np.int64)
    ends = np.cumsum(sizes)
    stream = np.empty(int(ends[-1]), np.int64)
    between = np.zeros(len(stream), bool)
    between[ends - 1] = True
    stream[~between] = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts[i] for i in order)), np.int64, len(stream) - len(texts))
    stream[ends - 1] = len(codes) + np.arange(len(texts))
    runs = runs_of(stream, sizes)
    owner = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= (ends - sizes)[owner]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    found = [runs[:0]] * len(texts)
    for k in np.unique(owner).tolist():
        found[order[k]] = runs[bounds[k]:bounds[k + 1]]
    return found


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed) for each row: its runs by start, then period, and its words without their repeats.

    Words are separated by ASCII white space.  A row that occurs twice is searched twice.
    """
    kind = docs.schema[key].dataType.simpleString()

    def found(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        runs = searched(texts)
        return pd.DataFrame({
            "id": ids, "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r.tolist()] for r in runs],
            "collapsed": [collapsed(w, r) for w, r in zip(texts, runs)]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for i, t in zip(batch["id"], batch["text"]):
                ids.append(i)
                texts.append((t or "").encode().split())
                held += len(texts[-1])
                if held >= HELD_WORDS:
                    yield found(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield found(ids, texts)

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(search, f"id {kind}, runs {RUNS}, collapsed string")
    return rows.withColumnRenamed("id", key)


def longest(runs: Column) -> Column:
    """The run with the most words; the earliest, then the one of the shortest period, among equals."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return F.when(best.isNotNull(), F.struct((-best.start).alias("start"), best.length.alias("length"), (-best.period).alias("period")))


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the number of its runs, its longest run, and digests of all runs and of the collapsed text."""
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))))
    most = F.col("most")
    return periodic_runs(docs, key, text).withColumn("most", longest(F.col("runs"))).select(
        key, F.size("runs").cast("long").alias("n_runs"), most.start.alias("start"), most.length.alias("length"), most.period.alias("period"),
        F.floor(1000 * most.length / most.period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
