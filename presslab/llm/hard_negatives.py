"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors become whole numbers, so scores are exact and ties are real ties.  Anchors and
candidates are dealt into groups of bounded size, and each pair of groups is one tile: the
matrix of its inner products comes from Strassen's recursion over 64-bit integers, with
zero rows and columns where a side is odd.  Two passes read the tiles:

* tiles of equal labels give each anchor its best positives;
* tiles of all rows give, for each anchor and positive, the best rows of other labels
  whose score lies within a window below the positive's score.

Each tile keeps only the few best entries per anchor, or per window, and Spark merges these
lists by rank, cutting them in each task before they are moved.  A label held by a third of
all rows is spread over as many tiles as its size asks for.

Rows with a null label or vector, or with a null or non-finite component, take no part.
Shorter vectors count as ending in zeros.  Of rows with the same id, the one with the
smallest label, then vector, takes part.  Scores of 2^62 or more raise an error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslab.session import checkpoint_root

POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95
SCALE = 256
ANCHORS, CANDIDATES = 1024, 4096  # rows of a tile, on average
LEAF = 32


def leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for int64; in floating point, which is much faster, where that is exact."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """a @ b for int64 matrices with seven products of half the size instead of eight."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    out = np.zeros((2 * i, 2 * k), np.int64)
    c11, c12, c21, c22 = out[:i, :k], out[:i, k:], out[i:, :k], out[i:, k:]
    for left, right, plus, minus in (
            (a11 + a22, b11 + b22, (c11, c22), ()), (a21 + a22, b11, (c21,), (c22,)), (a11, b12 - b22, (c12, c22), ()),
            (a22, b21 - b11, (c11, c21), ()), (a11 + a12, b22, (c12,), (c11,)), (a21 - a11, b11 + b12, (c22,), ()),
            (a12 - a22, b21 + b22, (c11,), ())):
        product = strassen(left, right, leaf)
        for quarter in plus:
            quarter += product
        for quarter in minus:
            quarter -= product
    return out[:rows, :columns]


def tile_scores(anchors: pd.Series, candidates: pd.Series) -> np.ndarray:
    """Inner products of all anchors with all candidates."""
    width = max(anchors.map(len).max(), candidates.map(len).max())
    a, b = (np.array([np.pad(v, (0, width - len(v))) for v in side], np.int64).reshape(len(side), width) for side in (anchors, candidates))
    if width and int(np.abs(a).max()) * int(np.abs(b).max()) * width >= 1 << 62:
        raise OverflowError("scores of these vectors do not fit in 64 bits")
    return strassen(a, np.ascontiguousarray(b.T))


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, smaller ids first among equals."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def whole_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, with components floor(scale * x)."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    used = kept.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    return used.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("id", "row.*").checkpoint()


def groups(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def tiles(anchors: DataFrame, candidates: DataFrame, by: list[str], choose, schema: str) -> DataFrame:
    """``choose(anchors, candidates)`` for every pair of groups; rows meet where the columns ``by`` agree.

    Every row belongs to one group of its side and is sent once to each group of the other side.
    """
    down, across = groups(anchors.count(), ANCHORS), groups(candidates.count(), CANDIDATES)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", own(down).alias("down"), each(across).alias("across"))
    # Columns of their own: where both sides come from one table, Spark drops those of one side once a caller selects fewer results.
    own_columns = [F.col(c).alias(c) for c in candidates.columns]
    right = candidates.select(*own_columns, own(across).alias("across"), each(down).alias("down"))
    place = [*by, "down", "across"]
    return left.groupBy(*place).cogroup(right.groupBy(*place)).applyInPandas(choose, schema)


def merged(found: DataFrame, by: list[str], score: str, other: str, count: int) -> DataFrame:
    """The best ``count`` rows of each group, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def best_positives(anchors: DataFrame, candidates: DataFrame, count: int, kind: str) -> DataFrame:
    """(anchor_id, positive_id, positive_score): the best other rows of each anchor's label."""
    columns = ["anchor_id", "positive_id", "positive_score"]

    def choose(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            ids = right["id"].values
            for anchor, scores in zip(left["id"], tile_scores(left["vector"], right["vector"])):
                others = np.flatnonzero(ids != anchor)
                chosen = others[best(scores[others], ids[others], count)]
                out += [(anchor, ids[i], scores[i]) for i in chosen]
        return pd.DataFrame(out, columns=columns)

    found = tiles(anchors, candidates, ["label"], choose, f"anchor_id {kind}, positive_id {kind}, positive_score long")
    return merged(found, ["anchor_id"], "positive_score", "positive_id", count).drop("rank")


def best_in_windows(anchors: DataFrame, candidates: DataFrame, count: int, least: int, most: int, kind: str) -> DataFrame:
    """The best rows of other labels within the window of each (anchor, positive).

    ``anchors`` carry their ``positives``, an array of (positive_id, positive_score).
    """
    columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def choose(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            ids, labels = right["id"].values, right["label"].values
            for anchor, label, positives, scores in zip(left["id"], left["label"], left["positives"], tile_scores(left["vector"], right["vector"])):
                windows = [(p["positive_id"], p["positive_score"], -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in positives]
                near = np.flatnonzero((scores >= min(w[2] for w in windows)) & (scores <= max(w[3] for w in windows)) & (labels != label))
                for positive, score, low, high in windows:
                    inside = near[(scores[near] >= low) & (scores[near] <= high)]
                    out += [(anchor, positive, ids[i], score, scores[i]) for i in inside[best(scores[inside], ids[inside], count)]]
        return pd.DataFrame(out, columns=columns)

    found = tiles(anchors, candidates, [], choose, f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score long, negative_score long")
    return merged(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", count)


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                   most_percent: int = MOST_PERCENT, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` is a condition on the column ``id``.  For each anchor and each of its best
    ``positives``, the first ``negatives`` rows of other labels that score between
    ``least_percent`` and ``most_percent`` of the positive's score.
    """
    checkpoint_root(rows.sparkSession)
    kind = rows.schema[key].dataType.simpleString()
    used = whole_vectors(rows, key, vector, label, scale)
    anchors = used.where(is_anchor)
    found = best_positives(anchors, used, positives, kind)
    lists = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    armed = anchors.join(lists, F.col("id") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    return best_in_windows(armed, used, negatives, least_percent, most_percent, kind).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
