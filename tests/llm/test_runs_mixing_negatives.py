"""Periodic runs, source mixing and hard negatives against plain versions, on rows made up here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from presslab.llm import hard_negatives, mixing, periodic_runs

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_runs(words):
    """All runs by trying every period, shorter ones first."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
                if length >= max(6, 4 * period) and not inside:
                    found.append((start, length, period))
                start = None
    return sorted(found)


def loops(rng):
    """A text that repeats short phrases a few times each."""
    phrases = ([f"w{rng.randrange(3)}" for _ in range(rng.randint(1, 9))] * rng.randint(1, 9) for _ in range(rng.randint(0, 6)))
    return sum(phrases, [])


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        texts = [loops(rng) for _ in range(rng.randint(1, 8))]
        found = periodic_runs.searched([[w.encode() for w in t] for t in texts])
        assert [[tuple(r) for r in f.tolist()] for f in found] == [plain_runs(t) for t in texts]


def test_run_rows_and_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "x " * 5, "x\t" * 6, "a b " * 4 + "a c", "é\xa0é " * 7, "1 2 3 " * 30000, " ".join(loops(rng)), "x " * 6, "y " * 3]
    docs = spark.createDataFrame([(i % 11, t, "runs") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in periodic_runs.periodic_runs(docs).collect()}
    want = {}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        runs = [(0, 90000, 3)] if i == 8 else plain_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        want[i % 11, " ".join(w for k, w in enumerate(words) if k not in gone)] = runs
    assert rows == want
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(docs.where("doc_id in (3, 6, 8)")).collect()}
    assert [digests[6][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 0, 9, 2, 4500]
    assert digests[3]["n_runs"] == 0 and digests[3]["length"] is None and digests[8]["exponent_milli"] == 30_000_000


def test_targets_share_what_capped_sources_leave(spark):
    totals = spark.createDataFrame([("a", 1, 1000), ("b", 2, 10), ("c", 3, 100), (None, 1, 0)], "source string, weight long, source_size long")
    found = {r["source"]: r["target"] for r in mixing.targets(totals).collect()}
    assert found == {"a": 780.0, "b": 30.0, "c": 300.0, None: 0.0}


def test_mixed_rows_come_near_the_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["hot", "hot", "hot", "b", "\U0001F600", "￮", None]), "seen") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(3000, None, "b", "seen")], "doc_id long, text string, source string, rate string").repartition(5)
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()}
    size = {i: t.count("w") for i, t, _, _ in rows}
    order = ["b", "hot", "￮", "\U0001F600", None]  # by code point
    own = [sum(size[i] for i, _, s, _ in rows if s == source) for source in order]
    target, free = [0.0] * 5, set(range(5))
    while True:  # cap the sources above three times their words, share the rest again
        left = sum(own) - sum(target[k] for k in range(5) if k not in free)
        share = {k: left * (k % 3 + 1) / sum(j % 3 + 1 for j in free) for k in free}
        over = {k for k in free if share[k] > 3 * own[k]}
        for k in free:
            target[k] = 3.0 * own[k] if k in over else share[k]
        if not over:
            break
        free -= over
    for source, wanted in zip(order, target):
        taken = sum(size[i] * counts.get(i, 0) for i, _, s, _ in rows if s == source)
        assert abs(taken - wanted) < 0.02 * wanted
    assert max(counts.values()) <= 3
    again = {r["doc_id"]: r["count"] for r in mixing.mixed(docs.repartition(2)).groupBy("doc_id").count().collect()}
    assert again == counts


def test_recursive_products_are_exact():
    rng = np.random.default_rng(4)
    for top in (9, 1 << 27):
        for _ in range(20):
            a, b, c = rng.integers(1, 40, 3)
            left, right = rng.integers(-top, top, (a, b)), rng.integers(-top, top, (b, c))
            assert (hard_negatives.strassen(left, right, 3) == left @ right).all()


@pytest.mark.parametrize("sizes", [(1024, 4096), (3, 16)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "ANCHORS", sizes[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATES", sizes[1])
    rng = random.Random(5)
    vectors = [[rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(6)] for _ in range(150)]
    odd = [(150, [float("nan")] * 6, 1), (151, [float("inf")] * 6, 1), (152, [1.0, None], 1), (153, None, 1), (154, vectors[0], None), (155, [], 1), (156, [1.0], 0)]
    rows = [(i, v, 0 if i % 3 == 0 else rng.randrange(4)) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows + rows[:9], "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("other"))
    used = {i: ([int(np.floor(256 * x)) for x in v] + [0] * (6 - len(v)), y) for i, v, y in rows[:150] + odd[-2:]}
    want = []
    for a in (i for i in used if i % 10 == 0):
        score = {i: int(np.dot(v, used[a][0])) for i, (v, _) in used.items()}
        order = sorted(used, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and used[i][1] == used[a][1]][:5]:
            near = [i for i in order if used[i][1] != used[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:3])]
    found = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_hard_negatives_can_be_counted(spark):
    rows = spark.createDataFrame([(i, [1.0, i / 20], i % 2) for i in range(20)], "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(rows, F.col("id") % 5 == 0)
    assert found.count() == len(found.collect()) > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert periodic_runs.run_digests(docs).count() == mixing.mixed(docs).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.col("id") > 0).count() == 0
