"""Positions against a brute-force numbering, on invented rows with ties, hot keys and gaps."""

import datetime as dt
import random

from pyspark.sql import functions as F

from presslab.operators.ordering import global_position, position_within


def _rows(n, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    out = []
    for i in range(n):
        # A third of the rows share one timestamp; ids have gaps.
        t = base if i % 3 == 0 else base + dt.timedelta(seconds=rnd.randint(0, 5000))
        out.append((i * 7 + rnd.randint(0, 3) * 100000, t, rnd.choice([1, 1, 1, 2, 3, 4])))
    return out


def test_global_position_matches_sorted_order(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, g bigint").dropDuplicates(["id"])
    got = {r["id"]: r["position"] for r in global_position(df, ["ts", "id"], ranges=7).collect()}
    ordered = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_global_position_is_stable_across_actions(spark):
    df = spark.createDataFrame(_rows(2000), "id bigint, ts timestamp_ntz, g bigint").dropDuplicates(["id"])
    pos = global_position(df, ["id"], ranges=5)
    assert pos.where(F.col("position") > 1000).count() == df.count() - 1000
    assert sorted(r[0] for r in pos.orderBy("position").limit(3).select("position").collect()) == [1, 2, 3]


def test_position_within_matches_row_number(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, g bigint").dropDuplicates(["id"])
    got = {r["id"]: r["n"] for r in position_within(df, ["g"], "id", name="n", chunk_size=64).collect()}
    want = {}
    for g in {r[2] for r in rows}:
        ids = sorted({r[0] for r in rows if r[2] == g})
        want.update({i: k + 1 for k, i in enumerate(ids)})
    assert got == want


def test_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert global_position(df, ["id"]).count() == 0
