"""The rating predictor against the mean rating, on ratings with a pattern and on very few."""

import pytest

from presslab.plans import rating_splits
from presslab.plans.rating_splits import read_set_files, write_set_files
from presslab.plans.recommend import cross_validation, similar_movies
from presslab.sources.tables import SCHEMAS


def test_predictor_beats_the_mean_rating(spark):
    # Invented ratings: even users like even movies; user 2**40 is beyond the factor model's id range.
    rows = [(n, u if u else 2**40, m, 5 if (u + m) % 2 == 0 else 1, n)
            for n, (m, u) in enumerate((m, u) for m in range(20) for u in range(20) if (m * u) % 7 != 3)]
    spread = [(r[0] * 37 % 1009, *r[1:]) for r in rows]
    folds = cross_validation(spark.createDataFrame(spread, SCHEMAS["ratings"])).collect()
    assert [f["fold"] for f in folds] == [1, 2, 3, 4, 5]
    assert all(f["base_rows"] + f["test_rows"] == len(rows) for f in folds)
    assert all(f["mae"] <= f["rmse"] < 0.8 * f["baseline_rmse"] for f in folds)
    assert folds[0]["mean_rmse"] == pytest.approx(sum(f["rmse"] for f in folds) / 5)


def test_folds_without_ratings_have_no_errors(spark):
    one = spark.createDataFrame([(1, 1, 1, 4, 0)], SCHEMAS["ratings"])
    assert [(f["base_rows"], f["test_rows"], f["rmse"]) for f in cross_validation(one).collect()] == \
        [(0, 1, None)] + [(1, 0, None)] * 4
    assert {f["mean_mae"] for f in cross_validation(one.limit(0)).collect()} == {None}


def test_slots_do_not_change_similar_movies(spark):
    rows = [(u * 50 + m, u, m, (u * m) % 5 + 1, 0) for u in range(12) for m in range(30)]
    ratings = spark.createDataFrame(rows, SCHEMAS["ratings"])
    movies = spark.createDataFrame([(m, f"m{m}", None) for m in range(29)], SCHEMAS["movies"])
    one, many = (sorted(similar_movies(ratings, movies, slot_size=s).collect()) for s in (1000, 4))
    assert one == many and one


def test_unsorted_set_is_reported(spark, tmp_dir):
    folder = f"{tmp_dir}/sets"
    spark.createDataFrame([("u1.base", "2\t1\t3\t0"), ("u1.base", "1\t1\t3\t0")], "set_name string, value string") \
        .coalesce(1).write.partitionBy("set_name").text(folder)
    with pytest.raises(ValueError, match="u1.base"):
        read_set_files(spark, folder)


def test_sets_move_each_rating_once(spark, tmp_dir, monkeypatch):
    rows = [(n, n % 7, n * 5 % 11, n % 5 + 1, n) for n in range(90)]
    tested = rating_splits.tested_splits(spark.createDataFrame(rows, SCHEMAS["ratings"]))
    moved, by_range = [], type(tested).repartitionByRange
    monkeypatch.setattr(type(tested), "repartitionByRange", lambda rows, *by: moved.append(rows.count()) or by_range(rows, *by))
    write_set_files(tested, f"{tmp_dir}/sets")
    assert moved == [90]
    lines = read_set_files(spark, f"{tmp_dir}/sets").collect()
    for split in ("u1", "u5", "ua", "ub"):
        assert sorted(tuple(r)[2:] for r in lines if r["set_name"].startswith(split)) == sorted(r[1:] for r in rows)
    for name in {r["set_name"] for r in lines}:
        own = sorted((tuple(r)[1:] for r in lines if r["set_name"] == name))
        assert [r[0] for r in own] == list(range(1, len(own) + 1)) and own == sorted(own, key=lambda r: r[1:])
