"""Model jobs on invented rows with a planted signal: laws instead of exact outputs."""

import random

import pytest
from pyspark.sql import functions as F

from presslab.plans.ml import yearly_delay_model_job as ML_JOB
from presslab.operators.splits import assign_split
from presslab.plans import ml
from presslab.sources.tables import SCHEMAS


def _flights(spark, n=4000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        dep = rnd.choice([600, 900, 1200, 1500, 1800, 2100])
        carrier = rnd.choice(["Z1", "Z2", "Z3"])
        origin = rnd.choice(["Q1A", "Q2B", "Q7H"])
        delay = (dep - 1300) // 20 + (25 if carrier == "Z3" else 0) + (20 if origin == "Q7H" else 0) + rnd.randint(-30, 30)
        cancelled = 1 if i % 97 == 0 else 0
        elapsed = "NA" if i % 89 == 0 else str(rnd.randint(60, 300))
        rows.append((i, 2007, rnd.randint(1, 12), rnd.randint(1, 28), rnd.randint(1, 7), dep, dep + 200, carrier,
                     100 + i, elapsed, None if cancelled else delay, 0, origin, rnd.choice(["Q3C", "Q4D"]),
                     rnd.randint(100, 2000), cancelled, None))
    rows.append((n, 2007, 1, 1, 1, 700, 900, "Z1", 1, "120", 0, 0, "Q1A", "Q3C", 500, 0, None))
    return spark.createDataFrame(rows, SCHEMAS["flights"])


def test_label_delays_rules(spark):
    out = {r["flight_id"]: r for r in ml.label_delays(_flights(spark)).collect()}
    assert 0 not in out and 97 not in out
    assert out[89]["CRSElapsedTime"] is None
    assert out[4000]["label"] == 0 and out[4000]["ArrDelay"] == 0


def test_split_is_reproducible_and_near_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "flight_id")
    a = {r[0]: r[1] for r in assign_split(df, "flight_id").collect()}
    b = {r[0]: r[1] for r in assign_split(df.repartition(7), "flight_id").collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert abs(share - 0.1) < 0.01


def test_category_index_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "UniqueCarrier string") \
        .withColumn("Origin", F.lit("X")).withColumn("Dest", F.lit("Y"))
    enc = {(r["column_name"], r["value"]): r["index"] for r in ml.category_encoding(df).collect()}
    assert enc[("UniqueCarrier", "c")] == 0 and enc[("UniqueCarrier", "a")] == 1 and enc[("UniqueCarrier", "b")] == 2
    assert ("UniqueCarrier", None) not in enc


@pytest.mark.parametrize("threshold,model", [(0.0, "logistic_regression"), (1.01, "boosted_trees")])
def test_classifier_branches_beat_majority(spark, threshold, model):
    labelled = ml.label_delays(_flights(spark))
    row = ml.delay_classifier(labelled, threshold=threshold, boosted_rounds=5).first()
    assert row["model"] == model
    test = ml.train_test_split(labelled).where("split = 'test'")
    ones = test.agg(F.avg("label")).first()[0]
    assert row["final_accuracy"] > max(ones, 1 - ones)


def test_price_tree_laws(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(3000):
        age, dist, stores = rnd.uniform(0, 40), rnd.uniform(0, 5000), rnd.randint(0, 10)
        price = 60 - 0.5 * age - 0.006 * dist + 1.5 * stores + rnd.gauss(0, 3)
        rows.append((i, 2013.5, age, dist, stores, 25.0, 121.5, price))
    est = spark.createDataFrame(rows, SCHEMAS["estates"])
    pred = ml.price_regression(est)
    stats = pred.agg(F.avg("abs_error"), F.countDistinct("prediction")).first()
    train_mean = assign_split(est, "No", 42, (0.9, 0.1), ("train", "test")).where("split = 'train'") \
        .agg(F.avg("PriceOfUnitArea")).first()[0]
    baseline = pred.agg(F.avg(F.abs(F.col("PriceOfUnitArea") - F.lit(train_mean)))).first()[0]
    assert stats[0] < baseline and stats[1] <= 32
    assert pred.where(F.abs(F.col("abs_error") - F.abs(F.col("prediction") - F.col("PriceOfUnitArea"))) > 1e-9).count() == 0


def test_yearly_tables_give_a_tested_model(spark, sf001):
    row = ML_JOB(spark, sf001).first()
    assert 0.07 * row["labelled_rows"] < row["test_rows"] < 0.13 * row["labelled_rows"] < row["flight_rows"]
    assert (row["model"] == "boosted_trees") == (row["lr_accuracy"] < 0.55) and row["majority_share"] >= 0.5
    assert row["model"] == "boosted_trees" or row["final_accuracy"] == row["lr_accuracy"]
