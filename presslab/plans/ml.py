"""Flight-delay classification and estate-price regression with Spark ML.

* ``label_delays`` keeps the model columns, drops cancelled and unknown-delay
  flights and labels positive arrival delays;
* categorical columns are indexed by frequency (ties by value) and one-hot
  encoded, with indexers fitted on training rows only;
* the split is a seeded hash of each row's key, independent of partitioning;
* logistic regression is trained first; below an accuracy of 0.55 boosted trees
  (50 rounds) are trained on the same features.

Training data is cached for the iterative fits and released afterwards.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.operators.splits import assign_split
from presslab.plans.tabular import flight_history_job, whole_number
from presslab.session import scratch_path
from presslab.sources.tables import read_table

log = logging.getLogger(__name__)

NUMERIC = ["Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "Distance"]
CATEGORICAL = ["UniqueCarrier", "Origin", "Dest"]


def label_delays(flights: DataFrame) -> DataFrame:
    kept = flights.where((F.col("Cancelled") == 0) & F.col("ArrDelay").isNotNull())
    return kept.select(
        *[c for c in ("flight_id",) if c in flights.columns], "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
        "UniqueCarrier", whole_number("CRSElapsedTime").alias("CRSElapsedTime"), "Origin", "Dest", "Distance", "ArrDelay",
        (F.col("ArrDelay") > 0).cast("int").alias("label"))


def category_encoding(labelled: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """Frequency-ranked index of each value of each categorical column (one shuffle for all)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = (labelled.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def train_test_split(labelled: DataFrame, key: str | list[str] = "flight_id", seed: int = 42,
                     fractions=(0.9, 0.1)) -> DataFrame:
    return assign_split(labelled, key, seed, fractions, ("train", "test"))


def _feature_stages(numeric, categorical, skip_invalid: bool = True):
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    handle = "skip" if skip_invalid else "error"
    return [
        StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid=handle,
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="error"),
        VectorAssembler(inputCols=list(numeric) + vec, outputCol="features", handleInvalid=handle),
    ]


def accuracy(predictions: DataFrame, label: str = "label") -> DataFrame:
    return predictions.agg(F.avg((F.col("prediction") == F.col(label).cast("double")).cast("double"))
                           .alias("accuracy"), F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("share"))


def delay_classifier(labelled: DataFrame, seed: int = 42, threshold: float = 0.55,
                     boosted_rounds: int = 50, key: str | list[str] = "flight_id") -> DataFrame:
    """Train logistic regression, fall back to boosted trees below ``threshold``; one result row.

    ``majority_share`` is the accuracy of always naming the more frequent label.
    """
    spark = labelled.sparkSession
    split = train_test_split(labelled, key, seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    features = Pipeline(stages=_feature_stages(NUMERIC, CATEGORICAL)).fit(train)
    train_f = features.transform(train).select("features", F.col("label").cast("double").alias("label")).cache()
    test_f = features.transform(test).select("features", F.col("label").cast("double").alias("label")).cache()
    try:
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100).fit(train_f)
        lr_row = accuracy(lr.transform(test_f)).first()
        lr_acc, test_rows = lr_row["accuracy"], lr_row["rows"]
        majority = None if lr_row["share"] is None else max(lr_row["share"], 1 - lr_row["share"])
        model, final = "logistic_regression", lr_acc
        if lr_acc is None or lr_acc < threshold:
            gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=boosted_rounds,
                                seed=seed).fit(train_f)
            model, final = "boosted_trees", accuracy(gbt.transform(test_f)).first()["accuracy"]
    finally:
        train_f.unpersist()
        test_f.unpersist()
    log.info("delay classifier: %s lr=%s final=%s rows=%s", model, lr_acc, final, test_rows)
    return spark.createDataFrame([(model, lr_acc, final, int(test_rows), majority)],
                                 "model string, lr_accuracy double, final_accuracy double, test_rows bigint, majority_share double")


def price_regression(estates: DataFrame, seed: int = 42, max_depth: int = 5,
                     features=("HouseAge", "DistanceToMRT", "NumberConvenienceStores"),
                     label: str = "PriceOfUnitArea", key: str = "No") -> DataFrame:
    """Regression tree on the training rows; per-test-row prediction and absolute error."""
    split = assign_split(estates, key, seed, (0.9, 0.1), ("train", "test"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=max_depth, seed=seed)
    train = split.where(F.col("split") == "train")
    model = Pipeline(stages=[assembler, tree]).fit(train)
    pred = model.transform(split.where(F.col("split") == "test"))
    return pred.select(key, label, "prediction", F.abs(F.col("prediction") - F.col(label)).alias("abs_error"))


def mean_absolute_error(predictions: DataFrame) -> DataFrame:
    return predictions.agg(F.avg("abs_error").alias("mean_abs_error"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- jobs

def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_delays(read_table(spark, data_dir, "flights"))


def label_delays_job(spark, data_dir): return _labelled(spark, data_dir)
def category_encoding_job(spark, data_dir): return category_encoding(_labelled(spark, data_dir))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(_labelled(spark, data_dir)).select("flight_id", "split")


def delay_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_classifier(_labelled(spark, data_dir)).drop("majority_share")


def yearly_delay_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From one flight table per year to a tested delay model; rows without a key are split by all their values."""
    history = flight_history_job(spark, data_dir)
    labelled = label_delays(history)
    return delay_classifier(labelled, key=labelled.columns).select(
        F.lit(history.count()).alias("flight_rows"), F.lit(labelled.count()).alias("labelled_rows"), "test_rows",
        "majority_share", "lr_accuracy", "model", "final_accuracy")


def price_regression_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per-row predictions; their mean absolute error is written as a one-row report table."""
    pred = price_regression(read_table(spark, data_dir, "estates"))
    mean_absolute_error(pred).write.parquet(report_dir or scratch_path(spark, "price-error"))
    return pred


# ---------------------------------------------------------------- DuckDB statements of the results

LABEL_DELAYS_SQL = """
SELECT flight_id, Year, Month, DayofMonth, DayOfWeek, CRSDepTime, CRSArrTime, UniqueCarrier,
       CASE WHEN regexp_matches(trim(CRSElapsedTime), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CRSElapsedTime) AS INT) END
         AS CRSElapsedTime,
       Origin, Dest, Distance, ArrDelay, (ArrDelay > 0)::INT AS label
FROM flights WHERE Cancelled = 0 AND ArrDelay IS NOT NULL
"""

CATEGORY_ENCODING_SQL = """
WITH l AS (SELECT * FROM flights WHERE Cancelled = 0 AND ArrDelay IS NOT NULL),
     v AS (SELECT 'UniqueCarrier' AS column_name, UniqueCarrier AS value FROM l
           UNION ALL SELECT 'Origin', Origin FROM l UNION ALL SELECT 'Dest', Dest FROM l),
     c AS (SELECT column_name, value, count(*) AS frequency FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1)::INT AS index
FROM c
"""
