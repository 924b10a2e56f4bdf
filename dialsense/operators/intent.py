"""Lead intent: the probability that an attempt connects.

A logistic regression (Spark ML) learns each attempt's connect probability
from its product, attempt number, hour of day, lead age in days and the
outcomes of the same lead's earlier attempts in that product, then scores
recent attempts. Those scores are the lead-intent signal: which leads, at
which hour and attempt, are worth a call.

Features are built with built-in expressions and one window per (lead,
product) — bounded groups of one lead's attempts; attempts without a lead id
have no history and get zeros instead of joining one huge window. Training
and scoring are distributed by Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialsense.functions.expressions import lead_age_days

TRAIN_BEFORE = dt.date(2026, 1, 1)


def _log_bucket(count: Column) -> Column:
    """Half powers of two: fine for small counts, open to the largest."""
    return F.floor(2 * F.log2(count + F.lit(1.0))).cast("double")


def attempt_features(facts: DataFrame, excluded=("Manual",)) -> DataFrame:
    """Model rows: one per fact row of a non-excluded product, with features."""
    rows = facts.where(F.col("planning_cluster").isNotNull()
                       & ~F.col("planning_cluster").isin(*excluded))
    rows = rows.select("id_attempts_raw_data", "id_lead", "planning_cluster", "n_tentativa",
                       "call_hour", "call_date", "ts_started", "is_connect",
                       lead_age_days().alias("age"))
    lead = ["id_lead", "planning_cluster"]
    copies = Window.partitionBy(*lead, "id_attempts_raw_data")
    until_now = Window.partitionBy(*lead).orderBy("begun")
    now = Window.partitionBy(*lead, "begun")

    def before(value: Column) -> Column:
        """Sum over the lead's attempts that began earlier, repeated deliveries once."""
        once = F.when(F.col("copy") == 1, value).otherwise(0)
        return F.sum(once).over(until_now) - F.sum(once).over(now)

    keyed = (rows.where(F.col("id_lead").isNotNull())
             .withColumn("begun", F.min("ts_started").over(copies))
             .withColumn("connected", F.max("is_connect").over(copies))
             .withColumn("copy", F.row_number().over(copies.orderBy("ts_started")))
             .select(*rows.columns, before(F.col("connected")).alias("prior_connects"),
                     before(F.lit(1)).alias("prior_attempts")))
    orphan = rows.where(F.col("id_lead").isNull()).select(
        "*", F.lit(0).cast("bigint").alias("prior_connects"),
        F.lit(0).cast("bigint").alias("prior_attempts"))
    both = keyed.unionByName(orphan)
    age = F.col("age")
    return both.select(
        "id_attempts_raw_data", "planning_cluster", "call_date",
        F.col("is_connect").cast("double").alias("label"),
        _log_bucket(F.col("n_tentativa")).alias("attempt_bucket"),
        F.col("call_hour").cast("double").alias("call_hour"),
        # 0: unknown age, 1: negative, then by the logarithm of the days
        F.when(age.isNull(), F.lit(0.0)).when(age < 0, F.lit(1.0))
        .otherwise(_log_bucket(age) + 2.0).alias("age_bucket"),
        _log_bucket(F.col("prior_connects")).alias("prior_connect_bucket"),
        _log_bucket(F.col("prior_attempts")).alias("prior_attempt_bucket"),
    )


def intent_pipeline() -> Pipeline:
    """Index the product, one-hot every categorical feature, logistic regression."""
    cats = ["product_idx", "attempt_bucket", "call_hour", "age_bucket",
            "prior_connect_bucket", "prior_attempt_bucket"]
    return Pipeline(stages=[
        StringIndexer(inputCol="planning_cluster", outputCol="product_idx",
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=cats, outputCols=[c + "_vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[c + "_vec" for c in cats], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.001, elasticNetParam=0.0),
    ])


def train_intent_model(features: DataFrame, train_before: dt.date = TRAIN_BEFORE) -> PipelineModel:
    """Fit on rows called before `train_before`."""
    return intent_pipeline().fit(features.where(F.col("call_date") < F.lit(train_before)))


def score_attempts(model: PipelineModel, features: DataFrame,
                   score_from: dt.date = TRAIN_BEFORE) -> DataFrame:
    """p_connect for every row called on or after `score_from`."""
    scored = model.transform(features.where(F.col("call_date") >= F.lit(score_from)))
    from pyspark.ml.functions import vector_to_array

    return scored.select("id_attempts_raw_data",
                         vector_to_array("probability")[1].alias("p_connect"))
