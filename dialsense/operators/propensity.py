"""The chance that a connected call leads to an opportunity.

A logistic regression (Spark ML) learns from the call (product, attempt number,
hour, lead age, earlier connects of the lead) and from how often its channel,
origin, context and analyst converted. Half of the training leads give those
rates, the regression learns from the other half: had a call's own outcome, or
its absence, any part in its rates, the model would learn to read it from there.
The rates of a later call leave out its lead's own history. Values without
training calls get the overall rate. Signals are weak and few calls convert, so
a linear model holds up better on later calls than boosted trees do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialsense.functions.expressions import lead_age_days

RATED = ("planning_cluster", "planning_cluster_obt", "company_report_origin", "nm_business_context", "planning_operation",
         "planning_conversion_cluster", "email_norm")
#: Calls at the overall rate that every value starts with.
PRIOR_CALLS = 50
PLAIN = ("n_tentativa", "call_hour", "age", "prior_connects")


def connect_features(deduped_facts: DataFrame, train_before: dt.date, excluded=("Manual",)) -> DataFrame:
    """One row per connected attempt, with its features, label and `part`.

    Parts are `rates` (gives the values' rates), `model` (is learnt from) and `score`.
    """
    calls = deduped_facts.where((F.col("is_connect") == 1) & ~F.col("planning_cluster").isin(*excluded)).dropDuplicates(
        ["id_attempts_raw_data"])
    # Calls without a lead are nobody's history: each stands for a lead of its own.
    lead = F.coalesce(F.col("id_lead").cast("string"), F.concat(F.lit("call "), F.col("id_attempts_raw_data")))
    part = (F.when(F.col("call_date") >= F.lit(train_before), "score")
            .when(F.pmod(F.xxhash64(lead), F.lit(2)) == 0, "rates").otherwise("model"))
    calls = calls.select(
        "id_attempts_raw_data", lead.alias("lead"), "ts_started", "n_tentativa", "call_hour", part.alias("part"),
        F.coalesce(lead_age_days(), F.lit(-1000)).alias("age"), F.col("is_opp").cast("double").alias("label"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in RATED])
    order = Window.partitionBy("lead").orderBy("ts_started")
    rated = F.col("part") == "rates"
    rows = calls.withColumn("prior_connects", F.rank().over(order) - 1)
    for c in RATED:
        # What the lead itself added to its value's totals is taken out again.
        own = Window.partitionBy("lead", c)
        rows = rows.withColumns({f"{c}_own_won": F.coalesce(F.sum(F.when(rated, F.col("label"))).over(own), F.lit(0.0)),
                                 f"{c}_own_calls": F.count_if(rated).over(own)})
    overall = calls.where(rated).agg(F.avg("label")).first()[0] or 0.0
    for c in RATED:
        totals = calls.where(rated).groupBy(c).agg(F.sum("label").alias("won"), F.count(F.lit(1)).alias("calls"))
        others = lambda x: F.coalesce(x, F.lit(0)) - F.col(f"{c}_own_{x}")
        rows = rows.join(totals, c, "left").withColumn(
            f"{c}_rate", (others("won") + overall * PRIOR_CALLS) / (others("calls") + PRIOR_CALLS)).drop("won", "calls")
    return rows.select("id_attempts_raw_data", "part", "label", *PLAIN, *[f"{c}_rate" for c in RATED])


def train(features: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=[*PLAIN, *[f"{c}_rate" for c in RATED]], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(regParam=0.01),
    ]).fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select(
        "id_attempts_raw_data", vector_to_array("probability")[1].alias("p_opportunity"))
