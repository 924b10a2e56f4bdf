"""Lead-intent model: held-out log loss beats the per-product connect rate."""

from __future__ import annotations

from pyspark.sql import functions as F

from dialsense.operators import intent as I
from dialsense.plans import analysis_jobs as AJ
from dialsense.plans import jobs as J


def _log_loss(p):
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))


def test_model_beats_product_rate_on_recent_attempts(spark, sf001):
    feats = I.attempt_features(J.deduped_facts_of(J._sources(spark, sf001)))
    scores = AJ.lead_intent_model(spark, sf001)
    held_out = feats.where(F.col("call_date") >= "2026-01-01")
    assert scores.count() == held_out.count()
    assert scores.where((F.col("p_connect") < 0) | (F.col("p_connect") > 1)).count() == 0
    base = feats.where(F.col("call_date") < "2026-01-01").groupBy("planning_cluster") \
        .agg(F.avg("label").alias("base"))
    joined = (held_out.select("id_attempts_raw_data", "planning_cluster", "label")
              .dropDuplicates(["id_attempts_raw_data"])
              .join(scores.dropDuplicates(["id_attempts_raw_data"]), "id_attempts_raw_data")
              .join(base, "planning_cluster", "left"))
    got = joined.agg(F.avg(_log_loss(F.col("p_connect"))).alias("model"),
                     F.avg(_log_loss(F.coalesce(F.col("base"), F.lit(0.5)))).alias("base")).first()
    assert got["model"] < got["base"]


def test_history_counts_earlier_attempts_once_and_never_the_attempt_itself(spark):
    import datetime as dt

    start = dt.datetime(2026, 1, 1, 9)
    # Made-up attempts of one lead: the first is delivered three times.
    rows = [(i, 7, "P", 1, 9, start.date(), start + dt.timedelta(hours=i), None, c)
            for i, c in ((1, 1), (1, 1), (1, 1), (2, 0), (3, 1))]
    facts = spark.createDataFrame(rows, (
        "id_attempts_raw_data long, id_lead long, planning_cluster string, n_tentativa int, call_hour int, "
        "call_date date, ts_started timestamp_ntz, ts_imported timestamp_ntz, is_connect int"))
    got = {(r["id_attempts_raw_data"], r["prior_connect_bucket"], r["prior_attempt_bucket"])
           for r in I.attempt_features(facts).collect()}
    # Buckets are half powers of two: none 0, one 2, two 3.
    assert got == {(1, 0.0, 0.0), (2, 2.0, 2.0), (3, 2.0, 3.0)}
