"""Approximate aggregates for dashboards over very long histories.

Distinct lead counts use HyperLogLog++ sketches (`approx_count_distinct`),
which merge map-side and never hold a lead set in memory, so their cost does
not grow with the number of distinct leads. Quantiles use Spark's
Greenwald-Khanna summaries (`percentile_approx`). Repeated rows and
opportunity fan-out copies add the same lead to a sketch again, which does
not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 1%, so the
# 5% bound of the dashboards is five standard deviations away.
SKETCH_RSD = 0.01
# Percentile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_lead_universe(expanded: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct leads per curve segment."""
    return expanded.groupBy("planning_cluster").agg(
        F.approx_count_distinct("id_lead", rsd).cast("double").alias("leads_approx"))


def approx_attempt_step_funnel(expanded: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated leads tried and connected per segment and attempt number.

    Attempts without a lead only add their steps, with no leads tried.
    """
    step = ["planning_cluster", "n_tentativa"]
    has_lead = F.col("id_lead").isNotNull()
    sketched = expanded.where(has_lead).groupBy(*step).agg(
        F.approx_count_distinct("id_lead", rsd).cast("double").alias("tried_approx"),
        F.approx_count_distinct(F.when(F.col("is_connect") == 1, F.col("id_lead")), rsd)
        .cast("double").alias("hit_approx"))
    leadless = expanded.where(~has_lead).select(
        *step, F.lit(0.0).alias("tried_approx"), F.lit(0.0).alias("hit_approx"))
    agg = sketched.unionByName(leadless).groupBy(*step).agg(
        F.max("tried_approx").alias("tried_approx"), F.max("hit_approx").alias("hit_approx"))
    return agg.withColumn(
        "marginal_pct_approx",
        F.when(F.col("tried_approx") > 0,
               F.lit(100.0) * F.col("hit_approx") / F.col("tried_approx")))


def approx_daily_active_leads(scoped_products: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct leads dialled per day and product."""
    return scoped_products.groupBy("call_date", "planning_cluster").agg(
        F.approx_count_distinct("id_lead", rsd).cast("double").alias("leads_approx"))


def handle_seconds_quantiles(scoped_products: DataFrame,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of handle seconds per product."""
    q = F.percentile_approx("handle_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = scoped_products.groupBy("planning_cluster").agg(
        F.count(F.lit(1)).alias("attempts"), q.alias("q"))
    return agg.select("planning_cluster", "attempts",
                      F.col("q")[0].cast("int").alias("p50_seconds"),
                      F.col("q")[1].cast("int").alias("p90_seconds"),
                      F.col("q")[2].cast("int").alias("p99_seconds"))
