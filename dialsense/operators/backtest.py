"""Replay rules and forecasts on calls made after them.

A rule is worth its cost only if it would have paid off on calls that it had
not seen. Each function takes what was known at a past date and the later
facts, and counts what following the rule would have changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialsense.config import QUADRANT_LABELS, AllocationConfig, CurveConfig


def _called(first: dt.date, last: dt.date) -> Column:
    return F.col("call_date").between(F.lit(first), F.lit(last))


def stop_rule(deduped_facts: DataFrame, stops: DataFrame, first: dt.date, last: dt.date,
              cfg: CurveConfig = CurveConfig(), tasks: int | None = None) -> DataFrame:
    """Per product: the attempts of a period, and those that its stop point would have avoided.

    `stops` has (planning_cluster, n_end_ss). Only attempts before or at the
    lead's first connect count: later ones the rule does not govern. An attempt
    is avoided if the lead had at least n_end_ss attempts that started earlier.
    `tasks` is the number of parts to deal leads into.
    """
    calls = deduped_facts.where(
        F.col("id_lead").isNotNull() & ~F.col("planning_cluster").isin(*cfg.excluded_products)).select(
        "id_attempts_raw_data", "id_lead", "planning_cluster", "ts_started", "call_date", "is_connect", "is_opp")
    lead = Window.partitionBy("id_lead", "planning_cluster")
    calls = calls.dropDuplicates(["id_attempts_raw_data"])
    known = (calls.repartition(tasks, "id_lead") if tasks else calls).select(
        "*", (F.rank().over(lead.orderBy("ts_started")) - 1).alias("earlier"),
        F.min(F.when(F.col("is_connect") == 1, F.col("ts_started"))).over(lead).alias("connected_at"))
    tested = known.where(_called(first, last) & ~F.coalesce(F.col("connected_at") < F.col("ts_started"), F.lit(False)))
    # One row per product.
    tested = tested.join(F.broadcast(stops.select("planning_cluster", "n_end_ss")), "planning_cluster", "left").withColumn(
        "n_end_ss", F.coalesce("n_end_ss", F.lit(cfg.attempt_fallback)))
    connect, avoided = F.col("is_connect") == 1, F.col("earlier") >= F.col("n_end_ss")
    opportunity = connect & (F.col("is_opp") == 1)
    return tested.groupBy("planning_cluster", "n_end_ss").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(connect).alias("connects"), F.count_if(opportunity).alias("opps"),
        F.count_if(avoided).alias("attempts_avoided"), F.count_if(avoided & connect).alias("connects_lost"),
        F.count_if(avoided & opportunity).alias("opps_lost"))


def rate_forecast(blended: DataFrame, deduped_facts: DataFrame, first: dt.date, last: dt.date,
                  cfg: AllocationConfig = AllocationConfig()) -> DataFrame:
    """Per analyst and product: opportunities that followed the period's connects, and those planned.

    `blended` are the seat plan's rates as known before the period. Analysts
    without one were planned with none.
    """
    product = F.col("planning_cluster")
    connects = deduped_facts.where(
        _called(first, last) & (F.col("is_connect") == 1) & F.col("email_norm").isNotNull()
        & product.isin(*[p for _, p in cfg.rate_products])).select(
        "id_attempts_raw_data", F.col("email_norm").alias("email"), "planning_cluster", "is_opp")
    actual = connects.dropDuplicates(["id_attempts_raw_data"]).groupBy("email", "planning_cluster").agg(
        F.count(F.lit(1)).alias("connects"), F.sum("is_opp").alias("opps_actual"))
    rates = F.create_map(*[x for rate, p in cfg.rate_products for x in (F.lit(p), F.col(f"c2o_pond_{rate}"))])
    planned = F.coalesce(F.try_element_at(rates, product), F.lit(0.0))
    return actual.join(blended, "email", "left").select(
        "email", "planning_cluster", "connects", "opps_actual", planned.alias("c2o_planned"),
        (planned * F.col("connects") * cfg.penalty).alias("opps_planned"))


def labelled_gap(facts: DataFrame, quadrants: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per channel over a period: connects of top and bottom analysts, and the gap of their conversion in points.

    Each attempt is one connect, and an opportunity if any of its rows is one.
    """
    halves = quadrants.select(F.col("email").alias("email_norm"),
                              F.col("quadrante_historico_90d").isin(*QUADRANT_LABELS[:2]).alias("top"))
    calls = (facts.where(_called(first, last) & (F.col("is_connect") == 1) & F.col("planning_cluster_obt").isNotNull())
             .groupBy("id_attempts_raw_data", "planning_cluster_obt", "email_norm").agg(F.max("is_opp").alias("is_opp"))
             .join(halves, "email_norm"))
    count = lambda top, c=F.lit(True): F.count_if((F.col("top") == top) & c)
    won = F.col("is_opp") == 1
    sums = calls.groupBy("planning_cluster_obt").agg(
        count(True).alias("top_connects"), count(True, won).alias("top_opps"),
        count(False).alias("bottom_connects"), count(False, won).alias("bottom_opps"))
    rate = lambda half: F.lit(100) * F.col(f"{half}_opps") / F.nullif(F.col(f"{half}_connects"), F.lit(0))
    return sums.select("planning_cluster_obt", (rate("top") - rate("bottom")).alias("gap_pp"), "top_connects", "bottom_connects")


def elasticity_persistence(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each channel's labelled gap in the labelling period beside that of the period after it."""
    old = before.select("planning_cluster_obt", F.col("gap_pp").alias("gap_before_pp"))
    return old.join(after, "planning_cluster_obt", "full").select(
        "planning_cluster_obt", "gap_before_pp", F.col("gap_pp").alias("gap_after_pp"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("top_connects", "bottom_connects")])


STOP_RULE_BACKTEST_SQL = """,
calls AS (
  SELECT DISTINCT id_attempts_raw_data AS id, id_lead, planning_cluster, ts_started, is_connect = 1 AS hit, is_opp = 1 AS won
  FROM facts WHERE id_lead IS NOT NULL AND planning_cluster <> 'Manual'
),
tested AS (
  SELECT *, (SELECT count(*) FROM calls b WHERE b.id_lead = a.id_lead AND b.planning_cluster = a.planning_cluster
             AND b.ts_started < a.ts_started) AS earlier
  FROM calls a WHERE ts_started >= '2026-01-01' AND ts_started < '2026-02-01' AND NOT EXISTS (
    FROM calls b WHERE b.id_lead = a.id_lead AND b.planning_cluster = a.planning_cluster AND b.hit AND b.ts_started < a.ts_started)
)
SELECT planning_cluster, n_end_ss, count(*) AS attempts, count_if(hit) AS connects, count_if(hit AND won) AS opps,
  count_if(earlier >= n_end_ss) AS attempts_avoided, count_if(earlier >= n_end_ss AND hit) AS connects_lost,
  count_if(earlier >= n_end_ss AND hit AND won) AS opps_lost
FROM tested JOIN (VALUES {stops}) AS stops (planning_cluster, n_end_ss) USING (planning_cluster)
GROUP BY ALL"""
