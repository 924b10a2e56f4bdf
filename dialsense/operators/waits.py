"""How long to wait: before calling a lead again, and for its opportunity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialsense.config import CONNECT_DISPOSITION
from dialsense.functions.expressions import flag
from dialsense.operators.reports import distinct_attempts


def retry_waits(scoped_products: DataFrame, least_retries: int = 100, excluded=("Manual",)) -> DataFrame:
    """Connect rate of retries by product, attempt number and days since the attempt before.

    A retry is a lead's second or later attempt for a product while none before
    it connected. is_best marks the wait with the highest rate among those with
    at least `least_retries` retries; of equal rates the shortest wait.
    """
    known = F.col("id_lead").isNotNull() & ~F.col("planning_cluster").isin(*excluded)
    calls = distinct_attempts(scoped_products.where(known).select(
        "id_attempts_raw_data", "planning_cluster", "id_lead", "ts_started", "call_date",
        flag(F.col("id_disposition") == CONNECT_DISPOSITION).alias("hit")))
    in_order = Window.partitionBy("planning_cluster", "id_lead").orderBy("ts_started", "id_attempts_raw_data")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    waits = (calls.select("planning_cluster", "hit", F.row_number().over(in_order).alias("attempt_number"),
                          F.datediff("call_date", F.lag("call_date").over(in_order)).alias("wait_days"),
                          F.max("hit").over(before).alias("reached"))
             .where("reached = 0")
             .groupBy("planning_cluster", "attempt_number", "wait_days")
             .agg(F.count("*").alias("retries"), F.sum("hit").alias("connects")))
    enough = F.col("retries") >= least_retries
    best_first = Window.partitionBy("planning_cluster", "attempt_number").orderBy(
        enough.desc(), (F.col("connects") / F.col("retries")).desc(), "wait_days")
    # Whole numbers until the last step, so that halves are rounded up exactly.
    hundredths = F.expr("(20000 * connects + retries) div (2 * retries)")
    return waits.select("planning_cluster", "attempt_number", "wait_days", "retries", "connects",
                        (hundredths / 100).alias("connect_pct"),
                        (enough & (F.row_number().over(best_first) == 1)).alias("is_best"))


def opportunity_delays(scoped_products: DataFrame, opportunities: DataFrame, as_of: dt.date,
                       excluded=("Manual",)) -> DataFrame:
    """Share of connected leads with an opportunity, by days since the first connect.

    `opportunities` has (id_lead, first_opp_date). Leads without one by `as_of`
    count for as many days as they were watched (a Kaplan-Meier curve), so
    recent connects do not lower the share. Leads whose first opportunity came
    before their first connect for a product are left out there.
    """
    known = F.col("id_lead").isNotNull() & ~F.col("planning_cluster").isin(*excluded)
    connects = (scoped_products
                .where(known & (F.col("id_disposition") == CONNECT_DISPOSITION) & (F.col("call_date") <= F.lit(as_of)))
                .groupBy("id_lead", "planning_cluster").agg(F.min("call_date").alias("day_0")))
    dates = (opportunities.where(F.col("first_opp_date") <= F.lit(as_of))
             .groupBy("id_lead").agg(F.min("first_opp_date").alias("opp_date")))
    last = F.datediff(F.coalesce("opp_date", F.lit(as_of)), "day_0")
    ended = (connects.join(dates, "id_lead", "left").select("planning_cluster", last.alias("day"), "opp_date")
             .where("day >= 0").groupBy("planning_cluster", "day")
             .agg(F.count("*").alias("ended"), F.count("opp_date").alias("opps")))
    # From here on there is at most one row per product and day.
    days = ended.groupBy("planning_cluster").agg(F.max("day").alias("last")).select(
        "planning_cluster", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    by_day = Window.partitionBy("planning_cluster").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = (days.join(ended, ["planning_cluster", "day"], "left").na.fill(0, ["ended", "opps"])
             .withColumn("at_risk", F.sum("ended").over(later)))
    without = F.product(1 - F.col("opps") / F.col("at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return curve.select("planning_cluster", "day", "at_risk", "opps", (100 * (1 - without)).alias("converted_pct"))


RETRY_WAIT_CURVE_SQL = """
WITH calls AS (
  SELECT DISTINCT id_attempts_raw_data AS id, macro_product AS planning_cluster, id_lead, ts_started,
    coalesce(id_disposition = 2, false) AS hit
  FROM dial_attempts JOIN campaign_map USING (id_campaign)
  WHERE id_lead IS NOT NULL AND macro_product <> 'Manual' AND ts_started >= '2025-10-01'
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY planning_cluster, id_lead ORDER BY ts_started, id) AS attempt_number FROM calls
),
waits AS (
  SELECT now.planning_cluster, now.attempt_number, now.ts_started::DATE - before.ts_started::DATE AS wait_days,
    count(*) AS retries, count(*) FILTER (now.hit) AS connects
  FROM numbered now JOIN numbered before ON before.planning_cluster = now.planning_cluster
    AND before.id_lead = now.id_lead AND before.attempt_number = now.attempt_number - 1
  WHERE NOT EXISTS (FROM numbered e WHERE e.planning_cluster = now.planning_cluster AND e.id_lead = now.id_lead
                    AND e.hit AND e.attempt_number < now.attempt_number)
  GROUP BY ALL
),
best AS (
  SELECT planning_cluster, attempt_number, arg_max(wait_days, (connects / retries, -wait_days)) AS best_wait
  FROM waits WHERE retries >= 100 GROUP BY ALL
)
SELECT waits.*, round(100 * connects / retries + 1e-9, 2) AS connect_pct, coalesce(wait_days = best_wait, false) AS is_best
FROM waits LEFT JOIN best USING (planning_cluster, attempt_number)"""

OPPORTUNITY_DELAY_CURVE_SQL = """
WITH opportunities AS (
  SELECT sk_lead AS id_lead, min(date) AS opp_date FROM obt_supply
  WHERE cd_funnel_step LIKE 'opportunity%' AND date BETWEEN '2025-01-01' AND '2026-01-31' GROUP BY ALL
),
connects AS (
  SELECT id_lead, macro_product AS planning_cluster, min(ts_started::DATE) AS day_0
  FROM dial_attempts JOIN campaign_map USING (id_campaign)
  WHERE id_lead IS NOT NULL AND macro_product <> 'Manual' AND id_disposition = 2
    AND ts_started >= '2025-10-01' AND ts_started < '2026-02-01' GROUP BY ALL
),
observed AS (
  SELECT planning_cluster, coalesce(opp_date, DATE '2026-01-31') - day_0 AS days, opp_date IS NOT NULL AS won
  FROM connects LEFT JOIN opportunities USING (id_lead) WHERE opp_date IS NULL OR opp_date >= day_0
),
days AS (SELECT planning_cluster, unnest(range(max(days) + 1)) AS day FROM observed GROUP BY planning_cluster),
counts AS (
  SELECT planning_cluster, day, count(*) AS at_risk, count(*) FILTER (won AND days = day) AS opps
  FROM days JOIN observed USING (planning_cluster) WHERE days >= day GROUP BY ALL
)
SELECT *, 100 * (1 - product(1 - opps / at_risk) OVER (PARTITION BY planning_cluster ORDER BY day)) AS converted_pct
FROM counts"""
