"""Which call earned the opportunity: the last phone connect before it.

This is an as-of join: of each lead's connects, the last one up to the date of
its first opportunity. Every lead has one such date, so joining it to the
attempts adds no rows, and the aggregation that keeps the last connect runs on
the same partitioning by lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialsense.config import CONNECT_DISPOSITION


def last_touch(first_opportunities: DataFrame, scoped_products: DataFrame, directory: DataFrame) -> DataFrame:
    """Per dialled lead with an opportunity: its connects until then, and the last of them.

    `first_opportunities` has (id_lead, first_opp_date), possibly one row per
    converter; the earliest counts. Connects of the same day count. Ties in
    start time go to the higher attempt id. Leads without a connect stay, with
    0 touches.
    """
    dates = first_opportunities.groupBy("id_lead").agg(F.min("first_opp_date").alias("first_opp_date"))
    calls = scoped_products.where(F.col("id_lead").isNotNull()).join(dates, "id_lead")
    counts = (F.col("id_disposition") == CONNECT_DISPOSITION) & (F.col("call_date") <= F.col("first_opp_date"))
    touch = F.when(counts, F.struct("ts_started", "id_attempts_raw_data", "planning_cluster", "id_agent", "call_date"))
    leads = calls.groupBy("id_lead", "first_opp_date").agg(
        F.count_distinct(F.when(counts, F.col("id_attempts_raw_data"))).alias("touches"), F.max(touch).alias("last"))
    agents = directory.select(F.col("id_agent").alias("agent"), "email_norm")
    return leads.join(agents, F.col("last.id_agent") == F.col("agent"), "left").select(
        "id_lead", "first_opp_date", "touches", "last.id_attempts_raw_data", "last.planning_cluster", "email_norm",
        F.datediff("first_opp_date", "last.call_date").alias("days_to_opp"))


OPPORTUNITY_LAST_TOUCH_SQL = """
WITH scoped AS (
  SELECT *, ts_started::DATE AS call_date FROM dial_attempts JOIN campaign_map USING (id_campaign)
  WHERE ts_started >= '2025-10-01'
),
opportunities AS (
  SELECT sk_lead AS id_lead, min(date) AS first_opp_date FROM obt_supply
  WHERE cd_funnel_step LIKE 'opportunity%' AND date >= '2025-01-01' AND sk_lead IN (SELECT id_lead FROM scoped)
  GROUP BY ALL
),
touches AS (
  SELECT id_lead, first_opp_date, t.* FROM opportunities LEFT JOIN LATERAL (
    SELECT count(DISTINCT id_attempts_raw_data) AS touches,
      max_by({'id': id_attempts_raw_data, 'product': macro_product, 'agent': id_agent, 'day': call_date},
             (ts_started, id_attempts_raw_data)) AS last
    FROM scoped WHERE scoped.id_lead = opportunities.id_lead AND id_disposition = 2 AND call_date <= first_opp_date
  ) t ON true
)
SELECT id_lead, first_opp_date, touches, last.id AS id_attempts_raw_data, last.product AS planning_cluster,
  (SELECT max(lower(email)) FROM dialer_users WHERE id_agent = last.agent) AS email_norm,
  first_opp_date - last.day AS days_to_opp
FROM touches"""
