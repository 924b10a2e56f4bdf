"""Capacity inputs of the seat plan, measured from recent calls.

The plan needs, per product, how many leads are called, how often, how many
calls connect and how many analysts do it. An analyst who calls for several
products is one head, split over them by share of attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialsense.config import CONNECT_DISPOSITION, ScoreConfig
from dialsense.functions.expressions import hour_start
from dialsense.operators.reports import distinct_attempts
from dialsense.operators.scores import in_window


def measured_capacity(scoped_products: DataFrame, directory: DataFrame, cfg: ScoreConfig = ScoreConfig(),
                      excluded=("Manual",)) -> DataFrame:
    """Per product over the short window: leads, calls per lead, hit rate, heads, connects per head.

    `scoped_products` are scoped attempts with planning_cluster, `directory` one
    row per agent with email_norm. Attempts without an analyst count except
    towards heads. Ratios with a zero divisor are NULL.
    """
    recent = scoped_products.where(in_window(cfg, cfg.short_days) & ~F.col("planning_cluster").isin(*excluded))
    calls = distinct_attempts(recent.select(
        "id_attempts_raw_data", "planning_cluster", "id_lead", "id_agent",
        F.coalesce(F.col("id_disposition") == CONNECT_DISPOSITION, F.lit(False)).cast("long").alias("hit")))
    # First per product, lead and agent: everything below follows from that table.
    dialled = calls.groupBy("planning_cluster", "id_lead", "id_agent").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("hit").alias("hits"))
    totals = dialled.groupBy("planning_cluster").agg(
        F.count_distinct("id_lead").alias("topo_leads"), F.sum("attempts").alias("attempts"), F.sum("hits").alias("hits"))
    analysts = directory.where(F.col("email_norm").isNotNull()).select("id_agent", "email_norm")
    shares = (dialled.join(analysts, "id_agent").groupBy("email_norm", "planning_cluster")
              .agg(F.sum("attempts").alias("own"))
              .withColumn("head", F.col("own") / F.sum("own").over(Window.partitionBy("email_norm"))))
    heads = shares.groupBy("planning_cluster").agg(F.sum("head").alias("hcs_totais"))
    found = totals.join(heads, "planning_cluster", "left").withColumn(
        "hcs_totais", F.coalesce("hcs_totais", F.lit(0.0)))
    ratio = lambda a, b: F.col(a) / F.nullif(F.col(b), F.lit(0))
    return found.select(
        "planning_cluster", "topo_leads", ratio("attempts", "topo_leads").alias("spin_medio"),
        ratio("hits", "attempts").alias("hit_rate"), "hcs_totais", ratio("hits", "hcs_totais").alias("con_hc"))


def seats_in_use(scoped_products: DataFrame, directory: DataFrame, excluded=("Manual",)) -> DataFrame:
    """Per product and day: analysts calling, the most of them busy at once, and when first.

    An analyst is busy from the start of an attempt until its wrap-up, or else
    the call, ends; attempts at the same time take one seat. Attempts are cut at
    full hours, so a busy day is counted hour by hour in parallel.
    """
    analysts = directory.where(F.col("email_norm").isNotNull()).select("id_agent", "email_norm")
    one_hour = F.expr("INTERVAL 1 HOUR")
    calls = (scoped_products.where(~F.col("planning_cluster").isin(*excluded)).join(analysts, "id_agent")
             .select("planning_cluster", "email_norm", F.col("ts_started").alias("start"),
                     F.coalesce("ts_wrap_ended", "ts_call_ended").alias("stop"))
             .where("stop > start"))
    hours = F.sequence(hour_start(F.col("start")), F.col("stop") - F.expr("INTERVAL 0.000001 SECOND"), one_hour)
    busy = calls.withColumn("hour", F.explode(hours)).select(
        "planning_cluster", "email_norm", "hour", F.greatest("start", "hour").alias("start"),
        F.least("stop", F.col("hour") + one_hour).alias("stop"))
    # Of overlapping attempts of an analyst, each keeps what goes on beyond the earlier ones.
    earlier = (Window.partitionBy("planning_cluster", "hour", "email_norm").orderBy("start", "stop")
               .rowsBetween(Window.unboundedPreceding, -1))
    apart = busy.withColumn("start", F.greatest("start", F.max("stop").over(earlier))).where("stop > start")
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")),
                               F.struct(F.col("stop").alias("at"), F.lit(-1).alias("n")))).alias("change")
    moments = (apart.select("planning_cluster", "hour", change).groupBy("planning_cluster", "hour", "change.at")
               .agg(F.sum("change.n").alias("n")))
    seats = F.sum("n").over(Window.partitionBy("planning_cluster", "hour").orderBy("at"))
    key = ["planning_cluster", "work_date"]
    day = F.to_date("hour").alias("work_date")
    peaks = (moments.select("planning_cluster", day, "at", seats.alias("seats"))
             .groupBy(*key).agg(F.min(F.struct((-F.col("seats")).alias("free"), "at")).alias("peak")))
    present = busy.groupBy("planning_cluster", day).agg(F.count_distinct("email_norm").alias("analysts"))
    return present.join(peaks, key).select(
        *key, "analysts", (-F.col("peak.free")).alias("peak_seats"), F.col("peak.at").alias("peak_at"))


PEAK_SEATS_IN_USE_SQL = """
WITH directory AS (SELECT id_agent, max(lower(email)) AS email FROM dialer_users GROUP BY ALL),
calls AS (
  SELECT DISTINCT macro_product AS planning_cluster, email, ts_started AS start, coalesce(ts_wrap_ended, ts_call_ended) AS stop
  FROM dial_attempts JOIN campaign_map USING (id_campaign) JOIN directory USING (id_agent)
  WHERE email IS NOT NULL AND macro_product <> 'Manual' AND ts_started >= '2025-10-01' AND stop > start
),
moments AS (
  SELECT planning_cluster, start AS moment FROM calls
  UNION SELECT planning_cluster, unnest(range(start::DATE + INTERVAL 1 DAY, stop, INTERVAL 1 DAY)) FROM calls
),
seats AS (
  SELECT m.planning_cluster, moment, count(DISTINCT email) AS seats FROM moments m
  JOIN calls c ON c.planning_cluster = m.planning_cluster AND start <= moment AND moment < stop GROUP BY ALL
),
present AS (
  SELECT planning_cluster, moment::DATE AS work_date, count(DISTINCT email) AS analysts FROM (
    SELECT planning_cluster, email, start AS moment FROM calls
    UNION ALL SELECT planning_cluster, email, unnest(range(start::DATE + INTERVAL 1 DAY, stop, INTERVAL 1 DAY)) FROM calls)
  GROUP BY ALL
)
SELECT planning_cluster, work_date, any_value(analysts) AS analysts, max(seats) AS peak_seats,
  min_by(moment, (-seats, moment)) AS peak_at
FROM present JOIN seats USING (planning_cluster) WHERE moment::DATE = work_date GROUP BY ALL"""


MEASURED_QUEUE_CAPACITY_SQL = """
WITH directory AS (SELECT id_agent, max(lower(email)) AS email FROM dialer_users GROUP BY ALL),
calls AS (
  SELECT DISTINCT id_attempts_raw_data, macro_product AS planning_cluster, id_lead, email,
    coalesce(id_disposition = 2, false) AS hit
  FROM dial_attempts JOIN campaign_map USING (id_campaign) LEFT JOIN directory USING (id_agent)
  WHERE macro_product <> 'Manual' AND ts_started >= '2026-01-02' AND ts_started < '2026-02-01'
),
heads AS (
  SELECT planning_cluster, sum(share) AS hcs FROM (
    SELECT planning_cluster, count(*) / sum(count(*)) OVER (PARTITION BY email) AS share
    FROM calls WHERE email IS NOT NULL GROUP BY planning_cluster, email) GROUP BY ALL
)
SELECT planning_cluster, count(DISTINCT id_lead) AS topo_leads, count(*) / nullif(count(DISTINCT id_lead), 0) AS spin_medio,
  count(*) FILTER (hit) / count(*) AS hit_rate, coalesce(any_value(hcs), 0.0) AS hcs_totais,
  count(*) FILTER (hit) / nullif(any_value(hcs), 0) AS con_hc
FROM calls LEFT JOIN heads USING (planning_cluster) GROUP BY planning_cluster"""
