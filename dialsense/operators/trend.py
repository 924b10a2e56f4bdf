"""Elasticity over time: the gap of every channel as of each of many dates.

Everything the gap builds on (scores, tiers, quadrants) changes with the date.
Facts are first reduced to daily sums per channel and analyst, which hold all
that is needed; those are added up for every date where they stand, without
moving a copy per date, and all dates are scored and clustered in one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialsense.config import QUADRANT_LABELS, TIER_LABELS, ClusterConfig, ScoreConfig
from dialsense.operators.clustering import clusters_by
from dialsense.operators.elasticity import elasticity_gap
from dialsense.operators.scores import rate_and_score


def _damped(daily: DataFrame, as_of: list[dt.date], entity: str, days: int) -> DataFrame:
    """(as_of, entity, score) over the trailing window of each date."""
    def over_window(of: str, d: dt.date) -> Column:
        within = (F.col("call_date") <= F.lit(d)) & (F.col("call_date") > F.lit(d - dt.timedelta(days=days)))
        return F.sum(F.when(within, F.col(of)))

    # One row per entity holds all dates' sums; a date without rows has none.
    windows = [F.struct(F.lit(d).alias("as_of"), F.col(f"c{i}").alias("vol_conectadas_w"), F.col(f"o{i}").alias("vol_opps_w"))
               for i, d in enumerate(as_of)]
    sums = (daily.where(F.col(entity).isNotNull()).groupBy(entity)
            .agg(*[over_window(of, d).alias(f"{c}{i}") for i, d in enumerate(as_of)
                   for c, of in (("c", "connects"), ("o", "connected_opps"))])
            .select(entity, F.explode(F.array(*windows)).alias("w")).select(entity, "w.*")
            .where(F.col("vol_conectadas_w").isNotNull()))
    return rate_and_score(sums, "w", "score", by=("as_of",)).select("as_of", entity, "score")


def daily_sums(facts: DataFrame) -> DataFrame:
    """Connects, opportunities, and opportunities on connects per day, channel and analyst."""
    return facts.groupBy("call_date", "planning_cluster_obt", "email_norm").agg(
        F.sum("is_connect").alias("connects"), F.sum("is_opp").alias("opps"),
        F.sum(F.col("is_connect") * F.col("is_opp")).alias("connected_opps"))


def elasticity_trend(daily: DataFrame, as_of: list[dt.date], threshold_pp: float = 2.0,
                     scores: ScoreConfig = ScoreConfig(), clusters: ClusterConfig = ClusterConfig()) -> DataFrame:
    """The elasticity gap per channel for each date, from facts up to that date only.

    `daily` are daily_sums; they are read several times, so they should be
    stored. Dates with fewer channels or analysts than groups give no rows.
    """
    tiers = clusters_by(_damped(daily, as_of, "planning_cluster_obt", scores.long_days), "as_of", "score",
                        TIER_LABELS, "tier", clusters)
    quadrants = clusters_by(_damped(daily, as_of, "email_norm", scores.long_days), "as_of", "score",
                            QUADRANT_LABELS, "quartil_analista", clusters)
    # The matrix counts all history: one row per channel, analyst and step between dates meets
    # the analyst's labels of all dates, and is added up for them where it stands.
    step = F.array_min(F.filter(F.array(*[F.lit(d) for d in as_of]), lambda d: d >= F.col("call_date")))
    history = (daily.select("planning_cluster_obt", "email_norm", "connects", "opps", step.alias("known_from"))
               .groupBy("planning_cluster_obt", "email_norm", "known_from")
               .agg(F.sum("connects").alias("connects"), F.sum("opps").alias("opps")))
    labels = quadrants.groupBy("email_norm").agg(F.collect_list(F.struct("as_of", "quartil_analista")).alias("labels"))
    later = F.filter("labels", lambda x: x["as_of"] >= F.col("known_from"))
    matrix = (history.join(labels, "email_norm")
              .select("planning_cluster_obt", "connects", "opps", F.explode(later).alias("x"))
              .groupBy("x.as_of", "planning_cluster_obt", "x.quartil_analista")
              .agg(F.sum("connects").alias("vol_conectadas"), F.sum("opps").alias("vol_opps"))
              .join(tiers.select("as_of", "planning_cluster_obt"), ["as_of", "planning_cluster_obt"]))
    return elasticity_gap(matrix, threshold_pp, by=("as_of",))
