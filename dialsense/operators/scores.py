"""Rolling performance scores of acquisition channels and analysts.

A score is the connect-to-opportunity rate (C2O, in percent) damped by the
square root of the entity's share of the busiest entity's connects, so a
small sample cannot outrank a large one on luck:

    score = r2(c2o * sqrt(connects / highest connects))

Windows are trailing day ranges ending at `as_of`: (as_of - n days, as_of].
Opportunities are counted on connected fact rows only. All rows count,
including opportunity fan-out copies.

The highest-connects reference is a one-row aggregate, broadcast to every
task, so no task has to hold the whole per-entity table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialsense.config import AllocationConfig, ScoreConfig
from dialsense.functions.expressions import pct, r2
from dialsense.sources.tables import require_columns


def in_window(cfg: ScoreConfig, days: int) -> Column:
    """call_date within (as_of - days, as_of]."""
    start = cfg.as_of - dt.timedelta(days=days)
    return (F.col("call_date") > F.lit(start)) & (F.col("call_date") <= F.lit(cfg.as_of))


def _window_metrics(cond: Column, suffix: str) -> list[Column]:
    connects = F.coalesce(F.sum(F.when(cond, F.col("is_connect"))), F.lit(0)).cast("bigint")
    opps = F.coalesce(
        F.sum(F.when(cond & (F.col("is_connect") == 1), F.col("is_opp"))), F.lit(0)
    ).cast("bigint")
    return [connects.alias(f"vol_conectadas_{suffix}"), opps.alias(f"vol_opps_{suffix}")]


def rate_and_score(df: DataFrame, suffix: str, score_col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the C2O percentage and the damped score of connects and opportunities.

    The highest connects are those of the whole table, or of each group of `by`.
    """
    conn_name = f"vol_conectadas_{suffix}"
    conn, opps = F.col(conn_name), F.col(f"vol_opps_{suffix}")
    # The highest connects is one row (per group) joined on a key, so every
    # task scores its own rows.
    keys = ["__k", *by]
    df = df.withColumn("__k", F.lit(1))
    top = df.groupBy(*keys).agg(F.max(conn_name).alias("__top"))
    df = df.join(F.broadcast(top), keys, "left").drop("__k")
    c2o = F.coalesce(pct(opps, conn), F.lit(0))
    damped = r2(c2o * F.sqrt(conn / F.nullif(F.col("__top"), F.lit(0))))
    return df.select(
        "*",
        c2o.cast("double").alias(f"c2o_pct_{suffix}"),
        F.when(conn > 0, damped).otherwise(F.lit(0.0)).cast("double").alias(score_col),
    ).drop("__top")


def channel_scores(facts: DataFrame, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Per acquisition channel: long-window connects, opportunities, C2O, score."""
    require_columns(facts, ("call_date", "planning_cluster_obt", "is_connect", "is_opp"),
                    "attempt facts")
    suffix = f"{cfg.long_days}d"
    rows = facts.where(in_window(cfg, cfg.long_days) & F.col("planning_cluster_obt").isNotNull())
    agg = rows.groupBy("planning_cluster_obt").agg(*_window_metrics(F.lit(True), suffix))
    return rate_and_score(agg, suffix, "score_ponderado").select(
        "planning_cluster_obt", f"vol_conectadas_{suffix}", f"vol_opps_{suffix}",
        f"c2o_pct_{suffix}", "score_ponderado")


def analyst_scores(facts: DataFrame, cfg: ScoreConfig = ScoreConfig()) -> DataFrame:
    """Per analyst e-mail: long and short window connects, opps, C2O, score.

    Analysts are the e-mails with fact rows in the long window; those without
    rows in the short window get zeros there.
    """
    require_columns(facts, ("call_date", "email_norm", "is_connect", "is_opp"), "attempt facts")
    long_s, short_s = f"{cfg.long_days}d", f"{cfg.short_days}d"
    rows = facts.where(in_window(cfg, cfg.long_days) & F.col("email_norm").isNotNull())
    agg = rows.groupBy(F.col("email_norm").alias("email")).agg(
        *_window_metrics(F.lit(True), long_s),
        *_window_metrics(in_window(cfg, cfg.short_days), short_s))
    out = rate_and_score(agg, long_s, f"score_ponderado_{long_s}")
    out = rate_and_score(out, short_s, f"score_ponderado_{short_s}")
    return out.select(
        "email",
        f"vol_conectadas_{long_s}", f"vol_opps_{long_s}", f"c2o_pct_{long_s}",
        f"score_ponderado_{long_s}",
        f"vol_conectadas_{short_s}", f"vol_opps_{short_s}", f"c2o_pct_{short_s}",
        f"score_ponderado_{short_s}")


def analyst_product_rates(facts: DataFrame, cfg: ScoreConfig = ScoreConfig(),
                          alloc: AllocationConfig = AllocationConfig()) -> DataFrame:
    """Per analyst: C2O percent per allocation product and window (NULL if no connects).

    One pass over the analyst's long-window rows computes all six rates with
    conditional sums, i.e. a pivot of (product, window) into columns.
    """
    require_columns(facts, ("call_date", "email_norm", "planning_cluster", "is_connect",
                            "is_opp"), "attempt facts")
    rows = facts.where(in_window(cfg, cfg.long_days) & F.col("email_norm").isNotNull())
    sums, rates = [], []
    for rate_name, product in alloc.rate_products:
        for days in (cfg.long_days, cfg.short_days):
            cond = (F.col("planning_cluster") == product) & in_window(cfg, days)
            name = f"c2o_{rate_name}_{days}d"
            sums.append(F.sum(F.when(cond & (F.col("is_connect") == 1), F.col("is_opp")))
                        .alias(f"{name}__opps"))
            sums.append(F.sum(F.when(cond, F.col("is_connect"))).alias(f"{name}__conn"))
            rates.append(pct(f"{name}__opps", f"{name}__conn").cast("double").alias(name))
    agg = rows.groupBy(F.col("email_norm").alias("email")).agg(*sums)
    return agg.select("email", *rates)
