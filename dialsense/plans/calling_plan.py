"""Whom to call next: the recall schedule and the next day's call list.

The call list is made from catalog tables. The attempt facts are built and
stored once, and every figure on the list (stop points, best hours, age
limits, elastic channels) is derived from that stored table.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.config import DEFAULT, CurveConfig
from dialsense.operators import curves as C
from dialsense.operators import elasticity as E
from dialsense.operators import prepare as P
from dialsense.operators import reports as R
from dialsense.operators import scores as S
from dialsense.plans.jobs import _sources, deduped_facts_of, facts_of, written
from dialsense.plans.segment_jobs import quadrants_of, tiers_of
from dialsense.sources.tables import Sources, catalog_sources, publish, register_extracts

LEAD = ["id_lead", "planning_cluster"]


def _decisions(facts: DataFrame) -> DataFrame:
    expanded = C.expand_segments(facts, DEFAULT.curves)
    stops = C.stop_points(C.attempt_curve_from_expanded(expanded, DEFAULT.curves))
    return R.lead_call_decisions(expanded, stops, DEFAULT.curves)


def _with_next_hour(leads: DataFrame, best_hours: DataFrame) -> DataFrame:
    """Add the product's best hour for the lead's next attempt; NULL where no hour is preferred."""
    hours = best_hours.select("planning_cluster", F.col("n_tentativa").alias("next_attempt"),
                              F.col("best_hour").alias("next_call_hour"))
    return leads.join(hours, ["planning_cluster", "next_attempt"], "left").select(
        *LEAD, "decision", "next_attempt", "next_call_hour")


def recall_schedule(decisions: DataFrame, history: DataFrame, best_hours: DataFrame) -> DataFrame:
    """Every lead still worth calling, with its next attempt's number and hour.

    `history` counts each attempt once, so a lead's opportunities do not raise the number.
    """
    again = decisions.where(F.col("decision").isin("continue", "slow_down")).select(*LEAD, "decision")
    done = history.select(*LEAD, F.col("attempts").cast("int").alias("done"))
    return _with_next_hour(again.join(done, LEAD, "left").withColumn(
        "next_attempt", F.coalesce("done", F.lit(0)) + 1), best_hours)


def lead_recall_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    single = deduped_facts_of(src)
    return recall_schedule(_decisions(facts_of(src)), R.lead_attempt_history(single), R.best_hour_by_attempt(single))


def imports_by_product(src: Sources, planned: dt.date, cfg: CurveConfig) -> DataFrame:
    """(lead, product, date) of each lead's latest import by the planned day into a product that is called."""
    products = src.campaigns.where(~F.col("macro_product").isin(*cfg.excluded_products)).select(
        "id_campaign", F.col("macro_product").alias("planning_cluster"))
    return (src.mailing.where(F.to_date("ts_imported") <= F.lit(planned)).join(products, "id_campaign")
            .groupBy(*LEAD).agg(F.to_date(F.max("ts_imported")).alias("imported")))


def call_list(src: Sources, facts: DataFrame, planned: dt.date) -> DataFrame:
    """Leads to call after the planned day: those worth another call, and imported ones never called.

    `facts` is the stored fact table with copies marked. Age and channel inform
    the caller; they remove no lead.
    """
    cfg = DEFAULT.curves
    single = P.single_attempts(facts)
    best = R.best_hour_by_attempt(single)
    decisions = written(_decisions(facts), "call_decisions")
    imports = imports_by_product(src, planned, cfg)
    new = _with_next_hour(imports.join(decisions, LEAD, "left_anti").select(
        *LEAD, F.lit("new").alias("decision"), F.lit(1).alias("next_attempt")), best)
    leads = recall_schedule(decisions, R.lead_attempt_history(single), best).unionByName(new)

    limits = C.stop_points(C.age_curve(facts, cfg, min_step=0)).select("planning_cluster", "d_start_ss", "d_end_ss")
    channels = P.context_of_leads(src.funnel, DEFAULT.facts).select("id_lead", "planning_cluster_obt")
    labelled = E.label_facts(facts, tiers_of(S.channel_scores(facts, DEFAULT.scores)),
                             quadrants_of(S.analyst_scores(facts, DEFAULT.scores)))
    elastic = E.elasticity_gap(E.elasticity_matrix(labelled)).where("is_elastic").select(
        "planning_cluster_obt", F.lit(True).alias("top_analysts"))

    age = F.datediff(F.lit(planned), "imported")
    limit = lambda c: F.coalesce(c, F.lit(cfg.age_fallback))
    stage = (F.when(age >= limit("d_end_ss"), "stop").when(age >= limit("d_start_ss"), "slow_down")
             .when(age.isNotNull(), "continue"))
    return (leads.join(imports, LEAD, "left").join(limits, "planning_cluster", "left")
            .join(channels, "id_lead", "left").join(elastic, "planning_cluster_obt", "left")
            .select(*LEAD, "decision", "next_attempt", "next_call_hour", age.alias("lead_age_days"),
                    stage.alias("age_decision"), "planning_cluster_obt",
                    F.coalesce("top_analysts", F.lit(False)).alias("top_analysts")))


def publish_call_list(spark: SparkSession, database: str, planned: dt.date) -> DataFrame:
    """Make the call list from a database's tables and publish it there as `call_list`."""
    src = catalog_sources(spark, database)
    facts = written(P.attempt_facts(src, DEFAULT.facts, mark_copies=True), "facts_for_calling")
    return publish(call_list(src, facts, planned), f"{database}.call_list")


def daily_calling_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The call list of a folder's extracts, by way of the session's catalog."""
    database = f"calls_{crc32(source_dir.encode()):08x}"
    register_extracts(spark, source_dir, database)
    return publish_call_list(spark, database, DEFAULT.scores.as_of)
