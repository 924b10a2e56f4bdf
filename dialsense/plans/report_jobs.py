"""Jobs for operational reports and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.config import DEFAULT
from dialsense.functions.storage import new_work_dir
from dialsense.operators import capacity as CAP
from dialsense.operators import curves as C
from dialsense.operators import prepare as P
from dialsense.operators import quality as Q
from dialsense.operators import reports as R
from dialsense.operators import touches as TO
from dialsense.operators import waits as W
from dialsense.plans.jobs import _sources, deduped_facts_of, facts_of, written
from dialsense.sources.tables import SCHEMAS, Sources, read_table, tasks_for


def _scoped(src: Sources) -> DataFrame:
    return P.scoped_attempts(src.attempts, src.campaigns, DEFAULT.facts)


def _scoped_products(src: Sources) -> DataFrame:
    """Scoped attempts with planning_cluster = the campaign's product."""
    products = src.campaigns.select("id_campaign",
                                    F.col("macro_product").alias("planning_cluster"))
    return _scoped(src).join(F.broadcast(products), "id_campaign")


def lead_call_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    facts = facts_of(src)
    expanded = C.expand_segments(facts, DEFAULT.curves)
    stops = C.stop_points(C.attempt_curve_from_expanded(expanded, DEFAULT.curves))
    return written(R.lead_call_decisions(expanded, stops, DEFAULT.curves), "lead_call_decisions")


def attempt_cap_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return R.attempt_cap_breaches(_scoped(src), src.campaigns)


def campaign_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.campaign_daily_volume(_scoped(_sources(spark, source_dir)))


def agent_daily_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return R.agent_daily_productivity(_scoped(src), P.agent_directory(src.users),
                                      DEFAULT.facts.broadcast_rows)


def connect_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.connect_rate_by_hour(_scoped_products(_sources(spark, source_dir)))


def disposition_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.disposition_mix(_scoped(_sources(spark, source_dir)))


def lead_attempt_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.lead_attempt_history(deduped_facts_of(_sources(spark, source_dir)))


def best_hour_by_attempt(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.best_hour_by_attempt(deduped_facts_of(_sources(spark, source_dir)))


def import_cohort_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return R.import_cohort_reach(P.latest_import(src.mailing), _scoped(src), src.campaigns)


def funnel_conversion_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.funnel_conversion_by_channel(deduped_facts_of(_sources(spark, source_dir)))


def mailing_reimports(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.mailing_reimports(_sources(spark, source_dir).mailing)


def agents_without_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return R.agents_without_directory(_scoped(src), P.agent_directory(src.users),
                                      DEFAULT.facts.broadcast_rows)


def converter_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return R.converter_credit(src.funnel, src.dim_user, facts_of(src),
                              DEFAULT.facts.funnel_since, DEFAULT.facts.opportunity_prefix,
                              DEFAULT.facts.broadcast_rows)


def handle_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.handle_time_stats(_scoped_products(_sources(spark, source_dir)))


def opportunity_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    tasks = tasks_for(spark, source_dir)
    first = P.first_opportunity(src.funnel, src.attempts, src.campaigns, DEFAULT.facts, tasks)
    return R.opportunity_fanout(first, facts_of(src), deduped_facts_of(src), tasks)


def stale_import_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.stale_import_attempts(deduped_facts_of(_sources(spark, source_dir)))


def top_dialled_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_dialled_leads(_scoped(_sources(spark, source_dir)))


def measured_queue_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return CAP.measured_capacity(_scoped_products(src), P.agent_directory(src.users), DEFAULT.scores)


def opportunity_last_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return TO.last_touch(P.opportunities(src.funnel, DEFAULT.facts), _scoped_products(src), P.agent_directory(src.users))


def retry_wait_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.retry_waits(_scoped_products(_sources(spark, source_dir)))


def opportunity_delay_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return W.opportunity_delays(_scoped_products(src), P.opportunities(src.funnel, DEFAULT.facts), DEFAULT.scores.as_of)


def peak_seats_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return CAP.seats_in_use(_scoped_products(src), P.agent_directory(src.users))


# --- data quality ------------------------------------------------------------

def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {name: read_table(spark, source_dir, name) for name in SCHEMAS}
    return Q.null_profiles(tables)


def attempt_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.attempt_duplicates(read_table(spark, source_dir, "dial_attempts"))


def attempt_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split raw attempts into a clean table and a quarantine table (returned)."""
    work = new_work_dir(spark, "attempt_quarantine")
    return Q.write_quarantine(read_table(spark, source_dir, "dial_attempts"),
                              work + "/clean_attempts", work + "/quarantined_attempts")
