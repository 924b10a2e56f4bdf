"""Operational reports over scoped attempts and the fact table.

The dialer delivers some attempts more than once; those copies are equal in
every column, so reports that count attempts drop repeated ids first
(`distinct_attempts`) and then aggregate. Every report is a grouped
aggregation with map-side partial aggregation; the few that rank (best hour,
top leads, disposition share) rank over an already aggregated table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialsense.config import CONNECT_DISPOSITION, HELLO_DISPOSITIONS, CurveConfig
from dialsense.functions.expressions import pct, ratio2
from dialsense.functions.joins import lookup_join



def _is_connect() -> F.Column:
    return F.col("id_disposition") == CONNECT_DISPOSITION


def distinct_attempts(scoped: DataFrame) -> DataFrame:
    """One row per attempt id (repeated deliveries are exact copies)."""
    return scoped.dropDuplicates(["id_attempts_raw_data"])


def _week_start(day: F.Column) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def lead_call_decisions(expanded: DataFrame, stops: DataFrame,
                        cfg: CurveConfig = CurveConfig()) -> DataFrame:
    """Per lead and product: continue, slow down, stop, or already connected."""
    rollups = [name for name, _ in cfg.rollups]
    rows = expanded.where(~F.col("planning_cluster").isin(*rollups)
                          & F.col("id_lead").isNotNull())
    per_lead = rows.groupBy("id_lead", "planning_cluster").agg(
        F.max("n_tentativa").cast("int").alias("attempts"),
        (F.max("is_connect") == 1).alias("connected"),
        F.max("ts_started").alias("last_call"))
    # One stop-point row per segment (products of the campaign map plus roll-ups).
    out = per_lead.join(F.broadcast(stops.select("planning_cluster", "n_start_ss", "n_end_ss")),
                        "planning_cluster", "left")
    decision = (F.when(F.col("connected"), F.lit("connected"))
                .when(F.col("attempts") >= F.col("n_end_ss"), F.lit("stop"))
                .when(F.col("attempts") >= F.col("n_start_ss"), F.lit("slow_down"))
                .otherwise(F.lit("continue")))
    return out.select("id_lead", "planning_cluster", "attempts", "connected", "last_call",
                      "n_start_ss", "n_end_ss", decision.alias("decision"))


def attempt_cap_breaches(scoped: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Leads dialled in a campaign more often than its attempt cap."""
    per = (scoped.where(F.col("id_lead").isNotNull())
           .groupBy("id_lead", "id_campaign")
           .agg(F.countDistinct("id_attempts_raw_data").alias("attempts")))
    out = lookup_join(per, campaigns.select("id_campaign", "attempt_cap"), "id_campaign", "inner")
    return (out.where(F.col("attempts") > F.col("attempt_cap"))
            .select("id_lead", "id_campaign", "attempts", "attempt_cap",
                    (F.col("attempts") - F.col("attempt_cap")).cast("bigint").alias("excess")))


def campaign_daily_volume(scoped: DataFrame) -> DataFrame:
    """Per campaign and day: attempts, leads, connects, hello outcomes, handle time."""
    return distinct_attempts(scoped).groupBy("id_campaign", "call_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("id_lead").alias("leads"),
        _count_if(_is_connect()).alias("connects"),
        _count_if(F.col("id_disposition").isin(*HELLO_DISPOSITIONS)).alias("alos"),
        F.sum("handle_seconds").cast("bigint").alias("handle_seconds"))


def agent_daily_productivity(scoped: DataFrame, directory: DataFrame,
                             max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Per analyst e-mail and day: attempts, connects, total and average handle time."""
    d = directory.where(F.col("email_norm").isNotNull()).select("id_agent", "email_norm")
    rows = lookup_join(distinct_attempts(scoped), d, "id_agent", "inner", max_broadcast_rows)
    agg = rows.groupBy("email_norm", "call_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(_is_connect()).alias("connects"),
        F.sum("handle_seconds").cast("bigint").alias("handle_seconds"))
    return agg.withColumn("avg_handle_seconds",
                          ratio2("handle_seconds", "attempts").cast("double"))


def connect_rate_by_hour(scoped_products: DataFrame, excluded=("Manual",)) -> DataFrame:
    """Per product and hour of day: attempts, leads, connects and connect rate."""
    rows = distinct_attempts(scoped_products).where(~F.col("planning_cluster").isin(*excluded))
    agg = rows.groupBy("planning_cluster", "call_hour").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("id_lead").alias("leads"),
        _count_if(_is_connect()).alias("connects"))
    return agg.withColumn("connect_pct", pct("connects", "attempts").cast("double"))


def disposition_mix(scoped: DataFrame) -> DataFrame:
    """Per campaign and outcome code: attempts and share of the campaign."""
    agg = distinct_attempts(scoped).groupBy("id_campaign", "id_disposition").agg(
        F.count(F.lit(1)).alias("attempts"))
    total = F.sum("attempts").over(Window.partitionBy("id_campaign"))
    return agg.withColumn("share_pct", pct(F.col("attempts"), total).cast("double"))


def lead_attempt_history(deduped_facts: DataFrame) -> DataFrame:
    """Per lead and product: attempts, first and last call, connects, first connect, opp."""
    rows = deduped_facts.where(F.col("id_lead").isNotNull()
                               & F.col("planning_cluster").isNotNull())
    return rows.groupBy("id_lead", "planning_cluster").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("ts_started").alias("first_call"),
        F.max("ts_started").alias("last_call"),
        F.sum("is_connect").cast("bigint").alias("connects"),
        F.min(F.when(F.col("is_connect") == 1, F.col("n_tentativa"))).cast("int")
        .alias("first_connect_attempt"),
        (F.max("is_opp") == 1).alias("ever_opp"))


def best_hour_by_attempt(deduped_facts: DataFrame, min_leads: int = 100,
                         excluded=("Manual",)) -> DataFrame:
    """For each product and attempt number, the hour with the best lead connect rate."""
    rows = deduped_facts.where(F.col("planning_cluster").isNotNull()
                               & ~F.col("planning_cluster").isin(*excluded))
    # Per lead first: did the lead connect at this product, attempt and hour?
    per_lead = rows.where(F.col("id_lead").isNotNull()).groupBy(
        "planning_cluster", "n_tentativa", "call_hour", "id_lead").agg(
        F.max("is_connect").alias("hit"))
    agg = per_lead.groupBy("planning_cluster", "n_tentativa", "call_hour").agg(
        F.count(F.lit(1)).alias("tried"), _count_if(F.col("hit") == 1).alias("hit"))
    ok = agg.where(F.col("tried") >= min_leads)
    rate = F.col("hit") * F.lit(1.0).cast("decimal(2,1)") / F.col("tried")
    w = Window.partitionBy("planning_cluster", "n_tentativa").orderBy(
        rate.desc(), F.col("call_hour").asc())
    best = ok.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    return best.select("planning_cluster", "n_tentativa",
                       F.col("call_hour").alias("best_hour"), "tried",
                       pct("hit", "tried").cast("double").alias("connect_pct"))


def import_cohort_reach(latest: DataFrame, scoped: DataFrame, campaigns: DataFrame,
                        days: int = 7, excluded=("Manual",)) -> DataFrame:
    """Per product and import week: leads imported, dialled, and connected within a week."""
    products = campaigns.select("id_campaign", F.col("macro_product").alias("planning_cluster"))
    cohort = lookup_join(latest, products, "id_campaign", "inner").where(
        ~F.col("planning_cluster").isin(*excluded)).select(
        "id_lead", "id_campaign", "planning_cluster",
        F.to_date("ts_imported").alias("import_date"),
        _week_start(F.to_date("ts_imported")).alias("import_week"))
    calls = (scoped.where(F.col("id_lead").isNotNull())
             .groupBy("id_lead", "id_campaign")
             .agg(F.lit(True).alias("dialled"),
                  F.collect_set(F.when(_is_connect(), F.col("call_date"))).alias("__connect_days")))
    joined = cohort.join(calls, ["id_lead", "id_campaign"], "left")
    in_week = F.exists(F.col("__connect_days"), lambda d: (d >= F.col("import_date"))
                       & (d <= F.date_add(F.col("import_date"), days)))
    flagged = joined.select(
        "planning_cluster", "import_week", "id_lead",
        F.coalesce(F.col("dialled"), F.lit(False)).alias("dialled"),
        F.coalesce(in_week, F.lit(False)).alias("connected"))
    agg = flagged.groupBy("planning_cluster", "import_week").agg(
        F.countDistinct("id_lead").alias("imported_leads"),
        F.countDistinct(F.when(F.col("dialled"), F.col("id_lead"))).alias("dialled_leads"),
        F.countDistinct(F.when(F.col("connected"), F.col("id_lead"))).alias("connected_7d"))
    return agg.withColumn("reach_7d_pct", pct("connected_7d", "imported_leads").cast("double"))


def funnel_conversion_by_channel(deduped_facts: DataFrame) -> DataFrame:
    """Per channel: dialled, connected and converted leads, with rates."""
    rows = deduped_facts.where(F.col("id_lead").isNotNull()
                               & F.col("planning_cluster_obt").isNotNull())
    per_lead = rows.groupBy("planning_cluster_obt", "id_lead").agg(
        F.max("is_connect").alias("c"), F.max("is_opp").alias("o"))
    agg = per_lead.groupBy("planning_cluster_obt").agg(
        F.count(F.lit(1)).alias("leads"),
        _count_if(F.col("c") == 1).alias("connected_leads"),
        _count_if(F.col("o") == 1).alias("opp_leads"))
    return agg.select("*", pct("connected_leads", "leads").cast("double").alias("connect_pct"),
                      pct("opp_leads", "leads").cast("double").alias("opp_pct"))


def mailing_reimports(mailing: DataFrame) -> DataFrame:
    """Per campaign: import rows, leads, re-imported leads, most imports of one lead."""
    per_lead = mailing.groupBy("id_campaign", "id_lead").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ts_imported").alias("times"))
    return per_lead.groupBy("id_campaign").agg(
        F.sum("rows").cast("bigint").alias("import_rows"),
        F.count(F.lit(1)).alias("leads"),
        _count_if(F.col("times") >= 2).alias("reimported_leads"),
        F.max("times").cast("bigint").alias("max_imports"))


def agents_without_directory(scoped: DataFrame, directory: DataFrame,
                             max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Dialling agents with no directory row or no e-mail, with their attempts."""
    per = (scoped.where(F.col("id_agent").isNotNull()).groupBy("id_agent")
           .agg(F.countDistinct("id_attempts_raw_data").alias("attempts")))
    d = directory.select("id_agent", F.lit(True).alias("__known"), "email")
    out = lookup_join(per, d, "id_agent", "left", max_broadcast_rows)
    reason = (F.when(F.col("__known").isNull(), F.lit("missing"))
              .when(F.col("email").isNull(), F.lit("no_email")))
    return out.select("id_agent", reason.alias("reason"), "attempts").where(
        F.col("reason").isNotNull())


def converter_credit(funnel: DataFrame, dim_user: DataFrame, facts: DataFrame,
                     since: dt.date = dt.date(2025, 1, 1), prefix: str = "opportunity",
                     max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Per converting e-mail: leads converted, and how many it connected itself."""
    users = dim_user.where(F.col("email").isNotNull()).select(
        F.col("sk_user").alias("sk_user_conversion"), F.lower("email").alias("email_norm"))
    events = funnel.where(F.col("cd_funnel_step").startswith(prefix)
                          & (F.col("date") >= F.lit(since)))
    conv = lookup_join(events, users, "sk_user_conversion", "inner", max_broadcast_rows) \
        .select("email_norm", F.col("sk_lead").alias("id_lead")).distinct()
    own = (facts.where((F.col("is_connect") == 1) & F.col("email_norm").isNotNull()
                       & F.col("id_lead").isNotNull())
           .select("email_norm", "id_lead").distinct()
           .withColumn("__self", F.lit(True)))
    joined = conv.join(own, ["email_norm", "id_lead"], "left")
    return joined.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("converted_leads"),
        _count_if(F.col("__self")).alias("self_connected_leads"))


def handle_time_stats(scoped_products: DataFrame) -> DataFrame:
    """Per product and connect flag: attempts, average and maximum handle seconds."""
    rows = distinct_attempts(scoped_products).withColumn(
        "is_connect", F.when(_is_connect(), F.lit(1)).otherwise(F.lit(0)))
    agg = rows.groupBy("planning_cluster", "is_connect").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("handle_seconds").alias("__total"),
        F.max("handle_seconds").cast("int").alias("max_handle_seconds"))
    return agg.select("planning_cluster", "is_connect", "attempts",
                      ratio2("__total", "attempts").cast("double").alias("avg_handle_seconds"),
                      "max_handle_seconds")


def opportunity_fanout(first_opp: DataFrame, facts: DataFrame,
                       deduped_facts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Leads with several opportunity converters and the extra fact rows they cause.

    Facts are counted per lead before they meet those leads. `tasks` is the
    number of parts to deal leads into.
    """
    multi = (first_opp.where(F.col("id_lead").isNotNull()).groupBy("id_lead")
             .agg(F.count(F.lit(1)).alias("converters"))
             .where(F.col("converters") > 1))
    rows = (facts.select("id_lead", F.lit(1).alias("__n"))
            .unionByName(deduped_facts.select("id_lead", F.lit(-1).alias("__n")))
            .where(F.col("id_lead").isNotNull()))
    extra = (rows.repartition(tasks, "id_lead") if tasks else rows).groupBy("id_lead").agg(F.sum("__n").alias("__extra"))
    return multi.join(extra, "id_lead", "left").select(
        "id_lead", "converters", F.coalesce("__extra", F.lit(0)).cast("bigint").alias("extra_fact_rows"))


def stale_import_attempts(deduped_facts: DataFrame) -> DataFrame:
    """Per product: attempts with unknown or negative lead age."""
    rows = deduped_facts.where(F.col("planning_cluster").isNotNull())
    agg = rows.groupBy("planning_cluster").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("ts_imported").isNull()).alias("null_age"),
        _count_if(F.to_date("ts_started") < F.to_date("ts_imported")).alias("negative_age"))
    return agg.withColumn("negative_pct", pct("negative_age", "attempts").cast("double"))


def top_dialled_leads(scoped: DataFrame, n: int = 100) -> DataFrame:
    """The n leads dialled most often, ties to the lower lead id, ranked 1..n.

    `orderBy(...).limit(n)` keeps the top n of each task before one small
    merge, so no task sorts the whole lead table.
    """
    per = (scoped.where(F.col("id_lead").isNotNull()).groupBy("id_lead").agg(
        F.countDistinct("id_attempts_raw_data").alias("attempts"),
        F.countDistinct("id_campaign").alias("campaigns"),
        F.max("ts_started").alias("last_call")))
    top = per.orderBy(F.col("attempts").desc(), F.col("id_lead").asc()).limit(n)
    w = Window.orderBy(F.col("attempts").desc(), F.col("id_lead").asc())
    return top.select(F.row_number().over(w).cast("int").alias("lead_rank"),
                      "id_lead", "attempts", "campaigns", "last_call")
