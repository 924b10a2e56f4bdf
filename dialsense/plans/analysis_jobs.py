"""Jobs for approximate dashboards, the lead-intent model and stop-point history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialsense.config import DEFAULT
from dialsense.functions.storage import new_work_dir
from dialsense.operators import approx as AP
from dialsense.operators import curves as C
from dialsense.operators import intent as I
from dialsense.operators import trend as TR
from dialsense.plans.jobs import _sources, deduped_facts_of, expanded_of, facts_of, written
from dialsense.plans.report_jobs import _scoped_products
from dialsense.sources.tables import tasks_for


def approx_lead_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.approx_lead_universe(expanded_of(_sources(spark, source_dir)))


def approx_attempt_step_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.approx_attempt_step_funnel(expanded_of(_sources(spark, source_dir)))


def approx_daily_active_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.approx_daily_active_leads(_scoped_products(_sources(spark, source_dir)))


def handle_seconds_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.handle_seconds_quantiles(_scoped_products(_sources(spark, source_dir)))


def lead_intent_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on history before 2026, save the model, write and return recent scores."""
    work = new_work_dir(spark, "lead_intent_model")
    features = I.attempt_features(deduped_facts_of(_sources(spark, source_dir)))
    features = features.checkpoint(eager=True)
    model = I.train_intent_model(features)
    model.write().overwrite().save(work + "/model")
    scores = I.score_attempts(model, features)
    scores.write.mode("overwrite").parquet(work + "/scores")
    return spark.read.parquet(work + "/scores")


# --- stop points over time -----------------------------------------------------

def weekly_as_of(first: dt.date = dt.date(2025, 10, 5),
                 last: dt.date = dt.date(2026, 2, 1)) -> list[dt.date]:
    """Every Sunday from `first` to `last` inclusive."""
    out, d = [], first
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def _step_changes(facts: DataFrame, dates: Column) -> DataFrame:
    """What each lead adds to the counts of its steps, and from which of the dates on."""
    expanded = C.expand_segments(facts, DEFAULT.curves)
    has_lead = F.col("id_lead").isNotNull()
    known_from = lambda day: F.array_min(F.filter(dates, lambda d: d >= day))
    # The call date is the date of ts_started.
    steps = (expanded.withColumn("__d", F.to_date("ts_started"))
             .withColumn("n_tentativa", F.when(has_lead, F.col("n_tentativa")).otherwise(1))
             .groupBy("planning_cluster", "id_lead", "n_tentativa")
             .agg(known_from(F.min("__d")).alias("tried_from"),
                  known_from(F.min(F.when(has_lead & (F.col("is_connect") == 1), F.col("__d")))).alias("hit_from")))
    # A lead's first connect moves when a connect known later has a lower number.
    lead = Window.partitionBy("planning_cluster", "id_lead")
    by_hit = lead.orderBy(F.col("hit_from").asc_nulls_last(), "n_tentativa")
    earlier = by_hit.rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(
        "*", F.min("tried_from").over(lead).alias("lead_from"), F.row_number().over(by_hit).alias("row"),
        F.min(F.when(F.col("hit_from").isNotNull(), F.col("n_tentativa"))).over(earlier).alias("first"))
    step, first = F.col("n_tentativa"), F.col("first")
    is_first = F.col("hit_from").isNotNull() & (first.isNull() | (step < first))

    def change(when, since, at, **counts):
        columns = [F.lit(counts.get(c, 0)).cast("long").alias(c) for c in ("tried", "hit", "new", "leads")]
        return F.when(when, F.struct(F.col(since).alias("since"), at.cast("int").alias("n_tentativa"), *columns))

    changes = F.array(
        change(has_lead, "tried_from", step, tried=1), change(~has_lead, "tried_from", step),
        change(F.col("hit_from").isNotNull(), "hit_from", step, hit=1),
        change(is_first, "hit_from", step, new=1), change(is_first & first.isNotNull(), "hit_from", first, new=-1),
        # A lead counts for its segment, not for a step.
        change(has_lead & (F.col("row") == 1), "lead_from", F.lit(None), leads=1))
    return (steps.select("planning_cluster", F.explode(F.filter(changes, lambda c: c["since"].isNotNull())).alias("c"))
            .select("planning_cluster", "c.*"))


def stop_point_history_of(facts: DataFrame, as_of_dates: list[dt.date], tasks: int | None = None) -> DataFrame:
    """Attempt stop points and total reach of each segment as of each date.

    Each (segment, lead, attempt) is reduced to the first date it was tried
    and the first date it connected. From these follow the changes of the step
    counts per as-of date; only these few sums are added up for every later
    date, no lead is copied. Attempt numbers stay as numbered over all facts.
    Attempts without a lead change no stop point; one row per segment stands
    for them, so that segments without leads keep theirs. With `tasks`, leads
    are dealt into so many parts once, for all steps.
    """
    dates = F.array(*[F.lit(d) for d in as_of_dates])
    if tasks:
        has_lead = F.col("id_lead").isNotNull()
        changes = _step_changes(facts.where(has_lead).repartition(tasks, "id_lead"), dates).unionByName(
            _step_changes(facts.where(~has_lead), dates))
    else:
        changes = _step_changes(facts, dates)
    sums = lambda: [F.sum(c).alias(c) for c in ("tried", "hit", "new", "leads")]
    changed = changes.groupBy("planning_cluster", "n_tentativa", "since").agg(*sums())
    counts = (changed.withColumn("as_of", F.explode(F.filter(dates, lambda d: d >= F.col("since"))))
              .withColumn("planning_cluster", F.concat_ws("|", F.date_format("as_of", "yyyy-MM-dd"), "planning_cluster"))
              .groupBy("planning_cluster", "n_tentativa").agg(*sums()))
    segment = Window.partitionBy("planning_cluster")
    funnel = counts.select(
        "planning_cluster", "n_tentativa", F.col("tried").alias("leads_tentados_n"), F.col("hit").alias("conexoes_n"),
        F.col("new").alias("novas_conexoes_unicas"), F.sum("leads").over(segment).alias("total_estoque_cluster"),
        F.coalesce(F.max(F.when(F.col("tried") > 0, F.col("n_tentativa"))).over(segment), F.lit(0)).alias("last_step"))
    curve = C.attempt_curve_from_funnel(funnel.where(F.col("n_tentativa").isNotNull()), DEFAULT.curves)
    stops = C.stop_points(curve)
    parts = F.split(F.col("planning_cluster"), r"\|", 2)
    return stops.select(F.to_date(parts[0]).alias("as_of"),
                        parts[1].alias("planning_cluster"),
                        "n_start_ss", "n_end_ss", "max_reach_total")


def stop_point_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return stop_point_history_of(facts_of(_sources(spark, source_dir)), weekly_as_of(), tasks_for(spark, source_dir))


def weekly_elasticity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The elasticity gap of each channel as of every week end."""
    # An analyst's days lie together, so that they are added up before they move.
    daily = written(TR.daily_sums(facts_of(_sources(spark, source_dir))).repartition("email_norm"), "daily_sums")
    return TR.elasticity_trend(daily, weekly_as_of())
