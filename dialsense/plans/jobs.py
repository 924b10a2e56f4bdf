"""Runnable jobs: each reads the raw extracts in one folder and returns a result.

Every function here takes `(spark, source_dir)`, reads the seven extracts of
`source_dir` with their declared schemas and composes the operators into one
lazy Spark plan. Nothing is collected. Jobs whose result is a table other
systems read (the fact tables, the curves, the seating, the call decisions)
write it with `written` and return the written table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.config import DEFAULT
from dialsense.functions.storage import exists, new_work_dir, work_dir
from dialsense.operators import curves as C
from dialsense.operators import prepare as P
from dialsense.sources.tables import Sources, extracts_state, load_sources, tasks_for


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return load_sources(spark, source_dir)


def written(df: DataFrame, name: str, order_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a job's result as a table in a fresh folder and return the table.

    Each run writes its own folder under the checkpoint root, so a rerun never
    appends to an earlier result.
    """
    path = new_work_dir(df.sparkSession, name)
    (df.orderBy(*order_by) if order_by else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_day(facts: DataFrame, path: str, tasks: int,
                 complete: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> None:
    """Write facts partitioned by call date; a busy day is split among tasks by attempt.

    Rows are dealt by hash: dealing them by range would first build the whole
    table once more, just to find the ranges. `complete` adds columns that need
    not move with the rows.
    """
    part = F.pmod(F.xxhash64("id_lead", "n_tentativa"), F.lit(1 + tasks // 32))
    (complete(facts.repartition(tasks, "call_date", part))
     .write.mode("overwrite").partitionBy("call_date").parquet(path))


def _stored_facts(src: Sources, name: str, **kind: bool) -> DataFrame:
    """The fact table of a folder's extracts, built once and then read.

    Its place under the checkpoint root follows from the state of the
    extracts: every job of a session reads the same table, and changed extracts
    get a new one.
    """
    spark = src.attempts.sparkSession
    tasks = tasks_for(spark, src.folder)
    lookups = P.fact_lookups(src, DEFAULT.facts, tasks)
    facts = P.looked_up_by_lead(src.attempts, lookups, DEFAULT.facts, tasks=tasks, **kind)
    complete = lambda dealt: P.with_details(dealt, lookups, DEFAULT.facts)
    path = work_dir(spark, f"{name}/{extracts_state(spark, src.folder)}")
    if not exists(spark, path + "/_SUCCESS"):
        write_by_day(facts, path, tasks, complete)
    return spark.read.schema(complete(facts).schema).parquet(path)


def _marked_facts(src: Sources) -> DataFrame:
    """The stored fact table, with is_copy and n_single: all that its variant without copies needs."""
    return _stored_facts(src, "attempt_facts", mark_copies=True, number_single=True)


def facts_of(src: Sources) -> DataFrame:
    if src.folder is None:
        return P.attempt_facts(src, DEFAULT.facts)
    return _marked_facts(src).select(*P.FACT_COLUMNS)


def deduped_facts_of(src: Sources) -> DataFrame:
    """One fact per attempt, read from the same stored table as `facts_of`."""
    if src.folder is None:
        return P.attempt_facts(src, DEFAULT.facts, dedupe_opportunities=True)
    return (_marked_facts(src).where(~F.col("is_copy")).withColumn("n_tentativa", F.col("n_single"))
            .select(*P.FACT_COLUMNS))


def expanded_of(src: Sources) -> DataFrame:
    return C.expand_segments(facts_of(src), DEFAULT.curves)


# --- preparation -----------------------------------------------------------

def campaign_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign dimension; also registered as the `campaign_lookup` view."""
    out = P.campaign_lookup(_sources(spark, source_dir).campaigns)
    out.createOrReplaceTempView("campaign_lookup")
    return out


def agent_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.agent_directory(_sources(spark, source_dir).users)


def user_key_by_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.user_key_by_email(_sources(spark, source_dir).dim_user)


def latest_import(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.latest_import(_sources(spark, source_dir).mailing)


def scoped_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return P.scoped_attempts(src.attempts, src.campaigns, DEFAULT.facts)


def utc_attempts_localised(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoped attempts of an extract whose times are UTC, by local time."""
    src = _sources(spark, source_dir)
    return P.scoped_attempts(P.localised(src.attempts, DEFAULT.facts.local_zone), src.campaigns, DEFAULT.facts)


def lead_context(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return P.lead_context(src.funnel, src.attempts, src.campaigns, DEFAULT.facts, tasks_for(spark, source_dir))


def first_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return P.first_opportunity(src.funnel, src.attempts, src.campaigns, DEFAULT.facts, tasks_for(spark, source_dir))


def attempt_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The attempt fact table, stored partitioned by call date for the other jobs
    and registered as the `attempt_facts` view."""
    out = facts_of(_sources(spark, source_dir))
    out.createOrReplaceTempView("attempt_facts")
    return out


def attempt_facts_deduped(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fact row per attempt, stored partitioned by call date."""
    src = _sources(spark, source_dir)
    return _stored_facts(src, "attempt_facts_deduped", dedupe_opportunities=True).select(*P.FACT_COLUMNS)


# --- exhaustion curves ------------------------------------------------------

def expanded_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return expanded_of(_sources(spark, source_dir))


def lead_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.lead_universe(expanded_of(_sources(spark, source_dir)))


def first_success_attempt(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.first_success(expanded_of(_sources(spark, source_dir)),
                           "n_tentativa", "n_primeiro_sucesso")


def first_success_age(spark: SparkSession, source_dir: str) -> DataFrame:
    aged = C.with_lead_age(expanded_of(_sources(spark, source_dir)))
    return C.first_success(aged, "dias_vida", "dia_primeiro_sucesso")


def attempt_step_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.step_funnel(expanded_of(_sources(spark, source_dir)), "n_tentativa")


def age_step_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    aged = C.with_lead_age(expanded_of(_sources(spark, source_dir)))
    return C.step_funnel(aged, "dias_vida", with_rows=True)


def _attempt_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.attempt_curve(facts_of(_sources(spark, source_dir)), DEFAULT.curves, tasks=tasks_for(spark, source_dir))


def _age_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.age_curve(facts_of(_sources(spark, source_dir)), DEFAULT.curves, tasks=tasks_for(spark, source_dir))


def attempt_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """The attempt curve, written ordered by segment and attempt number."""
    return written(_attempt_curve(spark, source_dir), "attempt_curve",
                   order_by=("planning_cluster", "n_tentativa"))


def age_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """The age curve, written ordered by segment and lead age."""
    return written(_age_curve(spark, source_dir), "age_curve",
                   order_by=("planning_cluster", "dias_vida"))


def age_curve_nonnegative(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.age_curve(facts_of(_sources(spark, source_dir)), DEFAULT.curves, min_step=0,
                       tasks=tasks_for(spark, source_dir))


def attempt_stop_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.stop_points(_attempt_curve(spark, source_dir))


def age_stop_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.stop_points(_age_curve(spark, source_dir))
