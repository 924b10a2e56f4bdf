"""Jobs for performance scores, tiers, quadrants, elasticity and seating.

Small per-channel and per-analyst tables that several later steps read
(scores before clustering) are checkpointed to the session's checkpoint
folder, so the fact build behind them runs once and the clustering's
histogram read does not recompute it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.config import (
    DEFAULT,
    INACTIVE_LABEL,
    QUADRANT_LABELS,
    TIER_LABELS,
)
from dialsense.functions.storage import checkpoint_root
from dialsense.operators import allocation as A
from dialsense.operators import clustering as K
from dialsense.operators import elasticity as E
from dialsense.operators import scores as S
from dialsense.plans.jobs import _sources, facts_of, written
from dialsense.sources.tables import Sources, tasks_for

SWEEP_SHARES = (0.45, 0.50, 0.55, 0.60, 0.65)


def _pin(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate in the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _channel_scores(src: Sources, facts: DataFrame | None = None) -> DataFrame:
    return S.channel_scores(facts if facts is not None else facts_of(src), DEFAULT.scores)


def _analyst_scores(src: Sources, facts: DataFrame | None = None) -> DataFrame:
    return S.analyst_scores(facts if facts is not None else facts_of(src), DEFAULT.scores)


def tiers_of(scores: DataFrame) -> DataFrame:
    return K.tier_clusters(_pin(scores), TIER_LABELS, DEFAULT.clusters).select(
        "planning_cluster_obt", "score_ponderado", "nome_grupo")


def quadrants_of(scores: DataFrame) -> DataFrame:
    q = K.analyst_quadrants(_pin(scores), QUADRANT_LABELS, INACTIVE_LABEL, DEFAULT.clusters,
                            DEFAULT.scores.long_days, DEFAULT.scores.short_days)
    return q.select("email", "score_ponderado_90d", "score_ponderado_30d",
                    "vol_conectadas_30d", "quadrante_historico_90d", "quadrante_recente_30d")


def channel_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _channel_scores(_sources(spark, source_dir))


def analyst_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analyst_scores(_sources(spark, source_dir))


def analyst_product_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.analyst_product_rates(facts_of(_sources(spark, source_dir)), DEFAULT.scores,
                                   DEFAULT.allocation)


def channel_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return tiers_of(_channel_scores(_sources(spark, source_dir)))


def analyst_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quadrants_of(_analyst_scores(_sources(spark, source_dir)))


def analyst_quadrants_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    scores = _pin(_analyst_scores(_sources(spark, source_dir)))
    out = K.approximate_clusters(scores, "score_ponderado_90d", QUADRANT_LABELS,
                                 "quadrante_historico_90d", DEFAULT.clusters,
                                 "analyst clustering")
    return out.select("email", "score_ponderado_90d", "quadrante_historico_90d")


def _labelled(src: Sources) -> DataFrame:
    facts = facts_of(src)
    tiers = tiers_of(_channel_scores(src, facts))
    quads = quadrants_of(_analyst_scores(src, facts))
    return E.label_facts(facts, tiers, quads, DEFAULT.facts.broadcast_rows)


def labelled_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _labelled(_sources(spark, source_dir))


def elasticity_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.elasticity_matrix(_labelled(_sources(spark, source_dir)), tasks_for(spark, source_dir))


def elasticity_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.elasticity_gap(elasticity_matrix(spark, source_dir), 2.0)


# --- allocation --------------------------------------------------------------

def _rates(src: Sources, facts: DataFrame | None = None) -> DataFrame:
    f = facts if facts is not None else facts_of(src)
    return S.analyst_product_rates(f, DEFAULT.scores, DEFAULT.allocation)


def _values(src: Sources) -> DataFrame:
    """Expected value of every analyst in every default queue (pinned)."""
    facts = facts_of(src)
    quads = quadrants_of(_analyst_scores(src, facts))
    eligible = A.uplift_eligibility(quads, DEFAULT.allocation)
    blended = A.blended_rates(_pin(_rates(src, facts)), DEFAULT.allocation)
    values = A.expected_values(eligible, blended, A.queue_capacity(DEFAULT.allocation),
                               DEFAULT.allocation)
    return _pin(values)


def blended_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.blended_rates(_rates(_sources(spark, source_dir)), DEFAULT.allocation)


def uplift_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return A.uplift_eligibility(quadrants_of(_analyst_scores(src)), DEFAULT.allocation)


def analyst_expected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return _values(_sources(spark, source_dir))


def _seats(spark: SparkSession) -> DataFrame:
    return A.seats_frame(spark, A.queue_capacity(DEFAULT.allocation))


def seat_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The optimal seating, written as the seating table."""
    values = _values(_sources(spark, source_dir))
    return written(A.assign_seats(values, _seats(spark)), "seat_assignment")


def assignment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.assignment_summary(seat_assignment(spark, source_dir), _seats(spark))


def analyst_shift(src: Sources, as_of=None) -> DataFrame:
    """Each analyst e-mail's shift: the latest roster row on or before as_of.

    Ties on the start date go to the higher agent id.
    """
    as_of = as_of or DEFAULT.allocation.shift_as_of
    from dialsense.operators.prepare import agent_directory

    directory = agent_directory(src.users).where(F.col("email_norm").isNotNull()) \
        .select("id_agent", "email_norm")
    rows = src.shifts.where(F.col("valid_from") <= F.lit(as_of)).join(directory, "id_agent")
    latest = F.max(F.struct("valid_from", "id_agent", "shift")).alias("m")
    return rows.groupBy(F.col("email_norm").alias("email")).agg(latest) \
        .select("email", F.col("m.shift").alias("shift"))


def seat_assignment_by_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    values = _values(src).join(_pin(analyst_shift(src)), "email", "inner")
    queues = A.queue_capacity(DEFAULT.allocation)
    seat_items = F.array(*[F.struct(F.lit(q.name).alias("queue"), F.lit(q.seats).alias("seats"))
                           for q in queues])
    seats = (values.select("shift").distinct()
             .select("shift", F.explode(seat_items).alias("s"))
             .select("shift", "s.queue", "s.seats"))
    return A.assign_seats(values.select("shift", "email", "queue", "opps_expected_value"),
                          seats, by=("shift",)).select(
        "shift", "email", "allocated_campaign", "opps_expected")


def _sweep(values: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Optimal total per group of `by` and SSE share of product B's headcount."""
    rows = [(float(share), q.name, int(q.seats))
            for share in SWEEP_SHARES for q in A.queue_capacity(DEFAULT.allocation, sse_share=share)]
    plans = values.sparkSession.createDataFrame(rows, "sse_share double, queue string, seats int")
    keys = (*by, "sse_share")
    scenario = values.select(
        *by, F.explode(F.array(*[F.lit(float(s)) for s in SWEEP_SHARES])).alias("sse_share"),
        "email", "queue", "opps_expected_value")
    seats = scenario.select(*keys).distinct().join(F.broadcast(plans), "sse_share").select(*keys, "queue", "seats")
    totals = A.assign_seats(scenario, seats, by=keys).groupBy(*keys).agg(
        F.count("email").alias("analysts"), F.sum("opps_expected").alias("total_opps_expected"))
    split = plans.groupBy("sse_share").agg(
        F.max(F.when(F.col("queue") == "CORE_PRODUCT_B_SSE", F.col("seats"))).alias("sse_seats"),
        F.max(F.when(F.col("queue") == "CORE_PRODUCT_B_SSI", F.col("seats"))).alias("ssi_seats"))
    return totals.join(F.broadcast(split), "sse_share")


def seat_plan_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Optimal total for several SSE shares of product B's headcount."""
    return _sweep(_values(_sources(spark, source_dir))).select(
        "sse_share", "sse_seats", "ssi_seats", "total_opps_expected")


def shift_seat_plan_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same per work shift, each shift having all seats to itself."""
    src = _sources(spark, source_dir)
    return _sweep(_values(src).join(_pin(analyst_shift(src)), "email"), by=("shift",)).select(
        "shift", "sse_share", "sse_seats", "ssi_seats", "analysts", "total_opps_expected")
