"""Elasticity: how much does conversion depend on who makes the call?

Fact rows are labelled with their channel's tier and their analyst's
quadrants; the matrix then compares conversion across analyst quadrants
within each channel and tier, and the gap measures, per channel, how many
percentage points the top half of analysts (Q1, Q2) convert above the bottom
half (Q3, Q4). Channels with a large gap are "elastic": they are where the
best analysts should be placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialsense.config import QUADRANT_LABELS
from dialsense.functions.expressions import pct, round_half_even_2
from dialsense.functions.joins import lookup_join
from dialsense.sources.tables import require_columns

LABELLED_COLUMNS = ("id_attempts_raw_data", "id_lead", "planning_cluster_obt", "email_norm",
                    "is_connect", "is_opp", "nome_grupo", "quadrante_historico_90d",
                    "quadrante_recente_30d")


def label_facts(facts: DataFrame, tiers: DataFrame, quadrants: DataFrame,
                max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Attach the channel tier and the analyst quadrants to every fact row.

    Both label tables have one row per channel or analyst, so adaptive
    execution can broadcast them and leave the fact table where it is.
    """
    t = tiers.select("planning_cluster_obt", "nome_grupo")
    q = quadrants.select(F.col("email").alias("email_norm"),
                         "quadrante_historico_90d", "quadrante_recente_30d")
    out = lookup_join(facts, t, "planning_cluster_obt", "left", max_broadcast_rows)
    out = lookup_join(out, q, "email_norm", "left", max_broadcast_rows)
    return out.select(*LABELLED_COLUMNS)


MATRIX_REQUIRED = ("planning_cluster_obt", "is_connect", "is_opp", "id_lead", "nome_grupo",
                   "quadrante_historico_90d")


def elasticity_matrix(labelled: DataFrame, tasks: int | None = None) -> DataFrame:
    """Channel x tier x analyst quadrant: leads, connects, opps and C2O percent.

    Opportunities are summed over all rows, connected or not, so C2O may
    exceed 100. C2O is rounded half to even to 2 decimals, 0 without connects.
    `tasks` is the number of parts to deal leads into for counting them.
    """
    require_columns(labelled, MATRIX_REQUIRED, "labelled facts")
    keys = ("planning_cluster_obt", "nome_grupo", "quadrante_historico_90d")
    rows = labelled.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
                          & F.col(keys[2]).isNotNull())
    if tasks:
        rows = rows.repartition(tasks, "id_lead")
    per_lead = rows.groupBy(*keys, "id_lead").agg(
        F.sum("is_connect").alias("is_connect"), F.sum("is_opp").alias("is_opp"))
    agg = per_lead.groupBy(*keys).agg(
        F.count("id_lead").alias("vol_leads"),
        F.sum("is_connect").cast("bigint").alias("vol_conectadas"),
        F.sum("is_opp").cast("bigint").alias("vol_opps"))
    conn = F.col("vol_conectadas")
    c2o = F.when(conn != 0, round_half_even_2(F.col("vol_opps") * 100.0 / conn)) \
        .otherwise(F.lit(0.0))
    return agg.select("planning_cluster_obt", "nome_grupo",
                      F.col("quadrante_historico_90d").alias("quartil_analista"),
                      "vol_leads", "vol_conectadas", "vol_opps", c2o.alias("c2o_pct"))


def elasticity_gap(matrix: DataFrame, threshold_pp: float = 2.0,
                   top=QUADRANT_LABELS[:2], bottom=QUADRANT_LABELS[2:], by: tuple[str, ...] = ()) -> DataFrame:
    """Per channel: pooled C2O of top-half minus bottom-half analysts, in points.

    A channel is elastic when the gap reaches `threshold_pp`. Channels are
    ranked by gap, largest first, ties sharing the lowest rank; a channel with
    no gap (a half without connects) is not ranked. The ranking runs over the
    per-channel table, one row per channel. With `by`, all of this holds within
    each of its groups, such as a week.
    """
    require_columns(matrix, ("planning_cluster_obt", "quartil_analista", "vol_opps",
                             "vol_conectadas"), "elasticity matrix")
    q = F.col("quartil_analista")
    is_top, is_bottom = q.isin(*top), q.isin(*bottom)
    channel = (*by, "planning_cluster_obt")
    agg = matrix.groupBy(*channel).agg(
        F.sum(F.when(is_top, F.col("vol_opps"))).alias("t_opps"),
        F.sum(F.when(is_top, F.col("vol_conectadas"))).alias("t_conn"),
        F.sum(F.when(is_bottom, F.col("vol_opps"))).alias("b_opps"),
        F.sum(F.when(is_bottom, F.col("vol_conectadas"))).alias("b_conn"))
    out = agg.select(
        *channel,
        pct("t_opps", "t_conn").alias("top"),
        pct("b_opps", "b_conn").alias("bottom"))
    gap = (F.col("top") - F.col("bottom"))
    out = out.select(*channel,
                     F.col("top").cast("double").alias("top_c2o_pct"),
                     F.col("bottom").cast("double").alias("bottom_c2o_pct"),
                     gap.cast("double").alias("gap_pp"))
    ranked = Window.partitionBy(*by).orderBy(F.col("gap_pp").desc_nulls_last())
    return out.select(
        "*",
        (F.col("gap_pp") >= F.lit(float(threshold_pp))).alias("is_elastic"),
        F.when(F.col("gap_pp").isNotNull(), F.rank().over(ranked)).cast("int").alias("gap_rank"))
