"""Exhaustion curves: when does calling a lead again stop paying off?

For each product segment (and roll-ups of products), the curve walks the
steps of a lead's life — attempt number, or days since import — and reports
how many leads were tried and connected at each step, the marginal and
cumulative connect rates, an efficiency against the segment's peak rate, a
score damped by the square root of the step's volume, and the first steps
where that score falls below the slow-down and stop thresholds.

Arithmetic is decimal, as in SQL (`count * 100.0 / count` rounded half up),
and each formula uses the rounded values of the ones before it; doubles
appear only where a square root is taken and on output.

Plan shape: fact rows are reduced to one row per (segment, lead, step) before
any other work; the first success of a lead is a window over that reduced
table, and the per-step counts are one more aggregation. The scored table has
one row per segment and step, so its windows are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialsense.config import CurveConfig
from dialsense.functions.expressions import hundred, lead_age_days, pct, r2, ratio2
from dialsense.sources.tables import require_columns

SEGMENT = "planning_cluster"
EXPANDED_COLUMNS = ("planning_cluster", "id_lead", "n_tentativa", "is_connect",
                    "ts_started", "ts_imported")


def _segment_labels(cfg: CurveConfig) -> Column:
    """Array of the segments a fact row belongs to: its product and roll-ups."""
    product = F.col(SEGMENT)
    labels = [product]
    for name, members in cfg.rollups:
        if members:
            labels.append(F.when(product.isin(*members), F.lit(name)))
        else:
            labels.append(F.lit(name))
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def expand_segments(facts: DataFrame, cfg: CurveConfig = CurveConfig()) -> DataFrame:
    """Emit each fact row under its product and under every roll-up it joins.

    Rows before the curve start date, of an excluded product or of no
    product are dropped. Attempt numbers are carried over unchanged.
    """
    require_columns(facts, ("call_date",) + EXPANDED_COLUMNS, "attempt facts")
    kept = facts.where(
        (F.col("call_date") >= F.lit(cfg.since))
        & F.col(SEGMENT).isNotNull()
        & ~F.col(SEGMENT).isin(*cfg.excluded_products))
    return kept.select(
        F.explode(_segment_labels(cfg)).alias(SEGMENT),
        *[c for c in EXPANDED_COLUMNS if c != SEGMENT])


def with_lead_age(expanded: DataFrame) -> DataFrame:
    """Add dias_vida: days from the import date to the call date."""
    return expanded.withColumn("dias_vida", lead_age_days())


def lead_universe(expanded: DataFrame) -> DataFrame:
    """Distinct non-null leads per segment: the denominator of reach."""
    return expanded.groupBy(SEGMENT).agg(
        F.countDistinct("id_lead").alias("total_estoque_cluster"))


def _lead_steps(expanded: DataFrame, step: str) -> DataFrame:
    """One row per (segment, lead, step): connected at the step, rows at it."""
    return expanded.groupBy(SEGMENT, "id_lead", step).agg(
        F.max("is_connect").alias("hit"),
        F.count(F.lit(1)).alias("rows"))


def first_success(expanded: DataFrame, step: str, out: str) -> DataFrame:
    """Lowest non-null step at which each lead connected, per segment."""
    return (expanded.where(F.col("is_connect") == 1)
            .groupBy(SEGMENT, "id_lead")
            .agg(F.min(step).cast("int").alias(out)))


def _by_lead(expanded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with a lead, and those without."""
    has_lead = F.col("id_lead").isNotNull()
    return expanded.where(has_lead), expanded.where(~has_lead)


def _dealt(facts: DataFrame, cfg: CurveConfig, tasks: int) -> tuple[DataFrame, DataFrame]:
    """As _by_lead of the expanded facts, with leads dealt into so many parts before they are expanded."""
    leads, leadless = _by_lead(facts)
    return expand_segments(leads.repartition(tasks, "id_lead"), cfg), expand_segments(leadless, cfg)


def _funnel(leads: DataFrame, leadless: DataFrame, step: str, with_rows: bool = False) -> DataFrame:
    """Counts per segment and step, with the segment's number of leads and last step of any lead.

    All come from one (segment, lead, step) table, in which one row of each
    lead stands for the lead. Attempts without a lead only add their steps and
    rows; they enter no window per lead.
    """
    lead_win = Window.partitionBy(SEGMENT, "id_lead")
    per_lead = _lead_steps(leads, step).select(
        "*", F.min(F.when(F.col("hit") == 1, F.col(step))).over(lead_win).alias("__first"),
        F.row_number().over(lead_win.orderBy(step)).alias("__row"))
    keyed = per_lead.groupBy(SEGMENT, step).agg(
        F.count(F.lit(1)).alias("tried"),
        F.count(F.when(F.col("hit") == 1, F.lit(1))).alias("hit"),
        F.count(F.when(F.col(step) == F.col("__first"), F.lit(1))).alias("new"),
        F.count(F.when(F.col("__row") == 1, F.lit(1))).alias("leads"),
        F.sum("rows").alias("rows"))
    none = F.lit(0).cast("long")
    rest = leadless.groupBy(SEGMENT, step).agg(F.count(F.lit(1)).alias("rows")).select(
        SEGMENT, step, *[none.alias(c) for c in ("tried", "hit", "new", "leads")], "rows")
    suffix = "n" if step == "n_tentativa" else "dia"
    tried = f"leads_tentados_{suffix}"
    out = keyed.unionByName(rest).groupBy(SEGMENT, step).agg(
        F.sum("tried").alias(tried),
        F.sum("hit").alias(f"conexoes_{suffix}"),
        F.sum("new").alias("novas_conexoes_unicas"),
        F.sum("leads").alias("__leads"),
        F.sum("rows").alias("__rows"))
    if with_rows:
        out = out.withColumn("avg_tentativas_por_idade", ratio2("__rows", tried).cast("double"))
    segment = Window.partitionBy(SEGMENT)
    return out.select(
        "*", F.sum("__leads").over(segment).alias("total_estoque_cluster"),
        F.coalesce(F.max(F.when(F.col(tried) > 0, F.col(step))).over(segment), F.lit(0)).alias("last_step"),
    ).drop("__leads", "__rows")


def step_funnel(expanded: DataFrame, step: str, with_rows: bool = False) -> DataFrame:
    """Per segment and step: leads tried, connected, and first connected.

    Counts are of distinct non-null leads. With `with_rows`, adds the rows at
    the step divided by the leads tried (attempts per lead).
    """
    return _funnel(*_by_lead(expanded), step, with_rows).drop("total_estoque_cluster", "last_step")


def _score(cfg: CurveConfig, step: str, df: DataFrame, by_age: bool) -> DataFrame:
    suffix = "dia" if by_age else "n"
    tried, hit = F.col(f"leads_tentados_{suffix}"), F.col(f"conexoes_{suffix}")
    seg = Window.partitionBy(SEGMENT)
    ordered = seg.orderBy(F.col(step).asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    df = df.select(
        "*",
        pct(hit, tried).alias("P2C_marginal_pct"),
        pct(F.sum("novas_conexoes_unicas").over(running), "total_estoque_cluster")
        .alias("P2C_acumulado_pct"),
        F.max(tried).over(seg).alias("max_vol_cluster"),
    )
    if not by_age:
        raw = hit * hundred() / F.nullif(tried, F.lit(0))
        df = df.withColumn(
            "raw_max_p2c",
            F.max(F.when(tried >= cfg.min_peak_leads, raw)).over(seg))
    df = df.withColumn("pool_prospect_pct", pct(tried, "max_vol_cluster"))
    if by_age:
        peak = F.max(F.when(F.col("pool_prospect_pct") >= cfg.min_peak_pool_pct,
                            F.col("P2C_marginal_pct"))).over(seg)
    else:
        peak = F.col("raw_max_p2c")
    df = df.withColumn(
        "eficiencia_relativa",
        r2((F.col("P2C_marginal_pct") / F.nullif(peak, F.lit(0))) * F.lit(100)))
    df = df.withColumn(
        "score_p2c",
        r2(F.col("eficiencia_relativa")
           * F.sqrt(F.col("pool_prospect_pct") / hundred())))
    fallback = cfg.age_fallback if by_age else cfg.attempt_fallback
    start, end = ("d_start_ss", "d_end_ss") if by_age else ("n_start_ss", "n_end_ss")
    df = df.select(
        "*",
        (F.col("P2C_acumulado_pct")
         - F.lag("P2C_acumulado_pct", 1, 0).over(ordered)).alias("ganho_reach"),
        F.coalesce(F.min(F.when(F.col("score_p2c") < cfg.slow_score, F.col(step))).over(seg),
                   F.lit(fallback)).cast("int").alias(start),
        F.coalesce(F.min(F.when(F.col("score_p2c") < cfg.stop_score, F.col(step))).over(seg),
                   F.lit(fallback)).cast("int").alias(end),
        F.max("P2C_acumulado_pct").over(seg).alias("max_reach_total"),
    )
    as_double = ["P2C_marginal_pct", "P2C_acumulado_pct", "pool_prospect_pct",
                 "eficiencia_relativa", "score_p2c", "ganho_reach", "max_reach_total"]
    if not by_age:
        as_double.append("raw_max_p2c")
    for c in as_double:
        df = df.withColumn(c, F.col(c).cast("double"))
    return df


ATTEMPT_CURVE_COLUMNS = (
    "planning_cluster", "n_tentativa", "leads_tentados_n", "conexoes_n",
    "novas_conexoes_unicas", "total_estoque_cluster", "P2C_marginal_pct",
    "P2C_acumulado_pct", "raw_max_p2c", "max_vol_cluster", "pool_prospect_pct",
    "eficiencia_relativa", "score_p2c", "ganho_reach", "n_start_ss", "n_end_ss",
    "max_reach_total",
)
AGE_CURVE_COLUMNS = (
    "planning_cluster", "dias_vida", "leads_tentados_dia", "conexoes_dia",
    "novas_conexoes_unicas", "avg_tentativas_por_idade", "total_estoque_cluster",
    "P2C_marginal_pct", "P2C_acumulado_pct", "max_vol_cluster", "pool_prospect_pct",
    "eficiencia_relativa", "score_p2c", "ganho_reach", "d_start_ss", "d_end_ss",
    "max_reach_total",
)


def attempt_curve_from_expanded(expanded: DataFrame, cfg: CurveConfig = CurveConfig()) -> DataFrame:
    """The curve by attempt number."""
    return attempt_curve_from_funnel(_funnel(*_by_lead(expanded), "n_tentativa"), cfg)


def attempt_curve_from_funnel(funnel: DataFrame, cfg: CurveConfig = CurveConfig()) -> DataFrame:
    """The curve by attempt number, from its step counts with each segment's leads and last step.

    Attempts without a lead are numbered on and on, far beyond any lead's last
    attempt. Steps that only they reach change no score; they get their
    segment's final values without entering its windows.
    """
    beyond = F.col("n_tentativa") > F.col("last_step")
    scored = _score(cfg, "n_tentativa", funnel.where(~beyond), by_age=False).select(
        *ATTEMPT_CURVE_COLUMNS)
    final = scored.groupBy(SEGMENT).agg(*[F.max(c).alias(c) for c in (
        "raw_max_p2c", "max_vol_cluster", "n_start_ss", "n_end_ss", "max_reach_total")])
    unknown, zero = F.lit(None).cast("double"), F.lit(0.0)
    # One row per segment, as above.
    rest = (funnel.where(beyond).join(F.broadcast(final), SEGMENT, "left")
            .fillna(0, ["max_vol_cluster"])
            .fillna(cfg.attempt_fallback, ["n_start_ss", "n_end_ss"])
            .withColumns({
                "P2C_marginal_pct": unknown, "eficiencia_relativa": unknown, "score_p2c": unknown,
                "P2C_acumulado_pct": F.col("max_reach_total"),
                "pool_prospect_pct": F.when(F.col("max_vol_cluster") > 0, zero),
                "ganho_reach": F.when(F.col("max_reach_total").isNotNull(), zero)}))
    return scored.unionByName(rest.select(*ATTEMPT_CURVE_COLUMNS))


def _age_curve(leads: DataFrame, leadless: DataFrame, cfg: CurveConfig, min_step: int | None) -> DataFrame:
    aged = [with_lead_age(rows) for rows in (leads, leadless)]
    if min_step is not None:
        aged = [rows.where(F.col("dias_vida") >= min_step) for rows in aged]
    scored = _score(cfg, "dias_vida", _funnel(*aged, "dias_vida", with_rows=True), by_age=True)
    return scored.select(*AGE_CURVE_COLUMNS)


def age_curve_from_expanded(expanded: DataFrame, cfg: CurveConfig = CurveConfig(),
                            min_step: int | None = None) -> DataFrame:
    return _age_curve(*_by_lead(expanded), cfg, min_step)


def attempt_curve(facts: DataFrame, cfg: CurveConfig = CurveConfig(), tasks: int | None = None) -> DataFrame:
    """Scored exhaustion curve by attempt number, one row per segment and step.

    `tasks` is the number of parts to deal leads into.
    """
    if tasks:
        return attempt_curve_from_funnel(_funnel(*_dealt(facts, cfg, tasks), "n_tentativa"), cfg)
    return attempt_curve_from_expanded(expand_segments(facts, cfg), cfg)


def age_curve(facts: DataFrame, cfg: CurveConfig = CurveConfig(),
              min_step: int | None = None, tasks: int | None = None) -> DataFrame:
    """Scored exhaustion curve by lead age in days, NULL age first.

    With `min_step=0`, rows of unknown or negative age are removed before
    any count, so stale re-imports cannot set the stop day. `tasks` is the
    number of parts to deal leads into.
    """
    if tasks:
        return _age_curve(*_dealt(facts, cfg, tasks), cfg, min_step)
    return age_curve_from_expanded(expand_segments(facts, cfg), cfg, min_step)


def stop_points(curve: DataFrame) -> DataFrame:
    """One row per segment with its slow-down and stop steps and total reach.

    Those values are constant within a segment of the curve.
    """
    if "n_start_ss" in curve.columns:
        cols = ("n_start_ss", "n_end_ss")
    else:
        cols = ("d_start_ss", "d_end_ss")
    return curve.groupBy(SEGMENT).agg(
        *[F.max(c).alias(c) for c in (*cols, "max_reach_total")])
