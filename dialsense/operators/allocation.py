"""Seat allocation: which analyst should sit in which queue?

Each analyst has an expected number of opportunities in each queue: their
blended conversion rate for the queue's product (plus an uplift in the SSE
queue for top-quadrant analysts), times the connects one head handles there,
times a penalty factor. The seating maximises the total, with at most one
queue per analyst, at most `seats` analysts per queue and exactly
min(analysts, total seats) analysts seated.

That is a transportation problem with few queues, solved exactly without a
MIP solver:

1. Pruning (Spark). Only analysts in the top S of some queue can be needed,
   S being the total seats: if an optimal seating put someone from outside a
   queue's top S there, one of that top S would be unseated and at least as
   good in that queue, so swapping them loses nothing. A per-queue
   `row_number` keeps at most S rows per queue; with S under Spark's
   group-limit threshold the limit is applied before the shuffle.
2. Solving (one task per problem, at most queues x S analysts, whatever the
   data size). Successive shortest augmenting paths on the flow network
   analysts -> queues -> sink give a maximum-value seating for 1, 2, ..., K
   seated analysts; with few queues each path search is a Bellman-Ford over
   the queue nodes. Values are scaled to integers (1e-9) so the search is
   exact.
3. Certificate. The seating is accepted only if its residual network has no
   positive cycle (no exchange of analysts between queues, the unseated pool
   and free seats gains anything), which proves optimality; otherwise the
   job fails.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialsense.config import NOT_ALLOCATED, AllocationConfig, Queue
from dialsense.functions.shipping import ship_with_udfs
from dialsense.sources.tables import require_columns

SCALE = 1e9
RATE_COLUMNS = ("c2o_price_90d", "c2o_price_30d", "c2o_indicaai_90d", "c2o_indicaai_30d",
                "c2o_owner_90d", "c2o_owner_30d")


def queue_capacity(cfg: AllocationConfig = AllocationConfig(),
                   sse_share: float | None = None) -> list[Queue]:
    """The dialer queues with seats, connects per head and uplift.

    The SSE queue gets its share of the product's analysts, rounded half to even.
    """
    rates = {product: rate for rate, product in cfg.rate_products}
    plan = {product: figures for product, *figures in cfg.plan}
    out = []
    for name, product, part in cfg.queues:
        heads, leads, calls, hit_rate = plan[product]
        sse = round(heads * (cfg.sse_share if sse_share is None else sse_share))
        out.append(Queue(name, rates[product], {"sse": sse, "rest": heads - sse, "all": heads}[part],
                         leads * calls * hit_rate / heads, cfg.sse_uplift if part == "sse" else 0.0))
    return out


def with_measured_calling(cfg: AllocationConfig, measured: DataFrame) -> AllocationConfig:
    """The configuration with its planned calling replaced by what was measured.

    `measured` has a row per product (see operators/capacity.py); products that
    it lacks, or for which no analyst was measured, keep their plan. Heads are rounded, at least one.
    """
    found = {r["planning_cluster"]: r for r in measured.where("hcs_totais > 0").collect()}
    plan = tuple(
        (p, max(1, round(found[p]["hcs_totais"])), found[p]["topo_leads"], found[p]["spin_medio"], found[p]["hit_rate"])
        if p in found else (p, *figures) for p, *figures in cfg.plan)
    return replace(cfg, plan=plan)


def _as_number(df: DataFrame, c: str):
    """Column c as a double; NULL, NaN and non-numeric text become 0."""
    raw = F.col(c)
    if isinstance(df.schema[c].dataType, T.StringType):
        num = raw.try_cast("double")
    else:
        num = raw.cast("double")
    return F.coalesce(F.nanvl(num, F.lit(0.0)), F.lit(0.0))


def blended_rates(rates: DataFrame, cfg: AllocationConfig = AllocationConfig()) -> DataFrame:
    """Blend each product's long and short window C2O percentages into a fraction."""
    require_columns(rates, ("email",) + RATE_COLUMNS, "analyst rates")
    out = [F.col("email")]
    for rate_name, _ in cfg.rate_products:
        long_r = _as_number(rates, f"c2o_{rate_name}_90d") / 100.0
        short_r = _as_number(rates, f"c2o_{rate_name}_30d") / 100.0
        out.append(((long_r * cfg.weight_long) + (short_r * cfg.weight_short))
                   .alias(f"c2o_pond_{rate_name}"))
    return rates.select(*out)


def uplift_eligibility(quadrants: DataFrame, cfg: AllocationConfig = AllocationConfig()) -> DataFrame:
    """Flag analysts with a Q1 or Q2 label in either quadrant (case-insensitive)."""
    require_columns(quadrants, ("email", "quadrante_historico_90d", "quadrante_recente_30d"),
                    "analyst quadrants")

    def has(c):
        return F.coalesce(F.col(c).rlike(cfg.eligible_pattern), F.lit(False))

    return quadrants.select(
        "email", "quadrante_historico_90d", "quadrante_recente_30d",
        (has("quadrante_historico_90d") | has("quadrante_recente_30d")).alias("is_eligible_sse"))


def expected_values(eligibility: DataFrame, blended: DataFrame, queues: list[Queue],
                    cfg: AllocationConfig = AllocationConfig()) -> DataFrame:
    """Expected opportunities of every analyst in every queue.

    value = (blended rate of the queue's product + uplift if eligible)
            * connects per head * penalty.
    The queues are a short configured list, expanded per analyst with an
    array explode rather than a join.
    """
    df = eligibility.select("email", "is_eligible_sse").join(blended, "email", "left")
    queue_structs = F.array(*[
        F.struct(F.lit(q.name).alias("queue"), F.lit(q.rate_product).alias("rate_product"),
                 F.lit(float(q.connects_per_head)).alias("cph"),
                 F.lit(float(q.uplift)).alias("uplift"))
        for q in queues])
    df = df.select("email", "is_eligible_sse", "c2o_pond_price", "c2o_pond_indicaai",
                   "c2o_pond_owner", F.explode(queue_structs).alias("q"))
    rate = F.lit(None).cast("double")
    for rate_name, _ in cfg.rate_products:
        rate = F.when(F.col("q.rate_product") == rate_name,
                      F.coalesce(F.col(f"c2o_pond_{rate_name}"), F.lit(0.0))).otherwise(rate)
    bonus = F.when(F.col("is_eligible_sse"), F.col("q.uplift")).otherwise(F.lit(0.0))
    value = ((rate + bonus) * F.col("q.cph")) * F.lit(cfg.penalty)
    return df.select("email", F.col("q.queue").alias("queue"), "is_eligible_sse",
                     value.alias("opps_expected_value"))


# --- exact solver on a bounded candidate set ---------------------------------

class NotOptimalError(RuntimeError):
    """The seating could not be proven optimal."""


def _edge_weights(V, assign, Q):
    """Best gain of moving one analyst from queue a to queue b, and who."""
    w = np.full((Q, Q), -np.inf)
    who = np.full((Q, Q), -1, dtype=np.int64)
    for a in range(Q):
        members = np.flatnonzero(assign == a)
        if members.size == 0:
            continue
        for b in range(Q):
            if a == b:
                continue
            gains = V[members, b] - V[members, a]
            i = int(np.argmax(gains))
            w[a, b] = gains[i]
            who[a, b] = members[i]
    return w, who


def solve_transport(V: np.ndarray, caps: np.ndarray, K: int) -> np.ndarray:
    """Seat exactly K of the rows of V (int64 values, rows x queues) optimally.

    Returns, per row, its queue index or -1. Raises NotOptimalError if the
    result fails the optimality certificate.
    """
    n, Q = V.shape
    assign = np.full(n, -1, dtype=np.int64)
    load = np.zeros(Q, dtype=np.int64)
    for _ in range(K):
        free = np.flatnonzero(assign < 0)
        sub = V[free]
        best_in = sub.max(axis=0)
        who_in = free[sub.argmax(axis=0)]
        w, who = _edge_weights(V, assign, Q)
        dist = best_in.astype(float)
        pred = [(-1, int(who_in[q])) for q in range(Q)]
        for _round in range(Q):
            changed = False
            for a in range(Q):
                for b in range(Q):
                    if w[a, b] == -np.inf:
                        continue
                    if dist[a] + w[a, b] > dist[b]:
                        dist[b] = dist[a] + w[a, b]
                        pred[b] = (a, int(who[a, b]))
                        changed = True
            if not changed:
                break
        open_q = [q for q in range(Q) if load[q] < caps[q]]
        if not open_q:
            raise NotOptimalError("no queue has a free seat")
        end = max(open_q, key=lambda q: (dist[q], -q))
        q, seen = end, set()
        load[end] += 1
        while True:
            if q in seen:
                raise NotOptimalError("augmenting path revisits a queue")
            seen.add(q)
            src, person = pred[q]
            if src == -1:
                assign[person] = q
                break
            assign[person] = q
            q = src
        # The queue the chain started from lost nobody net: only `end` gains a seat.
    _certify(V, assign, caps)
    return assign


def _certify(V, assign, caps) -> None:
    """Raise NotOptimalError unless no exchange cycle has a positive gain."""
    n, Q = V.shape
    load = np.bincount(assign[assign >= 0], minlength=Q)
    if np.any(load > caps):
        raise NotOptimalError("seat limit exceeded")
    U, Tn = Q, Q + 1
    N = Q + 2
    w = np.full((N, N), -np.inf)
    ww, _ = _edge_weights(V, assign, Q)
    w[:Q, :Q] = ww
    free = np.flatnonzero(assign < 0)
    if free.size:
        w[U, :Q] = V[free].max(axis=0)
    for q in range(Q):
        members = np.flatnonzero(assign == q)
        if members.size:
            w[q, U] = (-V[members, q]).max()
            w[Tn, q] = 0
        if load[q] < caps[q]:
            w[q, Tn] = 0
    dist = np.zeros(N)
    for it in range(N + 1):
        changed = False
        for a in range(N):
            for b in range(N):
                if a != b and w[a, b] != -np.inf and dist[a] + w[a, b] > dist[b]:
                    dist[b] = dist[a] + w[a, b]
                    changed = True
        if not changed:
            return
    raise NotOptimalError("an exchange cycle with positive gain remains")


def _solve_group(pdf: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    pdf = pdf.sort_values(["email", "queue"])
    queues = sorted(pdf["queue"].unique())
    caps_map = pdf.groupby("queue")["seats"].first()
    caps = np.array([int(caps_map[q]) for q in queues], dtype=np.int64)
    wide = pdf.pivot_table(index="email", columns="queue", values="opps_expected_value",
                           aggfunc="first")[queues]
    values = wide.to_numpy(dtype=float)
    V = np.floor(values * SCALE + 0.5).astype(np.int64)
    K = int(min(len(wide), caps.sum()))
    assign = solve_transport(V, caps, K)
    seated = np.flatnonzero(assign >= 0)
    out = pd.DataFrame({
        "email": wide.index.to_numpy()[seated],
        "allocated_campaign": [queues[a] for a in assign[seated]],
        "opps_expected": values[seated, assign[seated]],
    })
    for c in by:
        out.insert(0, c, pdf[c].iloc[0])
    return out


def assign_seats(values: DataFrame, seats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Optimal seating per group of `by` (one problem when `by` is empty).

    values: (*by, email, queue, opps_expected_value), one row per analyst and
    queue. seats: (*by, queue, seats). Returns (*by, email, allocated_campaign,
    opps_expected) for every analyst; the unseated get Not_Allocated and 0.0.
    """
    require_columns(values, list(by) + ["email", "queue", "opps_expected_value"],
                    "expected values")
    if values.limit(1).count() == 0:
        raise ValueError("no analysts to allocate")
    keys = list(by)
    if not keys:
        keys = ["__problem"]
        values = values.withColumn("__problem", F.lit(0))
        seats = seats.withColumn("__problem", F.lit(0))
    seats_all = seats.withColumn("__total", F.sum("seats").over(Window.partitionBy(*keys)))
    # The seat table is configuration: a few queues for each problem.
    most = seats_all.agg(F.max("__total")).first()[0] or 0
    v = values.join(F.broadcast(seats_all), keys + ["queue"], "inner")
    rank = F.row_number().over(Window.partitionBy(*keys, "queue").orderBy(
        F.col("opps_expected_value").desc(), F.col("email")))
    # A constant limit lets every task drop all but its own best before the shuffle.
    candidates = (v.withColumn("__rank", rank).where(F.col("__rank") <= int(most))
                  .where(F.col("__rank") <= F.col("__total")).select(*keys, "email").distinct())
    cand_values = v.join(candidates, keys + ["email"], "left_semi").select(
        *keys, "email", "queue", "seats", "opps_expected_value")
    out_schema = T.StructType(
        [values.schema[c] for c in keys]
        + [T.StructField("email", T.StringType()),
           T.StructField("allocated_campaign", T.StringType()),
           T.StructField("opps_expected", T.DoubleType())])
    ship_with_udfs(__name__)
    seated = cand_values.groupBy(*keys).applyInPandas(
        lambda pdf: _solve_group(pdf, keys), out_schema)
    analysts = values.select(*keys, "email").distinct()
    out = analysts.join(seated, keys + ["email"], "left")
    return out.select(
        *by, "email",
        F.coalesce(F.col("allocated_campaign"), F.lit(NOT_ALLOCATED)).alias("allocated_campaign"),
        F.coalesce(F.col("opps_expected"), F.lit(0.0)).alias("opps_expected"))


def seats_frame(spark, queues: list[Queue]) -> DataFrame:
    return spark.createDataFrame([(q.name, q.seats) for q in queues], "queue string, seats int")


def assignment_summary(assignment: DataFrame, seats: DataFrame) -> DataFrame:
    """Seats, seated analysts and expected opportunities per queue, unseated and in total.

    The ALL row rolls up the queue rows: total seats, analysts seated and the
    objective value of the seating.
    """
    per_group = assignment.groupBy(F.col("allocated_campaign").alias("queue")).agg(
        F.count(F.lit(1)).alias("seated"), F.sum("opps_expected").alias("opps_expected"))
    queues = seats.select("queue", F.col("seats").cast("int").alias("seats"))
    per_queue = (queues.join(per_group, "queue", "left")
                 .select("queue", "seats",
                         F.coalesce(F.col("seated"), F.lit(0)).cast("bigint").alias("seated"),
                         F.coalesce(F.col("opps_expected"), F.lit(0.0)).alias("opps_expected")))
    unseated = (assignment.where(F.col("allocated_campaign") == NOT_ALLOCATED)
                .agg(F.count(F.lit(1)).alias("seated"), F.coalesce(F.sum("opps_expected"), F.lit(0.0)).alias("opps_expected"))
                .select(F.lit(NOT_ALLOCATED).alias("queue"), F.lit(None).cast("int").alias("seats"),
                        "seated", "opps_expected"))
    total = per_queue.groupBy(F.lit("ALL").alias("queue")).agg(
        F.sum("seats").cast("int").alias("seats"),
        F.sum("seated").cast("bigint").alias("seated"),
        F.sum("opps_expected").alias("opps_expected"))
    return per_queue.unionByName(unseated).unionByName(total)
