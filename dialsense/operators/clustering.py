"""Performance tiers by one-dimensional k-means.

On a single numeric column the k-means optimum is a split of the sorted
values into k contiguous intervals, which dynamic programming finds exactly
(Wang and Song, "Ckmeans.1d.dp", The R Journal, 2011). Groups are labelled by
descending mean, so the best group gets the first label.

Spark does the data work: the scores are reduced to a histogram of distinct
values with their counts, and the final labelling is a column expression
comparing each score with the k - 1 group boundaries. Only the histogram
reaches the driver: performance scores are
hundredths in [0, 100], so it never exceeds 10,001 rows however much data
there is. Larger or finer inputs use `approximate_clusters`, which bins the
values into a fixed number of buckets in Spark, solves the bucket problem
exactly and refines the boundaries with distributed Lloyd iterations.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialsense.config import ClusterConfig
from dialsense.functions.shipping import ship_with_udfs


class InsufficientDataError(ValueError):
    """Fewer points than groups."""


def _prefix(weights: np.ndarray, sums: np.ndarray, squares: np.ndarray):
    z = np.zeros(1)
    return (np.concatenate([z, np.cumsum(weights)]),
            np.concatenate([z, np.cumsum(sums)]),
            np.concatenate([z, np.cumsum(squares)]))


def optimal_breaks(weights: np.ndarray, sums: np.ndarray, squares: np.ndarray,
                   k: int) -> list[int]:
    """Exact 1-D k-means over ordered weighted cells.

    Cell i holds weights[i] points with value sum sums[i] and sum of squares
    squares[i]; cells are in ascending value order. Returns the start index of
    each of the k groups (the first is 0). Uses the divide-and-conquer form of
    the dynamic program, valid because optimal split points are monotone.
    """
    n = len(weights)
    k = min(k, n)
    W, S, Q = _prefix(weights, sums, squares)

    def cost(i, j):
        # squared deviation of cells i..j-1 (vectorised over i)
        w = W[j] - W[i]
        s = S[j] - S[i]
        return (Q[j] - Q[i]) - s * s / w

    prev = np.full(n + 1, np.inf)
    prev[0] = 0.0
    choice = np.zeros((k + 1, n + 1), dtype=np.int64)
    for layer in range(1, k + 1):
        cur = np.full(n + 1, np.inf)
        # cur[j] = min over i in [layer-1, j-1] of prev[i] + cost(i, j)
        stack = [(layer, n, layer - 1, n - 1)]
        while stack:
            lo, hi, olo, ohi = stack.pop()
            if lo > hi:
                continue
            mid = (lo + hi) // 2
            cand = np.arange(olo, min(mid - 1, ohi) + 1)
            vals = prev[cand] + cost(cand, mid)
            best = int(np.argmin(vals))
            cur[mid] = vals[best]
            opt = int(cand[best])
            choice[layer, mid] = opt
            stack.append((lo, mid - 1, olo, opt))
            stack.append((mid + 1, hi, opt, ohi))
        prev = cur
    starts, j = [], n
    for layer in range(k, 0, -1):
        i = int(choice[layer, j])
        starts.append(i)
        j = i
    return sorted(starts)


def sse_of_breaks(weights, sums, squares, starts: list[int]) -> float:
    """Total squared deviation of the grouping given by group start indices."""
    W, S, Q = _prefix(np.asarray(weights, float), np.asarray(sums, float),
                      np.asarray(squares, float))
    bounds = list(starts) + [len(weights)]
    total = 0.0
    for i, j in zip(bounds[:-1], bounds[1:]):
        w, s = W[j] - W[i], S[j] - S[i]
        total += (Q[j] - Q[i]) - s * s / w
    return float(total)


def label_by_bounds(value: Column, lower_bounds: list[float], labels) -> Column:
    """Label from the group lower bounds (ascending); the top group gets labels[0]."""
    expr = None
    k = len(lower_bounds)
    for rank, bound in enumerate(reversed(lower_bounds)):
        cond = value >= F.lit(float(bound))
        expr = F.when(cond, F.lit(labels[rank])) if expr is None else expr.when(
            cond, F.lit(labels[rank]))
    # The lowest group's bound is its minimum, so every value is covered.
    return expr.otherwise(F.lit(labels[k - 1]))


def _require_points(df: DataFrame, k: int, what: str) -> None:
    if df.limit(k).count() < k:
        raise InsufficientDataError(f"insufficient data for {what}: fewer than {k} rows")


def exact_clusters(df: DataFrame, value_col: str, labels, out_col: str,
                   cfg: ClusterConfig = ClusterConfig(), what: str = "clustering") -> DataFrame:
    """Add `out_col`: the k-means group label of `value_col` (exact optimum).

    Raises InsufficientDataError with fewer than k rows. k is reduced to the
    number of distinct values when there are fewer; equal values always share
    a group. The distinct values are collected: scores have two decimals, which
    bounds them; use approximate_clusters for values without such a bound.
    """
    k = cfg.k
    if len(labels) < k:
        raise ValueError(f"need {k} labels, got {len(labels)}")
    _require_points(df, k, what)
    if df.where(F.col(value_col).isNull()).limit(1).count():
        raise ValueError(f"{value_col} has NULL values; cannot cluster")
    hist = df.groupBy(F.col(value_col).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("w"))
    rows = sorted((r["v"], r["w"]) for r in hist.collect())
    v = np.array([r[0] for r in rows], dtype=float)
    w = np.array([r[1] for r in rows], dtype=float)
    centre = float(np.average(v, weights=w))
    x = v - centre
    starts = optimal_breaks(w, w * x, w * x * x, k)
    bounds = [float(v[i]) for i in starts]
    return df.withColumn(out_col, label_by_bounds(F.col(value_col), bounds, labels))


def clusters_by(df: DataFrame, by: str, value_col: str, labels, out_col: str,
                cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """Add `out_col`: k-means labels of `value_col`, found anew within each group of `by`.

    Gives each group the labels that exact_clusters would, but all groups are
    clustered in one plan: each group's distinct values and their counts go to
    one task, which returns the groups' lower bounds. Groups with fewer than k
    rows are left out. `value_col` must have two decimals and no NULL, as there.
    """
    ship_with_udfs(__name__)
    k = cfg.k

    def bounds(key: tuple, hist: pd.DataFrame) -> pd.DataFrame:
        hist = hist.sort_values("v")
        v, w = hist["v"].to_numpy(float), hist["w"].to_numpy(float)
        x = v - np.average(v, weights=w)
        starts = optimal_breaks(w, w * x, w * x * x, k) if w.sum() >= k else []
        return pd.DataFrame({"__g": [key[0]], "__bounds": [[float(v[i]) for i in starts]]})

    hist = df.groupBy(F.col(by).alias("__g"), F.col(value_col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("w"))
    found = hist.groupBy("__g").applyInPandas(
        bounds, T.StructType([T.StructField("__g", df.schema[by].dataType), T.StructField("__bounds", T.ArrayType(T.DoubleType()))]))
    # A value's label counts the lower bounds above it.
    above = F.size(F.filter("__bounds", lambda b: b > F.col(value_col)))
    return (df.join(F.broadcast(found.where(F.size("__bounds") > 0)), F.col(by) == F.col("__g"))
            .withColumn(out_col, F.get(F.array(*[F.lit(x) for x in labels]), above)).drop("__g", "__bounds"))


def approximate_clusters(df: DataFrame, value_col: str, labels, out_col: str,
                         cfg: ClusterConfig = ClusterConfig(),
                         what: str = "clustering") -> DataFrame:
    """Add `out_col`: a k-means label close to the optimum, for any number of values.

    Values are bucketed in Spark, both by equal widths and by quantiles of the
    distinct values, `cfg.approx_bins` each, so that neither outliers nor
    frequent values hide the others. The
    bucket problem is solved exactly (each bucket carries its count, sum and
    sum of squares, so group costs are exact); then Lloyd iterations in Spark
    move each boundary to the midpoint of the neighbouring group means until
    it settles. Each step never increases the total squared deviation.
    """
    k = cfg.k
    _require_points(df, k, what)
    val = F.col(value_col).cast("double")
    stats = df.agg(F.min(val).alias("lo"), F.max(val).alias("hi"),
                   F.count(val).alias("n")).first()
    lo, hi = float(stats["lo"]), float(stats["hi"])
    centre = (lo + hi) / 2.0
    bins = cfg.approx_bins
    quantiles = df.select(val.alias("v")).distinct().approxQuantile(
        "v", [i / bins for i in range(bins + 1)], 0.5 / bins)
    splits = sorted({*quantiles, *np.linspace(lo, hi, bins + 1).tolist()} - {lo})
    bucketed = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="__v",
                          outputCol="b").transform(df.withColumn("__v", val))
    x = val - F.lit(centre)
    hist = (bucketed.groupBy("b")
            .agg(F.count(F.lit(1)).alias("w"), F.sum(x).alias("s"),
                 F.sum(x * x).alias("q"), F.min(val).alias("vmin"))
            .orderBy("b").collect())
    w = np.array([r["w"] for r in hist], dtype=float)
    s = np.array([r["s"] for r in hist], dtype=float)
    q = np.array([r["q"] for r in hist], dtype=float)
    vmin = [float(r["vmin"]) for r in hist]
    starts = optimal_breaks(w, s, q, k)
    bounds = [vmin[i] for i in starts]
    for _ in range(cfg.approx_refine_rounds):
        group = _group_index(val, bounds)
        means = (df.groupBy(group.alias("g")).agg(F.avg(val).alias("m"))
                 .orderBy("g").collect())
        m = [float(r["m"]) for r in means]
        if len(m) < len(bounds):
            break
        mids = [(a + b) / 2.0 for a, b in zip(m[:-1], m[1:])]
        # Smallest data value at or above each midpoint becomes the new bound.
        nxt = df.agg(*[F.min(F.when(val >= F.lit(t), val)).alias(f"b{i}")
                       for i, t in enumerate(mids)]).first()
        new = [bounds[0]] + [float(nxt[f"b{i}"]) if nxt[f"b{i}"] is not None else mids[i]
                             for i in range(len(mids))]
        if new == bounds or len(set(new)) < len(new):
            break
        bounds = new
    return df.withColumn(out_col, label_by_bounds(F.col(value_col), bounds, labels))


def _group_index(value: Column, lower_bounds: list[float]) -> Column:
    expr = F.lit(0)
    for i, b in enumerate(lower_bounds[1:], start=1):
        expr = F.when(value >= F.lit(float(b)), F.lit(i)).otherwise(expr)
    return expr


def tier_clusters(scores: DataFrame, labels, cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """Acquisition channel tiers from `score_ponderado`, as `nome_grupo`."""
    return exact_clusters(scores, "score_ponderado", labels, "nome_grupo", cfg,
                          "tier clustering")


def analyst_quadrants(scores: DataFrame, labels, inactive: str,
                      cfg: ClusterConfig = ClusterConfig(), long_days: int = 90,
                      short_days: int = 30, approximate: bool = False) -> DataFrame:
    """Historical (long window) and recent (short window) analyst quadrants.

    The recent quadrant clusters only analysts with recent connects; the rest
    are `inactive`, and everyone is when fewer than k analysts are active.
    """
    long_col, short_col = f"score_ponderado_{long_days}d", f"score_ponderado_{short_days}d"
    active_col = f"vol_conectadas_{short_days}d"
    hist_col, rec_col = f"quadrante_historico_{long_days}d", f"quadrante_recente_{short_days}d"
    method = approximate_clusters if approximate else exact_clusters
    out = method(scores, long_col, labels, hist_col, cfg, "analyst clustering")
    if approximate:
        return out
    active = scores.where(F.col(active_col) > 0)
    if active.limit(cfg.k).count() < cfg.k:
        return out.withColumn(rec_col, F.lit(inactive))
    recent = exact_clusters(active.select("email", short_col), short_col, labels,
                            rec_col, cfg, "analyst clustering").select("email", rec_col)
    out = out.join(recent, "email", "left")
    return out.withColumn(rec_col, F.coalesce(F.col(rec_col), F.lit(inactive)))
