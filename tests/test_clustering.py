"""One-dimensional k-means: exact optimum against brute force, labels, guards."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from dialsense.config import ClusterConfig, INACTIVE_LABEL, QUADRANT_LABELS, TIER_LABELS
from dialsense.operators import clustering as K


def brute_sse(values, k):
    """Lowest total squared deviation over all splits of sorted distinct values."""
    v = sorted(set(values))
    counts = {x: values.count(x) for x in v}
    best = np.inf
    k = min(k, len(v))
    for cuts in itertools.combinations(range(1, len(v)), k - 1):
        bounds = (0,) + cuts + (len(v),)
        total = 0.0
        for a, b in zip(bounds[:-1], bounds[1:]):
            pts = [x for x in v[a:b] for _ in range(counts[x])]
            m = sum(pts) / len(pts)
            total += sum((p - m) ** 2 for p in pts)
        best = min(best, total)
    return best


def dp_sse(values, k):
    v = np.array(sorted(set(values)), dtype=float)
    w = np.array([values.count(x) for x in v], dtype=float)
    starts = K.optimal_breaks(w, w * v, w * v * v, k)
    return K.sse_of_breaks(w, w * v, w * v * v, starts)


def test_dp_matches_brute_force_on_random_inputs():
    rng = random.Random(7)
    for _ in range(150):
        n = rng.randint(1, 9)
        values = [round(rng.uniform(0, 100), 2) if rng.random() < 0.7 else rng.choice([5.0, 9.0])
                  for _ in range(n)]
        for k in (1, 2, 3, 4):
            assert dp_sse(values, k) == pytest.approx(brute_sse(values, k), abs=1e-7)


def _labels(spark, scores, k=4):
    df = spark.createDataFrame([(f"c{i}", float(s)) for i, s in enumerate(scores)],
                               "planning_cluster_obt string, score_ponderado double")
    out = K.tier_clusters(df, TIER_LABELS, ClusterConfig(k=k))
    rows = {r["planning_cluster_obt"]: r["nome_grupo"] for r in out.collect()}
    return [rows[f"c{i}"] for i in range(len(scores))]


def test_tiers_hand_case(spark):
    got = _labels(spark, [1, 2, 3, 20, 21, 50, 90, 91])
    tier = [int(label[0]) for label in got]
    assert tier == [4, 4, 4, 3, 3, 2, 1, 1]


def test_fewer_distinct_scores_than_groups_uses_top_labels(spark):
    got = _labels(spark, [5, 5, 9, 9])
    assert [int(label[0]) for label in got] == [2, 2, 1, 1]


def test_too_few_rows_raise(spark):
    with pytest.raises(ValueError):
        _labels(spark, [1, 2, 3])


def test_higher_score_never_gets_worse_tier(spark):
    rng = random.Random(3)
    scores = [round(rng.uniform(0, 60), 2) for _ in range(40)]
    got = _labels(spark, scores)
    pairs = sorted(zip(scores, [int(label[0]) for label in got]))
    assert all(a[1] >= b[1] for a, b in zip(pairs, pairs[1:]))


def _analysts(spark, rows):
    return spark.createDataFrame(
        rows, "email string, score_ponderado_90d double, score_ponderado_30d double, "
              "vol_conectadas_30d bigint")


def test_recent_quadrant_only_for_active_analysts(spark):
    rows = [("a", 10.0, 40.0, 5), ("b", 20.0, 30.0, 5), ("c", 30.0, 20.0, 5),
            ("d", 40.0, 10.0, 5), ("e", 50.0, 0.0, 0)]
    out = K.analyst_quadrants(_analysts(spark, rows), QUADRANT_LABELS, INACTIVE_LABEL)
    recent = {r["email"]: r["quadrante_recente_30d"] for r in out.collect()}
    assert [recent[e][3:5] for e in "abcd"] == ["Q1", "Q2", "Q3", "Q4"]
    assert recent["e"] == INACTIVE_LABEL


def test_everyone_inactive_when_few_are_active(spark):
    rows = [(c, float(i), float(i), 1 if i < 3 else 0) for i, c in enumerate("abcdef")]
    out = K.analyst_quadrants(_analysts(spark, rows), QUADRANT_LABELS, INACTIVE_LABEL)
    assert {r["quadrante_recente_30d"] for r in out.collect()} == {INACTIVE_LABEL}


def test_approximate_clusters_within_one_percent_of_optimum(spark):
    rng = random.Random(11)
    values = [round(rng.gauss(30, 12) % 100, 2) for _ in range(3000)]
    df = spark.createDataFrame([(f"e{i}", v) for i, v in enumerate(values)],
                               "email string, score_ponderado_90d double")
    cfg = ClusterConfig(approx_bins=64)
    out = K.approximate_clusters(df, "score_ponderado_90d", QUADRANT_LABELS, "q", cfg)
    groups = {}
    for r in out.collect():
        groups.setdefault(r["q"], []).append(r["score_ponderado_90d"])
    approx = sum(((np.array(g) - np.mean(g)) ** 2).sum() for g in groups.values())
    assert approx <= dp_sse(values, 4) * 1.01 + 1e-9
    # labels are monotone in the score
    order = sorted((v, q) for q, g in groups.items() for v in g)
    ranks = [int(q[0]) for _, q in order]
    assert all(a >= b for a, b in zip(ranks, ranks[1:]))


def test_approximate_clusters_tell_few_values_apart_beside_an_outlier(spark):
    values = [0.0] * 500 + [0.01, 0.02, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = K.approximate_clusters(df, "v", QUADRANT_LABELS, "q")
    assert out.select("v", "q").distinct().count() == out.select("q").distinct().count() == 4
