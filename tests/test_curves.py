"""Exhaustion curves on small hand-built inputs, and their laws on real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dialsense.config import CurveConfig
from dialsense.operators import curves as C
from dialsense.plans import jobs as J

SCHEMA = ("planning_cluster string, id_lead bigint, n_tentativa int, is_connect int, "
          "ts_started timestamp_ntz, ts_imported timestamp_ntz")
T0 = dt.datetime(2025, 10, 10, 9, 0)


def _three_attempts(spark, age_days=None):
    """Attempt 1: leads 1-200, 1-40 connect; 2: 37-164, 37-56; 3: 101-150, 101-108."""
    rows = []
    plan = [(1, range(1, 201), range(1, 41)), (2, range(37, 165), range(37, 57)),
            (3, range(101, 151), range(101, 109))]
    for step, tried, hit in plan:
        hit = set(hit)
        for lead in tried:
            start = T0 + dt.timedelta(days=step - 1 if age_days else 0, hours=step)
            imported = T0 if age_days else None
            rows.append(("Core_Product_D", lead, step, int(lead in hit), start, imported))
    return spark.createDataFrame(rows, SCHEMA)


def test_attempt_curve_hand_case(spark):
    curve = {r["n_tentativa"]: r for r in
             C.attempt_curve_from_expanded(_three_attempts(spark)).collect()}
    expected = {
        1: (200, 40, 40, 20.00, 20.00, 100.00, 100.00, 100.00, 20.00),
        2: (128, 20, 16, 15.63, 28.00, 64.00, 78.15, 62.52, 8.00),
        3: (50, 8, 8, 16.00, 32.00, 25.00, 80.00, 40.00, 4.00),
    }
    for step, want in expected.items():
        r = curve[step]
        got = (r["leads_tentados_n"], r["conexoes_n"], r["novas_conexoes_unicas"],
               r["P2C_marginal_pct"], r["P2C_acumulado_pct"], r["pool_prospect_pct"],
               r["eficiencia_relativa"], r["score_p2c"], r["ganho_reach"])
        assert got == want
        assert (r["n_start_ss"], r["n_end_ss"], r["max_reach_total"]) == (2, 3, 32.0)


def test_age_curve_hand_case(spark):
    curve = {r["dias_vida"]: r for r in
             C.age_curve_from_expanded(_three_attempts(spark, age_days=True)).collect()}
    assert sorted(curve) == [0, 1, 2]
    assert [curve[d]["score_p2c"] for d in (0, 1, 2)] == [100.0, 62.52, 40.0]
    assert (curve[0]["d_start_ss"], curve[0]["d_end_ss"]) == (1, 2)
    assert all(curve[d]["avg_tentativas_por_idade"] == 1.0 for d in curve)


def test_small_steps_have_no_peak_and_fall_back(spark):
    rows = [("Core_Product_D", i, 1, int(i < 10), T0, None) for i in range(99)]
    curve = C.attempt_curve_from_expanded(spark.createDataFrame(rows, SCHEMA)).collect()
    assert curve[0]["score_p2c"] is None and curve[0]["raw_max_p2c"] is None
    assert (curve[0]["n_start_ss"], curve[0]["n_end_ss"]) == (21, 21)


def test_no_connects(spark):
    rows = [("Core_Product_D", i, 1, 0, T0, T0) for i in range(150)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = C.attempt_curve_from_expanded(df).collect()[0]
    g = C.age_curve_from_expanded(df).collect()[0]
    assert a["score_p2c"] is None and a["P2C_acumulado_pct"] == 0.0
    assert (a["n_start_ss"], g["d_start_ss"], g["d_end_ss"]) == (21, 16, 16)


def test_unknown_age_sorts_first_with_no_new_connects(spark):
    rows = [("Core_Product_D", 1, 1, 1, T0, None), ("Core_Product_D", 2, 1, 1, T0, T0)]
    curve = C.age_curve_from_expanded(spark.createDataFrame(rows, SCHEMA)).collect()
    first = [r for r in curve if r["dias_vida"] is None][0]
    assert first["conexoes_dia"] == 1 and first["novas_conexoes_unicas"] == 0
    assert first["P2C_acumulado_pct"] == 0.0


def test_segment_expansion(spark):
    facts = spark.createDataFrame(
        [(p, 1, 1, 0, T0, None, dt.date(2025, 10, 10))
         for p in ("Core_Product_A", "Core_Product_D", "Manual")],
        SCHEMA + ", call_date date")
    out = C.expand_segments(facts).groupBy().pivot("planning_cluster").count().collect()[0]
    assert out["Consolidated_All"] == 2 and out["Consolidated_Core"] == 1
    assert "Manual" not in out.asDict()


def test_curve_laws_on_tables(spark, odd):
    curve = J.attempt_curve(spark, odd).collect()
    by_seg = {}
    for r in curve:
        by_seg.setdefault(r["planning_cluster"], []).append(r)
    for rows in by_seg.values():
        rows.sort(key=lambda r: r["n_tentativa"])
        reach = [r["P2C_acumulado_pct"] for r in rows]
        assert all(a <= b for a, b in zip(reach, reach[1:])) and reach[-1] <= 100
        assert sum(r["ganho_reach"] for r in rows) == pytest.approx(rows[0]["max_reach_total"])
        for r in rows:
            assert r["novas_conexoes_unicas"] <= r["conexoes_n"] <= r["leads_tentados_n"]


def test_nonnegative_age_curve_has_no_negative_steps(spark, odd):
    rows = J.age_curve_nonnegative(spark, odd).collect()
    assert rows and all(r["dias_vida"] >= 0 and r["d_start_ss"] >= 0 for r in rows)


def test_results_survive_repartitioning(spark, odd):
    facts = J.attempt_facts(spark, odd)
    a = C.attempt_curve(facts, CurveConfig())
    b = C.attempt_curve(facts.repartition(3, F.rand(seed=1)), CurveConfig())
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_last_weekly_snapshot_equals_current_stop_points(spark, odd):
    from dialsense.plans import analysis_jobs as AJ

    hist = AJ.stop_point_history(spark, odd)
    last = hist.where(F.col("as_of") == dt.date(2026, 2, 1)).drop("as_of")
    now = J.attempt_stop_points(spark, odd)
    assert last.exceptAll(now).count() == 0 and now.exceptAll(last).count() == 0
    assert hist.select("as_of").distinct().count() == 18


def test_attempts_without_lead_add_steps_but_change_no_score(spark):
    leads = _three_attempts(spark)
    rows = [("Core_Product_D", None, n, 1, T0, None) for n in range(1, 6)] + [
        ("Core_Product_E", None, 1, 0, T0, None)]
    both = leads.unionByName(spark.createDataFrame(rows, SCHEMA))
    want = {r["n_tentativa"]: r for r in C.attempt_curve_from_expanded(leads).collect()}
    got = {(r["planning_cluster"][-1], r["n_tentativa"]): r
           for r in C.attempt_curve_from_expanded(both).collect()}
    assert {k: got["D", k] for k in want} == want
    assert sorted(got) == [("D", n) for n in range(1, 6)] + [("E", 1)]
    last = got["D", 5]
    assert (last["leads_tentados_n"], last["P2C_acumulado_pct"], last["pool_prospect_pct"],
            last["ganho_reach"], last["score_p2c"], last["n_end_ss"]) == (0, 32.0, 0.0, 0.0, None, 3)
    assert (got["E", 1]["max_reach_total"], got["E", 1]["n_start_ss"]) == (None, 21)


def test_curve_jobs_read_the_stored_facts(spark, tiny):
    files = J.attempt_stop_points(spark, tiny).inputFiles()
    assert files and not any("dial_attempts" in f for f in files)
