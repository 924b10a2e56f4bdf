"""Hand-worked cases: labels, elasticity, shifts, headcount sweep and estimates."""

from __future__ import annotations

import datetime as dt

import pytest

from dialsense.operators import approx as AP
from dialsense.operators import elasticity as E
from dialsense.plans import segment_jobs as SJ
from dialsense.sources.tables import SCHEMAS, Sources

FACTS = ("id_attempts_raw_data long, id_lead long, planning_cluster string, "
         "planning_cluster_obt string, email_norm string, is_connect int, is_opp int")


@pytest.fixture(scope="module")
def labelled(spark):
    # Channel x: 4 connects and 2 opportunities with a, 5 and 1 with b; one row of an unknown analyst.
    rows = [(i, i, "P", "x", "a", 1, int(i < 2)) for i in range(4)]
    rows += [(10 + i, i % 2, "P", "x", "b", 1, int(i < 1)) for i in range(5)]
    rows += [(20, 1, "P", "x", "nobody", 1, 1), (21, 1, "P", "y", "a", 0, 1)]
    tiers = spark.createDataFrame([("x", "T1"), ("y", "T2")], "planning_cluster_obt string, nome_grupo string")
    quadrants = spark.createDataFrame(
        [("a", E.QUADRANT_LABELS[0], "r"), ("b", E.QUADRANT_LABELS[3], "r")],
        "email string, quadrante_historico_90d string, quadrante_recente_30d string")
    return E.label_facts(spark.createDataFrame(rows, FACTS), tiers, quadrants)


def test_every_fact_keeps_its_row_and_gets_its_labels(labelled):
    rows = {r["id_attempts_raw_data"]: r for r in labelled.collect()}
    assert len(rows) == 11
    assert (rows[0]["nome_grupo"], rows[0]["quadrante_historico_90d"]) == ("T1", E.QUADRANT_LABELS[0])
    assert rows[20]["quadrante_historico_90d"] is None and rows[21]["nome_grupo"] == "T2"


def test_elasticity_matrix_and_gap(labelled):
    matrix = E.elasticity_matrix(labelled)
    got = {(r["planning_cluster_obt"], r["quartil_analista"]):
           (r["vol_leads"], r["vol_conectadas"], r["vol_opps"], r["c2o_pct"]) for r in matrix.collect()}
    assert got == {("x", E.QUADRANT_LABELS[0]): (4, 4, 2, 50.0), ("x", E.QUADRANT_LABELS[3]): (2, 5, 1, 20.0),
                   ("y", E.QUADRANT_LABELS[0]): (1, 0, 1, 0.0)}
    gap = {r["planning_cluster_obt"]: r for r in E.elasticity_gap(matrix).collect()}
    assert (gap["x"]["gap_pp"], gap["x"]["is_elastic"], gap["x"]["gap_rank"]) == (30.0, True, 1)
    assert gap["y"]["gap_pp"] is None and gap["y"]["gap_rank"] is None


def test_an_analyst_has_the_newest_shift_that_has_begun(spark):
    users = spark.createDataFrame([], SCHEMAS["dialer_users"])
    user = {f.name: None for f in users.schema}
    users = spark.createDataFrame([user | {"id_agent": i, "email": e} for i, e in ((1, "A@x"), (2, "b@x"))],
                                  SCHEMAS["dialer_users"])
    day = dt.date(2026, 1, 1)
    shift = {f.name: None for f in SCHEMAS["agent_shifts"]}
    rows = [(1, "late", day), (1, "early", dt.date(2025, 1, 1)), (1, "never", dt.date(2030, 1, 1)), (2, "early", day)]
    shifts = spark.createDataFrame([shift | {"id_agent": i, "shift": s, "valid_from": d} for i, s, d in rows],
                                   SCHEMAS["agent_shifts"])
    src = Sources(None, users, None, None, None, None, shifts)
    got = {r["email"]: r["shift"] for r in SJ.analyst_shift(src, day).collect()}
    assert got == {"a@x": "late", "b@x": "early"}


def test_sweep_and_shift_seating_on_tables(spark, tiny):
    sweep = SJ.seat_plan_sweep(spark, tiny).collect()
    assert sorted(r["sse_share"] for r in sweep) == list(SJ.SWEEP_SHARES)
    assert len({r["sse_seats"] + r["ssi_seats"] for r in sweep}) == 1
    now = sum(r["opps_expected"] for r in SJ.seat_assignment(spark, tiny).collect())
    assert any(r["total_opps_expected"] == pytest.approx(now) for r in sweep)
    by_shift = SJ.seat_assignment_by_shift(spark, tiny)
    assert by_shift.count() == by_shift.select("email").distinct().count() > 0


def test_estimates_on_few_leads(spark):
    rows = [("S", lead, 1, int(lead < 5)) for lead in range(20)] * 2 + [("S", None, n, 1) for n in (1, 2)]
    expanded = spark.createDataFrame(rows, "planning_cluster string, id_lead long, n_tentativa int, is_connect int")
    assert AP.approx_lead_universe(expanded).first()["leads_approx"] == 20
    funnel = {r["n_tentativa"]: tuple(r)[2:] for r in AP.approx_attempt_step_funnel(expanded).collect()}
    assert funnel == {1: (20.0, 5.0, 25.0), 2: (0.0, 0.0, None)}
    calls = spark.createDataFrame([("P", dt.date(2026, 1, 1), i % 10, i) for i in range(1, 101)],
                                  "planning_cluster string, call_date date, id_lead long, handle_seconds int")
    assert AP.approx_daily_active_leads(calls).first()["leads_approx"] == 10
    assert tuple(AP.handle_seconds_quantiles(calls).first()) == ("P", 100, 50, 90, 99)
