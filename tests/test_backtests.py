"""Backtests against reference SQL, hand-worked rows and the propensity model's held-out loss."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from test_prepare_cases import _attempt, _sources

from dialsense.operators import backtest as B
from dialsense.operators import prepare as P
from dialsense.operators import propensity as PP
from dialsense.plans import backtest_jobs as BJ
from dialsense.plans import jobs as J
from dialsense.plans import segment_jobs as SJ
from dialsense.sources.tables import load_sources

D = dt.datetime
JANUARY = (dt.date(2026, 1, 1), dt.date(2026, 1, 31))


def test_stop_rule_counts_earlier_attempts_once(spark):
    at = lambda i, day, hit=9, lead=1: _attempt(i, lead, 157, D(2026, 1, day, 9), disposition=hit)
    rows = [_attempt(1, 1, 157, D(2025, 12, 30)), at(2, 2), at(2, 2), at(3, 3), at(4, 3), at(5, 4, 2), at(6, 5), at(7, 5, 2, None)]
    facts = P.attempt_facts(_sources(spark, rows), dedupe_opportunities=True)
    stops = spark.createDataFrame([("Core_Product_A", 2)], "planning_cluster string, n_end_ss int")
    assert [tuple(r) for r in B.stop_rule(facts, stops, *JANUARY).collect()] == [("Core_Product_A", 2, 4, 1, 0, 3, 1, 0)]
    assert [tuple(r)[1:] for r in B.stop_rule(facts, stops.limit(0), *JANUARY).collect()] == [(21, 4, 1, 0, 0, 0, 0)]


def test_forecast_and_outcome_per_analyst(spark, sf001):
    got = {(r.email, r.planning_cluster): tuple(r)[2:] for r in BJ.rate_forecast_backtest(spark, sf001).collect()}
    won = defaultdict(dict)
    rows = J.attempt_facts_deduped(spark, sf001).where("is_connect = 1 AND email_norm IS NOT NULL AND call_date >= '2026-01-01'")
    for r in rows.collect():
        if r.planning_cluster in ("Core_Product_A", "Core_Product_B", "Core_Product_C"):
            won[r.email_norm, r.planning_cluster][r.id_attempts_raw_data] = r.is_opp
    assert {k: v[:2] for k, v in got.items()} == {k: (len(v), sum(v.values())) for k, v in won.items()}
    # December's rates from facts built without later funnel events.
    src = load_sources(spark, sf001)
    old = [r for r in P.attempt_facts(P.Sources(**{**vars(src), "funnel": src.funnel.where("date <= '2025-12-31'")})).where(
        "is_connect = 1 AND call_date <= '2025-12-31' AND call_date > '2025-10-02'").collect()]
    for (email, product), (connects, _, planned, opps) in got.items():
        rate = 0
        for since, weight in ((dt.date(2025, 10, 2), .6), (dt.date(2025, 12, 1), .4)):
            own = [r.is_opp for r in old if r.email_norm == email and r.planning_cluster == product and r.call_date > since]
            rate += weight * (int(200 * 100 * sum(own) / len(own) + 1) // 2 / 100 if own else 0) / 100
        assert planned == pytest.approx(rate, abs=1e-4) and opps == pytest.approx(planned * connects * .85)


def test_gap_counts_each_attempt_once(spark):
    day = dt.date(2026, 1, 5)
    quadrants = spark.createDataFrame([("a", "1. Q1 (HIGH_PERFORMANCE)"), ("b", "4. Q4 (VERY_LOW_PERFORMANCE)")],
                                      "email string, quadrante_historico_90d string")
    rows = [(1, "X", "a", 1, 0, day), (1, "X", "a", 1, 1, day), (2, "X", "a", 1, 0, day), (3, "X", "b", 1, 0, day), (4, "Y", "a", 1, 1, day),
            (5, "X", "c", 1, 1, day), (6, None, "a", 1, 1, day), (7, "X", "b", 0, 1, day), (8, "Z", "b", 1, 1, dt.date(2025, 12, 31))]
    facts = spark.createDataFrame(rows, "id_attempts_raw_data long, planning_cluster_obt string, email_norm string, is_connect int, is_opp int, call_date date")
    after = B.labelled_gap(facts, quadrants, *JANUARY)
    assert sorted(map(tuple, after.collect())) == [("X", 50.0, 2, 1), ("Y", None, 1, 0)]
    before = B.labelled_gap(facts, quadrants, dt.date(2025, 12, 1), dt.date(2025, 12, 31))
    assert sorted(map(tuple, B.elasticity_persistence(before, after).collect())) == [
        ("X", None, 50.0, 2, 1), ("Y", None, None, 1, 0), ("Z", None, None, 0, 0)]


def test_elasticity_backtest_runs_on_all_channels(spark, sf001):
    found = BJ.elasticity_backtest(spark, sf001).collect()
    assert len({r.planning_cluster_obt for r in found}) == len(found) > 0


def test_a_lead_never_sees_its_own_outcome(spark):
    call = lambda i, lead, won, day: (i, lead, "P", 1, 9, day, D(day.year, day.month, day.day), None, 1, won, "ch", *[None] * 5)
    rows = [call(1, 7, 1, dt.date(2025, 12, 1)), call(2, 7, 1, dt.date(2025, 12, 2)), call(3, 8, 0, dt.date(2025, 12, 3)),
            call(4, 7, 1, dt.date(2026, 1, 2)), call(5, None, 1, dt.date(2025, 12, 2))]
    facts = spark.createDataFrame(rows, (
        "id_attempts_raw_data long, id_lead long, planning_cluster string, n_tentativa int, call_hour int, call_date date, "
        "ts_started timestamp_ntz, ts_imported timestamp_ntz, is_connect int, is_opp int, planning_cluster_obt string, "
        "company_report_origin string, nm_business_context string, planning_operation string, planning_conversion_cluster string, email_norm string"))
    got = {r.id_attempts_raw_data: r for r in PP.connect_features(facts, dt.date(2026, 1, 1)).collect()}
    rated = {r.id_attempts_raw_data for r in got.values() if r.part == "rates"}
    won = {1: (7, 1), 2: (7, 1), 3: (8, 0), 5: (5, 1)}
    overall = sum(won[i][1] for i in rated) / len(rated) if rated else 0
    for i, lead in ((1, 7), (2, 7), (3, 8), (4, 7), (5, 5)):
        others = [w for j, (l, w) in won.items() if j in rated and l != lead]
        assert got[i].planning_cluster_obt_rate == pytest.approx((sum(others) + overall * 50) / (len(others) + 50))
    assert [got[i].prior_connects for i in (1, 2, 4, 5)] == [0, 1, 2, 0] and got[4].part == "score"


def test_propensity_beats_the_products_rate_on_later_calls(spark, sf01):
    scores = BJ.opportunity_propensity_model(spark, sf01)
    calls = J.attempt_facts_deduped(spark, sf01).where("is_connect = 1 AND planning_cluster <> 'Manual'").dropDuplicates(["id_attempts_raw_data"])
    base = calls.where("call_date < '2026-01-01'").groupBy("planning_cluster").agg(F.avg("is_opp").alias("base"), F.count("*").alias("n"))
    assert base.agg(F.sum("n")).first()[0] >= 10_000
    tested = calls.where("call_date >= '2026-01-01'")
    assert scores.count() == tested.count()
    loss = lambda p: F.avg(-F.log(F.when(F.col("is_opp") == 1, p).otherwise(1 - p)))
    clipped = lambda p: F.greatest(F.least(F.col(p), F.lit(1 - 1e-6)), F.lit(1e-6))
    row = tested.join(scores, "id_attempts_raw_data").join(base, "planning_cluster").agg(
        loss(clipped("p_opportunity")).alias("model"), loss(clipped("base")).alias("base")).first()
    assert row.model < row.base
