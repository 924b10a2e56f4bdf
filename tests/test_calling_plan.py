"""The recall schedule and the call list."""

import datetime as dt
from collections import defaultdict

from compare import rows_of_spark
from test_prepare_cases import _attempt, _sources

from dialsense.operators import prepare as P
from dialsense.plans import calling_plan as CP
from dialsense.plans import jobs as J
from dialsense.plans import report_jobs as RJ
from dialsense.plans import segment_jobs as SJ
from dialsense.sources.tables import load_sources, publish

D = dt.datetime


def test_schedule_follows_decisions_and_best_hours(spark, sf001):
    got = {(r.id_lead, r.planning_cluster): tuple(r)[2:] for r in CP.lead_recall_schedule(spark, sf001).collect()}
    done = {(r.id_lead, r.planning_cluster): r.attempts for r in RJ.lead_attempt_history(spark, sf001).collect()}
    hours = {(r.planning_cluster, r.n_tentativa): r.best_hour for r in RJ.best_hour_by_attempt(spark, sf001).collect()}
    want = {(r.id_lead, r.planning_cluster): (r.decision, done[r.id_lead, r.planning_cluster] + 1,
                                              hours.get((r.planning_cluster, done[r.id_lead, r.planning_cluster] + 1)))
            for r in RJ.lead_call_decisions(spark, sf001).collect() if r.decision in ("continue", "slow_down")}
    assert got == want


def test_next_hour_is_that_of_the_next_attempt(spark):
    decisions = spark.createDataFrame([(1, "A", "continue"), (1, "B", "slow_down"), (2, "A", "stop"), (3, "A", "connected"), (4, "A", "continue")],
                                      "id_lead long, planning_cluster string, decision string")
    history = spark.createDataFrame([(1, "A", 2), (1, "B", 2), (2, "A", 9), (3, "A", 1), (4, "A", 5)],
                                    "id_lead long, planning_cluster string, attempts long")
    hours = spark.createDataFrame([("A", 3, 18), ("B", 3, 9), ("A", 2, 7)], "planning_cluster string, n_tentativa int, best_hour int")
    assert sorted(map(tuple, CP.recall_schedule(decisions, history, hours).collect())) == [
        (1, "A", "continue", 3, 18), (1, "B", "slow_down", 3, 9), (4, "A", "continue", 6, None)]


def test_call_list_adds_new_leads_age_and_channels(spark, odd):
    plan = CP.daily_calling_plan(spark, odd)
    got = {(r.id_lead, r.planning_cluster): r for r in plan.collect()}
    assert len(got) == plan.count()
    schedule = {(r.id_lead, r.planning_cluster): tuple(r)[2:] for r in CP.lead_recall_schedule(spark, odd).collect()}
    assert {k: tuple(r)[2:5] for k, r in got.items() if r.decision != "new"} == schedule

    src, last = load_sources(spark, odd), dt.date(2026, 1, 31)
    product = {r.id_campaign: r.macro_product for r in src.campaigns.collect()}
    imported = defaultdict(lambda: dt.date.min)
    for r in src.mailing.collect():
        if product.get(r.id_campaign, "Manual") != "Manual" and r.ts_imported.date() <= last:
            key = r.id_lead, product[r.id_campaign]
            imported[key] = max(imported[key], r.ts_imported.date())
    called = {(r.id_lead, r.planning_cluster) for r in J.attempt_facts(spark, odd).select("id_lead", "planning_cluster").collect()}
    assert {k for k, r in got.items() if r.decision == "new"} == set(imported) - called
    limits = {r.planning_cluster: (r.d_start_ss, r.d_end_ss)
              for r in J.age_curve_nonnegative(spark, odd).select("planning_cluster", "d_start_ss", "d_end_ss").distinct().collect()}
    elastic = {r.planning_cluster_obt for r in SJ.elasticity_gap(spark, odd).collect() if r.is_elastic}
    for key, r in got.items():
        age = (last - imported[key]).days if key in imported else None
        slow, stop = limits.get(r.planning_cluster, (16, 16))
        stage = None if age is None else "stop" if age >= stop else "slow_down" if age >= slow else "continue"
        assert (r.lead_age_days, r.age_decision, r.top_analysts) == (age, stage, r.planning_cluster_obt in elastic)
    again = CP.daily_calling_plan(spark, odd)
    assert again.count() == len(got)


def test_marked_copies_give_the_deduplicated_facts(spark, odd):
    marked = P.attempt_facts(load_sources(spark, odd), mark_copies=True)
    assert rows_of_spark(marked.drop("is_copy", "n_tentativa")) == rows_of_spark(J.attempt_facts(spark, odd).drop("n_tentativa"))
    assert rows_of_spark(P.single_attempts(marked)) == rows_of_spark(
        J.attempt_facts_deduped(spark, odd).where("id_lead IS NOT NULL"))


def test_latest_import_by_the_planned_day(spark):
    mailing = [(1, 157, None, D(2025, 10, 1)), (1, 158, None, D(2025, 10, 9, 23)), (1, 158, None, D(2025, 10, 10)), (2, 999, None, D(2025, 10, 1))]
    found = CP.imports_by_product(_sources(spark, [_attempt(1, 1, 157, D(2025, 10, 2))], mailing=mailing), dt.date(2025, 10, 9), J.DEFAULT.curves)
    assert [tuple(r) for r in found.collect()] == [(1, "Core_Product_A", dt.date(2025, 10, 9))]


def test_publishing_replaces_the_whole_table(spark):
    publish(spark.range(5), "published_ids")
    assert sorted(r.id for r in publish(spark.range(3, 6), "published_ids").collect()) == [3, 4, 5]
    assert spark.table("published_ids").count() == 3
    spark.sql("DROP TABLE published_ids")
