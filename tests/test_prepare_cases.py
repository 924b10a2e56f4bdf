"""The attempt fact build on small hand-worked inputs.

All rows here are made up for the tests: a handful of leads, agents and
campaigns chosen to pin down one rule each.
"""

from __future__ import annotations

import datetime as dt

from dialsense.operators import prepare as P
from dialsense.sources.tables import SCHEMAS, Sources

D = dt.datetime


def _sources(spark, attempts, users=(), mailing=(), funnel=(), campaigns=None, dim_user=()):
    campaigns = campaigns or [(157, "A1", "Core_Product_A", "primary", 16),
                              (158, "A2", "Core_Product_A", "primary", 16),
                              (176, "B1", "Core_Product_B", "primary", 16)]

    def frame(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return Sources(attempts=frame("dial_attempts", attempts), users=frame("dialer_users", users),
                   dim_user=frame("dim_user", dim_user), mailing=frame("mailing", mailing),
                   funnel=frame("obt_supply", funnel), campaigns=frame("campaign_map", campaigns))


def _attempt(i, lead, campaign, start, call_end=None, wrap_end=None, disposition=9, agent=1):
    return (i, agent, i, campaign, lead, disposition, None, None, start, call_end, wrap_end)


def test_handle_seconds(spark):
    t = D(2025, 10, 2, 10, 0, 0)
    rows = [
        _attempt(1, 1, 157, t, D(2025, 10, 2, 10, 1, 0), D(2025, 10, 2, 10, 1, 30)),
        _attempt(2, 2, 157, t, D(2025, 10, 2, 10, 1, 0), None),
        _attempt(3, 3, 157, t, None, None),
        _attempt(4, 4, 157, t, D(2025, 10, 2, 9, 59, 0), None),
        _attempt(5, 5, 157, D(2025, 10, 2, 10, 0, 0, 900000), D(2025, 10, 2, 10, 0, 1, 100000)),
    ]
    src = _sources(spark, rows)
    got = {r["id_attempts_raw_data"]: r["handle_seconds"]
           for r in P.scoped_attempts(src.attempts, src.campaigns).collect()}
    assert got == {1: 90, 2: 60, 3: 0, 4: 0, 5: 1}


def test_scope_filters_date_and_campaign(spark):
    rows = [_attempt(1, 1, 157, D(2025, 9, 30, 23, 59, 59)),
            _attempt(2, 1, 157, D(2025, 10, 1, 0, 0, 0)),
            _attempt(3, 1, 999, D(2025, 10, 5)),
            _attempt(4, 1, 157, None)]
    src = _sources(spark, rows)
    out = P.scoped_attempts(src.attempts, src.campaigns).collect()
    assert [(r["id_attempts_raw_data"], r["call_hour"]) for r in out] == [(2, 0)]


def test_prospect_context_wins_then_earliest_date(spark):
    funnel = [
        (7, "ctx-lead", None, "CH1", None, None, "lead", dt.date(2025, 2, 1), None),
        (7, "ctx-old", None, "CH2", None, None, "prospect", dt.date(2024, 12, 31), None),
        (7, "ctx-first", None, "CH3", None, None, "prospect", dt.date(2025, 3, 1), None),
        (7, "ctx-later", None, "CH4", None, None, "prospect", dt.date(2025, 4, 1), None),
        (7, "ctx-case", None, "CH5", None, None, "Prospect", dt.date(2025, 1, 2), None),
    ]
    src = _sources(spark, [_attempt(1, 7, 157, D(2025, 10, 3))], funnel=funnel)
    row = P.lead_context(src.funnel, src.attempts, src.campaigns).collect()[0]
    assert (row["prospect_date"], row["planning_cluster_obt"]) == (dt.date(2025, 3, 1), "CH3")


def test_opportunity_flag_and_fan_out_numbering(spark):
    attempts = [_attempt(1, 9, 157, D(2025, 10, 2)), _attempt(2, 9, 157, D(2025, 10, 9))]
    funnel = [(9, None, None, None, None, None, "opportunity", dt.date(2025, 10, 5), 100),
              (9, None, None, None, None, None, "opportunity_reopened", dt.date(2025, 10, 5), 200)]
    src = _sources(spark, attempts, funnel=funnel)
    facts = P.attempt_facts(src).orderBy("n_tentativa").collect()
    assert [(r["id_attempts_raw_data"], r["n_tentativa"], r["is_opp"]) for r in facts] == [
        (1, 1, 1), (1, 2, 1), (2, 3, 0)]
    deduped = P.attempt_facts(src, dedupe_opportunities=True).orderBy("n_tentativa").collect()
    assert [(r["id_attempts_raw_data"], r["n_tentativa"], r["is_opp"]) for r in deduped] == [
        (1, 1, 1), (2, 2, 0)]


def test_numbering_is_per_product_not_per_campaign(spark):
    attempts = [_attempt(1, 5, 157, D(2025, 10, 2)), _attempt(2, 5, 158, D(2025, 10, 3)),
                _attempt(3, 5, 176, D(2025, 10, 4)), _attempt(4, 5, 999, D(2025, 10, 5))]
    facts = P.attempt_facts(_sources(spark, attempts)).orderBy("id_attempts_raw_data").collect()
    assert [(r["planning_cluster"], r["n_tentativa"]) for r in facts] == [
        ("Core_Product_A", 1), ("Core_Product_A", 2), ("Core_Product_B", 1)]


def test_latest_import_gives_lead_age_and_unknown_agent_company(spark):
    attempts = [_attempt(1, 3, 157, D(2025, 10, 3, 12), agent=42)]
    mailing = [(3, 157, "first", D(2025, 10, 1, 6)), (3, 157, "again", D(2025, 10, 5, 6))]
    # Made-up agent rows: one with an e-mail in mixed case, one legacy row without.
    users = [(42, "Ana", "ana", "Ana@X.com"), (42, "ANA", "ana", None)]
    src = _sources(spark, attempts, users=users, mailing=mailing)
    row = P.attempt_facts(src).collect()[0]
    assert row["ts_imported"] == D(2025, 10, 5, 6)
    assert (row["email_norm"], row["sales_company"]) == ("ana@x.com", "UNKNOWN")
    latest = P.latest_import(src.mailing).collect()[0]
    assert latest["cluster_original"] == "again"


def test_attempts_without_lead_are_numbered_together_by_time(spark):
    attempts = [_attempt(i, None, 157, D(2025, 10, 2, 8) + dt.timedelta(minutes=10 - i))
                for i in range(1, 6)]
    facts = P.attempt_facts(_sources(spark, attempts)).collect()
    got = sorted((r["ts_started"], r["n_tentativa"]) for r in facts)
    assert [n for _, n in got] == [1, 2, 3, 4, 5]


def test_warehouse_key_per_email_ignores_case(spark):
    src = _sources(spark, [], dim_user=[(1, "A@x"), (7, "a@X"), (9, None)])
    rows = P.user_key_by_email(src.dim_user).collect()
    assert [(r["email_norm"], r["sk_user"]) for r in rows] == [("a@x", 7)]
