"""Times of the extract and the session's time zone: neither may change a number."""

import datetime as dt

import pytest
from test_prepare_cases import _attempt, _sources

from dialsense.operators import prepare as P
from dialsense.operators import reports as R

D = dt.datetime


@pytest.fixture(params=["UTC", "Australia/Sydney", "America/Sao_Paulo"])
def zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_times_follow_the_zone_of_their_date(spark, zone):
    rows = [_attempt(1, 1, 157, D(2025, 10, 1, 1)),  # 22:00 of the day before: out of scope
            _attempt(2, 1, 157, D(2025, 10, 1, 3, 0, 0, 123456), D(2025, 10, 1, 3, 2), None),
            _attempt(3, 1, 157, None), _attempt(4, 1, 157, D(2026, 1, 1, 2, 59, 59))]
    src = _sources(spark, rows)
    got = {r.id_attempts_raw_data: (r.ts_started, r.call_date, r.call_hour, r.handle_seconds, r.ts_wrap_ended)
           for r in P.scoped_attempts(P.localised(src.attempts, "America/Sao_Paulo"), src.campaigns).collect()}
    assert got == {2: (D(2025, 10, 1, 0, 0, 0, 123456), dt.date(2025, 10, 1), 0, 120, None),
                   4: (D(2025, 12, 31, 23, 59, 59), dt.date(2025, 12, 31), 23, 0, None)}


def test_summer_time_and_instants(spark, zone):
    # Brazil had summer time (UTC-2) until February 2019.
    src = _sources(spark, [_attempt(1, 1, 157, D(2019, 1, 10, 12, 0, 0, 5)), _attempt(2, 1, 157, D(2019, 3, 10, 12))])
    instants = src.attempts.selectExpr(
        "* EXCEPT (ts_started)", "timestamp_micros(CAST(id_call * 0 + CASE id_call WHEN 1 THEN 1547121600000005 ELSE 1552219200000000 END AS BIGINT)) AS ts_started")
    for attempts in (src.attempts, instants):
        local = P.localised(attempts, "America/Sao_Paulo").orderBy("id_call").collect()
        assert [r.ts_started for r in local] == [D(2019, 1, 10, 10, 0, 0, 5), D(2019, 3, 10, 9)]


def test_attempts_without_lead_are_numbered_by_local_time(spark, zone):
    # 02:10 does not exist in Sydney on the day clocks go forward.
    times = [D(2025, 10, 5, 1, 59), D(2025, 10, 5, 2, 10), D(2025, 10, 5, 3, 5), D(2025, 10, 5, 3, 10)]
    facts = P.attempt_facts(_sources(spark, [_attempt(i, None, 157, t) for i, t in enumerate(times)])).collect()
    assert [r.n_tentativa for r in sorted(facts, key=lambda r: r.ts_started)] == [1, 2, 3, 4]


def test_import_weeks_start_on_monday(spark, zone):
    mailing = [(i, 157, None, t) for i, t in enumerate((D(2025, 10, 5, 23, 59), D(2025, 10, 6), D(2025, 10, 12, 2, 30)))]
    src = _sources(spark, [], mailing=mailing)
    weeks = R.import_cohort_reach(P.latest_import(src.mailing), P.scoped_attempts(src.attempts, src.campaigns), src.campaigns)
    assert {r.import_week: r.imported_leads for r in weeks.collect()} == {dt.date(2025, 9, 29): 1, dt.date(2025, 10, 6): 2}
