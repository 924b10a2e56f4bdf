"""Waits before a retry and an opportunity, and seats in use: by hand and against reference SQL."""

import datetime as dt

import pytest
from compare import assert_same
from test_capacity_and_touches import _with_products
from test_prepare_cases import _attempt, _sources

from dialsense.operators import capacity as CAP
from dialsense.operators import prepare as P
from dialsense.operators import waits as W
from dialsense.plans import report_jobs as RJ
from dialsense.plans import segment_jobs as SJ

D = dt.datetime


def test_retries_end_with_the_first_connect(spark):
    # Lead 1 connects at its third attempt, lead 2 at its second; lead 3 belongs to nobody's retries.
    rows = [_attempt(1, 1, 157, D(2025, 10, 2, 9)), _attempt(2, 1, 158, D(2025, 10, 2, 18)),
            _attempt(3, 1, 157, D(2025, 10, 5, 8), disposition=2), _attempt(4, 1, 157, D(2025, 10, 6)),
            _attempt(5, 2, 157, D(2025, 10, 2)), _attempt(6, 2, 157, D(2025, 10, 2, 1), disposition=2),
            _attempt(6, 2, 157, D(2025, 10, 2, 1), disposition=2), _attempt(7, 2, 176, D(2025, 10, 3)),
            _attempt(8, None, 157, D(2025, 10, 2)), _attempt(9, None, 157, D(2025, 10, 3)),
            _attempt(10, 4, 157, D(2025, 10, 1), disposition=None), _attempt(11, 4, 157, D(2025, 10, 3), disposition=2)]
    got = W.retry_waits(_with_products(_sources(spark, rows)), least_retries=1).collect()
    assert sorted(map(tuple, got)) == [
        ("Core_Product_A", 2, 0, 2, 1, 50.0, False), ("Core_Product_A", 2, 2, 1, 1, 100.0, True),
        ("Core_Product_A", 3, 3, 1, 1, 100.0, True)]


def test_recent_connects_do_not_lower_the_converted_share(spark):
    event = lambda lead, day: (lead, None, None, None, None, None, "opportunity", day, 1)
    call = lambda i, lead, day: _attempt(i, lead, 157, D(2025, 10, day), disposition=2)
    # Watched until the 6th: lead 1 converts after 2 days, lead 2 after 0, lead 3 before its
    # connect, lead 4 only after the last day; lead 5 connected the day before.
    rows = [call(1, 1, 2), call(2, 1, 4), call(3, 2, 3), call(4, 3, 4), call(5, 4, 3), call(6, 5, 5), call(7, 6, 7)]
    funnel = [event(1, dt.date(2025, 10, 4)), event(2, dt.date(2025, 10, 3)), event(3, dt.date(2025, 10, 1)),
              event(4, dt.date(2025, 10, 7))]
    src = _sources(spark, rows, funnel=funnel)
    got = W.opportunity_delays(_with_products(src), P.opportunities(src.funnel, P.FactConfig()), dt.date(2025, 10, 6))
    assert [tuple(r)[1:] for r in got.orderBy("day").collect()] == [
        (0, 4, 1, 25.0), (1, 3, 0, 25.0), (2, 2, 1, 62.5), (3, 1, 0, 62.5)]


def test_seats_across_hours_and_midnight(spark):
    t = lambda day, hour, minute=0: D(2025, 10, day, hour, minute)
    # Agents 1 and 2 are one analyst; agent 4 has no e-mail.
    rows = [_attempt(1, 1, 157, t(2, 9), t(2, 9, 30)), _attempt(2, 1, 157, t(2, 9, 10), None, t(2, 10, 20), agent=2),
            _attempt(3, 1, 157, t(2, 10, 20), t(2, 10, 40), agent=3), _attempt(4, 1, 157, t(2, 10, 30), t(2, 10, 50)),
            _attempt(5, 1, 157, t(2, 10, 30), t(2, 10, 50), agent=4), _attempt(6, 1, 157, t(2, 23, 50), t(3, 0, 10)),
            _attempt(7, 1, 157, t(4, 9), t(4, 9)), _attempt(8, 1, 157, t(5, 9))]
    src = _sources(spark, rows, users=[(1, "A", "a", "A@x"), (2, "A", "a2", "a@x"), (3, "B", "b", "b@x"), (4, "C", "c", None)])
    got = CAP.seats_in_use(_with_products(src), P.agent_directory(src.users))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (dt.date(2025, 10, 2), 2, 2, t(2, 10, 30)), (dt.date(2025, 10, 3), 1, 1, t(3, 0))]


@pytest.mark.parametrize("job, sql", [(RJ.retry_wait_curve, W.RETRY_WAIT_CURVE_SQL),
                                      (RJ.opportunity_delay_curve, W.OPPORTUNITY_DELAY_CURVE_SQL),
                                      (RJ.peak_seats_in_use, CAP.PEAK_SEATS_IN_USE_SQL)])
@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_jobs_match_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def test_shift_sweep_holds_the_default_seating(spark, odd):
    swept = SJ.shift_seat_plan_sweep(spark, odd).collect()
    seating = {}
    for r in SJ.seat_assignment_by_shift(spark, odd).collect():
        seating.setdefault(r["shift"], []).append(r["opps_expected"])
    default = {r["shift"]: r for r in swept if r["sse_share"] == 0.55}
    assert len(swept) == 5 * len(seating) and default.keys() == seating.keys()
    for shift, values in seating.items():
        assert (default[shift]["sse_seats"], default[shift]["ssi_seats"]) == (11, 9)
        assert default[shift]["analysts"] == len(values)
        assert default[shift]["total_opps_expected"] == pytest.approx(sum(values))
