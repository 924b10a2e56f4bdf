"""Measured capacity and last touches, by hand and against reference SQL."""

import datetime as dt

import pytest
from compare import assert_same
from test_prepare_cases import _attempt, _sources

from dialsense.config import AllocationConfig
from dialsense.operators import allocation as A
from dialsense.operators import capacity as CAP
from dialsense.operators import prepare as P
from dialsense.operators import touches as TO
from dialsense.plans import report_jobs as RJ

D = dt.datetime


def _with_products(src):
    return P.scoped_attempts(src.attempts, src.campaigns).join(
        src.campaigns.selectExpr("id_campaign", "macro_product AS planning_cluster"), "id_campaign")


def test_heads_are_split_by_share_of_attempts(spark):
    day = D(2026, 1, 10, 9)
    # Agents 1 and 2 are one analyst; agent 3 has no e-mail.
    rows = [_attempt(1, 1, 157, day, disposition=2), _attempt(2, 1, 157, day, agent=2), _attempt(3, 2, 158, day),
            _attempt(4, 2, 176, day, disposition=2), _attempt(5, None, 176, day, agent=3), _attempt(5, None, 176, day, agent=3),
            _attempt(6, 9, 176, D(2026, 1, 1, 9)), _attempt(7, 9, 176, D(2026, 2, 1))]
    src = _sources(spark, rows, users=[(1, "A", "a", "A@x"), (2, "A", "a2", "a@x"), (3, "B", "b", None)])
    found = CAP.measured_capacity(_with_products(src), P.agent_directory(src.users))
    got = {r.planning_cluster: tuple(r)[1:] for r in found.collect()}
    assert got == {"Core_Product_A": (2, 1.5, pytest.approx(1 / 3), 0.75, pytest.approx(4 / 3)),
                   "Core_Product_B": (1, 2.0, 0.5, 0.25, 4.0)}
    plan = dict((p, f) for p, *f in A.with_measured_calling(AllocationConfig(), found).plan)
    assert plan["Core_Product_A"] == [1, 2, 1.5, pytest.approx(1 / 3)] and plan["Core_Product_C"] == [7, 7269, 11.1, 0.09]


def test_last_connect_before_the_first_opportunity(spark):
    event = lambda lead, day, who: (lead, None, None, None, None, None, "opportunity", day, who)
    rows = [_attempt(1, 5, 157, D(2025, 10, 2), disposition=2), _attempt(2, 5, 176, D(2025, 10, 4, 9), disposition=2, agent=8),
            _attempt(3, 5, 157, D(2025, 10, 4, 9), disposition=2, agent=8), _attempt(3, 5, 157, D(2025, 10, 4, 9), disposition=2, agent=8),
            _attempt(4, 5, 157, D(2025, 10, 5), disposition=2), _attempt(5, 5, 157, D(2025, 10, 4, 10)),
            _attempt(6, 6, 157, D(2025, 10, 9), disposition=2), _attempt(7, None, 157, D(2025, 10, 2), disposition=2)]
    funnel = [event(5, dt.date(2025, 10, 8), 1), event(5, dt.date(2025, 10, 4), 2), event(6, dt.date(2025, 10, 8), None),
              event(77, dt.date(2025, 10, 8), 1)]
    src = _sources(spark, rows, users=[(1, "A", "a", "a@x")], funnel=funnel)
    got = TO.last_touch(P.opportunities(src.funnel, P.FactConfig()), _with_products(src), P.agent_directory(src.users))
    assert sorted(map(tuple, got.collect())) == [
        (5, dt.date(2025, 10, 4), 3, 3, "Core_Product_A", None, 0), (6, dt.date(2025, 10, 8), 0, None, None, None, None)]


@pytest.mark.parametrize("job, sql", [(RJ.measured_queue_capacity, CAP.MEASURED_QUEUE_CAPACITY_SQL),
                                      (RJ.opportunity_last_touch, TO.OPPORTUNITY_LAST_TOUCH_SQL)])
def test_jobs_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
