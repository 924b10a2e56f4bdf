import datetime as dt

from compare import rows_of_spark

from dialsense.operators import curves as C
from dialsense.operators.prepare import attempt_facts
from dialsense.plans.analysis_jobs import stop_point_history_of
from dialsense.sources.tables import load_sources


def test_stop_point_history_copies_no_leads_to_its_dates(spark, tiny, monkeypatch):
    seen = []
    whole = C.attempt_curve_from_expanded
    monkeypatch.setattr(C, "attempt_curve_from_expanded", lambda rows, cfg: seen.append(rows) or whole(rows, cfg))
    facts = attempt_facts(load_sources(spark, tiny))
    dates = [dt.date(2025, 11, 2), dt.date(2026, 2, 1)]
    history = {(r.as_of, r.planning_cluster): r[2:] for r in stop_point_history_of(facts, dates).collect()}
    assert not seen
    for day in dates:
        want = C.stop_points(C.attempt_curve(facts.where(facts.call_date <= day)))
        rows = want.collect()
        assert rows and all(history[day, r.planning_cluster] == r[1:] for r in rows)


def test_stop_points_do_not_depend_on_the_number_of_parts(spark, odd):
    facts, dates = attempt_facts(load_sources(spark, odd)).localCheckpoint(), [dt.date(2025, 12, 7), dt.date(2026, 1, 31)]
    assert rows_of_spark(stop_point_history_of(facts, dates, 5)) == rows_of_spark(stop_point_history_of(facts, dates))
