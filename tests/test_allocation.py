"""Seat allocation: exact optimum against brute force, hand cases, guards."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from dialsense.config import NOT_ALLOCATED
from dialsense.operators import allocation as A


def brute(values: np.ndarray, caps, k: int) -> int:
    """Best total seating exactly k rows, by enumeration (small inputs only)."""
    n, q = values.shape
    best = None
    for choice in itertools.product(range(-1, q), repeat=n):
        if sum(c >= 0 for c in choice) != k:
            continue
        if any(sum(c == j for c in choice) > caps[j] for j in range(q)):
            continue
        total = sum(values[i, c] for i, c in enumerate(choice) if c >= 0)
        best = total if best is None or total > best else best
    return best


def test_solver_matches_brute_force_on_random_problems():
    rng = np.random.default_rng(5)
    for _ in range(300):
        n = int(rng.integers(1, 7))
        q = int(rng.integers(1, 4))
        caps = rng.integers(0, 4, size=q)
        values = rng.integers(-5, 30, size=(n, q)).astype(np.int64)
        k = int(min(n, caps.sum()))
        assign = A.solve_transport(values, caps, k)
        seated = assign >= 0
        assert seated.sum() == k
        assert all((assign == j).sum() <= caps[j] for j in range(q))
        total = int(values[np.flatnonzero(seated), assign[seated]].sum())
        assert total == brute(values, caps, k)


def _values(spark, rows, by=()):
    cols = [f"{c} string" for c in by] + ["email string", "queue string",
                                          "opps_expected_value double"]
    return spark.createDataFrame(rows, ", ".join(cols))


def test_greedy_trap_is_solved_optimally(spark):
    # Values in queues (X, Y): a (10, 9), b (8, 1), c (2, 2); one seat each.
    rows = [("a", "X", 10.0), ("a", "Y", 9.0), ("b", "X", 8.0), ("b", "Y", 1.0),
            ("c", "X", 2.0), ("c", "Y", 2.0)]
    seats = spark.createDataFrame([("X", 1), ("Y", 1)], "queue string, seats int")
    out = {r["email"]: (r["allocated_campaign"], r["opps_expected"])
           for r in A.assign_seats(_values(spark, rows), seats).collect()}
    assert out == {"a": ("Y", 9.0), "b": ("X", 8.0), "c": (NOT_ALLOCATED, 0.0)}
    summary = {r["queue"]: r for r in A.assignment_summary(
        A.assign_seats(_values(spark, rows), seats), seats).collect()}
    assert summary["ALL"]["opps_expected"] == 17.0 and summary["ALL"]["seated"] == 2
    assert summary[NOT_ALLOCATED]["seated"] == 1 and summary[NOT_ALLOCATED]["seats"] is None


def test_seats_are_filled_even_at_zero_value(spark):
    rows = [(e, q, 0.0) for e in "ab" for q in ("X", "Y")]
    seats = spark.createDataFrame([("X", 3), ("Y", 2)], "queue string, seats int")
    out = A.assign_seats(_values(spark, rows), seats).collect()
    assert all(r["allocated_campaign"] != NOT_ALLOCATED for r in out)


def test_empty_input_raises(spark):
    seats = spark.createDataFrame([("X", 1)], "queue string, seats int")
    with pytest.raises(ValueError):
        A.assign_seats(_values(spark, []), seats)


def test_each_group_is_solved_on_its_own(spark):
    base = [("a", "X", 10.0), ("a", "Y", 9.0), ("b", "X", 8.0), ("b", "Y", 1.0),
            ("c", "X", 2.0), ("c", "Y", 2.0)]
    swapped = [(e, "Y" if q == "X" else "X", v) for e, q, v in base]
    rows = [("s1",) + r for r in base] + [("s2",) + r for r in swapped]
    seats = spark.createDataFrame([(s, q, 1) for s in ("s1", "s2") for q in ("X", "Y")],
                                  "shift string, queue string, seats int")
    out = A.assign_seats(_values(spark, rows, by=("shift",)), seats, by=("shift",))
    totals = {}
    for r in out.collect():
        totals[r["shift"]] = totals.get(r["shift"], 0.0) + r["opps_expected"]
    assert totals == {"s1": 17.0, "s2": 17.0}


def test_pruned_spark_seating_matches_brute_force(spark):
    rng = random.Random(2)
    rows, emails = [], [f"e{i}" for i in range(7)]
    for e in emails:
        for q in ("X", "Y", "Z"):
            rows.append((e, q, float(rng.randint(0, 20))))
    seats = spark.createDataFrame([("X", 2), ("Y", 1), ("Z", 1)], "queue string, seats int")
    out = A.assign_seats(_values(spark, rows), seats).collect()
    values = np.array([[next(v for e2, q2, v in rows if e2 == e and q2 == q)
                        for q in ("X", "Y", "Z")] for e in emails])
    assert sum(r["opps_expected"] for r in out) == brute(values, [2, 1, 1], 4)


def test_blend_eligibility_and_value(spark):
    # Rates arrive as text in this made-up input; "n/a" and NULL count as 0.
    rates = spark.createDataFrame(
        [("x@y", "10", "20", None, None, "n/a", None)],
        "email string, c2o_price_90d string, c2o_price_30d string, "
        "c2o_indicaai_90d string, c2o_indicaai_30d string, c2o_owner_90d string, "
        "c2o_owner_30d string")
    blended = A.blended_rates(rates).collect()[0]
    assert blended["c2o_pond_price"] == pytest.approx(0.14)
    assert blended["c2o_pond_owner"] == 0.0
    quads = spark.createDataFrame([("x@y", "2. Q2 (MEDIUM_PERFORMANCE)", "Inactive")],
                                  "email string, quadrante_historico_90d string, "
                                  "quadrante_recente_30d string")
    elig = A.uplift_eligibility(quads)
    assert elig.collect()[0]["is_eligible_sse"] is True
    values = {r["queue"]: r["opps_expected_value"] for r in A.expected_values(
        elig, A.blended_rates(rates), A.queue_capacity()).collect()}
    assert values["CORE_PRODUCT_B_SSE"] == pytest.approx(227.316557, abs=1e-6)
    assert values["CORE_PRODUCT_B_SSI"] == pytest.approx(212.871692, abs=1e-6)
    assert values["CORE_PRODUCT_C_SS"] == 0.0


def test_summary_has_a_row_for_the_unseated_even_if_everyone_sits(spark):
    seats = spark.createDataFrame([("X", 3)], "queue string, seats int")
    seating = A.assign_seats(_values(spark, [("a", "X", 1.0)]), seats)
    rows = {r["queue"]: tuple(r)[1:] for r in A.assignment_summary(seating, seats).collect()}
    assert rows == {"X": (3, 1, 1.0), NOT_ALLOCATED: (None, 0, 0.0), "ALL": (3, 1, 1.0)}


def test_default_queue_seats():
    seats = [q.seats for q in A.queue_capacity()]
    assert seats == [11, 9, 16, 7]
