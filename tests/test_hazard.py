"""The exit model against Newton's method on a dense matrix. All auctions are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from bidscope.operators import hazard

T0 = dt.datetime(2024, 1, 1)
TRAJECTORIES = "procurement_id string, participant_inn string, first_bid_at timestamp, last_bid_at timestamp, place int"
NOTICES = "procurement_id string, nmck long, region string, okpd2 string"


def _bidders(spark, rows):
    return spark.createDataFrame([(p, b, T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=o), place) for p, b, i, o, place in rows], TRAJECTORIES)


def test_rows_cover_the_quarters_in_which_a_bidder_could_leave(spark):
    bidders = _bidders(spark, [
        ("A", "stays", 0, 100, 2), ("A", "wins", 10, 30, 1), ("A", "leaves on a boundary", 0, 25, 3), ("A", "late", 80, 90, 4), ("A", "unpriced", 50, 74, None),
        ("alone", "x", 0, 9, 1), ("one moment", "x", 5, 5, 1), ("one moment", "y", 5, 5, 1), ("free", "x", 0, 5, 1), ("free", "y", 0, 1, 2),
        ("not announced", "x", 0, 5, 1), ("not announced", "y", 0, 1, 2)])
    notices = spark.createDataFrame([("A", 1000, "Тула", "43.1"), ("alone", 1, None, None), ("one moment", 1, None, None), ("free", 0, None, None)], NOTICES)
    got = sorted((r.quarter, r.left, r.bidders, r.log10_nmck, r.region, r.subject) for r in hazard.exit_rows(bidders, notices).collect())
    quarters = [("1", 0.0)] * 3 + [("2", 0.0)] * 2 + [("2", 1.0)] + [("3", 0.0)] * 2 + [("3", 1.0)]
    assert got == [(q, left, 5.0, pytest.approx(3), "тула", "43") for q, left in quarters]


def _newton(rows):
    """Penalised maximum likelihood with a dense matrix."""
    levels = sorted({(c, r[c]) for r in rows for c in hazard.LEVELS if r[c] is not None})
    x = np.array([[r["log10_nmck"], r["bidders"], *[float(r[c] == level) for c, level in levels]] for r in rows])
    y = np.array([r["left"] for r in rows])
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(beta)), x.T @ (y - p) - beta)
    return dict(zip([(c, "") for c in hazard.NUMBERS] + levels, beta)), dict(zip(levels, x[:, 2:].sum(axis=0)))


def test_coefficients_equal_newtons_method(spark):
    rng = random.Random(7)
    bidders, notices = [], []
    for p in range(150):
        notices.append((str(p), 10 ** rng.randint(3, 8), rng.choice(["A", "a", "b", "rare" if p < 2 else "c", None]), rng.choice(["43.11", "43", "01.2", None])))
        for b in range(rng.randint(2, 6)):
            first = rng.randint(0, 50)
            bidders.append((str(p), str(b), first, rng.randint(first, 100), b + 1))
    table, notices = _bidders(spark, bidders), spark.createDataFrame(notices, NOTICES)
    want, counts = _newton([r.asDict() for r in hazard.exit_rows(table, notices).collect()])
    got = {(r.feature, r.level): r for r in hazard.exit_hazard_model(table, notices).collect()}
    assert {k: r.coefficient for k, r in got.items()} == {k: pytest.approx(v, abs=1e-5) for k, v in want.items()}
    assert {k: r.n for k, r in got.items() if k[1]} == counts


def test_nobody_leaves_or_no_auctions(spark):
    notices = spark.createDataFrame([("A", 1000, None, None)], NOTICES)
    got = {r.feature: r.coefficient for r in hazard.exit_hazard_model(_bidders(spark, [("A", "x", 0, 9, 1), ("A", "y", 0, 9, 2)]), notices).collect()}
    assert set(got) == {"log10_nmck", "bidders", "quarter"} and all(c < 0 for c in got.values())
    assert hazard.exit_hazard_model(_bidders(spark, []), notices).collect() == []
