"""Residuals against a dense least-squares solution. All prices are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bidscope.operators import effects


def _dense(rows, columns, value):
    levels = sorted({(c, str(r[c])) for r in rows for c in columns})
    x = np.array([[1.0] + [float(str(r[c]) == level) for c, level in levels] for r in rows])
    y = np.array([r[value] for r in rows], float)
    return y - x @ np.linalg.lstsq(x, y, rcond=None)[0]


def _check(spark, rows, columns, schema):
    got = sorted((r.id, r.residual) for r in effects.residuals(spark.createDataFrame(rows, schema), columns, "y").collect())
    want = _dense([dict(zip([c.split()[0] for c in schema.split(", ")], r)) for r in rows], columns, "y")
    assert got == [(i, pytest.approx(v, abs=1e-6)) for i, v in enumerate(want)]


def test_five_effects_with_nulls(spark):
    rng = random.Random(2)
    rows = [(i, rng.gauss(20, 10), rng.choice("abcdefgh"), rng.choice("uvwxyz"), rng.choice(["n", None]), rng.choice("pq"), rng.choice([2020, 2021, None])) for i in range(120)]
    _check(spark, rows, ["b", "c", "r", "p", "t"], "id int, y double, b string, c string, r string, p string, t int")


def test_long_chain_of_bidders_and_customers(spark):
    """Each bidder shares one customer with the next, the hardest case for methods that go step by step."""
    rng = random.Random(4)
    rows = [(i, rng.gauss(0, 5), (i + 1) // 2, i // 2) for i in range(24)] + [(24, 7.0, 0, 11), (25, 3.0, 99, 99)]
    _check(spark, rows, ["b", "c"], "id int, y double, b int, c int")


def test_pairs_of_rivals(spark):
    prices = [("1", "a", 10.0), ("1", "b", 20.0), ("2", "a", 30.0), ("2", "b", 10.0), ("2", "c", 0.0), ("3", "c", 5.0)]
    metrics = spark.createDataFrame(prices, "procurement_id string, participant_inn string, reduction_pct double")
    notices = spark.createDataFrame([(p, None, "X", None, None) for p in "123"], "procurement_id string, customer_inn string, region string, okpd2 string, published_at timestamp")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in effects.co_bidder_residuals(metrics, notices).collect()}
    # With nothing but bidders to tell apart, residuals are the distances to each bidder's own mean.
    assert got == {("a", "b", 2): (pytest.approx(0, abs=1e-6),) * 2, ("a", "c", 1): (pytest.approx(10), pytest.approx(-2.5)), ("b", "c", 1): (pytest.approx(-5), pytest.approx(-2.5))}
    assert effects.co_bidder_residuals(metrics.limit(0), notices).collect() == []


def test_steps_send_no_effects_through_the_driver(spark):
    """With a size limit that every copied table breaks, the search still goes through."""
    rows = spark.createDataFrame([(1, 2.0, "a", "x"), (2, 5.0, "a", "y"), (3, 1.0, "b", "x")], "id int, y double, b string, c string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        effects.residuals(rows, ["b", "c"], "y")
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
