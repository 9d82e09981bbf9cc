"""Bid-time synchrony: hand-derived example, edge cases, brute force and planted patterns."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidscope.operators import synchrony as Y
from bidscope.plans import auctions

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "bid_id string, procurement_id string, participant_inn string, submitted_at timestamp"


def _events(spark, rows):
    return spark.createDataFrame([(b, p, i, T0 + dt.timedelta(seconds=s)) for b, p, i, s in rows], SCHEMA)


def _exact_null(labels, times, delta):
    """All distinct relabellings with the same label counts, equally likely."""
    n = len(labels)
    close = [(i, j) for i in range(n) for j in range(i + 1, n) if abs(times[i] - times[j]) <= delta]
    vals = []
    for perm in set(itertools.permutations(labels)):
        vals.append(sum(perm[i] != perm[j] for i, j in close))
    return np.array(vals)


def test_hand_example(spark):
    ev = _events(spark, [("b1", "P", "A", 0), ("b2", "P", "B", 3), ("b3", "P", "A", 300), ("b4", "P", "B", 320)])
    s = Y.synchrony_statistic(ev, 5).collect()[0]
    assert (s.cross_pairs, s.near_pairs, s.near_fraction, s.min_gap_seconds) == (4, 1, 0.25, 3.0)
    t = Y.synchrony_permutation_test(ev, 5, 10000).collect()[0]
    exact = _exact_null(["A", "B", "A", "B"], [0, 3, 300, 320], 5) / 4
    p_star = (exact >= 0.25).mean()
    assert p_star == pytest.approx(2 / 3)
    assert abs(t.p_value - p_star) <= 4 * math.sqrt(p_star * (1 - p_star) / 10000) + 1 / 10000
    assert abs(t.null_mean - exact.mean()) <= 4 * exact.std() / math.sqrt(10000)
    assert t.permutations == 10000


def test_gap_exactly_delta_and_ties(spark):
    ev = _events(spark, [("a", "P", "A", 0), ("b", "P", "B", 5), ("c", "Q", "A", 7), ("d", "Q", "B", 7),
                         ("e", "Q", "B", 7)])
    s = {r.procurement_id: r for r in Y.synchrony_statistic(ev, 5).collect()}
    assert (s["P"].near_pairs, s["P"].min_gap_seconds) == (1, 5.0)
    assert (s["Q"].cross_pairs, s["Q"].near_pairs, s["Q"].min_gap_seconds) == (2, 2, 0.0)


def test_one_bidder_has_no_test(spark):
    ev = _events(spark, [("a", "P", "A", 0), ("b", "P", "A", 1)])
    s = Y.synchrony_statistic(ev, 5).collect()[0]
    assert (s.cross_pairs, s.near_pairs, s.near_fraction, s.min_gap_seconds) == (0, 0, None, None)
    t = Y.synchrony_permutation_test(ev, 5, 100).collect()[0]
    assert (t.permutations, t.p_value, t.null_mean) == (0, None, None)


def test_parameter_guards(spark):
    ev = _events(spark, [("a", "P", "A", 0)])
    with pytest.raises(ValueError):
        Y.synchrony_permutation_test(ev, 0, 1000)
    with pytest.raises(ValueError):
        Y.synchrony_permutation_test(ev, 5, 99)


def test_window_counts_equal_pair_list(spark, sf001):
    pairs = auctions.cross_bid_pairs(spark, sf001)
    brute = pairs.groupBy("procurement_id").agg(F.count("*").alias("cp"), F.count_if(F.col("gap_seconds") <= 5)
                                                .alias("np"), F.min("gap_seconds").alias("mg"))
    st = auctions.synchrony_statistic(spark, sf001).join(brute, "procurement_id", "left")
    bad = st.filter(~((F.coalesce("cp", F.lit(0)) == F.col("cross_pairs"))
                      & (F.coalesce("np", F.lit(0)) == F.col("near_pairs"))
                      & F.col("mg").eqNullSafe(F.col("min_gap_seconds"))))
    assert bad.count() == 0


def test_cross_pairs_are_ordered_and_cross_bidder(spark, sf001):
    pairs = auctions.cross_bid_pairs(spark, sf001)
    assert pairs.filter((F.col("bid_a") >= F.col("bid_b")) | (F.col("inn_a") == F.col("inn_b"))).count() == 0


def test_planted_synchrony_is_detected_and_random_is_not(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Invented auctions: in "S" bidder B answers A within 2 s every time; in "R" times are random.
    for k in range(12):
        rows.append((f"s{k}a", "S", "A", k * 120))
        rows.append((f"s{k}b", "S", "B", k * 120 + 2))
    for k, t in enumerate(rng.uniform(0, 3000, 24)):
        rows.append((f"r{k}", "R", "A" if k % 2 else "B", float(t)))
    ev = spark.createDataFrame([(b, p, i, T0 + dt.timedelta(seconds=s)) for b, p, i, s in rows], SCHEMA)
    res = {r.procurement_id: r for r in Y.synchrony_permutation_test(ev, 5, 2000).collect()}
    assert res["S"].p_value < 0.01
    assert res["R"].p_value > 0.05


def test_pair_and_blocked_tests_agree_on_two_bidders(spark):
    ev = _events(spark, [("b1", "P", "A", 0), ("b2", "P", "B", 3), ("b3", "P", "A", 300), ("b4", "P", "B", 320)])
    pair = Y.pair_synchrony_test(ev, 5, 10000).collect()[0]
    assert (pair.pair_events, pair.near_share, pair.min_gap_seconds) == (4, 0.25, 3.0)
    assert abs(pair.p_value - 2 / 3) < 0.02
    staged = ev.withColumn("stage", F.lit(None).cast("string"))
    blocked = Y.blocked_permutation_test(staged, 5, 10000).collect()[0]
    assert (blocked.strata, blocked.permutations) == (1, 10000)
    assert abs(blocked.p_value - 2 / 3) < 0.02


def test_fdr_matches_definition(spark):
    ps = [0.01, 0.04, 0.04, 0.2, 0.5, None, 0.03]
    df = spark.createDataFrame([(f"p{i}", p) for i, p in enumerate(ps)], "procurement_id string, p_value double")
    got = {r.procurement_id: r.q_value for r in Y.fdr_adjust(df).collect()}
    fam = sorted(p for p in ps if p is not None)
    m = len(fam)
    q = [min(1.0, min(m * fam[j] / (j + 1) for j in range(i, m))) for i in range(m)]
    expected = {}
    for i, p in enumerate(fam):
        expected[p] = min(expected.get(p, 1.0), q[i])
    for k, p in enumerate(ps):
        if p is None:
            assert f"p{k}" not in got
        else:
            assert got[f"p{k}"] == pytest.approx(expected[p])


def test_sensitivity_leave_one_out(spark):
    ev = _events(spark, [("a", "P", "A", 0), ("b", "P", "B", 3), ("c", "Q", "A", 0), ("d", "Q", "B", 20)])
    rows = {(r.delta_seconds, r.left_out): r for r in Y.sensitivity_analysis(ev).collect()}
    assert (rows[(5, None)].near_pairs, rows[(5, None)].cross_pairs) == (1, 2)
    assert rows[(5, "P")].near_pairs == 0 and rows[(30, "P")].near_pairs == 1


def test_price_change_correlation_against_numpy(spark):
    from bidscope.operators import bids as B

    # Invented bids: the auction opens at 0 with one bid by D; then each minute A and B
    # step down and C holds one price (a constant series), all inside the minute.
    rows = [("d0", "P", "D", 0, 500)]
    prices_a = [100, 90, 85, 70, 69, 60]
    prices_b = [200, 190, 150, 149, 120, 119]
    for w, (pa, pb) in enumerate(zip(prices_a, prices_b)):
        rows.append((f"a{w}", "P", "A", w * 60 + 10, pa))
        rows.append((f"b{w}", "P", "B", w * 60 + 20, pb))
        rows.append((f"c{w}", "P", "C", w * 60 + 30, 300))
    df = spark.createDataFrame([(b, p, i, T0 + dt.timedelta(seconds=s), float(x)) for b, p, i, s, x in rows],
                               SCHEMA + ", price double").selectExpr("*", "CAST(price AS decimal(18,2)) AS p2").drop(
        "price").withColumnRenamed("p2", "price")
    got = {(r.inn_a, r.inn_b): r for r in B.price_change_correlation(df).collect()}
    ca = np.array(prices_a[1:]) / np.array(prices_a[:-1]) - 1
    cb = np.array(prices_b[1:]) / np.array(prices_b[:-1]) - 1
    assert got[("A", "B")].n == 5
    assert got[("A", "B")].pearson == pytest.approx(np.corrcoef(ca, cb)[0, 1])
    ranks = lambda v: np.argsort(np.argsort(v)) + 1.0
    assert got[("A", "B")].spearman == pytest.approx(np.corrcoef(ranks(ca), ranks(cb))[0, 1])
    assert got[("A", "C")].pearson is None and got[("A", "C")].spearman is None


def test_price_change_correlation_of_steady_and_silent_bidders(spark):
    from bidscope.operators import bids as B

    start = dt.datetime(2024, 1, 1)
    steady = [("p", "a", start + dt.timedelta(minutes=i, seconds=10), Decimal(10000) * Decimal("0.9") ** i) for i in range(5)]
    varied = [("p", "b", start + dt.timedelta(minutes=i, seconds=10), Decimal(x)) for i, x in enumerate((9000, 8000, 7900, 5000, 4900))]
    once = [("p", "c", start, Decimal(100))]
    rows = [(str(i), *row) for i, row in enumerate(steady + varied + once)]
    df = spark.createDataFrame(rows, "bid_id string, procurement_id string, participant_inn string, submitted_at timestamp, price decimal(18,2)")
    got = {(r.inn_a, r.inn_b): r for r in B.price_change_correlation(df).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert all(r.pearson is None and r.spearman is None for r in got.values())


def test_statistic_sorts_bids_twice_only(spark):
    """Once by time within a procurement and once within a bidder, whatever the number of windows."""
    plan = Y.synchrony_statistic(_events(spark, [("a", "P", "A", 0)]), 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2


def test_price_changes_of_a_long_auction_are_few_rows(spark):
    """Two months with four bids, one of them free of charge. All bids are made up for the test."""
    from bidscope.operators import bids as B

    bids = [("a", 0, 100), ("b", 60, 200), ("a", 61, 50), ("a", 90_000 * 60, 0)]
    rows = [(str(i), "p", inn, T0 + dt.timedelta(seconds=s), Decimal(price)) for i, (inn, s, price) in enumerate(bids)] + [
        ("9", "p", "b", T0 + dt.timedelta(minutes=90_010), Decimal(100))]
    df = spark.createDataFrame(rows, SCHEMA + ", price decimal(18,2)")
    got = sorted(tuple(r)[1:] for r in B.price_change_stretches(df).collect())
    assert got == [("a", 1, 2, -0.5), ("a", 2, 89_999, 0.0), ("a", 89_999, 90_000, -1.0), ("b", 1, 90_009, 0.0), ("b", 90_009, 90_010, -0.5), ("b", 90_010, 90_011, 0.0)]
    (pair,) = B.price_change_correlation(df).collect()
    assert (pair.n, pair.pearson) == (89_999, None)  # b stands still until a's price is zero
