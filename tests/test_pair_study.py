"""The study of bidder pairs against all relabellings. All auctions are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations, permutations, product
from math import prod, sqrt

import pytest

from pyspark.sql import functions as F

from bidscope.operators import synchrony
from bidscope.plans import auctions

T0 = dt.datetime(2024, 1, 1)
AUCTIONS = {"1": [("a", 0), ("b", 3), ("c", 40), ("a", 41), ("b", 90)], "2": [("a", 0), ("b", 5), ("b", 60), ("a", 61)],
            "3": [("a", 0), ("b", 50), ("c", 100)], "4": [("c", 0), ("d", 1)], "5": [("c", 7), ("d", 7), ("c", 30)], "6": [("d", 0), ("e", 50)], "7": [("e", 0), ("d", 99)]}


def _near(labels, times, pair):
    return sum({labels[i], labels[j]} == set(pair) and abs(times[i] - times[j]) <= 5 for i, j in combinations(range(len(times)), 2))


def test_study_equals_all_relabellings(spark):
    rows = [(f"{p}-{i}", p, inn, T0 + dt.timedelta(seconds=at)) for p, bids in AUCTIONS.items() for i, (inn, at) in enumerate(bids)]
    events = spark.createDataFrame(rows, "bid_id string, procurement_id string, participant_inn string, submitted_at timestamp")
    draws = 4000
    got = {(r.inn_a, r.inn_b): r for r in synchrony.pair_synchrony_study(events, 5, draws).collect()}
    pairs = Counter(pair for bids in AUCTIONS.values() for pair in combinations(sorted({inn for inn, _ in bids}), 2))
    assert set(got) == {pair for pair, n in pairs.items() if n >= 2}
    for pair, r in got.items():
        common = [bids for bids in AUCTIONS.values() if set(pair) <= {inn for inn, _ in bids}]
        observed = [_near([inn for inn, _ in bids], [at for _, at in bids], pair) for bids in common]
        nulls = []
        for bids in common:
            times = [at for _, at in bids]
            counts = Counter(_near(labels, times, pair) for labels in permutations([inn for inn, _ in bids]))
            nulls.append({n: ways / counts.total() for n, ways in counts.items()})
        means = [sum(n * p for n, p in null.items()) for null in nulls]
        exact = sum(prod(p for _, p in draw) for draw in product(*[null.items() for null in nulls]) if sum(n for n, _ in draw) >= sum(observed))
        over = [o - m for o, m in zip(observed, means)]
        assert (r.procedures, r.near_pairs) == (len(common), sum(observed))
        assert (r.expected, r.excess_without_top) == (pytest.approx(sum(means)), pytest.approx(sum(over) - max(over)))
        assert abs(r.p_value - exact) <= 4 * sqrt(exact * (1 - exact) / draws) + 1 / draws


def test_study_rejects_bad_parameters(spark):
    for delta, draws in [(0, 1000), (5, 99)]:
        with pytest.raises(ValueError):
            synchrony.pair_synchrony_study(spark.range(0), delta, draws)


def test_adjustment_does_not_repeat_the_simulation(spark, sf0001, monkeypatch):
    simulated = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def p_value(n):
        simulated.add(1)
        return (n + 1) / 11

    study = spark.range(10).select(F.col("id").cast("string").alias("inn_a"), F.lit("x").alias("inn_b"), p_value("id").alias("p_value"))
    monkeypatch.setattr(synchrony, "pair_synchrony_study", lambda *_: study)
    assert auctions.pair_synchrony_study(spark, sf0001).count() == 10
    assert simulated.value == 10
