"""Exact tests against full enumeration. All procedures are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from math import comb

import pytest

from bidscope.functions.exact import fisher_two_sided, win_tails
from bidscope.operators import fairness

ENTRIES = "procurement_id string, participant_inn string, rank int"
NOTICES = "procurement_id string, customer_inn string, okpd2 string, region string, published_at timestamp"


def _tables(spark, procedures):
    """Procedures as (customer, product, region, {bidder: rank})."""
    entries = [(str(i), inn, rank) for i, (_, _, _, bidders) in enumerate(procedures) for inn, rank in bidders.items()]
    notices = [(str(i), customer, product, region, None) for i, (customer, product, region, _) in enumerate(procedures)]
    return spark.createDataFrame(entries, ENTRIES), spark.createDataFrame(notices, NOTICES)


def test_win_test_equals_enumeration(spark):
    rng = random.Random(3)
    procedures = []
    for market in [("k", "x"), (None, "x"), ("k", None), ("once", "x")]:
        for _ in range(1 if market[0] == "once" else 6):
            bidders = rng.sample("abcd", rng.randint(1, 4))
            procedures.append((*market, None, {b: i + 1 for i, b in enumerate(bidders)}))
    procedures += [("k", "x", None, {"a": None, "b": 2}), ("k", "x", None, {"c": 1, "b": 1})]  # without a winner, and a tie that b wins
    got = {tuple(r)[:3]: tuple(r)[3:] for r in fairness.exact_win_test(*_tables(spark, procedures)).collect()}

    markets = defaultdict(list)
    for customer, product_, _, bidders in procedures:
        if 1 in bidders.values():
            markets[customer, product_].append((sorted(bidders), min(b for b, rank in bidders.items() if rank == 1)))
    want = {}
    for market, held in markets.items():
        if len(held) < 2:
            continue
        draws = Counter()
        for winners in product(*[bidders for bidders, _ in held]):
            for b in set().union(*[bidders for bidders, _ in held]):
                draws[b, winners.count(b)] += 1
        ways = sum(n for (b, _), n in draws.items() if b == held[0][0][0])
        for b in {b for b, _ in draws}:
            wins = sum(w == b for _, w in held)
            want[*market, b] = (
                sum(b in bidders for bidders, _ in held), wins, pytest.approx(sum(1 / len(bidders) for bidders, _ in held if b in bidders)),
                pytest.approx(sum(n for (c, k), n in draws.items() if c == b and k >= wins) / ways, abs=1e-12),
                pytest.approx(sum(n for (c, k), n in draws.items() if c == b and k <= wins) / ways, abs=1e-12))
    assert got == want


def test_win_chances_of_a_large_market():
    """Whole numbers for 700 procedures of two sizes."""
    halves, thirds = 300, 400
    ways = [comb(thirds, k) * 2 ** (thirds - k) for k in range(thirds + 1)]
    reach = [sum(ways[k:]) for k in range(thirds + 1)]
    for wins in (250, 283, 330):
        exact = sum(comb(halves, i) * (reach[max(0, wins - i)] if wins - i <= thirds else 0) for i in range(halves + 1))
        high, low = win_tails([(3, thirds), (2, halves)], wins)
        assert high == pytest.approx(float(Fraction(exact, 2**halves * 3**thirds)), abs=1e-12)
        assert 1 <= high + low < 1.05
    assert win_tails([(1, 5)], 5) == (1.0, 1.0) and win_tails([(2, 3)], 0) == (1.0, 0.125)


def _fisher(a, b, c, d):
    row, column, n = a + b, a + c, a + b + c + d
    ways = {k: comb(row, k) * comb(n - row, column - k) for k in range(max(0, row + column - n), min(row, column) + 1)}
    return sum(w for w in ways.values() if w <= ways[a]) / sum(ways.values())


def test_fisher_equals_enumeration():
    rng = random.Random(5)
    for _ in range(500):
        table = [rng.randint(0, rng.choice([2, 9, 80])) for _ in range(4)]
        assert fisher_two_sided(*table) == pytest.approx(_fisher(*table), abs=1e-12)
        a, b, c, d = table
        assert fisher_two_sided(b, a, d, c) == pytest.approx(fisher_two_sided(*table), abs=1e-12)


def test_rivals_divide_territory(spark):
    def won(winner, loser):
        return {winner: 1, loser: 2}

    procedures = [(None, None, "North", won("a", "b"))] * 4 + [(None, None, "north", won("a", "b"))] + [(None, None, "south", won("b", "a"))] * 5
    procedures += [(None, None, "south", {"a": 1, "b": 1}), (None, None, None, won("a", "b")), (None, None, "north", {"a": None, "b": 2}),
                   (None, None, "north", won("a", "c")), (None, None, "north", won("c", "a"))]  # c met a in one region only
    got = sorted(tuple(r) for r in fairness.territory_division_test(*_tables(spark, procedures)).collect())
    p = pytest.approx(2 / comb(10, 5))
    assert got == [("a", "b", "north", 5, 0, 0, 5, p, p), ("a", "b", "south", 0, 5, 5, 0, p, p)]


def test_q_values_over_many_partitions(spark):
    rng = random.Random(1)
    values = [rng.choice([0.001, 0.01, rng.random()]) for _ in range(500)] + [None, 1.0]
    got = {r.id: r.q_value for r in fairness.with_q_values(spark.createDataFrame(list(enumerate(values)), "id int, p_value double")).collect()}
    known = sorted(v for v in values if v is not None)
    for i, v in enumerate(values):
        want = None if v is None else min(1, min(len(known) * p / (j + 1) for j, p in enumerate(known) if p >= v and (j + 1 == len(known) or known[j + 1] > p)))
        assert got[i] == (None if want is None else pytest.approx(want))
