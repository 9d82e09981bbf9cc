"""Recurring turns and concentration of wins against plain enumeration. All bids are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest

from bidscope.operators import turns

T0 = dt.datetime(2024, 1, 1)


def _runs(auctions):
    """Runs of three or more bidders in three or more auctions that no longer run stands for."""
    seen = defaultdict(set)
    for name, order in auctions.items():
        for i in range(len(order)):
            for j in range(i + 3, len(order) + 1):
                if len(set(order[i:j])) >= 3:
                    seen[order[i:j]].add(name)
    often = {run: len(where) for run, where in seen.items() if len(where) >= 3}
    return {run: n for run, n in often.items() if not any(run in other and n == m and run != other for other, m in often.items())}


def test_turns_equal_enumeration(spark):
    rng = random.Random(8)
    orders = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 14))) for _ in range(14)] + ["abababacab", "xabababacab", "abababacaby", "abcabcabc"]
    bids = [(f"{i:02}-{j:02}", str(i), inn, T0 + dt.timedelta(seconds=j // 2)) for i, order in enumerate(orders) for j, inn in enumerate(order)]
    table = spark.createDataFrame([*bids, ("late", "0", "z", None)], "bid_id string, procurement_id string, participant_inn string, submitted_at timestamp")
    got = {"".join(r.turns): (r.length, r.bidders, r.occurrences) for r in turns.bidding_turns(table).collect()}
    want = _runs({i: "".join(inn for inn, _ in groupby(order)) for i, order in enumerate(orders)})
    assert "abababacab" in want
    assert got == {run: (len(run), len(set(run)), n) for run, n in want.items()}
    assert turns.bidding_turns(table.limit(0)).collect() == []
