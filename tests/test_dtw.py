"""Warped distances of many paths at once against the plain recurrence. All paths are made up for the test."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from bidscope.operators import bids as B


def _plain(a, b):
    d = np.full((len(a) + 1, len(b) + 1), np.inf)
    d[0, 0] = 0.0
    for i, (ta, ya) in enumerate(a, 1):
        for j, (tb, yb) in enumerate(b, 1):
            d[i, j] = abs(ya - yb) + abs(ta - tb) + min(d[i - 1, j], d[i, j - 1], d[i - 1, j - 1])
    return d[-1, -1]


@pytest.mark.parametrize("together", [1, 60, 1_000_000])
def test_paths_of_many_procurements(monkeypatch, together):
    monkeypatch.setattr(B, "CELLS_TOGETHER", together)
    rng = np.random.default_rng(5)
    paths = {(f"P{p}", f"b{b}"): rng.random((rng.integers(1, 9), 2)) for p in range(6) for b in range(p)}
    rows = pd.DataFrame([(*key, t, y) for key, path in paths.items() for t, y in path], columns=["procurement_id", "participant_inn", "_tn", "_y"])
    # Batches end anywhere, also within a procurement.
    batches = [rows.iloc[:0], *(rows.iloc[i:i + 7] for i in range(0, len(rows), 7))]
    got = pd.concat(B._dtw_of_sorted(iter(batches)))
    want = {(p, a, b): (len(paths[p, a]), len(paths[p, b]), _plain(paths[p, a], paths[p, b]))
            for (p, a), (q, b) in combinations(sorted(paths), 2) if p == q}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.itertuples(index=False)} == {k: (n, m, pytest.approx(d)) for k, (n, m, d) in want.items()}
