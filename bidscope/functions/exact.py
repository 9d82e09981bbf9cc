"""Exact probabilities of counts, as small NumPy kernels and vectorised UDFs.

Probabilities come from the ratios of neighbouring terms, starting at the largest one, and are
scaled to a sum of one. This stays accurate for large counts, where factorials would not.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Terms this far below the largest one can't change a sum of doubles.
NEGLIGIBLE = 1e-40


def _from_ratios(up: np.ndarray, peak: int) -> np.ndarray:
    """Probabilities of 0..n from ``up[k] = p(k + 1) / p(k)``, largest at ``peak``."""
    high = np.cumprod(np.concatenate([[1.0], up[peak:]]))
    low = np.cumprod(1.0 / up[:peak][::-1])[::-1]
    p = np.concatenate([low, high])
    return p / p.sum()


def binomial(n: int, p: float) -> np.ndarray:
    """Probabilities of 0..n successes in n trials."""
    if p >= 1.0:
        return np.eye(n + 1)[n]
    k = np.arange(n)
    return _from_ratios((n - k) / (k + 1) * (p / (1 - p)), min(n, int((n + 1) * p)))


def win_tails(chances: Iterable[tuple[int, int]], wins: int) -> tuple[float, float]:
    """P(at least ``wins``) and P(at most ``wins``) where ``chances`` are (bidders, procedures).

    Each procedure is won with chance 1 / bidders. The numbers of wins in procedures of equal
    size are added up one size after the other, without terms too small to matter.
    """
    total, first = np.ones(1), 0
    for bidders, procedures in sorted(chances):
        part = binomial(procedures, 1.0 / bidders)
        seen = np.flatnonzero(part > NEGLIGIBLE)
        total = np.convolve(total, part[seen[0] : seen[-1] + 1])
        first += seen[0]
        seen = np.flatnonzero(total > NEGLIGIBLE)
        total, first = total[seen[0] : seen[-1] + 1], first + seen[0]
    at = min(max(wins - first, 0), len(total))
    above = at + (0 <= wins - first < len(total))
    return min(1.0, float(total[at:].sum())), min(1.0, float(total[:above].sum()))


def fisher_two_sided(a: int, b: int, c: int, d: int, equal: float = 1e-7) -> float:
    """Fisher's exact test of the table ((a, b), (c, d)): all tables no likelier than this one."""
    row, column, n = a + b, a + c, a + b + c + d
    low, high = max(0, row + column - n), min(row, column)
    k = np.arange(low, high, dtype=float)
    up = (row - k) * (column - k) / ((k + 1) * (n - row - column + k + 1))
    peak = int(np.searchsorted(-up, -1.0, side="right"))  # ratios fall; the largest term is where they pass one
    p = _from_ratios(up, peak)
    return min(1.0, float(p[p <= p[a - low] * (1 + equal)].sum()))


TAILS = T.StructType([T.StructField("p_high", T.DoubleType()), T.StructField("p_low", T.DoubleType())])


@F.pandas_udf(TAILS)
def win_tail_probabilities(chances: pd.Series, wins: pd.Series) -> pd.DataFrame:
    """``chances``: array of (bidders, procedures) per row."""
    rows = [win_tails([(c["bidders"], c["procedures"]) for c in held], int(w)) for held, w in zip(chances, wins)]
    return pd.DataFrame(rows, columns=["p_high", "p_low"])


@F.pandas_udf(T.DoubleType())
def fisher_p_value(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    return pd.Series([fisher_two_sided(*map(int, table)) for table in zip(a, b, c, d)], dtype=float)
