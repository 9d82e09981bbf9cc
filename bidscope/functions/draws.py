"""Random winners of procedures, drawn for each bidder apart and still one per procedure.

Every procedure has a random stream of its own (SplitMix64) that each of its bidders can repeat.
A bidder wins the draws whose number falls into its part of the range. So a bidder's wins need no
look at its rivals, and a market is simulated bidder by bidder in the memory of a few numbers per draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: SplitMix64 adds the first number at each step and mixes with the others.
STEP, MIX = 0x9E3779B97F4A7C15, (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
RANGE = 1 << 64


class Draws:
    """The draws ``first`` to ``first + n - 1`` of any procedure."""

    def __init__(self, first: int, n: int):
        self.steps = np.arange(first + 1, first + n + 1, dtype=np.uint64) * np.uint64(STEP)
        self._z, self._shifted = np.empty_like(self.steps), np.empty_like(self.steps)

    def won(self, stream: int, bidders: int, place: int) -> np.ndarray | bool:
        """Whether the bidder at ``place`` (from 0) of ``bidders`` wins, per draw."""
        if bidders == 1:
            return True
        z, shifted = self._z, self._shifted
        np.add(self.steps, np.uint64(stream % RANGE), out=z)
        for shift, factor in zip((30, 27), MIX):
            np.right_shift(z, np.uint64(shift), out=shifted)
            np.bitwise_xor(z, shifted, out=z)
            np.multiply(z, factor, out=z)
        np.right_shift(z, np.uint64(31), out=shifted)
        np.bitwise_xor(z, shifted, out=z)
        low, end = RANGE * place // bidders, RANGE * (place + 1) // bidders
        np.subtract(z, np.uint64(low), out=z)
        return z < np.uint64(end - low)


def draws_reached(entries: Iterator[pd.DataFrame], draws: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by market, block and bidder to the draws per market whose chi-square reaches ``chi2``.

    Columns: market, block, blocks, participant_inn, stream, bidders, place, procedures, chi2.
    """
    market = bidder = None
    for rows in entries:
        found = []
        for key, block, blocks, inn, stream, bidders, place, procedures, chi2 in rows.itertuples(index=False, name=None):
            if (key, block) != market:
                if market is not None:
                    found.append((market[0], _reached(spread, wins, expected, limit)))
                first, end = draws * block // blocks, draws * (block + 1) // blocks
                if market is None or (first, end) != span:
                    span, drawn = (first, end), Draws(first, end - first)
                market, bidder, spread, wins, expected = (key, block), inn, np.zeros(end - first), np.zeros(end - first), 0.0
                # Wins and chances both add up to the procedures, which leaves the sum of squared wins over chances.
                limit = chi2 + procedures - 1e-9 * procedures
            elif inn != bidder:
                spread += wins * wins / expected
                bidder, expected = inn, 0.0
                wins[:] = 0
            wins += drawn.won(stream, bidders, place)
            expected += 1.0 / bidders
        yield pd.DataFrame(found, columns=["market", "reached"])
    if market is not None:
        yield pd.DataFrame([(market[0], _reached(spread, wins, expected, limit))], columns=["market", "reached"])


def _reached(spread: np.ndarray, wins: np.ndarray, expected: float, limit: float) -> int:
    return int(np.count_nonzero(spread + wins * wins / expected >= limit))
