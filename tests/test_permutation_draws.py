"""Labels drawn for the bids in close pairs only, against what permutations of all bids give."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from bidscope.functions import permutation as K

LABELS = np.array([0, 0, 1, 2, 1])
I, J = np.array([0, 1]), np.array([1, 3])


def test_without_close_bids_nothing_is_drawn():
    none = np.array([], dtype=np.int64)
    assert K.null_cross_counts(LABELS, none, none, None, 7, rng=None).tolist() == [0] * 7


def test_drawn_labels_are_those_of_whole_permutations():
    every = np.array(list(permutations(LABELS)))
    exact = np.bincount((every[:, I] != every[:, J]).sum(axis=1), minlength=3) / len(every)
    drawn = K.null_cross_counts(LABELS, I, J, None, 100_000, np.random.default_rng(1))
    assert np.bincount(drawn, minlength=3) / 100_000 == pytest.approx(exact, abs=0.01)


def test_labels_stay_in_their_stage():
    strata = np.array([0, 1, 0, 1, 1])
    drawn = K.permuted_labels(np.random.default_rng(2), LABELS, strata, 50_000, np.array([0, 1, 3]))
    assert set(drawn[:, 0]) == {0, 1} and set(drawn[:, 1]) == {0, 1, 2}
    pairs, n = np.unique(drawn[:, 1:], axis=0, return_counts=True)
    assert len(pairs) == 6 and n / 50_000 == pytest.approx(np.full(6, 1 / 6), abs=0.01)


@pytest.mark.parametrize("repeats", [1, 3])
def test_pairs_reach_their_observed_counts(repeats):
    """Few close pairs are counted one by one, many through a table of all labels."""
    i, j = np.tile(I, repeats), np.tile(J, repeats)
    observed = np.zeros((3, 3), dtype=np.int64)
    observed[0, 1] = observed[1, 2] = repeats
    every = np.array(list(permutations(LABELS)))
    got = K.null_pair_exceed(LABELS, 3, i, j, observed, 50_000, np.random.default_rng(3)) / 50_000
    for a, b in [(0, 1), (1, 2), (0, 2)]:
        joined = (np.sort(np.stack([every[:, i], every[:, j]]), axis=0) == np.array([a, b])[:, None, None]).all(axis=0).sum(axis=1)
        assert got[a, b] == pytest.approx((joined >= observed[a, b]).mean(), abs=0.01)


def test_pairs_without_close_bids_need_no_draws():
    none = np.array([], dtype=np.int64)
    assert (K.null_pair_exceed(LABELS, 3, none, none, np.zeros((3, 3), dtype=np.int64), 9, rng=None) == 9).all()


def test_few_random_numbers_give_the_labels_of_many_bids():
    class Counting:
        calls, rng = 0, np.random.default_rng(4)

        def integers(self, *args, **named):
            self.calls += 1
            return self.rng.integers(*args, **named)

    rng = Counting()
    labels = np.repeat(np.arange(5), 5)
    drawn = K.permuted_labels(rng, labels, None, 20_000, np.arange(6))
    assert rng.calls == 1
    assert np.bincount(drawn[:, 5]) / 20_000 == pytest.approx(np.full(5, 1 / 5), abs=0.015)
    assert (drawn[:, 0] == drawn[:, 5]).mean() == pytest.approx(4 / 24, abs=0.015)


@pytest.mark.parametrize("bids", [30, 300])
def test_whole_permutations_keep_the_number_of_bids(bids):
    labels = np.arange(bids) % 3
    drawn = K.permuted_labels(np.random.default_rng(5), labels, None, 50, None)
    assert (np.sort(drawn, axis=1) == np.sort(labels)).all()


def test_histogram_is_the_same_for_few_and_many_close_pairs():
    """Every close pair ten times over takes the way for many pairs and makes every count ten times as large."""
    few = K.null_pair_histogram(LABELS, 3, I, J, 50_000, np.random.default_rng(6))
    many = K.null_pair_histogram(LABELS, 3, np.tile(I, 10), np.tile(J, 10), 50_000, np.random.default_rng(6))
    assert (many[:, ::10] == few).all() and many.sum() == few.sum()
