"""NumPy kernels for label-permutation tests of bid-time synchrony.

A permutation of bidder labels changes neither which bid pairs are close in time nor
the number of cross-bidder pairs. So the close pairs are enumerated once per
procurement (sorted times and ``searchsorted``), and each permutation only recounts
how many of them join two different labels. Counts are integers, so comparisons
with the observed value are exact.

Each random stream is seeded from the run seed, the procurement key and the block
number, so results do not depend on how Spark partitions the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

# Upper bound on booleans materialised per permutation chunk (about 32 MB).
CHUNK_CELLS = 32_000_000
# Chunks of at least 1,000 permutations stay below this, so that random access hits the processor's cache.
CACHE_CELLS = 500_000


def stream_seed(seed: int, key: str, block: int) -> int:
    digest = hashlib.sha256(f"{seed}|{key}|{block}".encode()).digest()
    return int.from_bytes(digest[:8], "little")


def close_pairs(t_sorted: np.ndarray, delta: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of a sorted time array with t[j] - t[i] <= delta."""
    n = len(t_sorted)
    hi = np.searchsorted(t_sorted, t_sorted + delta, side="right")
    counts = hi - np.arange(n) - 1
    total = int(counts.sum())
    i = np.repeat(np.arange(n), counts)
    starts = np.repeat(np.cumsum(counts) - counts, counts)
    j = i + 1 + (np.arange(total) - starts)
    return i, j


def _chunks(permutations: int, cells: int) -> Iterator[int]:
    """Sizes of the chunks that ``permutations`` are drawn in, with ``cells`` cells each."""
    step = max(1, min(CHUNK_CELLS // cells, max(1000, CACHE_CELLS // cells)))
    return (min(step, permutations - done) for done in range(0, permutations, step))


def _numbers_below(rng: np.random.Generator, ends: range, b: int) -> Iterator[np.ndarray]:
    """``b`` random numbers below each of ``ends``. One drawn number gives those of as many ends as fit into 32 bits."""
    span = 1
    for place, end in enumerate(ends):
        if span == 1:
            for each in ends[place:]:
                if span * each >= 1 << 32:
                    break
                span *= each
            drawn = rng.integers(0, span, size=b, dtype=np.uint32)
        rest = drawn // np.uint32(end)
        yield drawn - rest * np.uint32(end)
        drawn, span = rest, span // end


def permuted_labels(rng: np.random.Generator, labels: np.ndarray, strata: np.ndarray | None, b: int,
                    wanted: np.ndarray | None = None) -> np.ndarray:
    """``b`` label permutations, shuffled only within equal ``strata`` values when given.

    Of each permutation only the ``wanted`` positions (all by default) are drawn, one after the
    other without replacement, which gives them the same labels as a permutation of all would.
    """
    wanted = np.arange(len(labels)) if wanted is None else wanted
    out = np.empty((len(wanted), b), dtype=labels.dtype)
    for stratum in [None] if strata is None else np.unique(strata[wanted]):
        pool = labels if stratum is None else labels[strata == stratum]
        places = np.arange(len(wanted)) if stratum is None else np.flatnonzero(strata[wanted] == stratum)
        if (pool == pool[0]).all():
            out[places] = pool[0]
            continue
        # How many bids are left up to each label. A number among all bids left tells the label of the one drawn.
        size = np.min_scalar_type(len(pool))
        upto = np.repeat(np.cumsum(np.bincount(pool))[:-1, None].astype(size), b, axis=1)
        for place, number in zip(places, _numbers_below(rng, range(len(pool), len(pool) - len(places), -1), b)):
            below = (number.astype(size) < upto).view(np.uint8)
            np.subtract(len(upto), np.add.reduce(below, axis=0, dtype=np.uint8 if len(upto) < 256 else np.int64), out=out[place], casting="unsafe")
            upto -= below
    return out.T


def _wanted(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions that occur in pairs, and the pairs by their places among these."""
    wanted, places = np.unique(np.concatenate([i, j]), return_inverse=True)
    return wanted, places[:len(i)], places[len(i):]


def null_cross_counts(labels: np.ndarray, i: np.ndarray, j: np.ndarray, strata: np.ndarray | None,
                      permutations: int, rng: np.random.Generator) -> np.ndarray:
    """Close cross-label pair counts under ``permutations`` random relabellings."""
    if len(i) == 0:
        return np.zeros(permutations, dtype=np.int64)
    wanted, i, j = _wanted(i, j)
    counts = []
    for b in _chunks(permutations, len(i)):
        perm = permuted_labels(rng, labels, strata, b, wanted).T
        counts.append(np.add.reduce(perm[i] != perm[j], axis=0, dtype=np.int64))
    return np.concatenate(counts)


def _joined_labels(labels: np.ndarray, k: int, i: np.ndarray, j: np.ndarray, permutations: int,
                   rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Random relabellings in chunks: which two labels each close pair joins, as lower * k + higher, or -1 for one label."""
    cells = max(len(i), k * k)
    wanted, i, j = _wanted(i, j)
    for b in _chunks(permutations, cells):
        perm = permuted_labels(rng, labels, None, b, wanted).T
        one, two = perm[i], perm[j]
        joined = np.minimum(one, two).astype(np.int16 if k < 181 else np.int64) * k + np.maximum(one, two)
        joined[one == two] = -1
        yield joined


def _count_joined(joined: np.ndarray, k: int) -> np.ndarray:
    """Close pairs per two labels and relabelling, as k * k x b counts."""
    b = joined.shape[1]
    cell = joined.astype(np.int64) * b + np.arange(b)
    return np.bincount(cell[joined >= 0], minlength=k * k * b).reshape(k * k, b)


def null_pair_exceed(labels: np.ndarray, k: int, i: np.ndarray, j: np.ndarray, observed: np.ndarray,
                     permutations: int, rng: np.random.Generator) -> np.ndarray:
    """Per unordered label pair: permutations whose close pair count between the two labels reaches the observed count.

    Every permutation reaches a count of zero, so with few close pairs only the labels that they join are looked at.
    """
    exceed = np.where(observed > 0, 0, permutations)
    if len(i) > k:
        for joined in _joined_labels(labels, k, i, j, permutations, rng):
            exceed += np.where(observed > 0, (_count_joined(joined, k).reshape(k, k, -1) >= observed[:, :, None]).sum(axis=2), 0)
    elif len(i):
        wanted, i, j = _wanted(i, j)
        for b in _chunks(permutations, len(labels)):
            perm = permuted_labels(rng, labels, None, b, wanted).T
            one, two = perm[i], perm[j]
            for a, c in np.argwhere(observed > 0):
                joined = ((one == a) & (two == c)) | ((one == c) & (two == a))
                exceed[a, c] += np.count_nonzero(joined.sum(axis=0) >= observed[a, c])
    return exceed


def null_pair_histogram(labels: np.ndarray, k: int, i: np.ndarray, j: np.ndarray, permutations: int,
                        rng: np.random.Generator) -> np.ndarray:
    """Per label pair (k * k, upper triangle used) how many permutations have 0, 1, ... close pairs between the two."""
    found = np.zeros((k * k, len(i) + 1), dtype=np.int64)
    for joined in _joined_labels(labels, k, i, j, permutations, rng) if len(i) else ():
        if len(i) <= 2 * k:  # few close pairs: each looks for others that join the same labels
            for place, pair in enumerate(joined):
                first = (pair >= 0) & ~(joined[:place] == pair).any(axis=0)
                pair, alike = pair[first].astype(np.int64), (joined[place:] == pair).sum(axis=0)[first]
                found += np.bincount(pair * found.shape[1] + alike, minlength=found.size).reshape(found.shape)
        else:
            counts = _count_joined(joined, k)
            pair = np.flatnonzero(counts) // counts.shape[1]
            found += np.bincount(pair * found.shape[1] + counts[counts > 0], minlength=found.size).reshape(found.shape)
    found[:, 0] = permutations - found.sum(axis=1)
    return found
