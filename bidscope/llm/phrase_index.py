"""Where passages of a benchmark occur in a corpus, by positional inverted indexes.

The corpus is indexed in blocks of documents, inside the tasks that read them: each block
gets the list of positions of every benchmark term that it holds. A window of benchmark
words is looked up from its rarest term in the block: that term's positions, less its
place in the window, are the places where the window could begin, and the next rarer terms
narrow them down. Terms that no benchmark item has are not indexed, since no search can
ask for them. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import text_blocks, text_bytes, without_documents

WINDOW = 10
#: Characters of benchmark text that are sent to the tasks at once; more is searched in turns.
ITEMS_CHARS = 8_000_000
#: Possible beginnings of windows that are narrowed down at once.
CANDIDATES = 1 << 21

MATCHES = "array<struct<item_id:string,first_word:bigint,last_word:bigint,exact:boolean>>"

# Bytes of words: digits, letters (A-Z become a-z) and everything beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FACTOR, _MODULUS = 0x9E3779B97F4A7C15, 1 << 64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, and each text's number of words."""
    data, bounds = text_bytes(texts)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    cuts = bounds[1:-1]
    turns = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(turns & inside[1:]), np.flatnonzero(turns & inside[:-1])
    # A word also ends where its text ends, even if the next text begins with a word.
    glued = cuts[(inside[cuts] & inside[cuts + 1])] if len(cuts) else cuts
    if len(glued):
        glued = np.unique(glued)
        starts, ends = np.sort(np.concatenate([starts, glued])), np.sort(np.concatenate([ends, glued]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(data)), dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_FACTOR, -1, _MODULUS), len(data) + 1)[starts]
    hashes ^= hashes >> np.uint64(29)
    per_text = np.searchsorted(starts, bounds[1:]) - np.searchsorted(starts, bounds[:-1])
    return hashes, per_text


@dataclass
class Windows:
    """Distinct windows of benchmark words: terms by number, -1 after the end of short ones."""

    terms: np.ndarray
    grid: np.ndarray
    items: list[list[str]]


def item_windows(items: list[tuple[str, str]], size: int = WINDOW) -> Windows:
    """Every run of ``size`` words of each item; an item of fewer words is one window."""
    hashes, counts = word_hashes(pa.array([text for _, text in items], pa.string()))
    terms, numbers = np.unique(hashes, return_inverse=True)
    found: dict[tuple[int, ...], list[str]] = defaultdict(list)
    for (item, _), end, n in zip(items, np.cumsum(counts).tolist(), counts.tolist(), strict=True):
        words = numbers[end - n : end].tolist()
        for i in range(max(1, n - size + 1) if n else 0):
            owners = found[tuple(words[i : i + size])]
            if item not in owners:
                owners.append(item)
    grid = np.full((len(found), size), -1, np.int64)
    for row, words in zip(grid, found, strict=True):
        row[: len(words)] = words
    return Windows(terms, grid, list(found.values()))


@dataclass
class BlockIndex:
    """Positions of the benchmark terms in a block of documents."""

    positions: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    term_at: np.ndarray
    text_of: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, per_text: np.ndarray, terms: np.ndarray) -> BlockIndex:
        known = np.zeros(1 << 16, bool)
        known[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(known[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        number = np.minimum(np.searchsorted(terms, hashes[maybe]), len(terms) - 1)
        real = terms[number] == hashes[maybe]
        where, number = maybe[real], number[real]
        counts = np.bincount(number, minlength=len(terms))
        term_at = np.full(len(hashes), -1, np.int32)
        term_at[where] = number
        order = np.argsort(number.astype(np.int32), kind="stable")
        return cls(where[order], np.cumsum(counts) - counts, counts, term_at, np.repeat(np.arange(len(per_text)), per_text))

    def _has_term(self, term: np.ndarray, at: np.ndarray, text: np.ndarray, slop: int) -> np.ndarray:
        """Whether each term stands at its place in its text, or up to ``slop`` words away."""
        found = term < 0
        for shift in range(-slop, slop + 1):
            near = np.clip(at + shift, 0, len(self.term_at) - 1)
            found |= (self.term_at[near] == term) & (near == at + shift) & (self.text_of[near] == text)
        return found

    def _narrowed(self, grid, order, window, start, slop=0) -> tuple[np.ndarray, np.ndarray]:
        """The candidates whose other terms, from rare to common, are where they should be."""
        for rank in range(1, grid.shape[1]):
            place = order[window, rank]
            text = self.text_of[start + order[window, 0]]
            keep = self._has_term(grid[window, place], start + place, text, slop)
            window, start = window[keep], start[keep]
        return window, start

    def search(self, grid: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Occurrences as (window, word, exact), some windows at a time.

        The word is the first of an exact occurrence, or else the window's rarest one.
        """
        if not len(self.positions) or not len(grid):
            return
        counts = np.where(grid < 0, np.iinfo(np.int64).max, self.counts[grid])
        order = np.argsort(counts, axis=1, kind="stable")
        rarest = grid[np.arange(len(grid)), order[:, 0]]
        sizes = self.counts[rarest]
        groups = np.cumsum(sizes) // CANDIDATES
        for group in np.unique(groups[sizes > 0]):
            chosen = np.flatnonzero((groups == group) & (sizes > 0))
            n = sizes[chosen]
            window = np.repeat(chosen, n)
            steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = self.positions[np.repeat(self.first[rarest[chosen]], n) + steps] - order[window, 0]
            exact, begins = self._narrowed(grid, order, window, start)
            yield exact, begins, True
            if slop:
                near, around = self._narrowed(grid, order, window, start, slop)
                inexact = ~np.isin(near * len(self.term_at) + around, exact * len(self.term_at) + begins)
                yield near[inexact], (around + order[near, 0])[inexact], False


def _matches(index: BlockIndex, windows: Windows, per_text: np.ndarray, slop: int) -> dict[int, list[dict]]:
    """Runs of words that an item's windows cover, by text."""
    lengths = (windows.grid >= 0).sum(axis=1)
    before = np.cumsum(per_text) - per_text
    spans: dict[tuple[int, str, bool], list[tuple[int, int]]] = defaultdict(list)
    for window, start, exact in index.search(windows.grid, slop):
        text = index.text_of[start]
        first = start - before[text]
        last = first + (lengths[window] - 1 if exact else 0)
        for t, w, a, b in zip(text.tolist(), window.tolist(), first.tolist(), last.tolist(), strict=True):
            for item in windows.items[w]:
                spans[t, item, exact].append((a, b))
    out: dict[int, list[dict]] = defaultdict(list)
    for (text, item, exact), runs in sorted(spans.items()):
        end = None
        for a, b in sorted(runs):
            if end is None or a > end + 1:
                out[text].append({"item_id": item, "first_word": a, "last_word": b, "exact": exact})
            elif b > end:
                out[text][-1]["last_word"] = b
            end = b if end is None else max(end, b)
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """(doc_id, text) and (item_id, text) rows to (doc_id, n_words, matches), a row for each document row.

    ``matches`` lists the runs of document words, counted from 0, that windows of an item
    cover word for word (``exact``). With a ``slop`` over 0 it also has proximity matches:
    places of a window's rarest word around which every other word of the window stands at
    most ``slop`` words from its place.

    Words are runs of digits, letters and characters beyond ASCII; A-Z are lower-cased. NULL
    and empty texts have no words and match nothing; items without words are never found.
    Repeated items count once. Other columns are ignored. Benchmarks of any size are
    searched, ``ITEMS_CHARS`` characters at a time.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).filter(
        "item_id IS NOT NULL AND text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    turns = int(chars // ITEMS_CHARS) + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.lit(0).cast("bigint").alias("n_words"), F.array().cast(MATCHES).alias("matches"),
                        F.col("text").cast("string").alias("text"))
    for turn in range(turns):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect()
        windows = item_windows([(r.item_id, r.text) for r in part], window)
        last = turn == turns - 1
        found = found.mapInArrow(_searcher(windows, slop, not last), f"doc_id {kind}, n_words bigint, matches {MATCHES}"
                                 + ", text string" * (not last))
    return found


def _searcher(windows: Windows, slop: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, per_text = word_hashes(block.column(3))
            matches = block.column(2)
            if len(windows.terms) and len(hashes):
                new = _matches(BlockIndex.build(hashes, per_text, windows.terms), windows, per_text, slop)
                if new:
                    rows = [old + new.get(i, []) for i, old in enumerate(matches.to_pylist())]
                    matches = pa.array(rows, matches.type)
            columns = [block.column(0), pa.array(per_text, pa.int64()), matches, block.column(3)]
            n = 3 + with_text
            yield pa.RecordBatch.from_arrays(columns[:n], block.schema.names[:n])

    return run


def contamination(found: DataFrame) -> DataFrame:
    """Matches per document to the number of words hit and the items found.

    Returns (doc_id, n_words, n_hit, n_items, item_ids): a word that several windows cover
    counts once; ``item_ids`` are sorted as text.
    """
    exact = F.array_sort(F.transform(F.filter("matches", lambda m: m["exact"]),
                                     lambda m: F.struct(m["first_word"].alias("a"), m["last_word"].alias("b"))))
    # Runs in order: each adds the words beyond the furthest word so far.
    covered = F.aggregate(
        exact, F.struct(F.lit(-1).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda s, m: F.struct(F.greatest(s["end"], m["b"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(m["a"] - 1, s["end"]))).alias("n")),
        lambda s: s["n"])
    ids = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size(ids).cast("bigint").alias("n_items"),
                        ids.alias("item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents in which no window of a benchmark item occurs, unchanged."""
    return without_documents(docs, contamination(find_passages(docs, items, window)).filter("n_hit > 0"))
