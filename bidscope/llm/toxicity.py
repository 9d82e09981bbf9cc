"""Toxicity scores that see through disguised spelling.

A writer who hides a word swaps letters for look-alikes ("1d10t"), repeats them
("idioooot") or spreads them out ("i d i o t"). Each disguised word becomes a lattice of
the letters that its characters can stand for, and the Viterbi path with the best
probability under a character trigram model of the corpus restores it. A logistic model
over restored words and word beginnings then scores the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import text_blocks, without_documents

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8_000
#: Words and word beginnings that the model weighs, at most.
FEATURES = 512
#: A feature must separate the classes by so many standard errors.
LEAST_Z = 4.0
BEGINNINGS = range(3, 9)

LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
# Look-alikes of letters.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
# The same in words of other scripts, told by their first and last letter.
SCRIPTS = {
    "аѝ": {"0": "о", "1": "і", "3": "з", "4": "ч", "5": "ѕ", "6": "б", "8": "в", "9": "д", "@": "а", "$": "ѕ", "!": "і", "(": "с"},
    "άώ": {"0": "ο", "1": "ι", "3": "ε", "4": "α", "5": "ς", "6": "σ", "8": "θ", "9": "ρ", "@": "α", "$": "ς", "!": "ι", "€": "ε"},
}
# Letters outside the letter model that may be repeated to hide a word.
OTHER_LETTERS = "абвгдежзийклмнопрстуфхцчшщъыьэюяіїєґαβγδεζηθικλμνξοπρστυφχψωąćčďęěğłńňőřśšťůűźżž"
# Costs, as log probabilities, of reading a character as another letter, of skipping a separator, and of a shortened run.
SWAPPED, SKIPPED, SHORTENED = -1.0, -0.5, -0.5

_NUMBER = {c: i + 1 for i, c in enumerate(LETTERS)}
_SIZE = 64
_CODES = np.zeros(0x180, np.int32)
for _letter, _i in _NUMBER.items():
    _CODES[ord(_letter)] = _i

_EDGES = r"^[^\pL\pN@$]+|[^\pL\pN]+$"
_LOOKS = "[0-9@$!|+(€£]"
_DISGUISED = "|".join([
    rf"\pL{_LOOKS}", rf"{_LOOKS}\pL", r"(?:^|[^\pL])\pL(?:[-_.*~']\pL){2,}(?:[^\pL]|$)",
    *(f"{c}{c}{c}" for c in LETTERS + OTHER_LETTERS)])


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all texts; 0 stands for a word's edge.

    The counts are summed per task and then by Spark; their number is fixed by the alphabet.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE**3, np.int64)
        for block in text_blocks(batches):
            text = "\n\n".join(block.column(0).to_pylist()).lower() + "\n\n"
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            letters = _CODES[np.where(points < len(_CODES), points, 0)]
            total += np.bincount((letters[:-2] * _SIZE + letters[1:-1]) * _SIZE + letters[2:], minlength=_SIZE**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["letters", "n"])

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "letters bigint, n bigint")
    counts = np.zeros(_SIZE**3, np.int64)
    for row in rows.groupBy("letters").agg(F.sum("n").alias("n")).collect():
        counts[row.letters] = row.n
    return counts


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probabilities of a letter after two others, smoothed by shorter contexts."""
    triples = counts.reshape(_SIZE, _SIZE, _SIZE).astype(float)
    pairs, single = triples.sum(axis=0), triples.sum(axis=(0, 1))
    one = (single + 1) / (single.sum() + _SIZE)
    two = (pairs + 5 * one) / (pairs.sum(axis=1, keepdims=True) + 5)
    return np.log((triples + 5 * two) / (triples.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


def _lattice(word: str) -> list[list[tuple[str, float]]]:
    """For each character or run of one letter, the letters it may stand for and their costs.

    Letters that the model doesn't know stay, and look-alikes stand for letters of the word's script.
    """
    steps: list[list[tuple[str, float]]] = []
    looks = next((table for (first, last), table in SCRIPTS.items() if any(first <= c <= last for c in word)), LOOK_ALIKES)
    i = 0
    while i < len(word):
        c, end = word[i], i + 1
        while end < len(word) and word[end] == c:
            end += 1
        run = end - i
        if c in _NUMBER or c.isalpha():
            steps.append([(c * run, 0.0)] if run < 3 else [(c, SHORTENED), (c * 2, SHORTENED)])
        elif c in looks:
            steps += [[(x, SWAPPED) for x in looks[c]]] * min(run, 2)
        elif c == " ":
            steps.append([("", SKIPPED), (" ", 0.0)])
        else:
            steps.append([("", SKIPPED)])
        i = end
    return steps


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest spelling behind a lower-case word; letters that are spread out are joined."""
    paths = {(0, 0): (0.0, "")}
    for options in [*_lattice(word), [(" ", 0.0)]]:
        best: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, cost in options:
                x, y, total = a, b, score + cost
                for c in letters:
                    n = _NUMBER.get(c, 0)
                    total += model[x, y, n]
                    x, y = y, n
                if (x, y) not in best or total > best[x, y][0]:
                    best[x, y] = (total, text + letters)
        paths = best
    return max(paths.values())[1].strip()


@dataclass
class Words:
    """Distinct restored words of a block, and which text has which of them."""

    distinct: pa.Array
    text: np.ndarray
    word: np.ndarray


def restored_words(texts: pa.Array, model: np.ndarray) -> Words:
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten().dictionary_encode()
    word = flat.indices.to_numpy()
    text = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    plain = pc.replace_substring_regex(pc.utf8_lower(flat.dictionary), _EDGES, "")
    disguised = pc.match_substring_regex(plain, _DISGUISED)
    if pc.any(disguised).as_py():
        found = pa.array([restore(w, model) for w in plain.filter(disguised).to_pylist()], pa.string())
        plain = pc.replace_with_mask(plain, disguised, found)

    # Three or more single letters in a row may be one word that is spread out.
    single = (pc.utf8_length(plain).to_numpy() == 1)[word]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    known: dict[str, str] = {}
    joined, owner = [], []
    for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist(), strict=True):
        for t in range(text[a], text[b - 1] + 1):
            run = word[a:b][text[a:b] == t]
            if len(run) > 2:
                spread = " ".join(plain.take(pa.array(run)).to_pylist())
                if spread not in known:
                    known[spread] = restore(spread, model)
                for w in known[spread].split():
                    joined.append(w)
                    owner.append(t)
    if joined:
        word = np.concatenate([word, len(plain) + np.arange(len(joined))])
        text = np.concatenate([text, owner])
        plain = pa.concat_arrays([plain, pa.array(joined, pa.string())])
    return Words(plain, text, word)


def _feature_names(words: pa.Array) -> Iterator[pa.Array]:
    """Each word, then its beginnings of each length; NULL where the word is shorter."""
    yield pc.if_else(pc.equal(words, ""), None, words)
    length = pc.utf8_length(words)
    for n in BEGINNINGS:
        cut = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        yield pc.if_else(pc.greater_equal(length, n), cut, None)


def _present(words: Words, names: pa.Array) -> np.ndarray:
    """Texts and features, as (text, feature) rows without repeats, for features in ``names``."""
    pairs = []
    for own in _feature_names(words.distinct):
        number = pc.fill_null(pc.index_in(own, names, skip_nulls=True), -1).to_numpy(zero_copy_only=False)[words.word]
        has = number >= 0
        pairs.append(np.unique(words.text[has].astype(np.int64) * len(names) + number[has]))
    return np.stack(np.divmod(np.unique(np.concatenate(pairs)), max(1, len(names))), axis=1)


def _separating(words: Words, toxic: np.ndarray) -> pa.Array:
    """The features that toxic texts have most more often than others."""
    names, scores = [], []
    n1, n0 = toxic.sum(), (~toxic).sum()
    for own in _feature_names(words.distinct):
        coded = own.dictionary_encode()
        number = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)[words.word].astype(np.int64)
        has, size = number >= 0, max(1, len(coded.dictionary))
        text, number = np.divmod(np.unique(words.text[has] * size + number[has]), size)
        in_toxic = np.bincount(number[toxic[text]], minlength=size)
        everywhere = np.bincount(number, minlength=size)
        share = everywhere / len(toxic)
        error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-9
        z = (in_toxic / n1 - (everywhere - in_toxic) / n0) / error
        chosen = np.flatnonzero((z >= LEAST_Z) & (in_toxic >= 3))
        names += coded.dictionary.take(pa.array(chosen)).to_pylist()
        scores += z[chosen].tolist()
    best = sorted(zip(scores, names, strict=True), key=lambda x: (-x[0], x[1]))[:FEATURES]
    return pa.array([name for _, name in best], pa.string())


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model by Newton steps; the last one is the intercept."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (p - y) + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    letters: np.ndarray
    features: list[str]
    weights: np.ndarray


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on (doc_id, toxic) labels of (doc_id, text) documents.

    The letter model counts all documents. The classifier is fitted in one task on at most
    ``training_rows`` labelled documents, picked by a hash of their ids. A document that is
    labelled twice counts as toxic if either label says so; NULL labels are ignored. Without
    labels of both classes the model has no features and scores every text alike.
    """
    letters = letter_model(letter_counts(docs))
    picked = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id").select(
        "toxic", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = restored_words(block.column(1), letters)
            text, word = np.divmod(np.unique(words.text * len(words.distinct) + words.word), max(1, len(words.distinct)))
            bounds = np.searchsorted(text, np.arange(block.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.distinct.take(pa.array(word)))
            yield pa.RecordBatch.from_arrays([block.column(0), lists], ["toxic", "words"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("toxic", pa.int32()), ("words", pa.list_(pa.string()))]))
        toxic = rows["toxic"].to_numpy() > 0
        lists = rows["words"].combine_chunks()
        flat = lists.flatten().dictionary_encode()
        text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()).astype(np.int64)
        words = Words(flat.dictionary, text, flat.indices.to_numpy())
        names = _separating(words, toxic) if 0 < toxic.sum() < len(toxic) else pa.array([], pa.string())
        x = np.zeros((len(toxic), len(names)))
        if len(names):
            x[tuple(_present(words, names).T)] = 1
        weights = _fit(x, toxic.astype(float)) if len(toxic) else np.array([-5.0])
        yield pa.RecordBatch.from_arrays([pa.array([*names.to_pylist(), None], pa.string()), pa.array(weights)], ["feature", "weight"])

    model = sample.mapInArrow(read, "toxic int, words array<string>").repartition(1).mapInArrow(
        fit, "feature string, weight double").collect()
    weights = {r.feature: r.weight for r in model} or {None: -5.0}
    intercept = weights.pop(None)
    return ToxicityModel(letters, list(weights), np.array([*weights.values(), intercept]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, text) rows to (doc_id, score), a row for each input row.

    The score is the probability, from 0 to 1, that a text is toxic. NULL and empty texts
    get the probability of a text with no telling word. Other columns are ignored.
    """
    letters, features, weights = model.letters, model.features, model.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(features, pa.string())
        for block in text_blocks(batches):
            total = np.full(block.num_rows, weights[-1])
            if len(names):
                text, feature = _present(restored_words(block.column(1), letters), names).T
                total += np.bincount(text, weights[feature], block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Documents that score below the threshold, unchanged."""
    return without_documents(docs, score(docs, model).filter(F.col("score") >= threshold))
