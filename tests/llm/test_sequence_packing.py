"""Packed documents read back from their sequences. All texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidscope.llm import sequence_packing as P

TEXTS = [(1, "The cat sat on the mat."), (2, None), (3, ""), (4, " \n\t  x"), (5, "Ünïcode 日本 🙂 it's 42<|endoftext|>\r\n"),
         (6, "word " * 3000), (7, "same text"), (7, "same text"), (8, "x" * 50_000), (None, "no id"), (9, " ".join(str(i) for i in range(70)))]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _docs(spark, rows=TEXTS):
    return spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, length string")


@pytest.mark.parametrize("capacity", [16, 1024])
def test_sequences_hold_every_document_whole(spark, tokenizer_file, capacity):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = Counter((doc, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])) for doc, text in TEXTS)
    packed = P.pack_pieces(P.token_pieces(_docs(spark), tokenizer_file, capacity), capacity)
    sequences = {r.sequence_id: np.frombuffer(r.token_ids, "<u4") for r in P.training_sequences(packed).collect()}
    assert all(0 < len(ids) <= capacity for ids in sequences.values())
    pieces = packed.collect()
    assert sum(map(len, sequences.values())) == sum(p.length for p in pieces)
    parts = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.piece)):
        ids = sequences[p.sequence_id][p.offset : p.offset + p.length]
        assert ids.tobytes() == bytes(p.token_ids)
        parts.setdefault((p.doc_id, p.start), []).append(tuple(ids.tolist()))
        assert p.length == capacity or p.piece == 0
    docs = {doc: [] for doc, _ in TEXTS}
    for (doc, _), found in sorted(parts.items(), key=lambda item: (item[0][0] or 0, item[0][1])):
        docs[doc].append(found)
    assert Counter((doc, sum(whole, ())) for doc, found in docs.items() for whole in zip(*found)) == want


def test_no_documents(spark, tokenizer_file):
    assert P.pack_pieces(P.token_pieces(_docs(spark, []), tokenizer_file)).collect() == []


def _filled(plan, counts):
    """The lengths in each sequence, with every piece at the place the plan gives it."""
    sequences = {}
    for length, rows in plan.groupby("length"):
        rows = rows.to_dict("records")
        for row, following in zip(rows, [*rows[1:], {"first": counts[length]}]):
            for k in range(following["first"] - row["first"]):
                sequences.setdefault(row["sequence"] + k // row["copies"], []).append((row["offset"] + k % row["copies"] * length, length))
    return sequences


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), min_size=1))
def test_plan_places_every_piece_without_gaps(counts):
    sequences = _filled(P.packing_plan(counts, 30), counts)
    assert Counter(length for held in sequences.values() for _, length in held) == Counter(counts)
    for held in sequences.values():
        held.sort()
        assert [at for at, _ in held] == [sum(length for _, length in held[:i]) for i in range(len(held))]
        assert sum(length for _, length in held) <= 30


def _fewest(items, capacity):
    """The fewest sequences for a few pieces, by trying every way to place them."""
    best = len(items)

    def place(left, room):
        nonlocal best
        if len(room) >= best:
            return
        if not left:
            best = len(room)
            return
        for i, gap in enumerate(room):
            if gap >= left[0]:
                place(left[1:], [*room[:i], gap - left[0], *room[i + 1 :]])
        place(left[1:], [*room, capacity - left[0]])

    place(sorted(items, reverse=True), [])
    return best


@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(5, 12), min_size=1, max_size=7))
def test_pieces_above_a_third_need_the_fewest_sequences(items):
    assert len(_filled(P.packing_plan(Counter(items), 12), Counter(items))) == _fewest(items, 12)
