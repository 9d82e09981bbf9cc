"""Similar suppliers and matching documents against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from bidscope.operators import links as L
from bidscope.operators import similar_sets
from bidscope.operators.similar_sets import best_peers


def _jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("k", [1, 5])
def test_best_peers_equal_all_pairs(spark, k):
    draw = random.Random(k)
    # Nearly everyone has "hot", many have nothing else, and a few items have much in common.
    sets = {f"i{i:03}": {"hot"} if i % 3 == 0 else {"hot", *(f"e{int(draw.expovariate(0.15))}" for _ in range(draw.randrange(1, 9)))} for i in range(90)}
    sets |= {"lone": {"own"}, "x": {"e1", "e2"}, "y": {"e1", "e2"}}
    df = spark.createDataFrame([(i, e) for i, s in sets.items() for e in s], "item string, element string")
    expected = []
    for item, own in sets.items():
        peers = sorted((-_jaccard(own, s), -len(own & s), p) for p, s in sets.items() if p != item and own & s)
        expected += [(item, rank, p, -common, -j) for rank, (j, common, p) in enumerate(peers[:k], 1)]
    got = best_peers(df, k).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("common_from", [2, 12])
def test_common_elements_count_without_pairing_sets(spark, monkeypatch, common_from):
    monkeypatch.setattr(similar_sets, "COMMON_FROM", common_from)
    test_best_peers_equal_all_pairs(spark, 4)


def test_no_sets_have_no_peers(spark):
    assert best_peers(spark.createDataFrame([], "item string, element string"), 5).collect() == []


def test_document_matches_equal_all_pairs(spark):
    draw = random.Random(3)
    rows = [("participation", f"P{i % 2}:b{i:02}", f"b{i:02}", draw.choice([None, f"h{i % 13}"]), draw.choice([None, "", f"Author {i % 11}"]),
             ["boilerplate", *{f"f{draw.randrange(8)}" for _ in range(draw.randrange(5))}] if i % 7 else None) for i in range(40)]
    documents = spark.createDataFrame(
        rows, "entity_type string, entity_id string, participant_inn string, sha256 string, file_author string, fragment_hashes array<string>")
    expected = {}
    for a, b in combinations(rows, 2):
        same_hash, same_author = a[3] == b[3] is not None, a[4] == b[4] is not None
        either = {*(a[5] or ()), *(b[5] or ())}
        share = len({*(a[5] or ())} & {*(b[5] or ())}) / len(either) if either else None
        if a[1][:2] == b[1][:2] and (same_hash or same_author or (share or 0) >= 0.5):
            expected[a[1][:2], a[2], b[2]] = same_hash, same_author, share
    assert {tuple(r)[:3]: tuple(r)[3:] for r in L.document_matches(documents).collect()} == expected
