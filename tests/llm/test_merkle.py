"""The manifest against hash trees built with plain lists. All records are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from bidscope.llm import jobs, merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, position int, tree string, received_text string"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*fields):
    return _hash("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 16])) for i in range(0, len(below), 16)])
    return levels


def _siblings(levels, at):
    for level in levels[:-1]:
        first = at // 16 * 16
        yield "".join(level[first:at]), "".join(level[at + 1 : first + 16])
        at //= 16


def _manifest(rows):
    groups = {}
    for doc, source, lang, n, text, received in rows:
        groups.setdefault(source, []).append((-1 if doc is None else doc, _leaf(doc, source, lang, n, text), _leaf(doc, source, lang, n, received), doc))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _levels([leaf for _, leaf, _, _ in sorted(groups[name], key=lambda g: g[:2])]) for name in names}
    top = _levels([trees[name][-1][0] for name in names])
    for i, name in enumerate(names):
        for at, (_, leaf, received, doc) in enumerate(sorted(groups[name], key=lambda g: g[:2])):
            path = [*_siblings(trees[name], at), *_siblings(top, i)]
            folded = received
            for left, right in path:
                folded = _hash(left + folded + right)
            yield doc, leaf, trees[name][-1][0], top[-1][0], _hash("".join(left + right for left, right in path)), folded, folded == top[-1][0]


def _rows():
    rows = [(i, "big", "en", 3, f"Text {i}", f"Text {i}" if i % 7 else "changed") for i in range(300)]
    rows += [(500 + i, f"host{i}", None, i, "é\n", "é\n") for i in range(17)]
    return rows + [(600, None, None, None, None, None), (601, None, "x", 0, "", None), (602, "", "x", 0, None, ""), (603, "last", "", 1, "x" * 100_000, "x" * 100_000),
                   (700, "twice", "en", 1, "same", "same"), (700, "twice", "en", 1, "same", "same"), (None, "twice", "en", 1, "no id", "no id")]


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    """One level per block makes the tables of block digests recurse already at 17 nodes."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 16**levels)
    rows = _rows()
    # Columns named as the operator's own must not matter.
    table = spark.createDataFrame([(*r[:5], "leaf", 5, "tree", r[5]) for r in rows], SCHEMA)
    got = [tuple(r) for r in jobs.manifest_audit(table).collect()]
    assert sorted(got, key=str) == sorted(_manifest(rows), key=str)


def test_changed_records_alone_fail(spark):
    rows = _rows()
    table = spark.createDataFrame([(*r[:5], "leaf", 5, "tree", r[5]) for r in rows], SCHEMA)
    failed = jobs.manifest_audit(table).filter(~F.col("verified")).select("doc_id").collect()
    assert {r.doc_id for r in failed} == {r[0] for r in rows if r[4] != r[5]}


def test_single_record_is_its_own_root(spark):
    row = (1, "a", "en", 1, "t")
    got = jobs.manifest_audit(spark.createDataFrame([(*row, "", 0, "", "t")], SCHEMA)).first()
    assert (got.subroot, got.root, got.proof_sha256, got.verified) == (_leaf(*row), _leaf(*row), _hash(""), True)


def test_empty_table(spark):
    assert jobs.manifest_audit(spark.createDataFrame([], SCHEMA)).collect() == []
