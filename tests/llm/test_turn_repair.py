"""Repairs against a search over all edits. All conversations are made up for the test, damage included."""

from __future__ import annotations

from heapq import heappop, heappush

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidscope.llm import jobs, turn_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, fault string, cost int"


def _cheapest(roles, faults):
    """Edits in order of cost, then of text, until they leave a sound conversation."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, last = heappop(queue)
        if at == len(roles) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in NEXT[last].replace("s", ""):
            heappush(queue, (cost + 5, audit + "I", at, role))
        if at < len(roles):
            heappush(queue, (cost + 2, audit + "D", at + 1, last))
            if faults[at] not in "bd":
                for role in NEXT[last]:
                    if role == roles[at] or role != "s":
                        edit = "K" if role == roles[at] else "R"
                        heappush(queue, (cost + (edit == "R") + 5 * (faults[at] == "t"), audit + edit, at + 1, role))


@pytest.mark.parametrize("stretch", [2, 16])
@settings(deadline=None, max_examples=300)
@given(turns=st.lists(st.tuples(st.sampled_from("suaua x"), st.sampled_from("---bdt")), max_size=9))
def test_repair_is_the_cheapest(stretch, turns):
    roles, faults = "".join(r for r, _ in turns), "".join(f for _, f in turns)
    before = turn_repair.STRETCH
    turn_repair.STRETCH = stretch
    turn_repair.repair.cache_clear()
    try:
        assert turn_repair.repair(roles, faults) == _cheapest(roles, faults)
    finally:
        turn_repair.STRETCH = before
        turn_repair.repair.cache_clear()


def test_long_conversation():
    roles = "s" + "ua" * 150 + "a" + "ua" * 100
    faults = "-" * 200 + "b" + "-" * (len(roles) - 201)
    assert turn_repair.repair(roles, faults) == _cheapest(roles, faults)


def _repairs(spark, rows):
    return {r.conv_id: r for r in turn_repair.repair_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()}


def test_faults_and_repairs(spark):
    got = _repairs(spark, [
        (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes!\n"), (1, 4, "assistant", "Yes!\n"),
        (2, 0, "user", "a."), (2, 1, "user", "b?"), (3, None, "assistant", None), (3, None, None, "No end"),
        (4, None, "system", "Be kind."), (4, 7, "user", "cut off"), (4, 8, "assistant", "ok."),
        (5, 1, "user", "cut"), (5, 1, "user", "cut")])
    assert tuple(got[1])[:-1] == (1, 2, 0, 1, 0, 1, 2, "KKD")
    assert [tuple(t) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "Yes!\n")]
    assert tuple(got[2])[:-1] == (2, 0, 0, 0, 0, 1, 1, "KR")
    assert tuple(got[3]) == (3, 0, 1, 0, 1, 1, 4, "DD", [])
    assert tuple(got[4])[:-1] == (4, 0, 0, 0, 1, 0, 3, "RDK")
    # The first of two equal unfinished turns is the unfinished one, the second the copy.
    assert tuple(got[5])[:-1] == (5, 0, 0, 1, 1, 1, 4, "DD")


def test_lost_conversations_stay_listed(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    turns = spark.createDataFrame([(2, 0, "user", "a. ")], "conv_id long, turn long, role string, text string")
    got = sorted(tuple(r)[:-1] for r in jobs.conversation_repairs(turns, ids).collect())
    assert got == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 2, "D")]


def test_no_turns(spark):
    assert _repairs(spark, []) == {}
