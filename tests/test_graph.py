"""Connected components against components worked out by hand."""

from __future__ import annotations

from bidscope.operators.graph import connected_components


def _components(spark, edges, kind="long"):
    df = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    assert _components(spark, chain) == {i: 100 for i in range(100, 301)}


def test_loops_repeats_nulls_and_hubs(spark):
    edges = [(5, 5), (1, 2), (2, 1), (1, 2), (None, 7), (9, 8)] + [(50, i) for i in range(60, 90)]
    want = {5: 5, 1: 1, 2: 1, 9: 8, 8: 8, 50: 50} | {i: 50 for i in range(60, 90)}
    assert _components(spark, edges) == want


def test_text_nodes_and_no_edges(spark):
    assert _components(spark, [("b", "a"), ("c", "b")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert _components(spark, []) == {}
