"""Price reduction on the four-row verified sample (roles anonymised)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidscope.operators import prices as P

# Four invented procurements with the sample's prices; roles use placeholder firm letters.
SAMPLE = [
    ("P1", "0000000001", "58685.76", "28000.00", "Победитель"),
    ("P2", "0000000002", "360000.00", "27000.00", "Победитель"),
    ("P3", "0000000003", "1000000.00", "189378.71", "Участник; победитель Б"),
    ("P4", "0000000004", "64240.00", "64240.00", "Не А; победитель В"),
]


def _tables(spark):
    procs = spark.createDataFrame([(p, n, "R") for p, _, n, _, _ in SAMPLE],
                                  "procurement_id string, nmck string, region string").selectExpr(
        "procurement_id", "CAST(nmck AS decimal(18,2)) AS nmck", "region")
    parts = spark.createDataFrame([(p, i, f, r) for p, i, _, f, r in SAMPLE],
                                  "procurement_id string, participant_inn string, final_price string, role string"
                                  ).selectExpr("procurement_id", "participant_inn",
                                               "CAST(final_price AS decimal(18,2)) AS final_price", "role",
                                               "CAST(1 AS int) AS rank")
    return parts, procs


def test_metrics_and_flags(spark):
    parts, procs = _tables(spark)
    m = {r.procurement_id: r for r in P.price_metrics(parts, procs).collect()}
    assert m["P1"].reduction_pct == pytest.approx(52.288255276918974, abs=1e-12)
    assert m["P2"].reduction_pct == pytest.approx(92.5)
    assert m["P3"].reduction_pct == pytest.approx(81.062129, abs=1e-9)
    assert m["P4"].reduction_pct == 0.0
    assert [m[k].winner_flag for k in ("P1", "P2", "P3", "P4")] == [True, True, True, True]
    assert [m[k].strict_winner_flag for k in ("P1", "P2", "P3", "P4")] == [True, True, False, False]


def test_summary_quartiles(spark):
    parts, procs = _tables(spark)
    metrics = P.price_metrics(parts, procs)
    row = [r for r in P.reduction_summary(metrics, parts, procs).collect() if r.scope == "all"][0]
    assert row.min_pct == 0.0
    assert row.q1_pct == pytest.approx(39.216191457689234, abs=1e-9)
    assert row.median_pct == pytest.approx(66.6751921384595, abs=1e-9)
    assert row.mean_pct == pytest.approx(56.46259606922974, abs=1e-9)
    assert row.q3_pct == pytest.approx(83.92159675, abs=1e-9)
    assert row.max_pct == 92.5
    assert (row.priced_rows, row.source_rows) == (4, 4)


def test_zero_and_missing_prices_dropped(spark):
    procs = spark.createDataFrame([("Z", None), ("N", None)], "procurement_id string, nmck decimal(18,2)")
    procs = procs.selectExpr("procurement_id", "CASE WHEN procurement_id = 'Z' THEN CAST(0 AS decimal(18,2)) END AS nmck")
    parts = spark.createDataFrame([("Z", "1", 5.0, "x"), ("N", "2", 5.0, "x")],
                                  "procurement_id string, participant_inn string, final_price double, role string"
                                  ).selectExpr("procurement_id", "participant_inn",
                                               "CAST(final_price AS decimal(18,2)) AS final_price", "role")
    assert P.price_metrics(parts, procs).count() == 0


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("CAST(id % 97 AS double) AS v", "CAST(id AS string) AS k").repartition(7)

    ranked = P.global_rank(df, [F.col("v").desc(), F.col("k")]).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 1001))
    expected = sorted(((-r.v, r.k) for r in ranked))
    assert [(-r.v, r.k) for r in by_rank] == expected


def test_summary_without_any_price(spark):
    entries = spark.createDataFrame([("P", "a", None, None)], "procurement_id string, participant_inn string, final_price decimal(18,2), role string")
    notices = spark.createDataFrame([("P", "n", None)], "procurement_id string, region string, nmck decimal(18,2)")
    rows = P.reduction_summary(P.price_metrics(entries, notices), entries, notices).collect()
    assert [(r.scope, r.region, r.source_rows, r.priced_rows, r.median_pct, r.winners) for r in rows] == [("all", None, 0, 0, None, 0)]


def test_exact_quantiles_equal_percentile(spark):
    shares = {"low": 0.25, "middle": 0.5, "high": 0.9}
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.when(F.col("id") < 2900, "most").otherwise("few")).alias("region"),
        F.when(F.col("id") % 11 > 0, F.col("id") * 7919 % 500 / 10).alias("v")).unionByName(
        spark.createDataFrame([("one", 2.5), ("none", None)], "region string, v double"))
    got = {r[0]: r[1:] for r in P.exact_quantiles(rows, ["region"], "v", shares).collect()}
    expected = rows.groupBy("region").agg(*[F.percentile("v", share) for share in shares.values()]).collect()
    assert got == {r[0]: pytest.approx(r[1:], abs=1e-12) for r in expected if r[0] != "none"}
