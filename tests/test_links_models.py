"""Links, components and models against plain Python or NumPy solutions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bidscope.operators import links as L
from bidscope.operators import models as MD
from bidscope.plans import evidence, inference, markets
from bidscope.plans.core import Core

LINK_SCHEMA = ("link_id string, subject_a_inn string, subject_b_inn string, link_type string, valid_from date, "
               "valid_to date, source_document_id string, evidence_level string, status string")


def test_canonical_pairs_fold_directions(spark):
    rows = [("L1", " 2 ", "1", "director", None, None, "d1", "A", None),
            ("L2", "1", "2", "founder", None, None, "d2", "B", None),
            ("L3", "3", "3", None, None, None, None, None, None),
            ("L4", "", "4", "x", None, None, None, None, None)]
    links = spark.createDataFrame(rows, LINK_SCHEMA)
    parts = spark.createDataFrame([("P", "1"), ("P", "2"), ("Q", "1")], "procurement_id string, participant_inn string")
    got = {r.pair_key: r for r in L.canonical_pair_counts(links, parts).collect()}
    assert set(got) == {"1__2", "3__3"}
    assert (got["1__2"].links, got["1__2"].link_types, got["1__2"].shared_procedures) == (2, ["director", "founder"], 1)
    assert got["3__3"].shared_procedures == 0


def test_links_as_of_bounds_inclusive(spark):
    d = dt.date
    rows = [("L1", "1", "2", "t", d(2024, 1, 1), d(2024, 1, 1), None, "A", None),
            ("L2", "2", "1", "t", d(2024, 1, 2), None, None, "A", None),
            ("L3", "1", "2", "t", None, d(2023, 12, 31), None, "A", None)]
    links = spark.createDataFrame(rows, LINK_SCHEMA)
    parts = spark.createDataFrame([("P", "1"), ("P", "2")], "procurement_id string, participant_inn string")
    procs = spark.createDataFrame([("P", dt.datetime(2024, 1, 1, 23, 0))], "procurement_id string, published_at timestamp")
    assert [r.link_id for r in L.links_as_of(links, parts, procs).collect()] == ["L1"]


def test_components_match_union_find(spark, sf001):
    got = {r.inn: r.group_id for r in evidence.affiliated_groups(spark, sf001).collect()}
    t = Core(spark, sf001).t
    edges = [(min(a, b), max(a, b)) for a, b in
             L.canonical_links(t.corporate_links).filter("inn_a != inn_b").select("inn_a", "inn_b").collect()]
    edges += [(r.inn_a, r.inn_b) for r in L.shared_attribute_links(t.registry_extracts)
              .filter(F.col("attribute_type").isin("director", "founder")).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {x: find(x) for x in parent}
    groups = {}
    for x, r in want.items():
        groups.setdefault(r, []).append(x)
    want = {x: min(g) for g in groups.values() if len(g) >= 2 for x in g}
    assert got == want


def test_technical_matches_against_python(spark, sf001):
    logs = Core(spark, sf001).t.platform_logs.dropDuplicates(["log_id"]).toPandas()
    rows = []
    for marker, col in [("ip", "ip_address"), ("device", "device_id"), ("certificate", "cert_serial")]:
        sub = logs[logs[col].notna()]
        cnt = sub.groupby(["procurement_id", col, "participant_inn"]).size().reset_index(name="n")
        m = cnt.merge(cnt, on=["procurement_id", col])
        m = m[m.participant_inn_x < m.participant_inn_y]
        rows += [(r.procurement_id, r.participant_inn_x, r.participant_inn_y, marker, v, int(r.n_x + r.n_y))
                 for r, v in zip(m.itertuples(), m[col])]
    got = evidence.technical_matches(spark, sf001).filter("marker != 'subnet'").collect()
    assert sorted(tuple(r) for r in got) == sorted(rows)


def test_win_model_matches_newton(spark, sf001):
    c = Core(spark, sf001)
    rows = MD.win_exit_rows(c.participations, c.procurements).toPandas()
    x = np.c_[np.ones(len(rows)), rows[["log10_nmck", "bidders", "auction"]].to_numpy(float)]
    y = rows["won"].to_numpy(float)
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    got = {r.feature: r.coefficient for r in inference.win_exit_model(spark, sf001).collect()}
    for name, b in zip(["intercept", "log10_nmck", "bidders", "auction"], beta):
        assert got[name] == pytest.approx(b, rel=1e-4, abs=1e-8)


def test_fixed_effect_residuals_match_least_squares(spark, sf001):
    got = inference.fixed_effects_residuals(spark, sf001).toPandas()
    c = Core(spark, sf001)
    m = markets.price_metrics(spark, sf001).join(c.procurements.select("procurement_id", "customer_inn"),
                                                 "procurement_id").filter("customer_inn IS NOT NULL").toPandas()
    x = pd.get_dummies(m[["participant_inn", "customer_inn"]]).to_numpy(float)
    x = np.c_[np.ones(len(m)), x]
    y = m["reduction_pct"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    m["want"] = y - x @ beta
    j = got.merge(m[["procurement_id", "participant_inn", "want"]], on=["procurement_id", "participant_inn"])
    assert len(j) == len(m) == len(got)
    assert np.abs(j["residual"] - j["want"]).max() < 1e-6


def test_shared_attributes_use_next_later_date(spark):
    d = dt.date
    schema = ("extract_id string, inn string, extract_date date, source string, full_name string, ogrn string, "
              "director_name string, founders array<string>, legal_address string, phone string, email string, "
              "report_year int, revenue decimal(18,2), net_profit decimal(18,2), employees int, status string")

    def row(eid, inn, day, director, phone=None):
        return (eid, inn, day, "register", "F", None, director, [], None, phone, None, None, None, None, None, None)

    # Invented firms: 1 holds director "Иванов  И." until 2024-03-01, two extracts share 2024-01-01.
    rows = [row("e1", "1", d(2024, 1, 1), "Иванов  И."), row("e2", "1", d(2024, 1, 1), "Иванов И.", "+7 (900) 1"),
            row("e3", "1", d(2024, 3, 1), "Петров"), row("e4", " 2 ", d(2024, 2, 15), "иванов и.", "79001"),
            row("e4", " 2 ", d(2024, 2, 15), "иванов и.", "79001")]
    got = {(r.attribute_type, r.value): r.first_common for r in
           L.shared_attribute_links(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("director", "иванов и."): d(2024, 2, 15), ("phone", "79001"): d(2024, 2, 15)}
