"""Screening jobs on small tables with results worked out by hand, NULLs and ties included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bidscope.operators import bids as B
from bidscope.operators import links as L
from bidscope.operators import staging as S

T0 = dt.datetime(2024, 1, 1)
BIDS = "bid_id string, procurement_id string, participant_inn string, submitted_at timestamp, price decimal(18,2), step_number int"
EXTRACTS = ("extract_id string, inn string, source string, extract_date date, full_name string, director_name string, legal_address string, "
            "ogrn string, report_year int, revenue decimal(18,2), net_profit decimal(18,2)")


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _day(n):
    return dt.date(2024, 1, n)


@pytest.fixture(scope="module")
def auction(spark):
    return spark.createDataFrame([
        ("1", "P", "b", _at(0), Decimal(100), 1), ("2", "P", "a", _at(0), Decimal(90), 2), ("3", "P", "a", _at(0), Decimal(80), 3),
        ("4", "P", "b", _at(1000), Decimal(60), 4), ("5", "P", "c", None, Decimal(1), 5), ("6", "Q", "b", _at(0), None, 1),
        ("7", "R", "a", _at(5), Decimal(50), 1), ("8", "R", "b", _at(6), Decimal(50), 2)], BIDS)


@pytest.fixture(scope="module")
def initial_prices(spark):
    return spark.createDataFrame([("P", Decimal(100)), ("Q", Decimal(100)), ("R", None)], "procurement_id string, nmck decimal(18,2)")


def test_entry_order(auction):
    got = {r.procurement_id: (r.sequence, r.bidders, r.sequence_count) for r in B.role_sequences(auction).collect()}
    assert got == {"P": (["a", "b"], 2, 2), "R": (["a", "b"], 2, 2)}


def test_standing_prices_on_the_grid(auction, initial_prices):
    got = {r.participant_inn: tuple(r)[2:] for r in B.trajectory_grid(auction, initial_prices).collect()}
    assert got == {"a": (0.8,) * 5, "b": (1.0, 1.0, 1.0, 1.0, 0.6)}


def test_bidders_that_stop_early(auction, initial_prices):
    got = {r.participant_inn: tuple(r)[1:] for r in B.passive_bidders(B.bid_trajectories(auction, initial_prices)).collect()}
    assert got == {"a": (2, 3, 1.5, pytest.approx(20), 1, 0.5, 1), "b": (3, 4, 1.0, pytest.approx(40), 0, 0.0, 2)}


def test_price_ladder_never_fills_a_gap(spark, auction, initial_prices):
    entries = spark.createDataFrame([("P", "a", Decimal(80)), ("P", "b", None), ("Q", "z", Decimal(1))],
                                    "procurement_id string, participant_inn string, final_price decimal(18,2)")
    contracts = spark.createDataFrame([("C2", "P", "b", Decimal(1)), ("C1", "P", "b", Decimal(59)), ("C0", None, "a", Decimal(5))],
                                      "contract_id string, procurement_id string, supplier_inn string, contract_price decimal(18,2)")
    change = ("1", _day(1), "Amendment", Decimal(6), None, None, None)
    events = spark.createDataFrame([(" C1", *change), (" C1", *change), ("C0", *change)],
                                   "contract_id string, event_id string, event_date date, event_type string, amount decimal(18,2), "
                                   "counterparty_inn string, source_document_id string, evidence_level string")
    got = {(r.procurement_id, r.participant_inn): tuple(r)[2:] for r in B.price_ladder(entries, initial_prices, auction, contracts, events).collect()}
    assert got == {("P", "a"): (100, 90, 80, 80, None, None, None), ("P", "b"): (100, 100, 60, None, "C1", 59, 65),
                   ("Q", "z"): (100, None, None, 1, None, None, None)}


@pytest.fixture(scope="module")
def extracts(spark):
    rows = [
        ("1", " a", "register", _day(1), "Firm", "Ann", "Road 1", "7", 2020, Decimal(100), Decimal(10)),
        ("1", " a", "register", _day(1), "Firm", "Ann", "Road 1", "7", 2020, Decimal(100), Decimal(10)),
        ("2", "a", "aggregator", _day(3), "FIRM ", None, "Road 2", None, 2021, Decimal(50), None),
        ("3", "a", "register", _day(5), "Firm", "Bob", "Road 1", "7", 2023, None, Decimal(1)),
        ("4", "b", "register", _day(5), "Other", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, EXTRACTS)


def test_unknown_directors_open_no_period(extracts):
    got = sorted((tuple(r) for r in L.participant_history(extracts).collect()), key=str)
    assert got == [("a", _day(1), _day(4), "Firm", "Ann", "register"), ("a", _day(5), None, "Firm", "Bob", "register"),
                   ("b", _day(5), None, "Other", None, "register")]


def test_financial_trends_need_the_year_before(extracts):
    got = [tuple(r) for r in L.financial_trends(extracts).orderBy("report_year").collect()]
    assert got == [("a", 2020, 100, 10, None, 0.1, 0.0), ("a", 2021, 50, None, -50.0, None, 50.0), ("a", 2023, None, 1, None, None, None)]


def test_sources_that_disagree(extracts):
    assert [tuple(r) for r in L.source_conflicts(extracts).collect()] == [("a", "legal_address", "Road 1", "Road 2", "Road 1")]


def test_matching_documents(spark):
    documents = spark.createDataFrame([
        ("participation", "P:a", "a", "h", "Ann ", ["1", "2"]), ("participation", "P:b", "b", "h", "x", ["1"]),
        ("participation", "P:c", "c", None, " ANN", None), ("participation", "Q:c", "c", "h", None, None), ("contract", "P:d", "d", "h", None, None),
        ("participation", "P:e", None, "h", None, None)],
        "entity_type string, entity_id string, participant_inn string, sha256 string, file_author string, fragment_hashes array<string>")
    assert sorted(tuple(r) for r in L.document_matches(documents).collect()) == [("P", "a", "b", True, False, 0.5), ("P", "a", "c", False, True, 0.0)]


def test_quality_rules_report_each_record_once(spark):
    procedures = spark.createDataFrame([("P1", Decimal(0), "123"), ("P2", Decimal(1), None), ("P3", None, "7700000001")],
                                       "procurement_id string, nmck decimal(18,2), customer_inn string")
    bids = spark.createDataFrame([("B1", None, Decimal(1)), ("B2", T0, Decimal(1))], "bid_id string, submitted_at timestamp, price decimal(18,2)")
    documents = spark.createDataFrame([("D1", "u", None, "h", "A"), ("D2", "u", T0, "h", "a")],
                                      "document_id string, url string, downloaded_at timestamp, sha256 string, evidence_level string")
    links = spark.createDataFrame([("L1", "owner", _day(1), "D", None), ("L2", "owner", _day(1), "D", "B")],
                                  "link_id string, link_type string, valid_from date, source_document_id string, evidence_level string")
    events = spark.createDataFrame([("E1", "Z"), ("E1", "Z"), ("E2", None)], "event_id string, evidence_level string")
    got = sorted((r.rule, r.entity_key) for r in S.quality_violations(procedures, bids, documents, links, events).collect())
    assert got == [("BAD_CUSTOMER_INN", "P1"), ("BAD_EVIDENCE_LEVEL", "D2"), ("BAD_EVIDENCE_LEVEL", "E1"), ("BID_INCOMPLETE", "B1"),
                   ("DOC_INCOMPLETE", "D1"), ("LINK_INCOMPLETE", "L1"), ("NMCK_INVALID", "P1"), ("NMCK_INVALID", "P3")]


def test_affiliation_view_counts_without_multiplying_rows(spark):
    procedures = spark.createDataFrame([("P", "k", T0, "Roads", None, Decimal(0))],
                                       "procurement_id string, customer_inn string, published_at timestamp, subject string, okpd2 string, nmck decimal(18,2)")
    entries = spark.createDataFrame([("P", "a", Decimal(1), None, 1), ("P", "b", None, None, 2)],
                                    "procurement_id string, participant_inn string, final_price decimal(18,2), role string, rank int")
    contracts = spark.createDataFrame([("P", "C1"), ("P", "C2"), (None, "C3")], "procurement_id string, contract_id string")
    firms = spark.createDataFrame([("a", "Firm A"), ("b", None)], "participant_inn string, participant_name string")
    links = spark.createDataFrame([("L1", " a", "a"), ("L2", "z", "a "), ("L3", "y", "z")], "link_id string, subject_a_inn string, subject_b_inn string")
    technical = spark.createDataFrame([("P",), ("P",)], "procurement_id string")
    documents = spark.createDataFrame([("D1", "P "), ("D2", "C1"), ("D3", "C9")], "document_id string, entity_id string")
    rows = L.affiliation_view(procedures, entries, contracts, firms, links, technical, documents).collect()
    got = {(r.contract_id, r.participant_inn): (r.reduction_pct, r.corporate_link_count, r.technical_indicator_count, r.source_document_count) for r in rows}
    assert len(rows) == 4
    assert got == {("C1", "a"): (None, 2, 2, 2), ("C2", "a"): (None, 2, 2, 1), ("C1", "b"): (None, 0, 2, 2), ("C2", "b"): (None, 0, 2, 1)}
