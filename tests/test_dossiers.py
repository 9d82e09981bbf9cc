"""Lots, registers and the small-market test against results worked out by hand or by enumeration."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

import pytest

from bidscope.operators import dossiers as D
from bidscope.operators.lots import lot_price_steps
from bidscope.operators.synchrony import cross_bid_pairs, near_bid_pairs

T0 = dt.datetime(2024, 1, 1)
EVENTS = "event_id string, contract_id string, event_type string, amount decimal(18,2), counterparty_inn string"
DOCUMENTS = "document_id string, entity_id string, url string, downloaded_at timestamp, sha256 string"


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_lots_compare_only_prices_on_their_own_basis(spark):
    lots = spark.createDataFrame([("L1", "P", Decimal(200), " With VAT"), ("L2", "P", None, None)],
                                 "lot_id string, procurement_id string, nmck decimal(18,2), price_basis string")
    bids = spark.createDataFrame([
        ("1", "L1", " a ", _at(0), Decimal(180), "with vat"), ("2", "L1", "b", _at(1), Decimal(90), "without VAT"),
        ("3", "L1", "b", _at(1), Decimal(150), "WITH VAT"), ("4", "L1", "a", _at(1), Decimal(120), "with vat"),
        ("5", "L2", "a", _at(0), Decimal(1), None), ("6", "L1", "a", None, Decimal(1), "with vat"), ("7", "L9", "a", _at(0), Decimal(1), "x")],
        "lot_bid_id string, lot_id string, participant_inn string, submitted_at timestamp, price decimal(18,2), price_basis string")
    got = {r.lot_bid_id: tuple(r)[3:] for r in lot_price_steps(lots, bids).collect()}
    none = (None,) * 5
    assert got == {
        "1": ("a", True, 1, 10.0, None, None, False), "2": ("b", False, *none),
        "3": ("b", True, 2, 25.0, Decimal(30), pytest.approx(100 / 6), True), "4": ("a", True, 3, 40.0, Decimal(30), 20.0, True),
        "5": ("a", False, *none)}


def _market(spark, procedures):
    """Tables of one market; each procedure is its bidders, the winner first."""
    entries = [(f"P{i}", b, 1 if b == bidders[0] else 2) for i, bidders in enumerate(procedures) for b in bidders]
    return (spark.createDataFrame(entries, "procurement_id string, participant_inn string, rank int"),
            spark.createDataFrame([(f"P{i}", None, "okpd", None) for i in range(len(procedures))],
                                  "procurement_id string, customer_inn string, okpd2 string, published_at timestamp"))


def test_near_bids_are_the_close_pairs_of_all_pairs(spark):
    rows = [(f"B{i}", "P", "abc"[i % 3], _at(s)) for i, s in enumerate([0, 0, 4, 5, 5, 9.999999, 10, 15, 60, 65.000001, 70])]
    bids = spark.createDataFrame(rows, "bid_id string, procurement_id string, participant_inn string, submitted_at timestamp")
    want = sorted(tuple(sorted((r.inn_a, r.inn_b))) for r in cross_bid_pairs(bids).filter("gap_seconds <= 5").collect())
    assert sorted(tuple(sorted((r.inn_a, r.inn_b))) for r in near_bid_pairs(bids).collect()) == want


def test_transfers_between_rivals(spark):
    contracts = spark.createDataFrame([("Ca", "a"), ("Cb", "b"), ("Cc", "c"), ("Cn", None)], "contract_id string, supplier_inn string")
    events = spark.createDataFrame([
        ("1", " Ca", "Payment", Decimal(5), " b "), ("1", " Ca", "Payment", Decimal(5), " b "), ("2", "Cb", "subcontract", None, "a"),
        ("3", "Ca", "payment", Decimal(7), "c"), ("4", "Cb", "subcontract", Decimal(1), "x"), ("5", "Cc", "SUBCONTRACT", Decimal(1), "x"),
        ("6", "Cc", "payment", Decimal(9), "c"), ("7", "Cn", "payment", Decimal(9), "a"), ("8", "Ca", "penalty", Decimal(9), "c")], EVENTS)
    pairs = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("b", "c", 2)], "inn_a string, inn_b string, shared_procedures long")
    got = sorted(tuple(r) for r in D.rival_transfers(events, contracts, pairs).collect())
    assert got == [("a", "b", 3, Decimal(5), Decimal(0), True, 0), ("b", "c", 2, Decimal(0), Decimal(0), False, 1)]


def test_evidence_on_file(spark):
    contracts = spark.createDataFrame([("C1", "P1", "a"), ("C2", None, None)], "contract_id string, procurement_id string, supplier_inn string")
    entries = spark.createDataFrame([("P1", "a"), ("P1", "b")], "procurement_id string, participant_inn string")
    bids = spark.createDataFrame([("P1", T0, None)], "procurement_id string, submitted_at timestamp, price decimal(18,2)")
    documents = spark.createDataFrame([("D1", " P1 ", "u", T0, "h"), ("D2", "C1", "u", T0, "h"), ("D3", "C2", None, T0, "h")], DOCUMENTS)
    events = spark.createDataFrame([("1", "C2 ", "payment", None, None)], EVENTS)
    got = {r.contract_id: r.missing for r in D.evidence_coverage(contracts, entries, bids, documents, events).collect()}
    assert got == {"C1": ["bids", "execution"], "C2": ["notice", "participants", "bids", "documents"]}


def test_supplier_card(spark):
    firms = spark.createDataFrame([("a",), ("b",)], "participant_inn string")
    entries = spark.createDataFrame([("a", 1), ("a", None)], "participant_inn string, rank int")
    metrics = spark.createDataFrame([("a", 10.0), ("a", 20.0)], "participant_inn string, reduction_pct double")
    contracts = spark.createDataFrame([
        ("1", "a", None, Decimal(30), "ИСПОЛНЕН"), ("2", "a", None, Decimal(30), "Расторгнут"), ("3", "a", "k", Decimal(40), None),
        ("4", None, "k", Decimal(99), None)], "contract_id string, supplier_inn string, customer_inn string, contract_price decimal(18,2), status string")
    execution = spark.createDataFrame([("1", 2), ("3", 1)], "contract_id string, penalties long")
    registry = spark.createDataFrame([("b", True)], "participant_inn string, debarred boolean")
    got = sorted(tuple(r) for r in D.supplier_profile(firms, entries, metrics, contracts, execution, registry).collect())
    assert got == [("a", 2, 1, 15.0, 3, Decimal(100), 1, 1, 1, 0.6, 3, False), ("b", 0, 0, None, 0, Decimal(0), 0, 0, 0, None, 0, True)]


def test_street_register(spark):
    procedures = spark.createDataFrame([(p, None, T0, "44", "k", "K", s, None, Decimal(100)) for p, s in [
        ("P1", "Repairs"), ("P2", "Улица  Ленина, 5"), ("P3", "ул. Ленина 7"), ("P4", "Roads")]],
        "procurement_id string, ikz string, published_at timestamp, law string, customer_inn string, customer_name string, subject string, "
        "okpd2 string, nmck decimal(18,2)")
    contracts = spark.createDataFrame([("C1", "P1", "k1", "a", "г. М, ул. Ленина, 1", "done"), ("C3", "P3", None, None, None, None)],
                                      "contract_id string, procurement_id string, customer_inn string, supplier_inn string, execution_address string, status string")
    firms = spark.createDataFrame([("a", "Firm A")], "participant_inn string, participant_name string")
    entries = spark.createDataFrame([("P1", "a", Decimal(75))], "procurement_id string, participant_inn string, final_price decimal(18,2)")
    events = spark.createDataFrame([("1", "C1", "Termination", None, None)], EVENTS)
    documents = spark.createDataFrame([("D1", "C1", "old", T0, "h"), ("D2", " C1", "new", _at(9), "h"), ("D3", "C1", "undated", None, "h")], DOCUMENTS)
    rows = D.address_register(contracts, procedures, firms, entries, events, documents)
    assert len(rows.columns) == 26
    got = {r.procurement_id: (r.record_type, r.contract_id, r.customer_inn, r.supplier_name, r.price_reduction_pct, r.address_match_type,
                              r.termination, r.document_url) for r in rows.collect()}
    assert got == {"P1": ("contract", "C1", "k1", "Firm A", 25.0, "место исполнения", True, "new"),
                   "P3": ("contract", "C3", None, None, None, "название", False, None),
                   "P2": ("procurement", None, "k", None, None, "название", None, None)}


def test_indicators_stay_apart(spark):
    matches = spark.createDataFrame([("P", "a", "b", "ip", "1"), ("P", "a", "b", "ip", "2"), ("P", "a", "b", "device", "d")],
                                    "procurement_id string, inn_a string, inn_b string, marker string, value string")
    documents = spark.createDataFrame([("P", "a", "b", True, False, 0.4), ("P", "a", "c", False, True, None), ("Q", "a", "c", False, False, 0.5)],
                                      "procurement_id string, inn_a string, inn_b string, same_hash boolean, same_author boolean, fragment_jaccard double")
    near = spark.createDataFrame([("P", "b", "a"), ("P", "a", "b")], "procurement_id string, inn_a string, inn_b string")
    rows = D.technical_indicators(matches, documents, near).collect()
    assert sorted((r.procurement_id, r.subject_a_inn, r.subject_b_inn, r.indicator_type, r.value) for r in rows) == [
        ("P", "a", "b", "device", 1.0), ("P", "a", "b", "file_hash", 1.0), ("P", "a", "b", "ip", 2.0), ("P", "a", "b", "near_bids", 2.0),
        ("P", "a", "c", "file_author", 1.0), ("Q", "a", "c", "file_fragments", 0.5)]
    assert all(r.method and r.alternative_explanation and r.value >= r.threshold for r in rows)
