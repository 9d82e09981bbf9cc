"""Fault log and change history of the staging load, on rows worked out by hand."""

from __future__ import annotations

from bidscope.operators import load_log as L
from bidscope.operators import staging as S
from bidscope.plans import reports

PROCEDURES = "batch_id long, procurement_id string, published_at string, nmck string, subject string, procurement_method string, raw_payload string"
PARTICIPANTS = "batch_id long, procurement_id string, participant_inn string, final_price string"
CONTRACTS = ("batch_id long, contract_id string, procurement_id string, supplier_inn string, contract_date string, contract_price string, "
             "status string, raw_payload string")
BIDS = "batch_id long, bid_id string, procurement_id string, participant_inn string, submitted_at string, price string"
FIRM = "7700000001"


def test_unreadable_values_and_missing_parents(spark):
    procedures = spark.createDataFrame([
        (1, " P1 ", "2024-01-01 00:00:00", "1 000,50", None, None, None), (1, "P2", "soon", "-5", None, None, None),
        (1, "P2", "soon", " ", None, None, None), (1, None, None, "x", None, None, None)], PROCEDURES)
    participants = spark.createDataFrame([(1, "P1", FIRM, "10"), (1, None, "12", "ten")], PARTICIPANTS)
    contracts = spark.createDataFrame([
        (2, "C1", None, None, "00.00.0000", "5", None, None), (2, "C2", "", "77-0000 0001", "2024-01-01", "5", None, None),
        (2, "C3", "P9", "1", None, None, None, None)], CONTRACTS)
    bids = spark.createDataFrame([(3, "B1", "P1 ", FIRM, "2024-01-01 00:00:00", "5"), (3, "B2", None, None, "", "5,5,5")], BIDS)
    log = L.load_value_errors(procedures, participants, contracts, bids, S.procurement_keys(procedures), S.participant_keys(participants))
    got = [(r.entity_name, r.raw_key, r.field, r.error_code, r.raw_value) for r in log.collect()]
    want = [
        ("procurements", "P2", "published_at", "BAD_DATE", "soon"), ("procurements", "P2", "nmck", "BAD_AMOUNT", "-5"),
        ("procurements", None, "nmck", "BAD_AMOUNT", "x"),
        ("participants", "12", "final_price", "BAD_AMOUNT", "ten"), ("participants", "12", "procurement_id", "ORPHAN", None),
        ("contracts", "C1", "contract_date", "BAD_DATE", "00.00.0000"), ("contracts", "C2", "procurement_id", "ORPHAN", ""),
        ("contracts", "C3", "procurement_id", "ORPHAN", "P9"), ("contracts", "C3", "supplier_inn", "ORPHAN", "1"),
        ("bids", "B2", "price", "BAD_AMOUNT", "5,5,5"), ("bids", "B2", "procurement_id", "ORPHAN", None), ("bids", "B2", "participant_inn", "ORPHAN", None)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_log_holds_each_fault_once(spark, tmp_path):
    first = spark.createDataFrame([(1, "a"), (2, None)], "batch_id long, raw_value string")
    more = spark.createDataFrame([(2, None), (3, "b")], first.schema)
    base = str(tmp_path)
    for rows in (first, first, more):
        assert reports.log_once(spark, base, "faults", rows).count() == 2
    log = spark.read.parquet(reports.report_dir(spark, base, "faults"))
    assert sorted(log.collect()) == [(1, "a"), (2, None), (3, "b")]


def test_changes_skip_gaps_case_and_repeats(spark):
    procedures = spark.createDataFrame([
        (1, "P", None, "9", "Roads", None, "a"), (1, "P", None, "100", "Roads", None, "a"), (2, " P", None, None, "ROADS", None, None),
        (3, "P", None, "1 50,00", "Roads", "open", "a"), (3, "P", None, "7", "Bridges", "open", None), (4, "P", None, "100.0", "Bridges", None, None),
        (5, " ", None, "1", None, None, None)], PROCEDURES)
    contracts = spark.createDataFrame([
        (1, "C", None, "77 1", None, "5", "new", None), (9, "C", None, "771", None, "5.00", "done", None)], CONTRACTS)
    got = sorted((r.entity_key, r.field, r.batch_id, r.old_batch_id, r.old_value, r.new_value) for r in L.record_change_log(procedures, contracts).collect())
    assert got == [("C", "status", 9, 1, "new", "done"), ("P", "nmck", 3, 1, "100.00", "150.00"), ("P", "nmck", 4, 3, "150.00", "100.00"),
                   ("P", "subject", 4, 3, "Roads", "Bridges")]
