"""Search results united and reconciled, on responses made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from bidscope.operators import review as V

RESPONSES = ("response_id string, source string, register string, law string, role string, query_text string, page int, pages_total int, "
             "records_total long, status string, fetched_at timestamp, records array<struct<reg_number: string, procurement_id: string, subject: string>>")


@pytest.fixture(scope="module")
def responses(spark):
    def page(i, source, register, role, query, number, pages, total, records):
        return (i, source, register, "44", role, query, number, pages, total, "error" if records is None else "ok", dt.datetime(2024, 1, int(i)), records)

    return spark.createDataFrame([
        page("1", "aggregator-1", "contracts", "supplier", "a", 1, 1, 9, [("C1", "P1", None)]),
        page("2", "register", "contracts", "supplier", "a", 1, 3, 2, [(" C1 ", "P1", None), ("C2", None, None), ("", None, None)]),
        page("3", "register", "contracts", "supplier", "a", 2, 3, 4, [("C2", None, None)]),
        page("4", "register", "contracts", "supplier", "a", 3, 3, None, None),
        page("5", "register", "contracts", "supplier", "b", 1, 1, None, [("C2", None, None)]),
        page("6", "register", "procurements", None, "roads", 1, 1, 0, []),
        page("7", "register", "procurements", None, "bridges", 1, 1, 1, [("P1", None, None)])], RESPONSES)


def test_each_hit_is_kept_once_or_logged(responses):
    rows = V.union_searches(responses).collect()
    assert {(r.response_id, r.position): r.exclusion_reason for r in rows} == {
        ("2", 0): None, ("2", 1): None, ("2", 2): "no number", ("1", 0): "duplicate contract number",
        ("3", 0): "duplicate contract number", ("5", 0): "duplicate contract number", ("7", 0): "duplicate procedure"}


def test_claims_are_compared_source_by_source(responses):
    got = {(r.source, r.register, r.role): tuple(r)[4:] for r in V.completeness_reconciliation(responses).collect()}
    # searches, without a claim, claimed, found search by search, distinct, missing pages
    assert got == {("aggregator-1", "contracts", "supplier"): (1, 0, 9, 1, 1, 0), ("register", "contracts", "supplier"): (2, 1, 4, 3, 2, 1),
                   ("register", "procurements", None): (2, 0, 1, 1, 1, 0)}
