"""Exports that arrive in any order end in the tables of a batch load."""

from __future__ import annotations

import os

import pytest

from bidscope.plans.core import Core
from bidscope.streaming.core_tables import EXPORTS, CoreTables, core_tables_stream

TABLES = ["procurements", "participants", "participations", "contracts", "bids"]


@pytest.mark.parametrize("first", ["bids_raw", "procurements_raw"])
def test_any_order_of_arrival_gives_the_batch_result(spark, sf0001, tmp_path, first):
    source = Core(spark, sf0001)
    inbox, folder = str(tmp_path / "inbox"), str(tmp_path / "store")
    middle = source.t.bids_raw.approxQuantile("batch_id", [0.5], 0.1)[0]
    for export in EXPORTS:  # an empty file names the columns before anything has arrived
        source.t.read(export).limit(0).coalesce(1).write.parquet(f"{inbox}/{export}.parquet")
    waited = 0
    for late in (True, False):  # the newer batches arrive first
        for export in sorted(EXPORTS, key=lambda e: e != first):
            rows = source.t.read(export)
            rows.filter((rows.batch_id > middle) == late).coalesce(1).write.mode("append").parquet(f"{inbox}/{export}.parquet")
            if export == first:
                counts = {r.table_name: r for r in core_tables_stream(spark, inbox, folder).collect()}
                waited += counts["bids"].waiting
    for _ in range(2):  # the rest, and then a restart without news
        counts = {r.table_name: (r.row_count, r.waiting) for r in core_tables_stream(spark, inbox, folder).collect()}
    assert waited > 0 or first != "bids_raw"
    store = CoreTables(spark, folder)
    for name in TABLES:
        want = getattr(source, name)
        got = store.table(name, want).select(want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
        assert counts[name][0] == want.count()
    assert counts["procurements"][1] == counts["participants"][1] == 0
    rejects = spark.read.parquet(os.path.join(folder, "rejects"))
    assert rejects.exceptAll(source.rejects).count() == 0 and source.rejects.exceptAll(rejects).count() == 0


def test_only_rows_that_lack_a_parent_wait(spark, sf0001, tmp_path):
    """All records are made up for the test."""
    inn, other = "7700000001", "7700000002"
    rows = {
        "procurements_raw": [{"procurement_id": "P"}],
        "participants_raw": [{"procurement_id": "P", "participant_inn": inn}, {"procurement_id": " Q", "participant_inn": inn},
                             {"procurement_id": "Q", "participant_inn": inn}, {"procurement_id": " ", "participant_inn": inn}, {"procurement_id": "Q", "participant_inn": "12"}],
        "contracts_raw": [{"contract_id": "1"}, {"contract_id": "2", "procurement_id": "Q"}, {"contract_id": "3", "procurement_id": ""},
                          {"contract_id": "4", "supplier_inn": other}, {"contract_id": "5", "supplier_inn": "5"}, {"contract_id": "1", "procurement_id": "Q"}],
        "bids_raw": [{"bid_id": "1", "procurement_id": "P", "participant_inn": inn}, {"bid_id": "2", "procurement_id": "P", "participant_inn": other},
                     {"bid_id": "3", "procurement_id": None, "participant_inn": inn}, {"bid_id": " ", "procurement_id": "Q", "participant_inn": inn}]}
    for export, held in rows.items():
        schema = Core(spark, sf0001).t.read(export).schema
        full = [tuple({"batch_id": 1, **row}.get(c) for c in schema.names) for row in held]
        spark.createDataFrame(full, schema).write.parquet(str(tmp_path / f"{export}.parquet"))
    got = {tuple(r) for r in core_tables_stream(spark, str(tmp_path), str(tmp_path / "store")).collect()}
    assert got == {("procurements", 1, 0), ("participants", 1, 0), ("participations", 1, 1), ("contracts", 1, 2), ("bids", 1, 1)}
