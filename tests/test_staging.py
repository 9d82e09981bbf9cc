"""Staging to core: deduplication, parents, merges and the versioned loader."""

from __future__ import annotations

import tempfile

from bidscope.operators import staging as S

PROC_COLS = ("batch_id bigint, procurement_id string, ikz string, law string, procurement_method string, "
             "customer_inn string, customer_name string, subject string, okpd2 string, published_at string, "
             "nmck string, region string, source_document_id string, raw_payload string")
PART_COLS = ("batch_id bigint, procurement_id string, participant_inn string, participant_name string, ogrn string, "
             "legal_address string, role string, admitted string, rank string, final_price string, result string, "
             "source_document_id string, raw_payload string")


def _proc(batch, pid, nmck, name, payload):
    return (batch, pid, None, "44-ФЗ", None, "7700000001", name, None, None, "2024-01-01 00:00:00", nmck, "R",
            None, payload)


def test_latest_batch_wins_and_ties_go_to_payload(spark):
    rows = [_proc(1, " 01 ", "10,00", "Old", "a"), _proc(2, "01", "20.00", None, "b"), _proc(2, "01", "30", "X", "c"),
            _proc(1, "", "1", "blank", "z"), _proc(1, None, "1", "null", "y")]
    df = spark.createDataFrame(rows, PROC_COLS)
    out = S.normalize_procurements(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.procurement_id, str(r.nmck), r.customer_name, r.source_batch_id) == ("01", "30.00", "X", 2)
    rejects = S.staging_rejects(df, spark.createDataFrame([], PART_COLS)).collect()
    assert sorted("<null>" if r.raw_key is None else r.raw_key for r in rejects) == ["", "<null>"]


def test_later_null_keeps_participant_name(spark):
    rows = [(1, "P", "77-0000 0001", "Old Name", "1-2", "Addr", "Участник", "да", "1", "1,00", None, "d1", "x"),
            (2, "P", "7700000001", None, None, " ", "Участник", "нет", "2", "2", None, None, "y"),
            (3, "P", "77000000011", "Bad INN", None, None, None, None, None, None, None, None, "z")]
    df = spark.createDataFrame(rows, PART_COLS)
    p = S.merge_participants(df).collect()
    assert len(p) == 1
    assert (p[0].participant_inn, p[0].participant_name, p[0].ogrn, p[0].legal_address, p[0].source_batch_id,
            p[0].source_document_id) == ("7700000001", "Old Name", "12", "Addr", 2, None)
