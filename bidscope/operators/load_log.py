"""What the staging load could not use, and what changed between export batches.

Both jobs read every staging row, not only the rows that reach the core tables: a value
that can't be read is logged even if a later batch replaces it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions import rules as R


def _faults(rows: DataFrame, entity: str, key: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per staging row and failed check; ``checks`` holds (field, error code, condition)."""
    found = F.array(*[F.when(failed, F.struct(F.lit(field).alias("field"), F.lit(code).alias("error_code"),
                                              F.col(field).alias("raw_value"))) for field, code, failed in checks])
    return rows.select("batch_id", F.lit(entity).alias("entity_name"), F.col(key).alias("raw_key"),
                       F.inline(F.array_compact(found)))


def _unreadable(field: str, parsed: Column) -> Column:
    return R.blank_to_null(field).isNotNull() & parsed.isNull()


def load_value_errors(procurements_raw: DataFrame, participants_raw: DataFrame, contracts_raw: DataFrame,
                      bids_raw: DataFrame, proc_keys: DataFrame, part_keys: DataFrame) -> DataFrame:
    """Dates and amounts that can't be read, and references to records that were never loaded.

    Contracts may leave their references NULL; everywhere else a NULL reference is missing its
    parent too. Identical faults of one batch are logged once.
    """
    procedures = proc_keys.select(F.col("procurement_id").alias("_pid"), F.lit(True).alias("_has_procedure"))
    firms = part_keys.select(F.col("participant_inn").alias("_inn"), F.lit(True).alias("_has_firm"))

    def with_procedure(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_pid", F.trim("procurement_id")).join(procedures, "_pid", "left")

    def with_firm(rows: DataFrame, inn: str) -> DataFrame:
        return rows.withColumn("_inn", R.digits_only(inn)).join(firms, "_inn", "left")

    no_procedure, no_firm = F.col("_has_procedure").isNull(), F.col("_has_firm").isNull()
    parts = [
        _faults(procurements_raw, "procurements", "procurement_id", [
            ("published_at", "BAD_DATE", _unreadable("published_at", R.parse_timestamp("published_at"))),
            ("nmck", "BAD_AMOUNT", _unreadable("nmck", R.parse_money("nmck")))]),
        _faults(with_procedure(participants_raw), "participants", "participant_inn", [
            ("final_price", "BAD_AMOUNT", _unreadable("final_price", R.parse_money("final_price"))),
            ("procurement_id", "ORPHAN", no_procedure)]),
        _faults(with_firm(with_procedure(contracts_raw), "supplier_inn"), "contracts", "contract_id", [
            ("contract_date", "BAD_DATE", _unreadable("contract_date", R.parse_contract_date("contract_date"))),
            ("contract_price", "BAD_AMOUNT", _unreadable("contract_price", R.parse_money("contract_price"))),
            ("procurement_id", "ORPHAN", F.col("procurement_id").isNotNull() & no_procedure),
            ("supplier_inn", "ORPHAN", F.col("supplier_inn").isNotNull() & no_firm)]),
        _faults(with_firm(with_procedure(bids_raw), "participant_inn"), "bids", "bid_id", [
            ("submitted_at", "BAD_DATE", _unreadable("submitted_at", R.parse_timestamp("submitted_at"))),
            ("price", "BAD_AMOUNT", _unreadable("price", R.parse_money("price"))),
            ("procurement_id", "ORPHAN", no_procedure),
            ("participant_inn", "ORPHAN", no_firm)]),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def _field_values(rows: DataFrame, entity: str, key: str, fields: dict[str, Column]) -> DataFrame:
    """(entity, entity_key, batch_id, field, value) with the one value that each batch states."""
    cleaned = rows.select(R.blank_to_null(key).alias("entity_key"), "batch_id", "raw_payload",
                          *[value.alias(name) for name, value in fields.items()])
    # The greatest payload speaks for its batch. NULLs sort lowest in structs, also between equal payloads.
    per_batch = cleaned.filter(F.col("entity_key").isNotNull()).groupBy("entity_key", "batch_id").agg(
        *[F.max(F.struct("raw_payload", name))[name].cast("string").alias(name) for name in fields])
    return per_batch.select(F.lit(entity).alias("entity"), "entity_key", "batch_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in fields])))


def record_change_log(procurements_raw: DataFrame, contracts_raw: DataFrame) -> DataFrame:
    """One row whenever a later batch states another price, subject, supplier or status.

    Batches that leave a field empty don't change it, and neither does a change of case alone.
    """
    values = _field_values(procurements_raw, "procurements", "procurement_id", {
        "nmck": R.parse_money("nmck"), "subject": R.blank_to_null("subject"),
        "procurement_method": R.blank_to_null("procurement_method"),
    }).unionByName(_field_values(contracts_raw, "contracts", "contract_id", {
        "contract_price": R.parse_money("contract_price"), "status": R.blank_to_null("status"),
        "supplier_inn": R.digits_or_null("supplier_inn"),
    })).filter(F.col("value").isNotNull())
    history = Window.partitionBy("entity", "entity_key", "field").orderBy("batch_id")
    before = values.withColumn("old_batch_id", F.lag("batch_id").over(history)).withColumn(
        "old_value", F.lag("value").over(history))
    return before.filter(F.lower("old_value") != F.lower("value")).select(
        "entity", "entity_key", "field", "batch_id", "old_batch_id", "old_value", F.col("value").alias("new_value"))
