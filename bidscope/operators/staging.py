"""Staging exports to typed core tables.

The four staging exports hold every column as text, one row per exported record and
``batch_id`` for the export. These operators validate, type and deduplicate them:

* one row per key, taken from the highest batch (ties: greatest raw payload);
* children are kept only when their parents exist among the loaded keys;
* rejected rows are reported, never silently fixed.

All of them are plain DataFrame plans: filters and projections stay inside
whole-stage code generation, deduplication is a window ``row_number() = 1`` that
Spark turns into a map-side group limit, and parent checks are ``left_semi`` joins
whose build side AQE broadcasts only when its measured size is below the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions import rules as R


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def batch_order() -> list[Column]:
    """Highest batch first; among equal batches the greatest payload (NULL lowest)."""
    return [F.col("batch_id").desc(), F.col("raw_payload").desc_nulls_last()]


def procurement_keys(procurements_raw: DataFrame) -> DataFrame:
    """Keys of the core procurements table: trimmed, non-blank procurement ids."""
    return (
        procurements_raw.select(R.blank_to_null("procurement_id").alias("procurement_id"))
        .filter(F.col("procurement_id").isNotNull())
        .distinct()
    )


def participant_keys(participants_raw: DataFrame) -> DataFrame:
    """Keys of the core participants table: digits-only INNs of 10 or 12 digits."""
    inn = R.digits_only("participant_inn")
    return participants_raw.select(inn.alias("participant_inn")).filter(R.is_valid_inn("participant_inn")).distinct()


def normalize_procurements(procurements_raw: DataFrame) -> DataFrame:
    keyed = procurements_raw.withColumn("_key", R.blank_to_null("procurement_id")).filter(F.col("_key").isNotNull())
    latest = latest_per_key(keyed, ["_key"], batch_order())
    text = ["ikz", "law", "procurement_method"]
    return latest.select(
        F.col("_key").alias("procurement_id"),
        *[R.blank_to_null(c).alias(c) for c in text],
        R.digits_or_null("customer_inn").alias("customer_inn"),
        *[R.blank_to_null(c).alias(c) for c in ("customer_name", "subject", "okpd2")],
        R.parse_timestamp("published_at").alias("published_at"),
        R.parse_money("nmck").alias("nmck"),
        R.blank_to_null("region").alias("region"),
        F.col("batch_id").alias("source_batch_id"),
        R.blank_to_null("source_document_id").alias("source_document_id"),
    )


def _latest_value(value: Column) -> Column:
    """Value from the highest batch among rows where it is present; ties to the greatest value."""
    return F.max(F.when(value.isNotNull(), F.struct(F.col("batch_id").alias("b"), value.alias("v"))))["v"]


def merge_participants(participants_raw: DataFrame) -> DataFrame:
    """One row per valid INN; a later NULL never erases an earlier name, OGRN or address.

    A hash of partial aggregates per INN, so the national supplier that appears in a
    tenth of all rows is combined map-side before the shuffle.
    """
    rows = participants_raw.select(
        R.digits_only("participant_inn").alias("participant_inn"),
        "batch_id",
        R.blank_to_null("participant_name").alias("name"),
        R.digits_or_null("ogrn").alias("ogrn_d"),
        R.blank_to_null("legal_address").alias("address"),
        R.blank_to_null("source_document_id").alias("sdoc"),
    ).filter(R.is_valid_inn("participant_inn"))
    return rows.groupBy("participant_inn").agg(
        _latest_value(F.col("name")).alias("participant_name"),
        _latest_value(F.col("ogrn_d")).alias("ogrn"),
        _latest_value(F.col("address")).alias("legal_address"),
        F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.max("batch_id").alias("source_batch_id"),
        F.max(F.struct(F.col("batch_id").alias("b"), F.col("sdoc").alias("v")))["v"].alias("source_document_id"),
    )


def normalize_participations(participants_raw: DataFrame, proc_keys: DataFrame, part_keys: DataFrame) -> DataFrame:
    rows = participants_raw.withColumn("procurement_id", R.blank_to_null("procurement_id")).withColumn(
        "participant_inn", R.digits_only("participant_inn")
    ).filter(R.is_valid_inn("participant_inn") & F.col("procurement_id").isNotNull())
    rows = rows.join(proc_keys, "procurement_id", "left_semi").join(part_keys, "participant_inn", "left_semi")
    latest = latest_per_key(rows, ["procurement_id", "participant_inn"], batch_order())
    return latest.select(
        "procurement_id",
        "participant_inn",
        R.blank_to_null("role").alias("role"),
        R.parse_bool("admitted").alias("admitted"),
        R.parse_unsigned_int("rank").alias("rank"),
        R.parse_money("final_price").alias("final_price"),
        R.blank_to_null("result").alias("result"),
        F.col("batch_id").alias("source_batch_id"),
        R.blank_to_null("source_document_id").alias("source_document_id"),
    )


def normalize_contracts(contracts_raw: DataFrame, proc_keys: DataFrame, part_keys: DataFrame) -> DataFrame:
    """Optional foreign keys: NULL is kept, anything else must resolve (so '' is dropped)."""
    rows = contracts_raw.withColumn("_key", R.blank_to_null("contract_id")).filter(F.col("_key").isNotNull())
    rows = rows.withColumn("_pid", F.trim("procurement_id")).withColumn("_sup", R.digits_only("supplier_inn"))
    pk = proc_keys.select(F.col("procurement_id").alias("_pid"), F.lit(True).alias("_pid_ok"))
    sk = part_keys.select(F.col("participant_inn").alias("_sup"), F.lit(True).alias("_sup_ok"))
    rows = rows.join(pk, "_pid", "left").join(sk, "_sup", "left").filter(
        (F.col("procurement_id").isNull() | F.col("_pid_ok").isNotNull())
        & (F.col("supplier_inn").isNull() | F.col("_sup_ok").isNotNull())
    )
    latest = latest_per_key(rows, ["_key"], batch_order())
    return latest.select(
        F.col("_key").alias("contract_id"),
        R.blank_to_null("procurement_id").alias("procurement_id"),
        R.digits_or_null("customer_inn").alias("customer_inn"),
        R.digits_or_null("supplier_inn").alias("supplier_inn"),
        R.parse_contract_date("contract_date").alias("contract_date"),
        R.parse_money("contract_price").alias("contract_price"),
        R.blank_to_null("status").alias("status"),
        R.blank_to_null("execution_address").alias("execution_address"),
        F.col("batch_id").alias("source_batch_id"),
        R.blank_to_null("source_document_id").alias("source_document_id"),
    )


def normalize_bids(bids_raw: DataFrame, proc_keys: DataFrame, part_keys: DataFrame) -> DataFrame:
    rows = (
        bids_raw.withColumn("_key", R.blank_to_null("bid_id"))
        .withColumn("procurement_id", F.trim("procurement_id"))
        .withColumn("participant_inn", R.digits_only("participant_inn"))
        .filter(F.col("_key").isNotNull())
    )
    rows = rows.join(proc_keys, "procurement_id", "left_semi").join(part_keys, "participant_inn", "left_semi")
    latest = latest_per_key(rows, ["_key"], batch_order())
    return latest.select(
        F.col("_key").alias("bid_id"),
        "procurement_id",
        "participant_inn",
        R.parse_timestamp("submitted_at").alias("submitted_at"),
        R.parse_money("price").alias("price"),
        R.parse_unsigned_int("step_number").alias("step_number"),
        R.blank_to_null("stage").alias("stage"),
        F.col("batch_id").alias("source_batch_id"),
        R.blank_to_null("source_document_id").alias("source_document_id"),
    )


BAD_KEY_MESSAGE = "procurement_id is empty"
BAD_INN_MESSAGE = "participant INN is not 10 or 12 digits"


def staging_rejects(procurements_raw: DataFrame, participants_raw: DataFrame) -> DataFrame:
    """Rows the load refuses, each logged once (identical rejects collapse)."""
    bad_key = procurements_raw.filter(R.blank_to_null("procurement_id").isNull()).select(
        "batch_id",
        F.lit("procurements").alias("entity_name"),
        F.col("procurement_id").alias("raw_key"),
        F.lit("BAD_KEY").alias("error_code"),
        F.lit(BAD_KEY_MESSAGE).alias("error_message"),
        "raw_payload",
    )
    bad_inn = participants_raw.filter(~R.is_valid_inn(R.digits_only("participant_inn"))).select(
        "batch_id",
        F.lit("participants").alias("entity_name"),
        F.col("participant_inn").alias("raw_key"),
        F.lit("BAD_INN").alias("error_code"),
        F.lit(BAD_INN_MESSAGE).alias("error_message"),
        "raw_payload",
    )
    return bad_key.unionByName(bad_inn).distinct()


def _entity_keys(procurements_raw, participants_raw, contracts_raw, bids_raw) -> DataFrame:
    """(entity, batch_id, key) for every staging row; key NULL when blank or invalid."""
    inn = R.digits_only("participant_inn")
    parts = [
        procurements_raw.select(F.lit("procurements").alias("entity"), "batch_id",
                                R.blank_to_null("procurement_id").alias("key")),
        participants_raw.select(F.lit("participants").alias("entity"), "batch_id",
                                F.when(R.is_valid_inn(inn), inn).alias("key")),
        contracts_raw.select(F.lit("contracts").alias("entity"), "batch_id",
                             R.blank_to_null("contract_id").alias("key")),
        bids_raw.select(F.lit("bids").alias("entity"), "batch_id", R.blank_to_null("bid_id").alias("key")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_batch_audit(procurements_raw, participants_raw, contracts_raw, bids_raw) -> DataFrame:
    """Per entity and batch: rows received and rejected, keys carried, new and updated keys."""
    rows = _entity_keys(procurements_raw, participants_raw, contracts_raw, bids_raw)
    counts = rows.groupBy("entity", "batch_id").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(F.col("key").isNull()).alias("rows_rejected"),
    )
    pairs = rows.filter(F.col("key").isNotNull()).select("entity", "batch_id", "key").distinct()
    first = pairs.groupBy("entity", "key").agg(F.min("batch_id").alias("first_batch"))
    keyed = pairs.join(first, ["entity", "key"]).groupBy("entity", "batch_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("first_batch") == F.col("batch_id")).alias("new_keys"),
    )
    return counts.join(keyed, ["entity", "batch_id"], "left").select(
        "entity", "batch_id", "rows_received", "rows_rejected",
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
        (F.coalesce("keys", F.lit(0)) - F.coalesce("new_keys", F.lit(0))).cast("bigint").alias("updated_keys"),
    )


def duplicate_keys(procurements_raw, contracts_raw, bids_raw) -> DataFrame:
    """Keys carried by two or more staging rows, with rows, batches and distinct variants."""

    def one(df: DataFrame, entity: str, key: str) -> DataFrame:
        others = [c for c in df.columns if c != "batch_id"]
        return (
            df.withColumn("_k", R.blank_to_null(key))
            .filter(F.col("_k").isNotNull())
            .groupBy("_k")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("batch_id").alias("batches"),
                F.count_distinct(F.struct(*others)).alias("variants"),
            )
            .filter(F.col("rows") >= 2)
            .select(F.lit(entity).alias("entity"), F.col("_k").alias("key_value"), "rows", "batches", "variants")
        )

    return (
        one(procurements_raw, "procurements", "procurement_id")
        .unionByName(one(contracts_raw, "contracts", "contract_id"))
        .unionByName(one(bids_raw, "bids", "bid_id"))
    )


def orphan_contracts(contracts_raw: DataFrame, proc_keys: DataFrame) -> DataFrame:
    rows = contracts_raw.withColumn("_key", R.blank_to_null("contract_id")).filter(F.col("_key").isNotNull())
    latest = latest_per_key(rows, ["_key"], batch_order()).select(
        F.col("_key").alias("contract_id"), R.blank_to_null("procurement_id").alias("procurement_id"), "batch_id"
    )
    return latest.filter(F.col("procurement_id").isNotNull()).join(proc_keys, "procurement_id", "left_anti").select(
        "contract_id", "procurement_id", "batch_id"
    )


def distinct_participations(participants_raw: DataFrame) -> DataFrame:
    rows = participants_raw.select(
        R.blank_to_null("procurement_id").alias("procurement_id"),
        R.digits_only("participant_inn").alias("participant_inn"),
        R.blank_to_null("role").alias("role"),
        R.parse_money("final_price").alias("final_price"),
        "batch_id",
    ).filter(R.is_valid_inn("participant_inn") & F.col("procurement_id").isNotNull())
    return rows.groupBy("procurement_id", "participant_inn", "role", "final_price").agg(
        F.count(F.lit(1)).alias("copies"), F.min("batch_id").alias("first_batch_id")
    )


def quality_violations(
    procurements: DataFrame,
    bids: DataFrame,
    evidence_documents: DataFrame,
    corporate_links: DataFrame,
    execution_events: DataFrame,
) -> DataFrame:
    """One row per rule broken by a record. Reports only; nothing is changed."""

    def rule(df: DataFrame, name: str, entity: str, key: str, cond: Column) -> DataFrame:
        return df.filter(cond).select(
            F.lit(name).alias("rule"), F.lit(entity).alias("entity"), F.col(key).cast("string").alias("entity_key")
        )

    def bad_level(df: DataFrame, entity: str, key: str) -> DataFrame:
        lvl = F.col("evidence_level")
        return rule(df, "BAD_EVIDENCE_LEVEL", entity, key, lvl.isNotNull() & ~lvl.isin(R.EVIDENCE_LEVELS))

    parts = [
        rule(bids, "BID_INCOMPLETE", "bids", "bid_id", F.col("submitted_at").isNull() | F.col("price").isNull()),
        rule(procurements, "NMCK_INVALID", "procurements", "procurement_id",
             F.col("nmck").isNull() | (F.col("nmck") <= 0)),
        rule(procurements, "BAD_CUSTOMER_INN", "procurements", "procurement_id",
             F.col("customer_inn").isNotNull() & ~R.is_valid_inn("customer_inn")),
        rule(evidence_documents, "DOC_INCOMPLETE", "evidence_documents", "document_id",
             F.col("url").isNull() | F.col("downloaded_at").isNull() | F.col("sha256").isNull()),
        rule(corporate_links, "LINK_INCOMPLETE", "corporate_links", "link_id",
             F.col("link_type").isNull() | F.col("valid_from").isNull()
             | F.col("source_document_id").isNull() | F.col("evidence_level").isNull()),
        bad_level(evidence_documents, "evidence_documents", "document_id"),
        bad_level(corporate_links, "corporate_links", "link_id"),
        bad_level(execution_events, "execution_events", "event_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
