"""Registers that gather what is known about a supplier, a contract, an address or a pair of rivals.

Each source is reduced to one row per key before it is joined, so no join multiplies rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions import rules as R
from bidscope.operators.links import TARGET_STREET_ALIASES, address_relevance, distinct_events, mentions_street
from bidscope.operators.prices import reduction_pct

# Lower-cased contract states in the exports: performed, and ended early.
EXECUTED = ["исполнен"]
TERMINATED = ["расторгнут", "исполнение прекращено"]


def _money_or_zero(amount: Column) -> Column:
    return F.coalesce(amount.cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))


def _money_sum(amount: Column) -> Column:
    return _money_or_zero(F.sum(amount))


def rival_transfers(events: DataFrame, contracts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Co-bidders that pay or subcontract to each other, or that hire the same third firm.

    ``pairs`` are the co-bidding pairs. Shared subcontractors are looked up for these pairs only:
    a subcontractor of the whole market would otherwise pair all its clients.
    """
    suppliers = contracts.filter(F.col("supplier_inn").isNotNull()).select("contract_id", F.col("supplier_inn").alias("payer"))
    transfers = distinct_events(events).withColumn("payee", R.blank_to_null("counterparty_inn")).filter(
        F.col("event_type").isin("payment", "subcontract") & F.col("payee").isNotNull()).join(suppliers, "contract_id").filter(
        F.col("payer") != F.col("payee"))
    forward = F.col("payer") < F.col("payee")
    direct = transfers.groupBy(F.least("payer", "payee").alias("inn_a"), F.greatest("payer", "payee").alias("inn_b")).agg(
        _money_sum(F.when(forward, F.col("amount"))).alias("amount_a_to_b"),
        _money_sum(F.when(~forward, F.col("amount"))).alias("amount_b_to_a"),
        (F.max(forward) & F.max(~forward)).alias("mutual"))
    hired = transfers.filter(F.col("event_type") == "subcontract").select("payer", "payee").distinct()
    a, b = hired.withColumnRenamed("payer", "inn_a"), hired.withColumnRenamed("payer", "inn_b")
    shared = pairs.select("inn_a", "inn_b").join(a, "inn_a").join(b, ["inn_b", "payee"]).groupBy("inn_a", "inn_b").agg(
        F.count(F.lit(1)).alias("shared_subcontractors"))
    found = direct.join(shared, ["inn_a", "inn_b"], "full").filter(F.col("mutual") | F.col("shared_subcontractors").isNotNull())
    return found.join(pairs.select("inn_a", "inn_b", "shared_procedures"), ["inn_a", "inn_b"]).select(
        "inn_a", "inn_b", "shared_procedures", _money_or_zero(F.col("amount_a_to_b")).alias("amount_a_to_b"),
        _money_or_zero(F.col("amount_b_to_a")).alias("amount_b_to_a"), F.coalesce("mutual", F.lit(False)).alias("mutual"),
        F.coalesce("shared_subcontractors", F.lit(0)).cast("bigint").alias("shared_subcontractors"))


def evidence_coverage(contracts: DataFrame, participations: DataFrame, bids: DataFrame, documents: DataFrame,
                      events: DataFrame) -> DataFrame:
    """Which kinds of primary evidence each contract has, and which are missing."""
    complete = documents.filter(F.col("url").isNotNull() & F.col("downloaded_at").isNotNull() & F.col("sha256").isNotNull())
    priced = bids.filter(F.col("submitted_at").isNotNull() & F.col("price").isNotNull())

    def keys(rows: DataFrame, column: str, key: str, flag: str) -> DataFrame:
        return rows.select(F.trim(column).alias(key)).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))

    sources = [
        keys(participations, "procurement_id", "procurement_id", "has_participants"),
        keys(priced, "procurement_id", "procurement_id", "has_bids"),
        keys(complete, "entity_id", "procurement_id", "_procedure_documents"),
        keys(complete, "entity_id", "contract_id", "_contract_documents"),
        keys(events, "contract_id", "contract_id", "has_execution"),
    ]
    rows = contracts.select("contract_id", "procurement_id", "supplier_inn")
    for source in sources:
        rows = rows.join(source, source.columns[0], "left")
    present = {
        "notice": F.col("procurement_id").isNotNull(),
        "participants": F.col("has_participants").isNotNull(),
        "bids": F.col("has_bids").isNotNull(),
        "documents": F.col("_procedure_documents").isNotNull() | F.col("_contract_documents").isNotNull(),
        "execution": F.col("has_execution").isNotNull(),
    }
    missing = F.array_compact(F.array(*[F.when(~there, F.lit(name)) for name, there in present.items()]))
    return rows.select("contract_id", "procurement_id", "supplier_inn",
                       *[there.alias(f"has_{name}") for name, there in present.items()], missing.alias("missing"))


def supplier_profile(participants: DataFrame, participations: DataFrame, metrics: DataFrame, contracts: DataFrame,
                     execution: DataFrame, registry: DataFrame) -> DataFrame:
    """One card per supplier; firms that never bid or won stay in the list with zeros.

    ``metrics``, ``execution`` and ``registry`` are the price metrics, the execution summary and
    the registry enrichment.
    """
    bidding = participations.groupBy("participant_inn").agg(
        F.count(F.lit(1)).alias("procedures"), F.count_if(F.col("rank") == 1).alias("wins"))
    reductions = metrics.groupBy("participant_inn").agg(F.avg("reduction_pct").alias("mean_reduction_pct"))
    status = F.lower("status")
    held = contracts.filter(F.col("supplier_inn").isNotNull()).join(execution.select("contract_id", "penalties"), "contract_id", "left")
    per_customer = held.groupBy(F.col("supplier_inn").alias("participant_inn"), "customer_inn").agg(
        F.count(F.lit(1)).alias("n"), _money_sum(F.col("contract_price")).alias("value"),
        F.count_if(status.isin(EXECUTED)).alias("executed"), F.count_if(status.isin(TERMINATED)).alias("terminated"),
        F.sum("penalties").alias("penalties"))
    trade = per_customer.groupBy("participant_inn").agg(
        F.sum("n").alias("contracts"), _money_sum(F.col("value")).alias("contract_value"),
        F.count("customer_inn").alias("customers"), F.sum("executed").alias("executed"), F.sum("terminated").alias("terminated"),
        F.max("value").alias("_largest"), F.sum("penalties").alias("penalties"))
    cards = participants.select("participant_inn")
    for part in (bidding, reductions, trade, registry.select("participant_inn", "debarred")):
        cards = cards.join(part, "participant_inn", "left")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return cards.select(
        "participant_inn", count("procedures"), count("wins"), "mean_reduction_pct", count("contracts"),
        _money_or_zero(F.col("contract_value")).alias("contract_value"), count("customers"), count("executed"), count("terminated"),
        F.try_divide(F.col("_largest").cast("double"), F.col("contract_value").cast("double")).alias("largest_customer_share"),
        count("penalties"), F.coalesce("debarred", F.lit(False)).alias("debarred"))


# Address match kinds as the register words them.
MATCH_WORDING = {"execution_address": "место исполнения", "subject": "название"}


def address_register(contracts: DataFrame, procurements: DataFrame, participants: DataFrame, participations: DataFrame,
                     events: DataFrame, documents: DataFrame, aliases: list[str] = TARGET_STREET_ALIASES) -> DataFrame:
    """Contracts and uncontracted notices of a target street as one flat table of 26 columns."""
    matches = address_relevance(contracts, procurements, aliases).select("contract_id", "match_type")
    wording = F.create_map(*[F.lit(text) for pair in MATCH_WORDING.items() for text in pair])
    held = matches.join(contracts.select("contract_id", "procurement_id", "customer_inn", "supplier_inn", "execution_address",
                                         F.col("status").alias("contract_status")), "contract_id").select(
        F.lit("contract").alias("record_type"), "*", wording[F.col("match_type")].alias("address_match_type"))
    let = contracts.filter(F.col("procurement_id").isNotNull()).select("procurement_id").distinct()
    notices = procurements.filter(mentions_street(F.col("subject"), aliases)).join(let, "procurement_id", "left_anti").select(
        F.lit("procurement").alias("record_type"), "procurement_id", "customer_inn", F.lit(MATCH_WORDING["subject"]).alias("address_match_type"))
    rows = held.drop("match_type").unionByName(notices, allowMissingColumns=True)

    ended = distinct_events(events).filter(F.col("event_type").isin("termination", "unilateral_refusal")).select(
        "contract_id").filter(F.col("contract_id").isNotNull()).distinct().withColumn("_ended", F.lit(True))
    latest = F.max_by(F.struct("url", "downloaded_at", "sha256"), F.struct("downloaded_at", "document_id"))
    filed = documents.groupBy(F.trim("entity_id").alias("contract_id")).agg(latest.alias("_document"))
    notice_columns = ["ikz", "published_at", "law", "customer_name", "subject", "okpd2", "nmck"]
    prices = participations.select("procurement_id", F.col("participant_inn").alias("supplier_inn"), "final_price")
    names = participants.select(F.col("participant_inn").alias("supplier_inn"), F.col("participant_name").alias("supplier_name"))
    full = rows.join(procurements.select("procurement_id", *notice_columns), "procurement_id", "left").join(
        names, "supplier_inn", "left").join(prices, ["procurement_id", "supplier_inn"], "left").join(
        ended, "contract_id", "left").join(filed, "contract_id", "left")
    unknown = F.lit(None).cast("string")
    return full.select(
        "record_type", "procurement_id", "contract_id", "ikz", "published_at", "law", "customer_name", "customer_inn",
        "supplier_name", "supplier_inn", "subject", "okpd2", unknown.alias("ktru"), "nmck", "final_price",
        reduction_pct().alias("price_reduction_pct"), "execution_address", "address_match_type",
        unknown.alias("procurement_status"), "contract_status",
        F.when(F.col("record_type") == "contract", F.col("_ended").isNotNull()).alias("termination"),
        F.col("_document.url").alias("document_url"), unknown.alias("source_query"),
        F.col("_document.downloaded_at").alias("downloaded_at"), F.col("_document.sha256").alias("sha256"), unknown.alias("notes"))


# Per indicator: source table, threshold, how it is measured, and an innocent explanation.
INDICATORS = {
    "ip": ("platform_logs", 1.0, "number of IP addresses that both bidders used in the procedure",
           "a shared office building, provider gateway or tender agent"),
    "subnet": ("platform_logs", 1.0, "number of /24 subnets that both bidders used in the procedure",
               "customers of one provider in one district"),
    "device": ("platform_logs", 1.0, "number of device ids that both bidders used in the procedure",
               "a shared tender agent or a public workplace"),
    "certificate": ("platform_logs", 1.0, "number of signing certificates that both bidders used in the procedure",
                    "one authorised representative who acts for both firms"),
    "file_hash": ("evidence_documents", 1.0, "both bidders filed a document with the same SHA-256",
                  "an official form or the customer's own template, filed unchanged"),
    "file_author": ("evidence_documents", 1.0, "documents of both bidders name the same author",
                    "a default user name or the author of a public template"),
    "file_fragments": ("evidence_documents", 0.5, "Jaccard similarity of the text fragments of both bidders' documents",
                       "wording taken over from the tender documents"),
    "near_bids": ("bids_raw", 1.0, "number of bid pairs of the two bidders at most 5 seconds apart",
                  "automatic bidding, or many bids shortly before the end"),
}
NOT_ASSESSED = "не оценено"


def technical_indicators(matches: DataFrame, documents: DataFrame, near_bids: DataFrame) -> DataFrame:
    """Every indicator of every pair of bidders, side by side and never merged into a score.

    ``matches`` are the technical matches, ``documents`` the document matches and ``near_bids``
    the bid pairs that stand close in time.
    """
    pair = [F.col("procurement_id"), F.least("inn_a", "inn_b").alias("subject_a_inn"), F.greatest("inn_a", "inn_b").alias("subject_b_inn")]
    one = F.lit(1.0)
    kinds = F.array_compact(F.array(*[
        F.when(found, F.struct(F.lit(kind).alias("indicator_type"), value.alias("value"))) for kind, found, value in [
            ("file_hash", F.col("same_hash"), one), ("file_author", F.col("same_author"), one),
            ("file_fragments", F.col("fragment_jaccard") >= INDICATORS["file_fragments"][1], F.col("fragment_jaccard"))]]))
    counted = [matches.select(*pair, F.col("marker").alias("indicator_type")), near_bids.select(*pair, F.lit("near_bids").alias("indicator_type"))]
    counts = [rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("value")) for rows in counted]
    found = reduce(DataFrame.unionByName, [*counts, documents.select(*pair, F.inline(kinds))])
    terms = F.create_map(*[part for kind, (source, threshold, method, innocent) in INDICATORS.items() for part in (
        F.lit(kind), F.struct(F.lit(threshold).alias("threshold"), F.lit(source).alias("source"), F.lit(method).alias("method"),
                              F.lit(innocent).alias("alternative_explanation")))])[F.col("indicator_type")]
    return found.withColumn("_terms", terms).select(
        "procurement_id", "subject_a_inn", "subject_b_inn", "indicator_type", "value", "_terms.*", F.lit(NOT_ASSESSED).alias("status"))
