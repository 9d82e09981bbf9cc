"""Jobs for the registers that reviewers take over, each a function of (spark, base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import chains
from bidscope.operators import directors
from bidscope.operators import dossiers as D
from bidscope.operators import links as L
from bidscope.operators.markets import co_bidding_pairs
from bidscope.operators.prices import price_metrics
from bidscope.operators.synchrony import clean_bid_events, near_bid_pairs
from bidscope.plans import reports
from bidscope.plans.core import Core


def rival_transfers(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return D.rival_transfers(c.t.execution_events, c.contracts, co_bidding_pairs(c.participations))


def evidence_coverage(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return D.evidence_coverage(c.contracts, c.participations, c.bids, c.t.evidence_documents, c.t.execution_events)


def supplier_profile(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return D.supplier_profile(c.participants, c.participations, price_metrics(c.participations, c.procurements), c.contracts,
                              L.execution_summary(c.contracts, c.t.execution_events),
                              L.registry_enrichment(c.participants, c.t.registry_extracts))


def address_register(spark: SparkSession, base: str) -> DataFrame:
    """The register, also written as CSV for hand-over."""
    c = Core(spark, base)
    register = D.address_register(c.contracts, c.procurements, c.participants, c.participations, c.t.execution_events,
                                  c.t.evidence_documents)
    return reports.publish(spark, base, "address_register", register, reports.write_csv)


def technical_indicators(spark: SparkSession, base: str) -> DataFrame:
    """The indicators, also written as a table of their own."""
    c = Core(spark, base)
    found = D.technical_indicators(L.technical_matches(c.t.platform_logs), L.document_matches(c.t.evidence_documents),
                                   near_bid_pairs(clean_bid_events(c.bids)))
    return reports.publish(spark, base, "technical_indicators", found, reports.write_table)


def payment_chains(spark: SparkSession, base: str) -> DataFrame:
    """Money that leaves a contract's winner and reaches a rival, or the winner again, through other firms."""
    c = Core(spark, base)
    return chains.payment_chains(c.t.execution_events, c.contracts, c.participations)


def director_moves(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return directors.director_moves(c.t.registry_extracts, c.participations)
