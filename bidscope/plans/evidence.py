"""Link, registry and evidence jobs, each a function of (spark, base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import links as L
from bidscope.operators.markets import co_bidding_pairs
from bidscope.plans.core import Core


def canonical_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return L.canonical_pair_counts(c.t.corporate_links, c.participations)


def links_as_of(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return L.links_as_of(c.t.corporate_links, c.participations, c.procurements)


def shared_attribute_links(spark: SparkSession, base: str) -> DataFrame:
    return L.shared_attribute_links(Core(spark, base).t.registry_extracts)


def customer_supplier_affiliation(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return L.customer_supplier_affiliation(c.contracts, c.t.corporate_links)


def technical_matches(spark: SparkSession, base: str) -> DataFrame:
    return L.technical_matches(Core(spark, base).t.platform_logs)


def session_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return L.session_overlaps(Core(spark, base).t.platform_logs)


def document_matches(spark: SparkSession, base: str) -> DataFrame:
    return L.document_matches(Core(spark, base).t.evidence_documents)


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    return L.duplicate_documents(Core(spark, base).t.evidence_documents)


def post_award_links(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return L.post_award_links(c.t.execution_events, c.contracts, c.participations)


def execution_summary(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return L.execution_summary(c.contracts, c.t.execution_events)


def registry_enrichment(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return L.registry_enrichment(c.participants, c.t.registry_extracts)


def participant_history(spark: SparkSession, base: str) -> DataFrame:
    return L.participant_history(Core(spark, base).t.registry_extracts)


def financial_trends(spark: SparkSession, base: str) -> DataFrame:
    return L.financial_trends(Core(spark, base).t.registry_extracts)


def source_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return L.source_conflicts(Core(spark, base).t.registry_extracts)


def affiliated_groups(spark: SparkSession, base: str) -> DataFrame:
    t = Core(spark, base).t
    return L.affiliated_groups(t.corporate_links, L.shared_attribute_links(t.registry_extracts))


def affiliation_view(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return L.affiliation_view(c.procurements, c.participations, c.contracts, c.participants, c.t.corporate_links,
                              L.technical_matches(c.t.platform_logs), c.t.evidence_documents)


def affiliation_view_extended(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    view = affiliation_view(spark, base)
    return L.affiliation_view_extended(view, co_bidding_pairs(c.participations), c.participations,
                                       c.t.execution_events, c.t.corporate_links, c.t.evidence_documents)


def address_relevance(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return L.address_relevance(c.contracts, c.procurements)


def address_aggregates(spark: SparkSession, base: str) -> DataFrame:
    return L.address_aggregates(Core(spark, base).contracts)
