"""Review jobs: register search union, source reconciliation and the triage list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import links as L
from bidscope.operators import review as V
from bidscope.operators import synchrony as Y
from bidscope.plans.core import Core


def union_searches(spark: SparkSession, base: str) -> DataFrame:
    return V.union_searches(Core(spark, base).t.search_responses)


def completeness_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return V.completeness_reconciliation(Core(spark, base).t.search_responses)


def review_priority(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    t = c.t
    return V.review_priority(
        L.links_as_of(t.corporate_links, c.participations, c.procurements),
        L.technical_matches(t.platform_logs),
        L.document_matches(t.evidence_documents),
        V.close_bid_pairs(Y.clean_bid_events(c.bids)),
    )
