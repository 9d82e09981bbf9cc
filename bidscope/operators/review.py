"""Review-oriented outputs: search unions, source reconciliation and a triage list.

None of these is a verdict. The triage list shows every indicator with its weight,
source and the innocent explanation a reviewer must rule out, and keeps strong
evidence (grades A-B) apart from weak (C-D) instead of adding them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions import rules as R
from bidscope.operators.synchrony import near_bid_pairs


SEARCH = ["source", "register", "law", "role", "query_text"]
# The source whose records are kept when others hold them too.
OFFICIAL_SOURCE = "register"


def search_hits(responses: DataFrame) -> DataFrame:
    """Every record of every answered search page, with its contract number or notice number."""
    hits = responses.filter(F.col("status") == "ok").select(
        "response_id", *SEARCH, "page", "fetched_at", F.posexplode("records").alias("position", "_r"))
    number, contracts = R.blank_to_null("_r.reg_number"), F.col("register") == "contracts"
    return hits.select(
        "response_id", "position", *SEARCH, "page", "fetched_at", number.alias("number"), F.when(contracts, number).alias("contract_id"),
        F.coalesce(R.blank_to_null("_r.procurement_id"), F.when(~contracts, number)).alias("procurement_id"), F.col("_r.subject").alias("subject"))


def union_searches(responses: DataFrame) -> DataFrame:
    """Every search hit, flagged as kept or excluded by procedure and by contract number.

    The official register's hit is kept before those of aggregators, then the earliest. Every
    other hit stays as a log line with the reason for its exclusion.
    """
    order = [F.col("source") != OFFICIAL_SOURCE, "source", "fetched_at", "response_id", "position"]

    def first(key: str) -> Column:
        # Hits without a key are no copies of each other and must not meet in one window partition.
        alone = F.concat_ws(":", F.lit("no key"), "response_id", "position")
        return F.row_number().over(Window.partitionBy(F.coalesce(key, alone)).orderBy(*order)) == 1

    flagged = search_hits(responses).drop("number").withColumn("kept_by_contract", first("contract_id")).withColumn(
        "kept_by_procedure", first("procurement_id"))
    reason = F.when(F.coalesce("contract_id", "procurement_id").isNull(), "no number").when(
        ~F.col("kept_by_contract"), "duplicate contract number").when(~F.col("kept_by_procedure"), "duplicate procedure")
    return flagged.withColumn("exclusion_reason", reason)


def completeness_reconciliation(responses: DataFrame) -> DataFrame:
    """Distinct numbers that each source delivered against the totals it claims, by register, law and role.

    A search's claim is the largest total that any of its pages states. ``found_in_searches`` counts
    distinct numbers search by search, as the claims do; ``distinct_numbers`` counts each number once.
    Sources are never added together. ``missing_pages`` were never answered.
    """
    answered = F.col("status") == "ok"
    searches = responses.groupBy(*SEARCH).agg(
        F.max("records_total").alias("claimed"),
        F.greatest(F.max("pages_total") - F.count_distinct(F.when(answered, F.col("page"))), F.lit(0)).alias("missing"))
    group = SEARCH[:-1]
    claims = searches.groupBy(*group).agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("claimed").isNull()).alias("searches_without_claim"),
        F.sum("claimed").alias("claimed_total"), F.sum("missing").alias("missing_pages"))
    per_search = search_hits(responses).filter(F.col("number").isNotNull()).select(*SEARCH, "number").distinct()
    found = per_search.groupBy(*group).agg(
        F.count(F.lit(1)).alias("found_in_searches"), F.count_distinct("number").alias("distinct_numbers"))
    same = [claims[c].eqNullSafe(found[c]) for c in group]
    return claims.join(found, same, "left").select(
        *[claims[c] for c in group], "searches", "searches_without_claim", "claimed_total",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("found_in_searches", "distinct_numbers", "missing_pages")])


def _grade(c: Column) -> Column:
    g = F.upper(F.trim(c))
    return F.when(g.isin(R.EVIDENCE_LEVELS), g).otherwise("D")


# Indicator weights and the alternative explanation a reviewer must exclude.
INDICATOR_RULES = {
    "corporate_link": (3.0, "links in registers may be outdated or describe a lawful group"),
    "same_certificate": (3.0, "a shared accountant or outsourced bidding agent"),
    "same_device": (2.0, "a shared office or outsourced bidding agent"),
    "same_ip": (1.0, "a shared gateway, provider or coworking network"),
    "same_subnet": (0.5, "one provider serves many firms"),
    "document_match": (2.0, "common templates or the buyer's own forms"),
    "close_bids": (1.0, "bidding robots and deadline rushes produce close bids by chance"),
}


def review_priority(links_on_day: DataFrame, technical: DataFrame, documents: DataFrame,
                    close_bids: DataFrame) -> DataFrame:
    """Triage list per procurement and bidder pair, separately for evidence A-B and C-D.

    Inputs are pair indicator tables keyed by (procurement_id, inn_a, inn_b):
    ``links_on_day`` (links_as_of), ``technical`` (technical_matches), ``documents``
    (document_matches) and ``close_bids`` (pairs with at least three bids within 5 s).
    """
    def ind(df: DataFrame, name: Column, source: Column, grade: Column) -> DataFrame:
        return df.select("procurement_id", "inn_a", "inn_b", name.alias("indicator"), source.alias("source"),
                         grade.alias("grade"))

    marker_name = F.concat(F.lit("same_"), F.when(F.col("marker") == "certificate", "certificate")
                           .otherwise(F.col("marker")))
    parts = [
        ind(links_on_day, F.lit("corporate_link"), F.concat_ws(":", F.lit("link"), "link_id"),
            _grade(F.col("evidence_level"))),
        ind(technical, marker_name, F.concat_ws(":", F.lit("platform log"), "marker", "value"), F.lit("B")),
        ind(documents, F.lit("document_match"), F.lit("bid documents"), F.lit("C")),
        ind(close_bids, F.lit("close_bids"), F.lit("bid log"), F.lit("C")),
    ]
    all_ind = parts[0]
    for p in parts[1:]:
        all_ind = all_ind.unionByName(p)
    rules = all_ind.sparkSession.createDataFrame(
        [(k, w, e) for k, (w, e) in INDICATOR_RULES.items()], "indicator string, weight double, alternative string")
    scored = all_ind.join(F.broadcast(rules), "indicator").withColumn(
        "evidence_class", F.when(F.col("grade").isin("A", "B"), "A-B").otherwise("C-D"))
    per = scored.groupBy("procurement_id", "inn_a", "inn_b", "evidence_class", "indicator", "weight",
                         "alternative").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    out = per.groupBy("procurement_id", "inn_a", "inn_b", "evidence_class").agg(
        F.sum("weight").alias("score"),
        F.array_sort(F.collect_list(F.struct("indicator", "weight", "sources", "alternative"))).alias("indicators"),
    )
    return out


def close_bid_pairs(events: DataFrame, delta: float = 5, min_pairs: int = 3) -> DataFrame:
    """Bidder pairs of a procurement with at least ``min_pairs`` bid pairs within ``delta`` seconds."""
    return near_bid_pairs(events, delta).groupBy(
        "procurement_id", F.least("inn_a", "inn_b").alias("inn_a"), F.greatest("inn_a", "inn_b").alias("inn_b")).agg(
        F.count(F.lit(1)).alias("close_pairs")).filter(F.col("close_pairs") >= min_pairs)
