"""Corporate, registry, technical and document links between bidders and buyers.

Design rules used throughout:

* a link is keyed by its canonical pair (the two trimmed INNs sorted), so A-B and
  B-A meet in one equi-join key;
* "do these two linked firms bid together?" starts from the links and joins
  participations on both endpoints; co-bidder pairs are never enumerated for it;
* counts attached to a wide view are pre-aggregated to the view's key before the
  join, so nothing fans out;
* pair outputs that are the result itself (shared markers, overlapping sessions)
  are equi-joins on the procurement plus the marker, never cartesian products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions import rules as R
from bidscope.operators.graph import connected_components
from bidscope.operators.prices import reduction_pct
from bidscope.operators.similar_sets import can_reach, in_prefix, rare_first

# Register status marking a debarred (unreliable) supplier.
DEBARRED_STATUS = "недобросовестный поставщик"


def canonical_links(links: DataFrame) -> DataFrame:
    """Links with trimmed endpoints sorted into (inn_a, inn_b); rows missing an endpoint dropped."""
    a = R.blank_to_null("subject_a_inn")
    b = R.blank_to_null("subject_b_inn")
    x = links.withColumn("_a", a).withColumn("_b", b).filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    return x.withColumn("inn_a", F.least("_a", "_b")).withColumn("inn_b", F.greatest("_a", "_b")).drop("_a", "_b")


def shared_procedures(pairs: DataFrame, participations: DataFrame) -> DataFrame:
    """(inn_a, inn_b, procurement_id) where both firms of a pair have a participation."""
    pa = participations.select(F.col("participant_inn").alias("inn_a"), "procurement_id")
    pb = participations.select(F.col("participant_inn").alias("inn_b"), "procurement_id")
    return pairs.filter(F.col("inn_a") != F.col("inn_b")).join(pa, "inn_a").join(pb, ["inn_b", "procurement_id"])


def canonical_pair_counts(links: DataFrame, participations: DataFrame) -> DataFrame:
    c = canonical_links(links)
    per_pair = c.groupBy("inn_a", "inn_b").agg(
        F.count_distinct("link_id").alias("links"),
        F.array_sort(F.collect_set("link_type")).alias("link_types"),
    )
    shared = shared_procedures(per_pair.select("inn_a", "inn_b"), participations).groupBy("inn_a", "inn_b").agg(
        F.count_distinct("procurement_id").alias("shared_procedures")
    )
    out = per_pair.join(shared, ["inn_a", "inn_b"], "left")
    return out.select(
        F.concat_ws("__", "inn_a", "inn_b").alias("pair_key"), "inn_a", "inn_b", "links", "link_types",
        F.coalesce("shared_procedures", F.lit(0)).cast("bigint").alias("shared_procedures"),
    )


def links_as_of(links: DataFrame, participations: DataFrame, procurements: DataFrame) -> DataFrame:
    """Links between two bidders of one procedure valid on its publication day (bounds inclusive)."""
    c = canonical_links(links).filter(F.col("inn_a") != F.col("inn_b"))
    both = shared_procedures(c.select("inn_a", "inn_b", "link_id", "link_type", "evidence_level", "valid_from",
                                      "valid_to"), participations)
    day = procurements.filter(F.col("published_at").isNotNull()).select(
        "procurement_id", F.to_date("published_at").alias("_day")
    )
    j = both.join(day, "procurement_id")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_day"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_day"))
    )
    return j.filter(valid).select("procurement_id", "inn_a", "inn_b", "link_id", "link_type",
                                  "evidence_level").distinct()


def customer_supplier_affiliation(contracts: DataFrame, links: DataFrame) -> DataFrame:
    c = contracts.filter(
        F.col("customer_inn").isNotNull() & F.col("supplier_inn").isNotNull()
        & (F.col("customer_inn") != F.col("supplier_inn"))
    ).select("contract_id", "customer_inn", "supplier_inn",
             F.least("customer_inn", "supplier_inn").alias("inn_a"),
             F.greatest("customer_inn", "supplier_inn").alias("inn_b"))
    lk = canonical_links(links).select("inn_a", "inn_b", "link_id", "link_type", "source_document_id")
    j = c.join(lk, ["inn_a", "inn_b"])
    out = j.groupBy("contract_id", "customer_inn", "supplier_inn").agg(
        F.count_distinct("link_id").alias("links"),
        F.count_distinct("source_document_id").alias("sources"),
        F.array_sort(F.collect_set("link_type")).alias("link_types"),
    )
    return out.select("contract_id", "customer_inn", "supplier_inn", "links", "sources",
                      (F.col("sources") >= 2).alias("confirmed"), "link_types")


def _markers(logs: DataFrame) -> DataFrame:
    ip = F.col("ip_address")
    subnet = F.when(ip.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\z"),
                    F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24")))
    values = F.array(
        F.struct(F.lit("ip").alias("marker"), ip.alias("value")),
        F.struct(F.lit("subnet").alias("marker"), subnet.alias("value")),
        F.struct(F.lit("device").alias("marker"), F.col("device_id").alias("value")),
        F.struct(F.lit("certificate").alias("marker"), F.col("cert_serial").alias("value")),
    )
    return logs.dropDuplicates(["log_id"]).select(
        "procurement_id", "participant_inn", F.inline(values)
    ).filter(F.col("value").isNotNull())


def technical_matches(logs: DataFrame) -> DataFrame:
    """Co-bidders sharing an IP, /24 subnet, device or certificate in one procedure."""
    held = _markers(logs).groupBy("procurement_id", "marker", "value", "participant_inn").agg(
        F.count(F.lit(1)).alias("_n")
    )
    a = held.alias("a")
    b = held.alias("b")
    j = a.join(b, (F.col("a.procurement_id") == F.col("b.procurement_id")) & (F.col("a.marker") == F.col("b.marker"))
               & (F.col("a.value") == F.col("b.value")) & (F.col("a.participant_inn") < F.col("b.participant_inn")))
    return j.select(
        F.col("a.procurement_id").alias("procurement_id"), F.col("a.participant_inn").alias("inn_a"),
        F.col("b.participant_inn").alias("inn_b"), F.col("a.marker").alias("marker"), F.col("a.value").alias("value"),
        (F.col("a._n") + F.col("b._n")).alias("events"),
    )


def session_overlaps(logs: DataFrame) -> DataFrame:
    s = logs.groupBy("procurement_id", "participant_inn", "session_id").agg(
        F.min("event_at").alias("_start"), F.max("event_at").alias("_end")
    )
    a = s.alias("a")
    b = s.alias("b")
    j = a.join(b, (F.col("a.procurement_id") == F.col("b.procurement_id"))
               & (F.col("a.participant_inn") < F.col("b.participant_inn"))
               & (F.col("a._start") <= F.col("b._end")) & (F.col("b._start") <= F.col("a._end")))
    overlap = F.unix_micros(F.least("a._end", "b._end")) - F.unix_micros(F.greatest("a._start", "b._start"))
    return j.select(
        F.col("a.procurement_id").alias("procurement_id"), F.col("a.participant_inn").alias("inn_a"),
        F.col("a.session_id").alias("session_a"), F.col("b.participant_inn").alias("inn_b"),
        F.col("b.session_id").alias("session_b"), (overlap / 1_000_000).alias("overlap_seconds"),
    )


def document_matches(documents: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    d = documents.filter((F.col("entity_type") == "participation") & F.col("participant_inn").isNotNull())
    d = d.withColumn("procurement_id", F.trim(F.substring_index("entity_id", ":", 1)))
    per = d.groupBy("procurement_id", "participant_inn").agg(
        F.collect_set("sha256").alias("_h"),
        F.collect_set(F.lower(F.trim("file_author"))).alias("_au"),
        F.array_distinct(F.flatten(F.collect_list(F.coalesce("fragment_hashes", F.array().cast("array<string>")))))
        .alias("_fr"),
    )
    # Bidders meet only through a common hash or author, or through their rarest fragments.
    bidder = ["procurement_id", "participant_inn"]
    fragments = rare_first(per.select(*bidder, F.explode("_fr").alias("element")), bidder, ["procurement_id", "element"]).filter(
        in_prefix(min_jaccard))
    met = None
    for index, close in ((per.select(*bidder, F.explode("_h").alias("element")), F.lit(True)),
                         (per.select(*bidder, F.explode("_au").alias("element")), F.lit(True)),
                         (fragments, can_reach(min_jaccard, "a", "b"))):
        pairs = index.alias("a").join(index.alias("b"), (F.col("a.procurement_id") == F.col("b.procurement_id"))
                                      & (F.col("a.element") == F.col("b.element"))
                                      & (F.col("a.participant_inn") < F.col("b.participant_inn")) & close).select(
            "a.procurement_id", F.col("a.participant_inn").alias("inn_a"), F.col("b.participant_inn").alias("inn_b"))
        met = pairs if met is None else met.unionByName(pairs)
    j = met.distinct().alias("m").join(per.alias("a"), (F.col("m.procurement_id") == F.col("a.procurement_id"))
                                       & (F.col("m.inn_a") == F.col("a.participant_inn"))).join(
        per.alias("b"), (F.col("m.procurement_id") == F.col("b.procurement_id")) & (F.col("m.inn_b") == F.col("b.participant_inn")))
    union = F.size(F.array_union("a._fr", "b._fr"))
    out = j.select(
        F.col("a.procurement_id").alias("procurement_id"), F.col("a.participant_inn").alias("inn_a"),
        F.col("b.participant_inn").alias("inn_b"),
        F.arrays_overlap("a._h", "b._h").alias("same_hash"),
        F.arrays_overlap("a._au", "b._au").alias("same_author"),
        F.try_divide(F.size(F.array_intersect("a._fr", "b._fr")), union).alias("fragment_jaccard"),
    ).withColumn("same_hash", F.coalesce("same_hash", F.lit(False))).withColumn(
        "same_author", F.coalesce("same_author", F.lit(False)))
    return out.filter(F.col("same_hash") | F.col("same_author")
                      | F.coalesce(F.col("fragment_jaccard") >= min_jaccard, F.lit(False)))


def duplicate_documents(documents: DataFrame) -> DataFrame:
    d = documents.filter(F.col("sha256").isNotNull()).withColumn("_sha", F.lower(F.trim("sha256")))
    out = d.groupBy("_sha").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(F.trim("entity_id")).alias("entities"),
        F.array_sort(F.collect_list("document_id")).alias("document_ids"),
        F.array_sort(F.collect_set("evidence_level")).alias("levels"),
    )
    return out.filter(F.col("documents") >= 2).select(F.col("_sha").alias("sha256"), "documents", "entities",
                                                      "document_ids", "levels")


def distinct_events(events: DataFrame) -> DataFrame:
    """Execution events with copies removed and contract ids trimmed."""
    return events.dropDuplicates(["event_id"]).withColumn("contract_id", F.trim("contract_id")).withColumn(
        "event_type", F.lower("event_type")
    )


def post_award_links(events: DataFrame, contracts: DataFrame, participations: DataFrame) -> DataFrame:
    e = distinct_events(events).withColumn("counterparty_inn", R.blank_to_null("counterparty_inn")).filter(
        F.col("counterparty_inn").isNotNull()
    )
    c = contracts.select("contract_id", "procurement_id", "supplier_inn")
    j = e.join(c, "contract_id")
    p = participations.select("procurement_id", F.col("participant_inn").alias("counterparty_inn"),
                              F.col("rank").alias("_rank"), F.lit(True).alias("_bid"))
    j = j.join(p, ["procurement_id", "counterparty_inn"], "left")
    role = F.when(F.col("_bid").isNull(), "other").when(F.col("_rank") == 1, "co-bidder winner").otherwise(
        "losing bidder")
    return j.select("event_id", "contract_id", "procurement_id", "supplier_inn", "counterparty_inn", "event_type",
                    "amount", role.alias("counterparty_role"))


def execution_summary(contracts: DataFrame, events: DataFrame) -> DataFrame:
    e = distinct_events(events)
    t = F.col("event_type")
    per = e.groupBy("contract_id").agg(
        F.count_if(t == "amendment").alias("amendments"),
        F.count_if(t == "payment").alias("payments"),
        F.sum(F.when(t == "payment", F.col("amount"))).alias("_paid"),
        F.count_if(t == "penalty").alias("penalties"),
        F.sum(F.when(t == "penalty", F.col("amount"))).alias("_pen"),
        F.count_if(t == "termination").alias("terminations"),
        F.count_if(t == "unilateral_refusal").alias("refusals"),
        F.count_if(t == "subcontract").alias("subcontracts"),
        F.max("event_date").alias("last_event_date"),
    )
    j = contracts.select("contract_id", "contract_price").join(per, "contract_id", "left")
    zero = F.lit(0).cast("bigint")
    paid = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(28,2)")
    return j.select(
        "contract_id", "contract_price",
        F.coalesce("amendments", zero).alias("amendments"), F.coalesce("payments", zero).alias("payments"),
        paid.alias("paid_amount"), F.coalesce("penalties", zero).alias("penalties"),
        F.coalesce(F.col("_pen"), F.lit(0)).cast("decimal(28,2)").alias("penalty_amount"),
        F.coalesce("terminations", zero).alias("terminations"), F.coalesce("refusals", zero).alias("refusals"),
        F.coalesce("subcontracts", zero).alias("subcontracts"), "last_event_date",
        F.try_divide(paid.cast("double"), F.col("contract_price").cast("double")).alias("paid_share"),
    )


def _latest_extract(extracts: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("extract_date").desc(), F.col("extract_id").desc())
    return extracts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def _extracts(extracts: DataFrame) -> DataFrame:
    """Registry extracts with copies removed and the INN trimmed."""
    return extracts.dropDuplicates(["extract_id"]).withColumn("inn", F.trim("inn"))


def registry_enrichment(participants: DataFrame, extracts: DataFrame) -> DataFrame:
    e = _extracts(extracts)
    counts = e.groupBy("inn").agg(
        F.count_distinct("extract_id").alias("_n"),
        F.max(F.coalesce(F.col("status") == DEBARRED_STATUS, F.lit(False))).alias("_deb"),
    )
    latest = _latest_extract(e, ["inn"]).select("inn", F.col("extract_date").alias("latest_date"), "status",
                                                "director_name", "revenue")
    p = participants.select(F.col("participant_inn").alias("inn"))
    j = p.join(counts, "inn", "left").join(latest, "inn", "left")
    return j.select(
        F.col("inn").alias("participant_inn"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("extracts"),
        "latest_date", "status", "director_name", "revenue",
        F.coalesce("_deb", F.lit(False)).alias("debarred"),
    )


def participant_history(extracts: DataFrame) -> DataFrame:
    e = _extracts(extracts)
    w = Window.partitionBy("inn").orderBy("extract_date", "extract_id")
    carried = F.last("director_name", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    x = e.withColumn("_dir", carried).withColumn("_nk", F.lower(F.trim("full_name"))).withColumn(
        "_dk", F.lower(F.trim("_dir")))
    x = x.withColumn("_pn", F.lag("_nk").over(w)).withColumn("_pd", F.lag("_dk").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)
    opens = x.filter(F.col("_first") | ~F.col("_nk").eqNullSafe(F.col("_pn")) | ~F.col("_dk").eqNullSafe(F.col("_pd")))
    w2 = Window.partitionBy("inn").orderBy("extract_date", "extract_id")
    nxt = F.lead("extract_date").over(w2)
    return opens.select(
        "inn", F.col("extract_date").alias("valid_from"), F.date_sub(nxt, 1).alias("valid_to"),
        "full_name", F.col("_dir").alias("director_name"), "source",
    )


def financial_trends(extracts: DataFrame) -> DataFrame:
    e = _extracts(extracts).filter(F.col("report_year").isNotNull())
    y = _latest_extract(e, ["inn", "report_year"]).select("inn", "report_year", "revenue", "net_profit")
    w = Window.partitionBy("inn").orderBy("report_year")
    prev_year = F.lag("report_year").over(w)
    prev_rev = F.lag("revenue").over(w)
    peak = F.max("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
    rev = F.col("revenue").cast("double")
    x = y.withColumn("_r", F.when(prev_year == F.col("report_year") - 1, prev_rev).cast("double")).withColumn(
        "_peak", peak.cast("double"))
    return x.select(
        "inn", F.col("report_year").cast("int"), "revenue", "net_profit",
        F.try_divide(100 * (rev - F.col("_r")), F.col("_r")).alias("yoy_pct"),
        F.try_divide(F.col("net_profit").cast("double"), rev).alias("margin"),
        F.try_divide(100 * (F.col("_peak") - rev), F.col("_peak")).alias("below_peak_pct"),
    )


def _attributes(extracts: DataFrame) -> DataFrame:
    """(inn, attribute_type, value, from, to) with each extract covering until the next one."""
    e = _extracts(extracts).withColumn("_day", F.unix_date("extract_date"))
    # Covered until the day before the next strictly later extract date of the INN.
    later = Window.partitionBy("inn").orderBy("_day").rangeBetween(1, Window.unboundedFollowing)
    e = e.withColumn("_to", F.date_sub(F.min("extract_date").over(later), 1))

    def fold(c: Column) -> Column:
        return F.trim(R.fold_text(c))

    values = F.array(
        F.array(F.struct(F.lit("director").alias("t"), fold(F.col("director_name")).alias("v"))),
        F.transform(F.coalesce("founders", F.array().cast("array<string>")),
                    lambda f: F.struct(F.lit("founder").alias("t"), fold(f).alias("v"))),
        F.array(F.struct(F.lit("address").alias("t"), fold(F.col("legal_address")).alias("v"))),
        F.array(F.struct(F.lit("phone").alias("t"), R.digits_only("phone").alias("v"))),
        F.array(F.struct(F.lit("email_domain").alias("t"),
                         F.when(F.col("email").contains("@"), F.lower(F.substring_index("email", "@", -1)))
                         .alias("v"))),
    )
    out = e.select("inn", F.col("extract_date").alias("_from"), "_to", F.inline(F.flatten(values)))
    return out.filter(F.col("v").isNotNull() & (F.col("v") != "")).select(
        "inn", F.col("t").alias("attribute_type"), F.col("v").alias("value"), "_from", "_to"
    )


def shared_attribute_links(extracts: DataFrame) -> DataFrame:
    """Pairs of firms holding the same attribute value over an overlapping period.

    Equi-join on (attribute_type, value); a mass-registration address makes that key
    hot, which AQE's skew-join handling splits across tasks. Per pair and value the
    earliest common day is the minimum over overlapping extract periods.
    """
    a = _attributes(extracts).dropDuplicates(["inn", "attribute_type", "value", "_from", "_to"])
    l, r = a.alias("l"), a.alias("r")
    j = l.join(r, (F.col("l.attribute_type") == F.col("r.attribute_type")) & (F.col("l.value") == F.col("r.value"))
               & (F.col("l.inn") < F.col("r.inn")))
    start = F.greatest("l._from", "r._from")
    end = F.least(F.coalesce("l._to", F.lit("9999-12-31").cast("date")),
                  F.coalesce("r._to", F.lit("9999-12-31").cast("date")))
    j = j.filter(start <= end)
    return j.groupBy(F.col("l.inn").alias("inn_a"), F.col("r.inn").alias("inn_b"),
                     F.col("l.attribute_type").alias("attribute_type"), F.col("l.value").alias("value")).agg(
        F.min(start).alias("first_common"))


def source_conflicts(extracts: DataFrame) -> DataFrame:
    latest = _latest_extract(_extracts(extracts), ["inn", "source"])
    fields = ["full_name", "director_name", "legal_address", "ogrn"]
    long = latest.select("inn", "source", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("val")) for f in fields
    ])))
    off = long.filter(F.col("source") == "register").select("inn", "field", F.col("val").alias("official_value"))
    oth = long.filter(F.col("source") == "aggregator").select("inn", "field", F.col("val").alias("other_value"))
    j = off.join(oth, ["inn", "field"])
    differ = F.lower(F.trim("official_value")) != F.lower(F.trim("other_value"))
    return j.filter(F.col("official_value").isNotNull() & F.col("other_value").isNotNull() & differ).select(
        "inn", "field", "official_value", "other_value", F.col("official_value").alias("chosen")
    )


def affiliated_groups(links: DataFrame, shared: DataFrame) -> DataFrame:
    c = canonical_links(links).filter(F.col("inn_a") != F.col("inn_b")).select(
        F.col("inn_a").alias("src"), F.col("inn_b").alias("dst"))
    s = shared.filter(F.col("attribute_type").isin("director", "founder")).select(
        F.col("inn_a").alias("src"), F.col("inn_b").alias("dst"))
    comp = connected_components(c.unionByName(s))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").filter(F.col("group_size") >= 2).select(
        F.col("node").alias("inn"), F.col("component").alias("group_id"), "group_size")


def affiliation_view(procurements: DataFrame, participations: DataFrame, contracts: DataFrame,
                     participants: DataFrame, links: DataFrame, technical: DataFrame,
                     documents: DataFrame) -> DataFrame:
    """Procedure x contract x bidder with link, indicator and document counts, no fan-out."""
    endpoints = canonical_links(links).select("link_id", F.explode(F.array("inn_a", "inn_b")).alias("participant_inn"))
    link_counts = endpoints.groupBy("participant_inn").agg(F.count_distinct("link_id").alias("corporate_link_count"))
    tech_counts = technical.groupBy("procurement_id").agg(F.count(F.lit(1)).alias("technical_indicator_count"))
    doc_counts = documents.select(F.trim("entity_id").alias("_eid"), "document_id").groupBy("_eid").agg(
        F.count_distinct("document_id").alias("_docs"))
    base = procurements.select("procurement_id", "customer_inn", "published_at", "subject", "okpd2", "nmck").join(
        participations.select("procurement_id", "participant_inn", "final_price", "role", "rank"), "procurement_id"
    ).join(contracts.select("procurement_id", "contract_id"), "procurement_id", "left").join(
        participants.select("participant_inn", "participant_name"), "participant_inn", "left")
    pdocs = doc_counts.select(F.col("_eid").alias("procurement_id"), F.col("_docs").alias("_pdocs"))
    cdocs = doc_counts.select(F.col("_eid").alias("contract_id"), F.col("_docs").alias("_cdocs"))
    j = (base.join(link_counts, "participant_inn", "left").join(tech_counts, "procurement_id", "left")
         .join(pdocs, "procurement_id", "left").join(cdocs, "contract_id", "left"))
    docs = F.coalesce("_pdocs", F.lit(0)) + F.when(
        F.col("contract_id") != F.col("procurement_id"), F.coalesce("_cdocs", F.lit(0))).otherwise(0)
    return j.select(
        "procurement_id", "contract_id", "participant_inn", "participant_name", "customer_inn", "published_at",
        "subject", "okpd2", "nmck", "final_price", reduction_pct().alias("reduction_pct"), "role", "rank",
        F.coalesce("corporate_link_count", F.lit(0)).cast("bigint").alias("corporate_link_count"),
        F.coalesce("technical_indicator_count", F.lit(0)).cast("bigint").alias("technical_indicator_count"),
        docs.cast("bigint").alias("source_document_count"),
    )


def affiliation_view_extended(view: DataFrame, pairs: DataFrame, participations: DataFrame, events: DataFrame,
                              links: DataFrame, documents: DataFrame) -> DataFrame:
    """The view plus: most procedures shared with a co-bidder of this procedure, the
    contract's execution events, best and worst evidence grade among the bidder's links
    and the procedure's documents, and the bidder's link review statuses."""
    mates = participations.select("procurement_id", "participant_inn").alias("m")
    me = participations.select("procurement_id", "participant_inn").alias("me")
    co = me.join(mates, (F.col("me.procurement_id") == F.col("m.procurement_id"))
                 & (F.col("me.participant_inn") != F.col("m.participant_inn"))).select(
        F.col("me.procurement_id").alias("procurement_id"), F.col("me.participant_inn").alias("participant_inn"),
        F.least("me.participant_inn", "m.participant_inn").alias("inn_a"),
        F.greatest("me.participant_inn", "m.participant_inn").alias("inn_b"))
    repeat = co.join(pairs.select("inn_a", "inn_b", "shared_procedures"), ["inn_a", "inn_b"]).groupBy(
        "procurement_id", "participant_inn").agg(F.max("shared_procedures").alias("max_shared_with_cobidder"))
    ev = distinct_events(events).groupBy("contract_id").agg(F.count(F.lit(1)).alias("execution_event_count"))
    grade = F.when(F.upper(F.trim("evidence_level")).isin(R.EVIDENCE_LEVELS), F.upper(F.trim("evidence_level")))
    ends = canonical_links(links).select(F.explode(F.array("inn_a", "inn_b")).alias("participant_inn"),
                                         grade.alias("_g"), R.blank_to_null("status").alias("_s"))
    link_ev = ends.groupBy("participant_inn").agg(
        F.min("_g").alias("_lmin"), F.max("_g").alias("_lmax"),
        F.array_join(F.array_sort(F.collect_set("_s")), "; ").alias("review_status"))
    doc_ev = documents.select(F.trim("entity_id").alias("procurement_id"), grade.alias("_g")).groupBy(
        "procurement_id").agg(F.min("_g").alias("_dmin"), F.max("_g").alias("_dmax"))
    j = (view.join(repeat, ["procurement_id", "participant_inn"], "left").join(ev, "contract_id", "left")
         .join(link_ev, "participant_inn", "left").join(doc_ev, "procurement_id", "left"))
    return j.select(
        *view.columns,
        F.coalesce("max_shared_with_cobidder", F.lit(0)).cast("bigint").alias("max_shared_with_cobidder"),
        F.coalesce("execution_event_count", F.lit(0)).cast("bigint").alias("execution_event_count"),
        F.least("_lmin", "_dmin").alias("evidence_best"), F.greatest("_lmax", "_dmax").alias("evidence_worst"),
        "review_status",
    )


# Street aliases of the target address, already folded.
TARGET_STREET_ALIASES = ["ул. ленина", "улица ленина", "ленина ул"]


def mentions_street(text: Column, aliases: list[str] = TARGET_STREET_ALIASES) -> Column:
    """Whether the folded text holds one of the aliases; NULL text holds none."""
    folded = F.trim(R.fold_text(text))
    return F.coalesce(F.exists(F.array(*[F.lit(a) for a in aliases]), lambda a: folded.contains(a)), F.lit(False))


def address_relevance(contracts: DataFrame, procurements: DataFrame,
                      aliases: list[str] = TARGET_STREET_ALIASES) -> DataFrame:
    j = contracts.select("contract_id", "procurement_id", "execution_address").join(
        procurements.select("procurement_id", "subject"), "procurement_id", "left")
    kind = F.when(mentions_street(F.col("execution_address"), aliases), "execution_address").when(
        mentions_street(F.col("subject"), aliases), "subject")
    return j.withColumn("match_type", kind).filter(F.col("match_type").isNotNull()).select(
        "contract_id", "procurement_id", "match_type",
        F.when(F.col("match_type") == "execution_address", "main").otherwise("context").alias("layer"))


def normalise_address(c: Column) -> Column:
    s = F.lower(c)
    s = F.replace(s, F.lit("улица "), F.lit("ул. "))
    s = F.replace(s, F.lit("дом "), F.lit("д. "))
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.regexp_replace(s, r" *, *", ", ")
    return F.trim(s)


def address_aggregates(contracts: DataFrame) -> DataFrame:
    c = contracts.filter(F.col("execution_address").isNotNull()).withColumn(
        "address", normalise_address(F.col("execution_address")))
    out = c.groupBy("address").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("contract_price").cast("decimal(28,2)").alias("total_price"),
        F.count_distinct("supplier_inn").alias("suppliers"),
        F.count_distinct("customer_inn").alias("customers"),
        F.count_distinct(F.trim("execution_address")).alias("_raw"),
    )
    return out.select("address", "contracts", F.coalesce("total_price", F.lit(0).cast("decimal(28,2)"))
                      .alias("total_price"), "suppliers", "customers",
                      F.when(F.col("_raw") == 1, "exact").otherwise("normalised").alias("match_level"))
