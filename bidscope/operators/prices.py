"""Price reduction from the initial maximum price (NMCK) and its distribution.

Participations are joined many-to-one to procurements on ``procurement_id``; all
statistics are exact Spark aggregates except ``reduction_quantiles_approx``, which is
the mergeable-sketch variant meant for dashboards over the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.session import shared_dir

# Case-insensitive marker of a winning role in the exports.
WINNER_WORD = "победитель"


def reduction_pct(nmck: str = "nmck", price: str = "final_price"):
    """100 * (nmck - price) / nmck as a double; NULL when either is NULL or nmck is 0."""
    return F.try_divide((F.col(nmck) - F.col(price)) * 100, F.col(nmck)).cast("double")


def winner_flags(role: str = "role"):
    r = F.lower(F.col(role))
    loose = F.coalesce(r.contains(WINNER_WORD), F.lit(False))
    strict = F.coalesce(F.trim(r).startswith(WINNER_WORD), F.lit(False))
    return loose, strict


def price_metrics(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    joined = participations.join(procurements.select("procurement_id", "nmck"), "procurement_id")
    priced = joined.filter(F.col("nmck").isNotNull() & F.col("final_price").isNotNull() & (F.col("nmck") != 0))
    loose, strict = winner_flags()
    red = (F.col("nmck") - F.col("final_price")).cast("decimal(19,2)")
    return priced.select(
        "procurement_id",
        "participant_inn",
        "nmck",
        "final_price",
        red.alias("reduction_rub"),
        F.try_divide(red.cast("double") * 100, F.col("nmck").cast("double")).alias("reduction_pct"),
        F.try_divide(F.col("final_price").cast("double") * 100, F.col("nmck").cast("double")).alias("final_to_initial_pct"),
        loose.alias("winner_flag"),
        strict.alias("strict_winner_flag"),
    )


def _distribution(df: DataFrame, keys: list[str]) -> DataFrame:
    v = F.col("reduction_pct")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.count_distinct("procurement_id").alias("procurements"),
        F.min(v).alias("min_pct"),
        F.avg(v).alias("mean_pct"),
        F.max(v).alias("max_pct"),
        F.count_if(F.col("winner_flag")).alias("winners"),
        F.count_if(~F.col("winner_flag")).alias("others"),
    )


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """(keys, one column per share): exact quantiles with linear interpolation, as ``percentile`` gives them.

    All rows are sorted once over range partitions, and the few at the wanted positions of each group
    are picked out, so a group of any size is spread over tasks. NULL values don't count; NULL keys do.
    """
    group = F.struct(*[F.col(k) for k in keys])
    placed = global_rank(rows.filter(F.col(value).isNotNull()).select(group.alias("_group"), F.col(value).cast("double").alias("_value")),
                         [F.col("_group"), F.col("_value")])
    groups = placed.groupBy("_group").agg(F.min("rank").alias("_start"), F.count(F.lit(1)).alias("_n"))
    at = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), ((F.col("_n") - 1) * F.lit(share)).alias("at")) for name, share in shares.items()]))
    asked = groups.select("_group", "_start", at.alias("_q")).select(
        "_group", F.col("_q.name").alias("_name"), F.col("_q.at").alias("_at"),
        F.explode(F.array_distinct(F.array(F.floor("_q.at"), F.ceil("_q.at")))).alias("_whole"), "_start")
    found = asked.withColumn("rank", F.col("_start") + F.col("_whole")).join(placed.select("rank", "_value"), "rank")
    # The nearer of two neighbours weighs more; a whole position has only one.
    weight = F.lit(1) - F.abs(F.col("_whole") - F.col("_at"))
    one = found.groupBy("_group", "_name").agg(
        F.when(F.min("_value") == F.max("_value"), F.min("_value")).otherwise(F.sum(F.col("_value") * weight)).alias("_value"))
    return one.groupBy("_group").agg(*[F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in shares]).select(
        "_group.*", *shares)


def reduction_summary(metrics: DataFrame, participations: DataFrame, procurements: DataFrame) -> DataFrame:
    """Counts, exact quartiles (linear interpolation), mean and winner counts, per region and overall.

    ``source_rows`` counts all participations of the group's procurements, priced or not.
    """
    region = procurements.select("procurement_id", "region")
    m = metrics.join(region, "procurement_id")
    per_region = _distribution(m, ["region"]).withColumn("scope", F.lit("region"))
    # Without keys there is a row even if nothing is priced.
    overall = _distribution(m, []).withColumns({"region": F.lit(None).cast("string"), "scope": F.lit("all")})
    priced_procs = metrics.select("procurement_id").distinct()
    src = participations.join(priced_procs, "procurement_id", "left_semi").join(region, "procurement_id")
    src_region = src.groupBy("region").agg(F.count(F.lit(1)).alias("source_rows"))
    src_all = src.agg(F.count(F.lit(1)).alias("source_rows")).select(
        F.lit(None).cast("string").alias("region"), "source_rows"
    )
    cols = ["scope", "region", "source_rows", "priced_rows", "procurements", "min_pct", "q1_pct", "median_pct",
            "mean_pct", "q3_pct", "max_pct", "winners", "others"]
    scoped = F.explode(F.array(F.struct(F.lit("region").alias("scope"), "region"), F.struct(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("region"))))
    quartiles = exact_quantiles(m.select(scoped.alias("_s"), "reduction_pct").select("_s.*", "reduction_pct"), ["scope", "region"],
                                "reduction_pct", {"q1_pct": 0.25, "median_pct": 0.5, "q3_pct": 0.75})
    a = per_region.join(src_region, per_region["region"].eqNullSafe(src_region["region"]), "left").select(
        per_region["*"], src_region["source_rows"]
    )
    b = overall.join(src_all, overall["region"].eqNullSafe(src_all["region"])).select(
        overall["*"], src_all["source_rows"]
    )
    both = a.unionByName(b).alias("s")
    return both.join(quartiles.alias("q"), (F.col("s.scope") == F.col("q.scope")) & F.col("s.region").eqNullSafe(F.col("q.region")), "left").select(
        *[F.col(f"q.{c}" if c in ("q1_pct", "median_pct", "q3_pct") else f"s.{c}") for c in cols])


def reduction_quantiles_approx(metrics: DataFrame, procurements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate winner reduction percentiles per region and law.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches
    map-side, so a hot region never materialises its values; with accuracy 10000 the
    rank error is at most n/10000, inside the promised 1 percent.
    """
    m = metrics.filter("winner_flag").join(procurements.select("procurement_id", "region", "law"), "procurement_id")
    q = F.percentile_approx("reduction_pct", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    out = m.groupBy("region", "law").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("region", "law", "n", *[F.col("q")[i].alias(n) for i, n in
                                              enumerate(["p10", "p25", "p50", "p75", "p90"])])


def rank_by_reduction(metrics: DataFrame, k: int = 100) -> DataFrame:
    """Top-k winning participations; a global top-k that Spark runs as per-partition
    take-ordered plus a final merge of k rows per partition."""
    top = metrics.filter("winner_flag").orderBy(
        F.col("reduction_pct").desc(), "procurement_id", "participant_inn"
    ).limit(k)
    w = Window.orderBy(F.col("reduction_pct").desc(), "procurement_id", "participant_inn")
    return top.select(F.row_number().over(w).alias("rank"), "procurement_id", "participant_inn", "reduction_pct")


def ranked_reductions(metrics: DataFrame, procurements: DataFrame) -> DataFrame:
    """Every priced participation with its position by reduction (1 = largest).

    The position is a global order. It is computed without a single-partition window:
    a range-partitioned sort, per-partition counts, and an offset per partition.
    """
    rows = metrics.join(
        procurements.select("procurement_id", "region", F.year("published_at").alias("year")), "procurement_id"
    ).select("procurement_id", "participant_inn", "region", "year", "nmck", "final_price", "reduction_pct",
             "winner_flag")
    ranked = global_rank(rows, [F.col("reduction_pct").desc(), F.col("procurement_id"), F.col("participant_inn")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "procurement_id", "participant_inn", "region", "year", "nmck", "final_price",
                         "reduction_pct", "winner_flag")


def global_rank(df: DataFrame, order: list) -> DataFrame:
    """Positions 1..n under a total order, computed without a single-partition window.

    The data is range-partitioned and sorted once and checkpointed to the shared
    folder, so both uses below read the same partitions (and survive a lost executor).
    Within a partition ``monotonically_increasing_id`` follows the sorted order; the
    offset of each partition is the row count of all earlier partitions, a table with
    one row per partition that is broadcast.
    """
    shared_dir(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset", "_first")
    return sorted_df.join(F.broadcast(offsets), "_part").withColumn(
        "rank", F.col("_offset") + F.col("_id") - F.col("_first") + 1
    ).drop("_part", "_id", "_offset", "_first")


def enrich_participations(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    """Many-to-one left join; the caller must first run ``assert_unique`` on procurements."""
    p = procurements.select("procurement_id", "nmck", "customer_inn", "region", "published_at")
    j = participations.join(p, "procurement_id", "left")
    return j.select(
        "procurement_id", "participant_inn", "role", "rank", "final_price", "nmck", "customer_inn", "region",
        "published_at", reduction_pct().alias("reduction_pct"),
    )


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when a key occurs twice (an aggregate; only a flag reaches the driver)."""
    dup = df.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if dup:
        raise ValueError(f"{what}: duplicate key in {keys}")


def reduction_outliers(metrics: DataFrame, procurements: DataFrame, min_group: int = 10,
                       tail: float = 0.05) -> DataFrame:
    m = metrics.filter("strict_winner_flag").join(
        procurements.select("procurement_id", "okpd2", "region"), "procurement_id"
    ).filter(F.col("okpd2").isNotNull() & F.col("region").isNotNull())
    g = Window.partitionBy("okpd2", "region")
    ranked = m.withColumn("group_size", F.count(F.lit(1)).over(g)).withColumn(
        "_lower", F.rank().over(g.orderBy("reduction_pct")) - 1
    ).filter(F.col("group_size") >= min_group)
    med = ranked.groupBy("okpd2", "region").agg(F.percentile("reduction_pct", 0.5).alias("group_median"))
    out = ranked.withColumn("pct_rank", F.col("_lower") / (F.col("group_size") - 1)).join(med, ["okpd2", "region"])
    out = out.withColumn(
        "side", F.when(F.col("pct_rank") <= tail, "low").when(F.col("pct_rank") >= 1 - tail, "high")
    ).filter(F.col("side").isNotNull())
    return out.select("procurement_id", "participant_inn", "okpd2", "region", "reduction_pct", "group_size",
                      "group_median", "pct_rank", "side")


def competition_rate(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    """Two-level aggregate: per procurement, then per region, law and year."""
    per_proc = participations.groupBy("procurement_id").agg(
        F.count_if(F.col("admitted")).alias("admitted_n"),
        F.min(F.when(F.col("rank") == 1, F.col("final_price"))).alias("win_price"),
        F.count_if(F.col("admitted") == F.lit(False)).alias("rejected"),
        F.count(F.col("admitted")).alias("decided"),
    )
    p = procurements.select("procurement_id", "region", "law", F.year("published_at").alias("year"), "nmck")
    j = per_proc.join(p, "procurement_id")
    single = F.col("admitted_n") < 2
    no_red = F.col("win_price").isNull() | F.coalesce(F.col("win_price") >= F.col("nmck"), F.lit(False))
    out = j.groupBy("region", "law", "year").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.count_if(single).alias("single_bidder"),
        F.count_if(no_red).alias("no_reduction"),
        F.count_if(single | no_red).alias("uncompetitive"),
        F.sum("rejected").alias("_rej"),
        F.sum("decided").alias("_dec"),
    )
    return out.select(
        "region", "law", "year", "procedures", "single_bidder", "no_reduction", "uncompetitive",
        (F.col("uncompetitive") / F.col("procedures")).alias("uncompetitive_share"),
        F.try_divide(F.col("_rej").cast("double"), F.col("_dec").cast("double")).alias("rejection_rate"),
    )


def win_matrix(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    p = procurements.select("procurement_id", "customer_inn", "region", F.year("published_at").alias("year"))
    j = participations.join(p, "procurement_id")
    dims = ["customer_inn", "region", "year"]
    cell = j.groupBy("participant_inn", *dims).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("rank") == 1).alias("wins")
    )
    market = j.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("customer_entries"), F.count_if(F.col("rank") == 1).alias("customer_wins")
    )
    cond = [cell[d].eqNullSafe(market[d]) for d in dims]
    out = cell.join(market, cond).select(cell["*"], market["customer_entries"], market["customer_wins"])
    return out.select(
        "participant_inn", *dims, "entries", "wins", (F.col("wins") / F.col("entries")).alias("win_share"),
        "customer_entries",
        F.try_divide(F.col("wins"), F.col("customer_wins")).alias("share_of_customer_wins"),
    )
