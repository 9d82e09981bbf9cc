"""Auction behaviour from the bid log: steps, trajectories, entry order and co-movement.

Everything is keyed by procurement (an auction holds at most hundreds of bids), so a
single shuffle by procurement serves the windows of each job. As-of lookups (the
standing price of a bidder at a moment) are a union of probe rows with bid rows and
``last(..., ignorenulls=True)`` over the bidder's time order, not a range join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.synchrony import spread_work

MICROS = 1_000_000


def _timed_priced(bids: DataFrame) -> DataFrame:
    return bids.filter(F.col("submitted_at").isNotNull() & F.col("price").isNotNull()).withColumn(
        "_t", F.unix_micros("submitted_at")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def bid_steps(bids: DataFrame, procurements: DataFrame) -> DataFrame:
    b = _timed_priced(bids).join(procurements.select("procurement_id", "nmck"), "procurement_id", "left")
    w = Window.partitionBy("procurement_id").orderBy("submitted_at", "bid_id")
    prev_price = F.lag("price").over(w)
    prev_t = F.lag("_t").over(w)
    step = (prev_price - F.col("price")).cast("decimal(19,2)")
    out = b.withColumn("step_index", F.row_number().over(w)).withColumn("step_drop", step).withColumn(
        "_prev_price", prev_price
    ).withColumn("seconds_since_prev", (F.col("_t") - prev_t) / MICROS)
    return out.select(
        "bid_id", "procurement_id", "participant_inn", F.col("step_index").cast("int"),
        _ratio(F.col("price"), F.col("nmck")).alias("relative_price"),
        (_ratio(F.col("nmck") - F.col("price"), F.col("nmck")) * 100).alias("reduction_pct"),
        "step_drop",
        (_ratio(F.col("step_drop"), F.col("_prev_price")) * 100).alias("step_drop_pct"),
        "seconds_since_prev",
    )


def bid_trajectories(bids: DataFrame, procurements: DataFrame) -> DataFrame:
    b = bids.filter(F.col("submitted_at").isNotNull())
    latest = F.struct("submitted_at", "bid_id")
    per = b.groupBy("procurement_id", "participant_inn").agg(
        F.count(F.lit(1)).alias("bid_count"),
        F.min("submitted_at").alias("first_bid_at"),
        F.max("submitted_at").alias("last_bid_at"),
        F.max_by("price", latest).alias("last_price"),
        F.max_by("step_number", latest).alias("last_step_number"),
    )
    proc = Window.partitionBy("procurement_id")
    per = per.withColumn("_start", F.min("first_bid_at").over(proc)).withColumn(
        "_place", F.rank().over(proc.orderBy(F.col("last_price").asc_nulls_last()))
    )
    per = per.join(procurements.select("procurement_id", "nmck"), "procurement_id", "left")
    return per.select(
        "procurement_id", "participant_inn", "bid_count", "first_bid_at", "last_bid_at", "last_price",
        (_ratio(F.col("nmck") - F.col("last_price"), F.col("nmck")) * 100).alias("final_reduction_pct"),
        ((F.unix_micros("first_bid_at") - F.unix_micros("_start")) / MICROS).alias("seconds_to_first_bid"),
        F.col("last_step_number").cast("int").alias("last_step_number"),
        F.when(F.col("last_price").isNotNull(), F.col("_place")).cast("int").alias("place"),
    )


def passive_bidders(trajectories: DataFrame, exit_seconds: int = 600) -> DataFrame:
    t = trajectories.withColumn("_end", F.max("last_bid_at").over(Window.partitionBy("procurement_id")))
    early = (F.unix_micros("_end") - F.unix_micros("last_bid_at")) > exit_seconds * MICROS
    return t.groupBy("participant_inn").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.sum("bid_count").alias("bids"),
        F.avg("place").alias("mean_place"),
        F.avg("final_reduction_pct").alias("mean_reduction_pct"),
        F.count_if(early).alias("exits"),
        (F.count_if(early) / F.count(F.lit(1))).alias("exit_rate"),
        F.count_if(F.col("place") == 1).alias("wins"),
    )


def role_sequences(bids: DataFrame) -> DataFrame:
    firsts = bids.filter(F.col("submitted_at").isNotNull()).groupBy("procurement_id", "participant_inn").agg(
        F.min("submitted_at").alias("_first")
    )
    seq = firsts.groupBy("procurement_id").agg(
        F.sort_array(F.collect_list(F.struct("_first", "participant_inn"))).alias("_s")
    ).select("procurement_id", F.col("_s.participant_inn").alias("sequence")).filter(F.size("sequence") >= 2)
    counts = seq.groupBy("sequence").agg(F.count(F.lit(1)).alias("sequence_count"))
    return seq.join(counts, "sequence").select(
        "procurement_id", "sequence", F.size("sequence").cast("int").alias("bidders"), "sequence_count"
    )


GRID = (0.0, 0.25, 0.5, 0.75, 1.0)
GRID_NAMES = ("p0", "p25", "p50", "p75", "p100")


def _standing_price(bid_rows: DataFrame, probes: DataFrame) -> DataFrame:
    """As-of lookup: for each probe (procurement, bidder, _t, _probe) the price of the
    bidder's latest bid at or before ``_t`` (ties: greatest bid_id); NULL before its first."""
    bids_u = bid_rows.select("procurement_id", "participant_inn", "_t", F.lit(0).alias("_kind"), "bid_id", "price",
                             F.lit(None).cast("int").alias("_probe"))
    probes_u = probes.select("procurement_id", "participant_inn", "_t", F.lit(1).alias("_kind"),
                             F.lit(None).cast("string").alias("bid_id"), F.lit(None).cast("decimal(18,2)").alias("price"),
                             "_probe")
    w = Window.partitionBy("procurement_id", "participant_inn").orderBy("_t", "_kind", "bid_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    u = bids_u.unionByName(probes_u).withColumn("_level", F.last("price", ignorenulls=True).over(w))
    return u.filter(F.col("_kind") == 1).select("procurement_id", "participant_inn", "_probe", "_level")


def trajectory_grid(bids: DataFrame, procurements: DataFrame) -> DataFrame:
    b = _timed_priced(bids).join(
        procurements.select("procurement_id", "nmck").filter(F.col("nmck") > 0), "procurement_id"
    )
    span = b.groupBy("procurement_id").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    bidders = b.select("procurement_id", "participant_inn").distinct().join(span, "procurement_id")
    probes = bidders.select(
        "procurement_id", "participant_inn", "_first", "_last",
        F.posexplode(F.array(*[F.lit(f) for f in GRID])).alias("_probe", "_f"),
    ).withColumn("_t", F.col("_first") + F.floor((F.col("_last") - F.col("_first")) * F.col("_f")).cast("long"))
    lv = _standing_price(b, probes).join(procurements.select("procurement_id", "nmck"), "procurement_id")
    rel = lv.withColumn("_rel", F.try_divide(F.col("_level").cast("double"), F.col("nmck").cast("double")))
    return rel.groupBy("procurement_id", "participant_inn").agg(
        *[F.max(F.when(F.col("_probe") == i, F.col("_rel"))).alias(n) for i, n in enumerate(GRID_NAMES)]
    )


def price_change_stretches(bids: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Each bidder's relative price changes per window as stretches of equal change, ``start`` to before ``end``.

    Windows are counted from the procurement's first bid. A price changes only in windows with a
    bid, so there are at most two stretches per bid, however long the auction lasts. Windows
    without a change (before the second price and after a price of zero) are in none.
    """
    width = window_seconds * MICROS
    proc = Window.partitionBy("procurement_id")
    b = _timed_priced(bids).select("procurement_id", "participant_inn", "_t", "bid_id", "price").withColumn(
        "_first", F.min("_t").over(proc)).withColumn("_last", F.max("_t").over(proc))
    # A window's end belongs to it.
    placed = b.withColumn("start", F.greatest(F.expr(f"(_t - _first + {width - 1}) div {width}") - 1, F.lit(0))).withColumn(
        "_windows", F.expr(f"(_last - _first) div {width}") + 1)
    levels = placed.groupBy("procurement_id", "participant_inn", "start").agg(
        F.max_by("price", F.struct("_t", "bid_id")).cast("double").alias("_level"), F.first("_windows").alias("_windows"))
    w = Window.partitionBy("procurement_id", "participant_inn").orderBy("start")
    levels = levels.withColumn("_prev", F.lag("_level").over(w)).withColumn("_next", F.coalesce(F.lead("start").over(w), "_windows"))

    def stretch(start: Column, end: Column, before: Column) -> Column:
        # Rounded, so that equal changes are equal whatever their last binary digit.
        return F.struct(start.alias("start"), end.alias("end"), F.round(F.try_divide(F.col("_level"), before) - 1, 12).alias("change"))

    after = F.col("start") + 1
    return levels.select("procurement_id", "participant_inn", F.inline(F.array(
        stretch(F.col("start"), after, F.col("_prev")), stretch(after, F.col("_next"), F.col("_level"))))).filter("change IS NOT NULL AND start < end")


def price_change_correlation(bids: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Pearson and Spearman (average ranks) of two bidders' relative price changes
    over common fixed windows counted from the procurement's first bid.

    Windows in which neither price moves count together, with their number as weight.
    """
    changes = price_change_stretches(bids, window_seconds)
    a = changes.select("procurement_id", F.col("participant_inn").alias("inn_a"), F.col("start").alias("_sa"), F.col("end").alias("_ea"), F.col("change").alias("x"))
    c = changes.select("procurement_id", F.col("participant_inn").alias("inn_b"), F.col("start").alias("_sb"), F.col("end").alias("_eb"), F.col("change").alias("y"))
    key = ["procurement_id", "inn_a", "inn_b"]
    pairs = a.join(c, "procurement_id").filter("inn_a < inn_b AND _sa < _eb AND _sb < _ea").select(
        *key, "x", "y", (F.least("_ea", "_eb") - F.greatest("_sa", "_sb")).alias("_n")).groupBy(*key, "x", "y").agg(F.sum("_n").alias("_n"))
    grp = Window.partitionBy(*key)

    def avg_rank(col: str) -> Column:
        return F.sum("_n").over(grp.orderBy(col)) - (F.sum("_n").over(Window.partitionBy(*key, col)) - 1) / 2.0

    ranked = pairs.withColumn("rx", avg_rank("x")).withColumn("ry", avg_rank("y"))
    for v in ("x", "y", "rx", "ry"):
        ranked = ranked.withColumn(f"_d{v}", F.col(v) - F.sum(F.col(v) * F.col("_n")).over(grp) / F.sum("_n").over(grp))

    def pearson(a: str, b: str) -> Column:
        # Centred sums with try_divide: a constant series gives NULL, not a division error.
        return F.try_divide(F.sum(F.col("_n") * F.col(f"_d{a}") * F.col(f"_d{b}")),
                            F.sqrt(F.sum(F.col("_n") * F.col(f"_d{a}") ** 2) * F.sum(F.col("_n") * F.col(f"_d{b}") ** 2)))

    out = ranked.groupBy(*key).agg(
        F.sum("_n").cast("int").alias("n"),
        pearson("x", "y").alias("_p"),
        pearson("rx", "ry").alias("_s"),
        (F.max("x") > F.min("x")).alias("_vx"),
        (F.max("y") > F.min("y")).alias("_vy"),
    )
    bidders = _timed_priced(bids).select("procurement_id", "participant_inn").distinct()
    # Every pair of bidders has a row, also those without a common window.
    one, two = bidders.alias("one"), bidders.alias("two")
    every = one.join(two, (F.col("one.procurement_id") == F.col("two.procurement_id"))
                     & (F.col("one.participant_inn") < F.col("two.participant_inn"))).select(
        "one.procurement_id", F.col("one.participant_inn").alias("inn_a"), F.col("two.participant_inn").alias("inn_b"))
    out = every.join(out, key, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    ok = (F.col("n") >= 3) & F.col("_vx") & F.col("_vy")
    return out.select(*key, "n", F.when(ok, F.col("_p")).alias("pearson"), F.when(ok, F.col("_s")).alias("spearman"))


#: Cells of cost tables that are filled at once.
CELLS_TOGETHER = 1_000_000


def dtw_distances(t: np.ndarray, y: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Classic DTW with cost |ya - yb| + |ta - tb| for the pairs (a, b) of paths, which lie in ``t`` and ``y`` one after the other.

    Pairs of similar length are filled together, one anti-diagonal at a time. What a shorter
    path is padded with lies behind its last point and changes nothing before it.
    """
    longer, shorter = np.where(lengths[a] >= lengths[b], (a, b), (b, a))
    order = np.argsort(-lengths[longer], kind="stable")
    out, done = np.empty(len(a)), 0
    while done < len(a):
        n = int(lengths[longer[order[done]]])
        here = order[done:done + max(1, CELLS_TOGETHER // (n * n))]
        m = int(lengths[shorter[here]].max())
        one, two = (starts[p] + np.minimum(np.arange(size)[:, None], lengths[p] - 1) for p, size in ((longer[here], n), (shorter[here], m)))
        cost = np.abs(y[one][:, None] - y[two][None]) + np.abs(t[one][:, None] - t[two][None])
        d = np.full((n + 1, m + 1, len(here)), np.inf)
        d[0, 0] = 0.0
        for s in range(2, n + m + 1):
            i = np.arange(max(1, s - m), min(n, s - 1) + 1)
            j = s - i
            d[i, j] = cost[i - 1, j - 1] + np.minimum(np.minimum(d[i - 1, j], d[i, j - 1]), d[i - 1, j - 1])
        out[here] = d[lengths[longer[here]], lengths[shorter[here]], np.arange(len(here))]
        done += len(here)
    return out


DTW_SCHEMA = "procurement_id string, inn_a string, inn_b string, len_a int, len_b int, dtw double"


def _dtw_pairs(bids: pd.DataFrame) -> pd.DataFrame:
    """All pairs of paths of whole procurements; rows are sorted by procurement, bidder and time."""
    ids, inns = bids["procurement_id"].to_numpy(), bids["participant_inn"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (inns[1:] != inns[:-1])])[:len(ids)])
    lengths = np.diff(np.append(starts, len(ids)))
    ids, inns = ids[starts], inns[starts]
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[:len(ids)])
    sizes = np.diff(np.append(first, len(ids)))
    later = np.repeat(first + sizes, sizes) - np.arange(len(ids)) - 1
    a = np.repeat(np.arange(len(ids)), later)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)
    dtw = dtw_distances(bids["_tn"].to_numpy(float), bids["_y"].to_numpy(float), starts, lengths, a, b)
    return pd.DataFrame({"procurement_id": ids[a], "inn_a": inns[a], "inn_b": inns[b], "len_a": lengths[a], "len_b": lengths[b], "dtw": dtw})


def _dtw_of_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The last procurement of a batch waits for the next one, which may go on with it."""
    rest = None
    for bids in batches:
        if bids.empty:
            continue
        bids = bids if rest is None else pd.concat([rest, bids], ignore_index=True)
        last = bids["procurement_id"] == bids["procurement_id"].iloc[-1]
        rest = bids[last]
        yield _dtw_pairs(bids[~last])
    if rest is not None:
        yield _dtw_pairs(rest)


def trajectory_dtw(bids: DataFrame, procurements: DataFrame) -> DataFrame:
    """DTW distance for every co-bidder pair, for the pairs of many procurements together."""
    b = _timed_priced(bids).join(
        procurements.select("procurement_id", "nmck").filter(F.col("nmck") > 0), "procurement_id"
    )
    w = Window.partitionBy("procurement_id")
    b = b.withColumn("_first", F.min("_t").over(w)).withColumn("_span", F.max("_t").over(w) - F.col("_first"))
    b = b.filter((F.col("_span") > 0) & F.col("participant_inn").isNotNull()).select(
        "procurement_id", "participant_inn", "bid_id", "_t",
        F.try_divide(F.col("_t") - F.col("_first"), F.col("_span")).alias("_tn"),
        F.try_divide(F.col("price").cast("double"), F.col("nmck").cast("double")).alias("_y"),
    )
    ordered = spread_work(b, "procurement_id").sortWithinPartitions("procurement_id", "participant_inn", "_t", "bid_id")
    return ordered.mapInPandas(_dtw_of_sorted, DTW_SCHEMA)


def price_ladder(participations: DataFrame, procurements: DataFrame, bids: DataFrame, contracts: DataFrame,
                 events: DataFrame) -> DataFrame:
    """Every price of a participation side by side; a missing one stays NULL."""
    timed = bids.filter(F.col("submitted_at").isNotNull())
    bid_prices = timed.groupBy("procurement_id", "participant_inn").agg(
        F.min_by("price", F.struct("submitted_at", F.col("bid_id"))).alias("first_bid_price"),
        F.max_by("price", F.struct("submitted_at", F.col("bid_id"))).alias("last_bid_price"),
    )
    con = contracts.filter(F.col("procurement_id").isNotNull() & F.col("supplier_inn").isNotNull()).groupBy(
        "procurement_id", F.col("supplier_inn").alias("participant_inn")
    ).agg(F.min_by(F.struct("contract_id", "contract_price"), "contract_id").alias("_c")).select(
        "procurement_id", "participant_inn", F.col("_c.contract_id").alias("contract_id"),
        F.col("_c.contract_price").alias("contract_price"),
    )
    amend = events.filter(F.lower("event_type") == "amendment").select(
        F.trim("contract_id").alias("contract_id"), "event_id", "event_date", "event_type", "amount",
        "counterparty_inn", "source_document_id", "evidence_level",
    ).distinct().groupBy("contract_id").agg(F.sum("amount").alias("_amend"))
    out = (
        participations.join(procurements.select("procurement_id", "nmck"), "procurement_id", "left")
        .join(bid_prices, ["procurement_id", "participant_inn"], "left")
        .join(con, ["procurement_id", "participant_inn"], "left")
        .join(amend, "contract_id", "left")
    )
    amended = (F.col("contract_price") + F.coalesce(F.col("_amend"), F.lit(0))).cast("decimal(28,2)")
    return out.select(
        "procurement_id", "participant_inn", "nmck", "first_bid_price", "last_bid_price", "final_price",
        "contract_id", "contract_price", amended.alias("amended_price"),
    )
