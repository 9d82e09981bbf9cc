"""Bid-time synchrony: do different bidders submit within seconds of each other?

Observed statistics are pure window plans over one shuffle by procurement:

* cross pairs = n(n-1)/2 minus same-bidder pairs (counts, no pair list);
* close pairs (gap <= delta) = for each bid, bids in ``[t, t + delta]`` via a range
  frame, minus tied pairs counted twice, minus the same count within one bidder;
* the smallest cross-bidder gap always lies between two time-adjacent bids, so
  ``lag`` finds it.

Permutation tests shuffle bidder labels within a procurement. They run NumPy
kernels in ``applyInPandas``; a procurement with many close pairs is split into
permutation blocks that run as separate tasks, and the blocks are merged through
exact histograms of the null counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from bidscope.functions import permutation as K
from bidscope.session import shared_dir

MICROS = 1_000_000
DEFAULT_SEED = 20260815
# Boolean comparisons one permutation block may do (permutations x close pairs).
BLOCK_WORK = 200_000_000


def clean_bid_events(bids: DataFrame) -> DataFrame:
    return bids.filter(F.col("submitted_at").isNotNull()).select(
        "bid_id", "procurement_id", "participant_inn", "submitted_at"
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail instead of returning an empty result (one-row probe, nothing collected)."""
    if df.limit(1).count() == 0:
        raise ValueError(f"{what}: no valid rows remain")
    return df


def _timed(events: DataFrame) -> DataFrame:
    return events.withColumn("_t", F.unix_micros("submitted_at"))


def cross_bid_pairs(events: DataFrame) -> DataFrame:
    """All unordered pairs of bids by different bidders in one procurement.

    The output itself is quadratic in a procurement's bids, so it is an equi-join on
    the procurement; AQE splits a skewed procurement partition across tasks.
    """
    e = _timed(events).select("procurement_id", "bid_id", "participant_inn", "_t")
    a = e.alias("a")
    b = e.alias("b")
    j = a.join(b, (F.col("a.procurement_id") == F.col("b.procurement_id"))
               & (F.col("a.bid_id") < F.col("b.bid_id"))
               & (F.col("a.participant_inn") != F.col("b.participant_inn")))
    return j.select(
        F.col("a.procurement_id").alias("procurement_id"),
        F.col("a.bid_id").alias("bid_a"),
        F.col("b.bid_id").alias("bid_b"),
        F.col("a.participant_inn").alias("inn_a"),
        F.col("b.participant_inn").alias("inn_b"),
        (F.abs(F.col("a._t") - F.col("b._t")) / MICROS).alias("gap_seconds"),
    )


def near_bid_pairs(events: DataFrame, delta: float = 5) -> DataFrame:
    """Pairs of bids by different bidders of one procurement at most ``delta`` seconds apart.

    Joined on time buckets of that width, so that distant bids never meet.
    """
    width = int(delta * MICROS)
    e = _timed(events).select("procurement_id", "bid_id", "participant_inn", "_t", F.floor(F.col("_t") / width).alias("_slot"))
    first = e.withColumn("_slot", F.explode(F.array("_slot", F.col("_slot") + 1))).alias("a")
    second = e.alias("b")
    earlier = F.struct("a._t", "a.bid_id") < F.struct("b._t", "b.bid_id")
    j = first.join(second, (F.col("a.procurement_id") == F.col("b.procurement_id")) & (F.col("a._slot") == F.col("b._slot")) & earlier
                   & (F.col("b._t") - F.col("a._t") <= width) & (F.col("a.participant_inn") != F.col("b.participant_inn")))
    return j.select(F.col("a.procurement_id").alias("procurement_id"), F.col("a.participant_inn").alias("inn_a"),
                    F.col("b.participant_inn").alias("inn_b"))


def _pairs(c: Column) -> Column:
    return c * (c - 1) / 2


def close_pair_columns(e: DataFrame, deltas: dict[str, int]) -> DataFrame:
    """Per bid: for each named delta (seconds), close bids later in time overall
    (``_na_<name>``) and by the same bidder (``_ns_<name>``), plus tie and group sizes and the
    bid before.

    Summed per procurement: close pairs = sum(_na) - ties; same for one bidder.
    """
    # All windows over a procurement come first, then all over a bidder, so that each kind shares one sort.
    by_proc = Window.partitionBy("procurement_id")
    by_bidder = Window.partitionBy("procurement_id", "participant_inn")
    order = by_proc.orderBy("_t", "bid_id")
    spans = {name: int(d * MICROS) for name, d in deltas.items()}
    out = e.withColumn("_prev_t", F.lag("_t").over(order)).withColumn("_prev_inn", F.lag("participant_inn").over(order))
    for name, us in spans.items():
        out = out.withColumn(f"_na_{name}", F.count(F.lit(1)).over(by_proc.orderBy("_t").rangeBetween(0, us)) - 1)
    out = out.withColumn("_tie_all", F.count(F.lit(1)).over(Window.partitionBy("procurement_id", "_t")) - 1)
    for name, us in spans.items():
        out = out.withColumn(f"_ns_{name}", F.count(F.lit(1)).over(by_bidder.orderBy("_t").rangeBetween(0, us)) - 1)
    return out.withColumn("_n_bidder", F.count(F.lit(1)).over(by_bidder)).withColumn(
        "_tie_same", F.count(F.lit(1)).over(Window.partitionBy("procurement_id", "participant_inn", "_t")) - 1)


def _per_procurement(e: DataFrame, deltas: dict[str, int], with_min_gap: bool = True) -> DataFrame:
    x = close_pair_columns(e, deltas)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("participant_inn").alias("participants"),
        (_pairs(F.count(F.lit(1))) - F.sum((F.col("_n_bidder") - 1) / 2)).cast("bigint").alias("cross_pairs"),
    ]
    for name in deltas:
        ties_all = F.sum(F.col("_tie_all")) / 2
        ties_same = F.sum(F.col("_tie_same")) / 2
        near_all = F.sum(f"_na_{name}") - ties_all
        near_same = F.sum(f"_ns_{name}") - ties_same
        aggs.append((near_all - near_same).cast("bigint").alias(f"near_{name}"))
        aggs.append(near_all.cast("bigint").alias(f"close_{name}"))
    if with_min_gap:
        gap = F.when(F.col("_prev_inn") != F.col("participant_inn"), F.col("_t") - F.col("_prev_t"))
        aggs.append((F.min(gap) / MICROS).alias("min_gap_seconds"))
    return x.groupBy("procurement_id").agg(*aggs)


def synchrony_statistic(events: DataFrame, delta: float = 5) -> DataFrame:
    per = _per_procurement(_timed(events), {"d": delta})
    return per.select(
        "procurement_id", "rows", "participants", "cross_pairs",
        F.col("near_d").alias("near_pairs"),
        F.try_divide(F.col("near_d"), F.col("cross_pairs")).alias("near_fraction"),
        "min_gap_seconds",
    )


def _block_plan(stats: DataFrame, permutations: int) -> DataFrame:
    """Permutation blocks per testable procurement, sized so no block exceeds BLOCK_WORK."""
    work = F.greatest(F.col("close_d"), F.col("rows")) * F.lit(permutations)
    blocks = F.least(F.greatest(F.ceil(work / F.lit(BLOCK_WORK)), F.lit(1)), F.lit(max(1, permutations // 100)))
    return stats.select("procurement_id", blocks.cast("int").alias("_blocks"))


def _explode_blocks(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each procurement's bids to its permutation blocks and assign a task group.

    A procurement split into blocks is its own group per block; the many small
    single-block procurements share hash buckets (eight per shuffle partition), so the
    per-group cost of the pandas kernel is paid per bucket, not per procurement.
    """
    buckets = 8 * int(events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    group = F.when(F.col("_blocks") > 1, F.concat(F.lit("p:"), F.col("procurement_id"))).otherwise(
        F.concat(F.lit("h:"), F.pmod(F.xxhash64("procurement_id"), F.lit(buckets)).cast("string")))
    return events.join(plan, "procurement_id").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    ).withColumn("_group", group)


def spread_work(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows for a CPU-heavy stage with a fixed partition count.

    The rows are few bytes but much work, so AQE would coalesce them into one or two
    partitions; an explicit count is never coalesced, and the following grouping by
    the same keys reuses this partitioning.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def _per_procurement_arrays(run_one, columns: list[str]):
    """Apply a kernel from the bids of one procurement, as arrays in time order, to rows to every procurement of a group."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["procurement_id", "_t", "bid_id"], kind="stable")
        held = {name: pdf[name].to_numpy() for name in pdf}
        ids = held["procurement_id"]
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(pdf)] if len(pdf) else [0]
        return pd.DataFrame([row for a, b in pairwise(cuts) for row in run_one({name: values[a:b] for name, values in held.items()})],
                            columns=columns)

    return run


def _narrow(codes: np.ndarray) -> np.ndarray:
    """Labels in one byte where they fit, which keeps the arrays of permutations small."""
    return codes.astype(np.int8 if codes.max(initial=0) < 127 else np.int32)


def _block_size(permutations: int, blocks: int, block: int) -> int:
    return permutations // blocks + (1 if block < permutations % blocks else 0)


HIST_SCHEMA = "procurement_id string, null_near long, freq long"


def _histogram_kernel(delta: int, permutations: int, seed: int, stratified: bool):
    delta_us = int(delta * MICROS)

    def run(bids: dict[str, np.ndarray]) -> Iterable[tuple]:
        pid, block, blocks = str(bids["procurement_id"][0]), int(bids["_block"][0]), int(bids["_blocks"][0])
        b = _block_size(permutations, blocks, block)
        labels = _narrow(pd.factorize(bids["participant_inn"])[0])
        strata = pd.factorize(bids["_stratum"])[0] if stratified else None  # NULL is a stratum, too
        i, j = K.close_pairs(bids["_t"], delta_us)
        rng = np.random.default_rng(K.stream_seed(seed, pid, block))
        counts = K.null_cross_counts(labels, i, j, strata, b, rng)
        freq = np.bincount(counts)
        values = np.flatnonzero(freq)
        return zip(repeat(pid), values.tolist(), freq[values].tolist())

    return _per_procurement_arrays(run, ["procurement_id", "null_near", "freq"])


def _null_histogram(events: DataFrame, testable: DataFrame, delta: float, permutations: int, seed: int,
                    stratum: str | None) -> DataFrame:
    """How often each number of close pairs comes up. Without close bids it is zero in every permutation."""
    plan = _block_plan(testable.filter("close_d > 0"), permutations)
    never = testable.filter("close_d = 0").select("procurement_id", F.lit(0).cast("long").alias("null_near"), F.lit(permutations).cast("long").alias("freq"))
    cols = ["procurement_id", "bid_id", "participant_inn", "_t"]
    e = _timed(events).select(*cols, (F.col(stratum) if stratum else F.lit(None).cast("string")).alias("_stratum"))
    blocked = _explode_blocks(e, plan)
    hist = spread_work(blocked, "_group", "_block").groupBy("_group", "_block").applyInPandas(
        _histogram_kernel(delta, permutations, seed, stratum is not None), HIST_SCHEMA
    )
    return hist.groupBy("procurement_id", "null_near").agg(F.sum("freq").alias("freq")).unionByName(never)


def _summarise_null(hist: DataFrame, observed: DataFrame) -> DataFrame:
    """p-value, mean, sample sd and 2.5%/97.5% quantiles (linear) from null histograms."""
    h = hist.join(observed.select("procurement_id", "near_d", "cross_pairs"), "procurement_id")
    w = Window.partitionBy("procurement_id")
    v = F.col("null_near") / F.col("cross_pairs")
    h = (
        h.withColumn("_v", v)
        .withColumn("_B", F.sum("freq").over(w))
        .withColumn("_mean", F.sum(F.col("freq") * v).over(w) / F.col("_B"))
        .withColumn("_cum", F.sum("freq").over(w.orderBy("null_near").rowsBetween(Window.unboundedPreceding, 0)))
    )

    def quantile(q: float) -> Column:
        pos = (F.col("_B") - 1) * q
        k = F.floor(pos)
        lo = F.min(F.when(F.col("_cum") > k, F.col("_v")))
        hi = F.min(F.when(F.col("_cum") > k + 1, F.col("_v")))
        return lo + F.first(pos - k) * (F.coalesce(hi, lo) - lo)

    return h.groupBy("procurement_id").agg(
        F.first("_B").cast("int").alias("permutations"),
        ((F.sum(F.when(F.col("null_near") >= F.col("near_d"), F.col("freq")).otherwise(0)) + 1)
         / (F.first("_B") + 1)).alias("p_value"),
        F.first("_mean").alias("null_mean"),
        F.sqrt(F.sum(F.col("freq") * (F.col("_v") - F.col("_mean")) ** 2) / (F.first("_B") - 1)).alias("null_sd"),
        quantile(0.025).alias("null_q025"),
        quantile(0.975).alias("null_q975"),
    )


def _materialised(events: DataFrame, delta: float, with_min_gap: bool = True,
                  what: str = "clean_bid_events") -> tuple[DataFrame, DataFrame]:
    """Events and their per-procurement statistics, each computed once. Fails without events.

    Both feed several branches of a permutation test (observed values, the block plan,
    the null summary); checkpointing them to the shared folder keeps Spark from
    recomputing the cleaning pipeline per branch and cuts the lineage of the long
    permutation stage.
    """
    shared_dir(events.sparkSession)
    events = require_rows(events.checkpoint(), what)
    stats = _per_procurement(_timed(events), {"d": delta}, with_min_gap=with_min_gap).checkpoint()
    return events, stats


def _check_params(delta: float, permutations: int) -> None:
    if delta <= 0:
        raise ValueError("delta must be positive")
    if permutations < 100:
        raise ValueError("at least 100 permutations are required")


def synchrony_permutation_test(events: DataFrame, delta: float = 5, permutations: int = 10000,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    """Per procurement: observed close-pair share and its label-permutation null."""
    _check_params(delta, permutations)
    events, stats = _materialised(events, delta)
    testable = stats.filter(F.col("participants") >= 2)
    hist = _null_histogram(events, testable, delta, permutations, seed, None)
    null = _summarise_null(hist, testable)
    out = stats.join(null, "procurement_id", "left")
    return out.select(
        "procurement_id", "rows", "participants", "cross_pairs",
        F.try_divide(F.col("near_d"), F.col("cross_pairs")).alias("near_fraction"),
        "min_gap_seconds",
        F.coalesce("permutations", F.lit(0)).alias("permutations"),
        "p_value", "null_mean", "null_sd", "null_q025", "null_q975",
    )


def blocked_permutation_test(events_with_stage: DataFrame, delta: float = 5, permutations: int = 10000,
                             seed: int = DEFAULT_SEED, stratum: str = "stage") -> DataFrame:
    """As the synchrony test, but labels move only among bids of the same stratum."""
    _check_params(delta, permutations)
    events_with_stage, stats = _materialised(events_with_stage, delta, with_min_gap=False, what="blocked_permutation_test")
    e = _timed(events_with_stage)
    strata = e.groupBy("procurement_id").agg(F.count_distinct(F.coalesce(F.col(stratum), F.lit("\u0000")))
                                             .cast("int").alias("strata"))
    mixed = e.groupBy("procurement_id", stratum).agg(F.count_distinct("participant_inn").alias("_k")).groupBy(
        "procurement_id").agg(F.max("_k").alias("_kmax"))
    testable = stats.join(mixed, "procurement_id").filter((F.col("participants") >= 2) & (F.col("_kmax") >= 2))
    hist = _null_histogram(events_with_stage, testable, delta, permutations, seed, stratum)
    null = _summarise_null(hist, testable)
    out = stats.join(strata, "procurement_id").join(null.select("procurement_id", "permutations", "p_value"),
                                                    "procurement_id", "left")
    return out.select(
        "procurement_id", "strata",
        F.try_divide(F.col("near_d"), F.col("cross_pairs")).alias("near_fraction"),
        F.coalesce("permutations", F.lit(0)).alias("permutations"), "p_value",
    )


PAIR_SCHEMA = ("procurement_id string, inn_a string, inn_b string, pair_events long, near long, "
               "min_gap_us long, exceed long, permutations long")


def _pair_kernel(delta: int, permutations: int, seed: int):
    delta_us = int(delta * MICROS)
    columns = ["procurement_id", "inn_a", "inn_b", "pair_events", "near", "min_gap_us", "exceed", "permutations"]

    def run(bids: dict[str, np.ndarray]) -> Iterable[tuple]:
        pid, block, blocks = str(bids["procurement_id"][0]), int(bids["_block"][0]), int(bids["_blocks"][0])
        b = _block_size(permutations, blocks, block)
        codes, names = pd.factorize(bids["participant_inn"], sort=True)
        labels = codes.astype(np.int64)
        k = len(names)
        t = bids["_t"]
        i, j = K.close_pairs(t, delta_us)
        lo = np.minimum(labels[i], labels[j])
        hi = np.maximum(labels[i], labels[j])
        keep = lo != hi
        observed = np.bincount(lo[keep] * k + hi[keep], minlength=k * k).reshape(k, k)
        rng = np.random.default_rng(K.stream_seed(seed, pid, block))
        exceed = K.null_pair_exceed(_narrow(codes), k, i, j, observed, b, rng)
        sizes = np.bincount(labels, minlength=k)
        rows = []
        times = [np.sort(t[labels == a]) for a in range(k)]
        for a in range(k):
            for c in range(a + 1, k):
                gap = -1
                if block == 0:
                    pos = np.searchsorted(times[c], times[a])
                    left = np.abs(times[a] - times[c][np.clip(pos - 1, 0, len(times[c]) - 1)])
                    right = np.abs(times[c][np.clip(pos, 0, len(times[c]) - 1)] - times[a])
                    gap = int(min(left.min(), right.min()))
                rows.append((pid, names[a], names[c], int(sizes[a] * sizes[c]), int(observed[a, c]), gap,
                             int(exceed[a, c]), b))
        return rows

    return _per_procurement_arrays(run, columns)


def pair_synchrony_test(events: DataFrame, delta: float = 5, permutations: int = 10000,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Per bidder pair of a procurement: close-pair share, minimum gap and permutation p-value."""
    _check_params(delta, permutations)
    events, stats = _materialised(events, delta, with_min_gap=False)
    testable = stats.filter(F.col("participants") >= 2)
    plan = _block_plan(testable, permutations)
    e = _timed(events).select("procurement_id", "bid_id", "participant_inn", "_t")
    blocked = _explode_blocks(e, plan)
    res = spread_work(blocked, "_group", "_block").groupBy("_group", "_block").applyInPandas(
        _pair_kernel(delta, permutations, seed), PAIR_SCHEMA
    )
    out = res.groupBy("procurement_id", "inn_a", "inn_b").agg(
        F.first("pair_events").alias("pair_events"),
        F.first("near").alias("near"),
        F.max("min_gap_us").alias("min_gap_us"),
        F.sum("exceed").alias("exceed"),
        F.sum("permutations").alias("b"),
    )
    return out.select(
        "procurement_id", "inn_a", "inn_b", "pair_events",
        (F.col("near") / F.col("pair_events")).alias("near_share"),
        (F.col("min_gap_us") / MICROS).alias("min_gap_seconds"),
        ((F.col("exceed") + 1) / (F.col("b") + 1)).alias("p_value"),
    )


PAIR_HISTOGRAM = "procurement_id string, inn_a string, inn_b string, freq array<long>"


def _pair_histogram_kernel(delta: float, permutations: int, seed: int):
    delta_us = int(delta * MICROS)

    def run(bids: dict[str, np.ndarray]) -> Iterable[tuple]:
        pid, block, blocks = str(bids["procurement_id"][0]), int(bids["_block"][0]), int(bids["_blocks"][0])
        codes, names = pd.factorize(bids["participant_inn"], sort=True)
        k, names = len(names), np.asarray(names)
        i, j = K.close_pairs(bids["_t"], delta_us)
        rng = np.random.default_rng(K.stream_seed(seed, pid, block))
        found = K.null_pair_histogram(_narrow(codes), k, i, j, _block_size(permutations, blocks, block), rng)
        # Pairs that no permutation brings close add nothing to a sum.
        return [(pid, names[pair // k], names[pair % k], np.trim_zeros(found[pair], "b").tolist()) for pair in np.flatnonzero(found[:, 1:].any(axis=1))]

    return _per_procurement_arrays(run, ["procurement_id", "inn_a", "inn_b", "freq"])


@F.pandas_udf(ArrayType(DoubleType()))
def _distribution_of_sum(parts: pd.Series) -> pd.Series:
    """The distribution of a sum, given the distributions (from 0 on) of its independent parts."""
    return parts.map(lambda held: reduce(np.convolve, held))


def pair_synchrony_study(events: DataFrame, delta: float = 5, permutations: int = 10000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per bidder pair with two or more common auctions: close bids in all of them against chance.

    Labels are permuted within each procurement, independently of the others. The null
    distribution of the sum therefore follows from those of the single procurements, which are
    simulated apart and then added up: first in portions, then over all portions, so that a pair
    that meets everywhere doesn't end up in one row. Pairs that never bid close together need no
    simulation; every permutation reaches their count of zero.
    """
    _check_params(delta, permutations)
    events, stats = _materialised(events, delta, with_min_gap=False)
    pair = ["inn_a", "inn_b"]
    held = events.groupBy("procurement_id", "participant_inn").agg(F.count(F.lit(1)).alias("_n"))
    a, b = (held.select("procurement_id", F.col("participant_inn").alias(inn), F.col("_n").alias(n)) for inn, n in zip(pair, ("_na", "_nb")))
    near = near_bid_pairs(events, delta).groupBy(
        "procurement_id", F.least(*pair).alias("inn_a"), F.greatest(*pair).alias("inn_b")).agg(F.count(F.lit(1)).alias("_near"))
    chance = 2.0 * F.col("close_d") * F.col("_na") * F.col("_nb") / (F.col("rows") * (F.col("rows") - 1))
    meetings = a.join(b, "procurement_id").filter("inn_a < inn_b").join(stats.select("procurement_id", "rows", "close_d"), "procurement_id").join(
        near, ["procurement_id", *pair], "left").select("procurement_id", *pair, F.coalesce("_near", F.lit(0)).alias("_near"), chance.alias("_chance"))
    study = meetings.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("procedures"), F.sum("_near").alias("near_pairs"), F.sum("_chance").alias("expected"),
        F.max(F.col("_near") - F.col("_chance")).alias("_top")).filter("procedures >= 2").checkpoint()

    close = study.filter("near_pairs > 0").select(*pair)
    where = meetings.filter("_chance > 0").join(close, pair, "left_semi").select("procurement_id", *pair).checkpoint()
    plan = _block_plan(stats.join(where.select("procurement_id").distinct(), "procurement_id", "left_semi"), permutations)
    blocked = _explode_blocks(_timed(events).select("procurement_id", "bid_id", "participant_inn", "_t"), plan)
    drawn = spread_work(blocked, "_group", "_block").groupBy("_group", "_block").applyInPandas(
        _pair_histogram_kernel(delta, permutations, seed), PAIR_HISTOGRAM)
    counts = drawn.join(where, ["procurement_id", *pair], "left_semi").groupBy("procurement_id", *pair).agg(F.collect_list("freq").alias("_blocks"))
    total = F.reduce("_blocks", F.array().cast("array<bigint>"), lambda held, block: F.zip_with(
        held, block, lambda x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))))
    portions = counts.groupBy(*pair, F.pmod(F.xxhash64("procurement_id"), F.lit(64))).agg(
        F.collect_list(F.transform(total, lambda n: n / F.lit(float(permutations)))).alias("_parts")).withColumn("_sum", _distribution_of_sum("_parts"))
    null = portions.groupBy(*pair).agg(F.collect_list("_sum").alias("_parts")).withColumn("_null", _distribution_of_sum("_parts"))
    reached = F.aggregate(F.slice("_null", F.col("near_pairs") + 1, F.size("_null")), F.lit(0.0), lambda total, p: total + p)
    tail = F.when(F.col("near_pairs") == 0, 1.0).otherwise(F.coalesce(F.least(reached, F.lit(1.0)), F.lit(0.0)))
    return study.join(null.select(*pair, "_null"), pair, "left").select(
        *pair, "procedures", "near_pairs", "expected", (F.col("near_pairs") - F.col("expected") - F.col("_top")).alias("excess_without_top"),
        ((1 + permutations * tail) / (permutations + 1)).alias("p_value"))


def sensitivity_analysis(events: DataFrame, deltas: tuple[int, ...] = (1, 5, 30)) -> DataFrame:
    """Pooled close-pair share per threshold, overall and leaving each procurement out."""
    names = {f"s{d}": d for d in deltas}
    per = _per_procurement(_timed(events), names, with_min_gap=False)
    long = per.select(
        "procurement_id", "cross_pairs",
        F.explode(F.array(*[F.struct(F.lit(d).alias("delta_seconds"), F.col(f"near_{n}").alias("near"))
                            for n, d in names.items()])).alias("_d"),
    ).select("procurement_id", "cross_pairs", "_d.delta_seconds", "_d.near")
    totals = long.groupBy("delta_seconds").agg(F.sum("near").alias("_tn"), F.sum("cross_pairs").alias("_tc"))
    overall = totals.select(
        "delta_seconds", F.lit(None).cast("string").alias("left_out"),
        F.col("_tn").cast("bigint").alias("near_pairs"), F.col("_tc").cast("bigint").alias("cross_pairs"),
    )
    loo = long.filter(F.col("cross_pairs") > 0).join(F.broadcast(totals), "delta_seconds").select(
        "delta_seconds", F.col("procurement_id").alias("left_out"),
        (F.col("_tn") - F.col("near")).cast("bigint").alias("near_pairs"),
        (F.col("_tc") - F.col("cross_pairs")).cast("bigint").alias("cross_pairs"),
    )
    out = overall.unionByName(loo)
    return out.select(
        F.col("delta_seconds").cast("int").alias("delta_seconds"), "left_out", "near_pairs", "cross_pairs",
        F.try_divide(F.col("near_pairs"), F.col("cross_pairs")).alias("near_share"),
    )


def fdr_adjust(tests: DataFrame, p_col: str = "p_value", alpha: float = 0.05) -> DataFrame:
    """Benjamini-Hochberg q-values over every test with a p-value.

    Positions are computed on the distinct p-values (a Monte Carlo p-value with B
    permutations takes at most B + 1 values), so the ordered window runs over that
    small table, never over the tests; the q-values are joined back by p-value.
    """
    fam = tests.filter(F.col(p_col).isNotNull())
    distinct = fam.groupBy(F.col(p_col).alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    asc = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct.withColumn("_pos", F.sum("_c").over(asc)).withColumn(
        "_m", F.sum("_c").over(Window.partitionBy(F.lit(1)))
    )
    desc = Window.orderBy(F.col("_p").desc()).rowsBetween(Window.unboundedPreceding, 0)
    q = ranked.withColumn("_q", F.least(F.lit(1.0), F.min(F.col("_m") * F.col("_p") / F.col("_pos")).over(desc)))
    out = fam.join(q.select("_p", "_q"), fam[p_col] == q["_p"])
    return out.select("procurement_id", F.col(p_col).alias("p_value"), F.col("_q").alias("q_value"),
                      (F.col("_q") <= alpha).alias("reject"))
