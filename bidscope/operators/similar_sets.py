"""Pairs of similar sets, found through their rarer elements.

Two sets of which a large share is common must meet within the rarest few elements of both,
so only these are joined. For the most similar sets of each one no such share is known; there,
elements that nearly every set has are only counted between sets that meet elsewhere, and sets
that share nothing else are looked up where they could still be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.synchrony import spread_work
from bidscope.session import shared_dir

#: Elements of more sets than this are common. The most frequent ones, one for each bit of a number, don't pair sets.
COMMON_FROM, COMMON_AT_MOST = 1000, 62
# Keeps products of whole numbers and shares on the right side of a limit.
TINY = 1e-9


def rare_first(sets: DataFrame, item: list[str], element: list[str]) -> DataFrame:
    """Distinct (item, element) rows with ``place``, 1 for the set's rarest element, and ``size`` of the set."""
    often = sets.groupBy(*element).agg(F.count(F.lit(1)).alias("_often"))
    one = Window.partitionBy(*item)
    return sets.join(often, element).select(
        *sets.columns, F.row_number().over(one.orderBy("_often", *element)).alias("place"),
        F.count(F.lit(1)).over(one).alias("size"))


def in_prefix(least: float) -> Column:
    """Whether an element is among those of which sets with a Jaccard similarity of ``least`` share at least one."""
    return F.col("place") <= F.col("size") - F.ceil(F.lit(least) * F.col("size") - TINY) + 1


def can_reach(least: float, a: str, b: str) -> Column:
    """Whether two sets that first meet at these places can still be similar enough."""
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return (rest + 1) * (1 + least) >= least * (F.col(f"{a}.size") + F.col(f"{b}.size")) - TINY


def best_peers(sets: DataFrame, k: int) -> DataFrame:
    """Distinct (item, element) rows to (item, rank, peer, common, jaccard): the k most similar other items of each.

    Ties go to more common elements, then to the smaller peer. Items with equal sets are compared
    once for all of them, so the many that have only one very common element cost no more than one.
    Items that share no element with others have no row.
    """
    shared_dir(sets.sparkSession)
    sets = sets.checkpoint()
    same = ["_size", "_hash", "_check"]
    items = sets.groupBy("item").agg(
        F.count(F.lit(1)).alias("_size"), F.bit_xor(F.xxhash64("element")).alias("_hash"),
        F.bit_xor(F.xxhash64(F.lit(1), "element")).alias("_check"))
    members = items.join(items.groupBy(*same).agg(F.min("item").alias("of")), same).select("of", "item", "_size").checkpoint()
    # Numbers in the order of names, so that ties can be broken without the names.
    classes = members.filter(F.col("of") == F.col("item")).select("of", F.col("_size").alias("size")).orderBy("of").withColumn(
        "id", F.monotonically_increasing_id()).checkpoint()
    edges = sets.join(classes, F.col("item") == F.col("of")).select("id", "size", "element").checkpoint()
    often = edges.groupBy("element").agg(F.count(F.lit(1)).alias("_often")).filter(F.col("_often") > COMMON_FROM)
    common = often.orderBy(F.col("_often").desc(), "element").limit(COMMON_AT_MOST).withColumn(
        "bit", (F.row_number().over(Window.orderBy("element")) - 1).cast("int")).select("element", "bit").checkpoint()
    marks = edges.join(F.broadcast(common), "element").select("id", "size", "bit").checkpoint()
    held = marks.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("held"), F.count(F.lit(1)).alias("_marks"))

    rarer = edges.join(F.broadcast(common), "element", "left_anti").join(held.drop("_marks"), "id", "left").fillna(0, ["held"])
    holders = rarer.groupBy("element").agg(F.collect_list(F.struct("id", "size", "held")).alias("_holders")).select(
        "element", *[F.col(f"_holders.{c}").alias(f"{c}s") for c in ("id", "size", "held")])
    met = spread_work(rarer.join(holders, "element").drop("element"), "id").sortWithinPartitions("id")
    found = met.mapInArrow(lambda parts: _most_similar(parts, k + 1), "id long, peer long, common long, sum long").checkpoint()

    # Sets that share common elements only are at most this similar. Of those with the same common elements, the smallest come first.
    worst = found.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.min(F.col("common") / (F.col("sum") - F.col("common"))).alias("_worst"))
    open_ = classes.join(held, "id").join(worst, "id", "left").filter(
        F.col("_n").isNull() | (F.col("_n") <= k) | (F.col("_worst") <= F.col("_marks") / F.col("size") + TINY)).select("id")
    smallest = Window.partitionBy("held").orderBy("size", "id")
    first = classes.join(held, "id").withColumn("_n", F.row_number().over(smallest)).filter(F.col("_n") <= k + 1).select("id")
    seldom = marks.join(open_, "id", "left_semi").alias("a").join(marks.join(first, "id", "left_semi").alias("b"), "bit").groupBy(
        F.col("a.id").alias("id"), F.col("b.id").alias("peer")).agg(
        F.count(F.lit(1)).alias("common"), F.first(F.col("a.size") + F.col("b.size")).alias("sum"))

    # A pair found both ways has its full count from the first.
    both = found.unionByName(seldom).groupBy("id", "peer").agg(F.max("common").alias("common"), F.first("sum").alias("sum"))
    scored = both.withColumn("jaccard", F.col("common") / (F.col("sum") - F.col("common")))
    best = _top(scored.withColumnRenamed("id", "item"), k + 1).drop("rank")
    names = classes.select("id", "of")
    named = best.join(names.withColumnRenamed("of", "_peer_of"), F.col("peer") == F.col("id")).drop("id", "peer").join(
        names, F.col("item") == F.col("id")).select("of", "_peer_of", "common", "jaccard")
    by_name = Window.partitionBy("of").orderBy("item")
    # No item needs more peers than these from one class.
    peers = members.withColumn("_n", F.row_number().over(by_name)).filter(F.col("_n") <= k + 1).select(
        F.col("of").alias("_peer_of"), F.col("item").alias("peer"))
    near = _top(named.join(peers, "_peer_of").withColumnRenamed("of", "item"), k + 1).drop("rank").withColumnRenamed("item", "of")
    return _top(members.select("of", "item").join(near, "of").filter(F.col("item") != F.col("peer")), k)


def _most_similar(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by set, each with all holders of one of its elements, to the k most similar holders of every set.

    ``held`` has a bit for each common element; these elements are counted here too. Of the set
    that a batch ends with, only one count per holder is kept until its next rows come.
    """
    last, kept = None, None
    for batch in batches:
        found = []
        ids = batch.column("id").to_numpy()
        lists = [batch.column(c) for c in ("ids", "sizes", "helds")]
        ends = lists[0].offsets.to_numpy()
        peers, sizes, helds = (x.values.to_numpy() for x in lists)
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else []
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            here = slice(ends[start], ends[end])
            part = _counted(peers[here], np.ones(ends[end] - ends[start], dtype=np.int64), sizes[here], helds[here])
            own = ids[start], batch.column("size")[int(start)].as_py(), batch.column("held")[int(start)].as_py()
            if last is not None and last[0] == own[0]:
                part = _counted(*(np.concatenate(x) for x in zip(kept, part)))
            elif last is not None:
                found.append(_best(*last, *kept, k))
            last, kept = own, part
        yield _rows(found)
    if last is not None:
        yield _rows([_best(*last, *kept, k)])


def _counted(peers: np.ndarray, counts: np.ndarray, sizes: np.ndarray, helds: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry per peer, with its counts added up."""
    order = np.argsort(peers, kind="stable")
    ordered = peers[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    at = order[first]
    return peers[at], np.add.reduceat(counts[order], first), sizes[at], helds[at]


def _best(item: int, size: int, held: int, peers: np.ndarray, counts: np.ndarray, sizes: np.ndarray, helds: np.ndarray, k: int) -> np.ndarray:
    common = counts + np.bitwise_count(helds & held)
    jaccard = common / (size + sizes - common)
    if len(peers) > k:
        likely = np.flatnonzero(jaccard >= np.partition(jaccard, -k)[-k])
        likely = likely[np.lexsort((peers[likely], -common[likely], -jaccard[likely]))[:k]]
        peers, common, sizes = peers[likely], common[likely], sizes[likely]
    return np.stack([np.full(len(peers), item), peers, common, size + sizes])


def _rows(found: list[np.ndarray]) -> pa.RecordBatch:
    columns = np.concatenate(found, axis=1) if found else np.empty((4, 0), dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "peer", "common", "sum"])


def _top(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col("jaccard").desc(), F.col("common").desc(), "peer")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item", "rank", "peer", "common", "jaccard")
