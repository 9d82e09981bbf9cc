"""Orders of bidding turns that several auctions have in common."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.session import shared_dir


def turns_of_auctions(bids: DataFrame) -> DataFrame:
    """(procurement_id, turn from 1, participant_inn); consecutive bids of one bidder are one turn."""
    order = Window.partitionBy("procurement_id").orderBy("submitted_at", "bid_id")
    timed = bids.filter(F.col("submitted_at").isNotNull()).withColumn("_before", F.lag("participant_inn").over(order))
    starts = timed.filter(~F.col("participant_inn").eqNullSafe(F.col("_before")))
    return starts.select("procurement_id", F.row_number().over(order).alias("turn"), "participant_inn")


def bidding_turns(bids: DataFrame, min_bidders: int = 3, min_auctions: int = 3) -> DataFrame:
    """Unbroken runs of turns by three or more firms that occur in at least three auctions.

    A run is left out if a longer one that contains it occurs in as many auctions. The search
    starts from each turn with the shortest run that has enough bidders, and makes runs longer by
    one turn per round as long as they recur, so runs that don't recur are never spelled out.
    """
    shared_dir(bids.sparkSession)
    turns = turns_of_auctions(bids).checkpoint()
    auctions = turns.groupBy("procurement_id").agg(F.sort_array(F.collect_list(F.struct("turn", "participant_inn")))["participant_inn"].alias("order"))
    starts = auctions.filter(F.size(F.array_distinct("order")) >= min_bidders).select("procurement_id", "order", F.posexplode("order").alias("start", "_first"))
    # The turn that brings in the last bidder needed: the bidders' first turns from here on, in order.
    ahead = F.slice("order", F.col("start") + 1, F.size("order"))
    firms = F.array_distinct(ahead)
    seeds = starts.withColumn("_last", F.get(firms, F.lit(min_bidders - 1))).filter(F.col("_last").isNotNull()).select(
        "procurement_id", (F.col("start") + 1).alias("start"), (F.col("start") + F.array_position(ahead, F.col("_last"))).cast("int").alias("end"),
        F.slice(ahead, F.lit(1), F.array_position(ahead, F.col("_last")).cast("int")).alias("run"))

    def recurring(found: DataFrame, key: list[str]) -> DataFrame:
        """Occurrences of runs found in enough auctions; the first one stands for the run."""
        runs = found.groupBy(*key).agg(F.count_distinct("procurement_id").alias("occurrences"), F.min(F.struct("procurement_id", "start", "end")).alias("_id"))
        kept = found.join(runs.filter(F.col("occurrences") >= min_auctions), key)
        return kept.select("procurement_id", "start", "end", F.col("_id").alias("run"), "occurrences").checkpoint()

    rounds = [recurring(seeds, ["run"])]
    following = turns.select("procurement_id", (F.col("turn") - 1).alias("end"), F.col("participant_inn").alias("next"))
    while not rounds[-1].isEmpty():
        longer = rounds[-1].drop("occurrences").join(following, ["procurement_id", "end"]).withColumn("end", F.col("end") + 1)
        rounds.append(recurring(longer, ["run", "next"]))
    found = reduce(DataFrame.unionByName, rounds)
    # One turn less at either end gives the runs that this one contains.
    around = found.select("procurement_id", F.inline(F.array(
        F.struct((F.col("start") + 1).alias("start"), F.col("end").alias("end")), F.struct(F.col("start").alias("start"), (F.col("end") - 1).alias("end")))),
        F.col("occurrences").alias("_around")).groupBy("procurement_id", "start", "end").agg(F.max("_around").alias("_around"))
    closed = found.join(around, ["procurement_id", "start", "end"], "left").groupBy("run", "occurrences").agg(
        F.max(F.coalesce("_around", F.lit(0))).alias("_around")).filter(F.col("_around") < F.col("occurrences"))
    shown = closed.select("run.*", "occurrences").join(auctions, "procurement_id").select(
        F.slice("order", F.col("start"), F.col("end") - F.col("start") + 1).alias("turns"), "occurrences")
    return shown.select("turns", F.size("turns").alias("length"), F.size(F.array_distinct("turns")).alias("bidders"), "occurrences")
