"""Do wins fall as chance would have it? Exact tests for bidders in a market and for rivals in regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.exact import fisher_p_value, win_tail_probabilities
from bidscope.operators.markets import MARKET, procurement_winners
from bidscope.session import shared_dir


def exact_win_test(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    """How likely each bidder's wins in a market are if every procedure has a random winner.

    A market is a customer and a product code with at least two won procedures; NULL is a value
    like any other. Procedures only count by their number of bidders, so a bidder's row carries
    one entry per such number, however many procedures it entered.
    """
    winners = procurement_winners(participations, procurements).select("procurement_id", *MARKET, "winner")
    held = winners.groupBy(*MARKET).agg(F.count(F.lit(1)).alias("_held")).filter(F.col("_held") >= 2)
    sizes = participations.groupBy("procurement_id").agg(F.count(F.lit(1)).alias("bidders"))
    entries = participations.select("procurement_id", "participant_inn").join(sizes, "procurement_id").join(winners, "procurement_id")
    alike = entries.groupBy(*MARKET, "participant_inn", "bidders").agg(
        F.count(F.lit(1)).alias("procedures"), F.count_if(F.col("participant_inn") == F.col("winner")).alias("wins"))
    per_bidder = alike.groupBy(*MARKET, "participant_inn").agg(
        F.sum("procedures").alias("procedures"), F.sum("wins").alias("wins"),
        F.sort_array(F.collect_list(F.struct("bidders", "procedures"))).alias("_chances"))
    expected = F.aggregate("_chances", F.lit(0.0), lambda total, c: total + c["procedures"] / c["bidders"])
    tested = per_bidder.alias("b").join(held.alias("m"), [F.col(f"b.{c}").eqNullSafe(F.col(f"m.{c}")) for c in MARKET], "left_semi")
    return tested.withColumn("_p", win_tail_probabilities("_chances", "wins")).select(
        *MARKET, "participant_inn", "procedures", "wins", expected.alias("expected"), "_p.p_high", "_p.p_low")


def with_q_values(tests: DataFrame, p_value: str = "p_value") -> DataFrame:
    """``tests`` with ``q_value``, adjusted after Benjamini and Hochberg over all rows with a p-value.

    Distinct p-values are sorted over many tasks. What a task needs from the others, the tests
    before it and the smallest ratio after it, comes from a table with one row per task.
    """
    shared_dir(tests.sparkSession)
    counts = tests.filter(F.col(p_value).isNotNull()).groupBy(F.col(p_value).alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    placed = counts.orderBy("_p").withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = Window.orderBy("_part")
    before = placed.groupBy("_part").agg(F.sum("_c").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_m"))
    within = Window.partitionBy("_part").orderBy("_p")
    ratio = placed.join(F.broadcast(before), "_part").withColumn(
        "_ratio", F.col("_m") * F.col("_p") / (F.col("_before") + F.sum("_c").over(within)))
    after = ratio.groupBy("_part").agg(F.min("_ratio").alias("_least")).select(
        "_part", F.min("_least").over(parts.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    here = F.min("_ratio").over(within.rowsBetween(0, Window.unboundedFollowing))
    adjusted = ratio.join(F.broadcast(after), "_part").select("_p", F.least(F.lit(1.0), here, "_after").alias("q_value"))
    return tests.join(adjusted, F.col(p_value) == F.col("_p"), "left").drop("_p")


def territory_division_test(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    """Whether the winner between two rivals depends on the region.

    A duel is a procedure that both entered and exactly one of them won. Each region with a duel
    is tested against all other regions of the pair, if it has any.
    """
    entries = participations.join(procurements.select("procurement_id", F.lower("region").alias("region")).filter(
        F.col("region").isNotNull()), "procurement_id").select("procurement_id", "region", "participant_inn", F.coalesce(F.col("rank") == 1, F.lit(False)).alias("won"))
    # A duel has a winner, so only winners are paired with the others.
    duels = entries.filter("won").select("procurement_id", "region", F.col("participant_inn").alias("winner")).join(
        entries.filter("NOT won").select("procurement_id", F.col("participant_inn").alias("loser")), "procurement_id")
    a_wins = F.col("winner") < F.col("loser")
    per_region = duels.groupBy(F.least("winner", "loser").alias("inn_a"), F.greatest("winner", "loser").alias("inn_b"), "region").agg(
        F.count_if(a_wins).alias("wins_a"), F.count_if(~a_wins).alias("wins_b"))
    pair = Window.partitionBy("inn_a", "inn_b")
    tables = per_region.withColumns({
        "_regions": F.count(F.lit(1)).over(pair), "other_wins_a": F.sum("wins_a").over(pair) - F.col("wins_a"),
        "other_wins_b": F.sum("wins_b").over(pair) - F.col("wins_b")}).filter(F.col("_regions") >= 2).drop("_regions")
    shared_dir(participations.sparkSession)
    counts = ["wins_a", "wins_b", "other_wins_a", "other_wins_b"]
    tests = tables.withColumn("p_value", fisher_p_value(*counts)).checkpoint()
    return with_q_values(tests).select("inn_a", "inn_b", "region", *counts, "p_value", "q_value")
