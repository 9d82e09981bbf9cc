"""What remains of a measure after the usual level of each bidder, customer, region and so on is taken out.

Effects are the least-squares solution of a model with one 0/1 column per level. Its normal
equations only hold how often two levels occur together, so they are counted once, and
conjugate gradients then work on these counts instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.session import shared_dir


def residuals(rows: DataFrame, effects: list[str], value: str, precision: float = 1e-11, max_steps: int = 10_000) -> DataFrame:
    """``rows`` with ``residual``: ``value`` minus a constant and one effect per column of ``effects``.

    NULL is a level like any other. Residuals are unique even where effects can't be told apart,
    as with a customer that only ever buys in one region. The search ends when what is left of
    the normal equations has shrunk by ``precision``; each step is one pass over the counts. A
    search that takes more than ``max_steps`` fails.
    """
    shared_dir(rows.sparkSession)
    own = rows.select(F.struct(*rows.columns).alias("_row"), F.col(value).cast("double").alias("_y"), F.array(*[
        F.concat(F.lit(f"{i}"), F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))) for i, c in enumerate(effects)]).alias("_levels"))
    own = own.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    mean = own.agg(F.avg("_y")).first()[0]
    alike = own.groupBy("_levels").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("_y") - F.lit(mean)).alias("y"))
    pairs = alike.select(F.explode("_levels").alias("level"), "_levels", "n").select("level", F.explode("_levels").alias("other"), "n")
    pairs = pairs.groupBy("level", "other").agg(F.sum("n").alias("n")).checkpoint()
    sums = alike.select(F.explode("_levels").alias("level"), "n", "y").groupBy("level").agg(F.sum("n").alias("size"), F.sum("y").alias("r"))
    # x: effects, r: what the normal equations still lack, p: direction of the next step.
    state = sums.select("level", "size", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("size")).alias("p")).checkpoint()
    left = first = state.agg(F.sum(F.col("r") * F.col("r") / F.col("size"))).first()[0] or 0.0
    steps = 0
    while left > first * precision**2:
        steps += 1
        if steps > max_steps:
            raise RuntimeError(f"effects did not converge in {max_steps} steps")
        # Merge joins: a copy of the effects in every step would pass through the driver.
        along = pairs.join(state.select(F.col("level").alias("other"), "p").hint("merge"), "other").groupBy("level").agg(F.sum(F.col("n") * F.col("p")).alias("q"))
        step = state.join(along.hint("merge"), "level").checkpoint()
        curve = step.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        if curve <= 0:  # nothing but rounding is left
            break
        by = left / curve
        rest = F.col("r") - F.lit(by) * F.col("q")
        after = step.agg(F.sum(rest * rest / F.col("size"))).first()[0]
        state = step.select("level", "size", (F.col("x") + F.lit(by) * F.col("p")).alias("x"), rest.alias("r"),
                            (rest / F.col("size") + F.lit(after / left) * F.col("p")).alias("p"))
        left = after
    fitted = own.select("_id", F.explode("_levels").alias("level")).join(state.select("level", "x").hint("merge"), "level").groupBy("_id").agg(F.sum("x").alias("_fit"))
    return own.join(fitted, "_id").select("_row.*", (F.col("_y") - F.lit(mean) - F.col("_fit")).alias("residual"))


PRICE_EFFECTS = ["participant_inn", "customer_inn", "region", "okpd2", "year"]


def co_bidder_residuals(metrics: DataFrame, procurements: DataFrame) -> DataFrame:
    """How far two rivals' price reductions stay below or above their usual ones where they meet.

    ``metrics`` holds the priced participations. The usual reduction depends on bidder, customer,
    region, product and year.
    """
    notices = procurements.select("procurement_id", "customer_inn", F.lower("region").alias("region"), "okpd2", F.year("published_at").alias("year"))
    rows = metrics.select("procurement_id", "participant_inn", "reduction_pct").join(notices, "procurement_id")
    net = residuals(rows, PRICE_EFFECTS, "reduction_pct").select("procurement_id", "participant_inn", "residual").checkpoint()
    a = net.select("procurement_id", F.col("participant_inn").alias("inn_a"), F.col("residual").alias("_a"))
    b = net.select("procurement_id", F.col("participant_inn").alias("inn_b"), F.col("residual").alias("_b"))
    return a.join(b, "procurement_id").filter("inn_a < inn_b").groupBy("inn_a", "inn_b").agg(
        F.count(F.lit(1)).alias("shared_procedures"), F.avg("_a").alias("mean_residual_a"), F.avg("_b").alias("mean_residual_b"))
