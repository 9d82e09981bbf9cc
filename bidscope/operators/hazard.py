"""When bidders leave auctions: a discrete-time hazard model.

Every bidder is observed in each quarter of an auction in which it could still leave, from its
first bid on. A logistic model of leaving in that quarter then gives the hazard, and bidders
that stay to the end count as what they are: observed, but never seen to leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.session import shared_dir

NUMBERS = ["log10_nmck", "bidders"]
LEVELS = ["quarter", "region", "subject"]
QUARTERS = 4
#: Strength of the penalty on squared coefficients, which keeps them finite for rare levels.
PENALTY = 1.0
COEFFICIENTS = "feature string, level string, coefficient double, n bigint"


def exit_rows(trajectories: DataFrame, procurements: DataFrame) -> DataFrame:
    """One row per bidder and quarter 1 to 3 in which it could leave, with ``left`` (0.0 or 1.0).

    ``trajectories`` has one row per bidder and auction. A bidder leaves in the quarter of its
    last bid unless that is the last quarter or its price is the lowest. Auctions need two
    bidders, an initial price and bids at different times. A bid on the boundary between two
    quarters belongs to the later one.
    """
    auction = Window.partitionBy("procurement_id")
    t = trajectories.select(
        "procurement_id", "place", F.unix_micros("first_bid_at").alias("_in"), F.unix_micros("last_bid_at").alias("_out")).withColumns(
        {"_start": F.min("_in").over(auction), "_end": F.max("_out").over(auction), "bidders": F.count(F.lit(1)).over(auction).cast("double")})
    t = t.filter((F.col("bidders") >= 2) & (F.col("_end") > F.col("_start")))

    def quarter(at: str) -> Column:
        # Whole numbers, so that boundaries are exact.
        return F.least(F.lit(QUARTERS), F.expr(f"({QUARTERS} * ({at} - _start)) div (_end - _start) + 1")).cast("int")

    stays = (quarter("_out") == QUARTERS) | F.coalesce(F.col("place") == 1, F.lit(False))
    until = F.when(stays, F.lit(QUARTERS - 1)).otherwise(quarter("_out"))
    t = t.select("procurement_id", "bidders", stays.alias("_stays"), quarter("_in").alias("_from"), until.alias("_until")).filter("_from <= _until")
    t = t.withColumn("quarter", F.explode(F.sequence("_from", "_until")))
    left = (~F.col("_stays") & (F.col("quarter") == F.col("_until"))).cast("double")
    notices = procurements.filter(F.col("nmck") > 0).select(
        "procurement_id", F.log10(F.col("nmck").cast("double")).alias("log10_nmck"), F.lower("region").alias("region"),
        F.substring("okpd2", 1, 2).alias("subject"))
    return t.join(notices, "procurement_id").select(*NUMBERS, F.col("quarter").cast("string").alias("quarter"), "region", "subject", left.alias("left"))


def _sums(rows: DataFrame, levels: list[tuple[str, str]], beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at ``beta``, its gradient and its negative Hessian, summed up in one pass."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.column_stack([batch[NUMBERS].to_numpy(float)] + [(batch[c] == level).to_numpy(float) for c, level in levels])
            y, at = batch["left"].to_numpy(float), x @ beta
            p = 1.0 / (1.0 + np.exp(-at))
            table = np.vstack([x.T @ (x * (p * (1.0 - p))[:, None]), x.T @ (y - p)])
            i, j = np.nonzero(table)
            value = float((y * at - np.logaddexp(0.0, at)).sum())
            yield pd.DataFrame({"i": [-1, *i], "j": [-1, *j], "value": [value, *table[i, j]]})

    size = len(beta)
    whole = np.zeros((size + 1, size))
    value = 0.0
    for i, j, part in rows.mapInPandas(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        if i < 0:
            value = part
        else:
            whole[i, j] = part
    return value, whole[size], whole[:size]


def exit_hazard_model(trajectories: DataFrame, procurements: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Coefficients of leaving: one per number and per level, and the rows that have it.

    They maximise the log-likelihood minus half of ``penalty`` times their squares; there is no
    intercept, and a NULL region or subject adds nothing. Newton's method takes one pass over the
    rows per step. Only sums reach the driver: their number depends on that of regions and
    two-digit product classes. No rows give no coefficients.
    """
    shared_dir(trajectories.sparkSession)
    rows = exit_rows(trajectories, procurements).checkpoint()
    total = rows.count()
    if not total:
        return rows.sparkSession.createDataFrame([], COEFFICIENTS)
    counts = {(c, r[0]): r[1] for c in LEVELS for r in rows.filter(F.col(c).isNotNull()).groupBy(c).count().collect()}
    levels = sorted(counts)
    beta = np.zeros(len(NUMBERS) + len(levels))
    best, reached = -np.inf, beta
    while True:
        likelihood, gradient, curvature = _sums(rows, levels, beta)
        value = likelihood - penalty / 2 * beta @ beta
        if value < best - 1e-9 * abs(best):  # a step too far
            beta = (beta + reached) / 2
            continue
        best, reached = value, beta
        step = np.linalg.solve(curvature + penalty * np.eye(len(beta)), gradient - penalty * beta)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    features = [(name, "") for name in NUMBERS] + levels
    return rows.sparkSession.createDataFrame(
        [(*feature, float(b), counts.get(feature, total)) for feature, b in zip(features, beta)], COEFFICIENTS)
