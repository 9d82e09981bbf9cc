"""Model and matched-control jobs, each a function of (spark, base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import effects, hazard
from bidscope.operators import models as MD
from bidscope.operators import prices as P
from bidscope.operators import synchrony as Y
from bidscope.operators.bids import bid_trajectories
from bidscope.plans.core import Core


def win_exit_model(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return MD.win_exit_model(c.participations, c.procurements)


def fixed_effects_residuals(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return MD.fixed_effects_residuals(P.price_metrics(c.participations, c.procurements), c.procurements)


def control_groups(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return MD.control_groups(c.participations, c.procurements)


def control_comparison(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    groups = MD.control_groups(c.participations, c.procurements)
    metrics = P.price_metrics(c.participations, c.procurements)
    sync = Y.synchrony_statistic(Y.clean_bid_events(c.bids), 5)
    return MD.control_comparison(groups, metrics, c.participations, sync)


def exit_hazard_model(spark: SparkSession, base: str) -> DataFrame:
    """How stage, price, rivals, region and subject change the chance that a bidder leaves early."""
    c = Core(spark, base)
    return hazard.exit_hazard_model(bid_trajectories(c.bids, c.procurements), c.procurements)


def co_bidder_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Whether two rivals cut their prices less than usual where they meet."""
    c = Core(spark, base)
    return effects.co_bidder_residuals(P.price_metrics(c.participations, c.procurements), c.procurements)
