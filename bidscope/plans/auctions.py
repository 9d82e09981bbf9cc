"""Bid-log jobs, each a function of (spark, base folder) returning a DataFrame."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import bids as B
from bidscope.operators import synchrony as Y
from bidscope.operators import turns
from bidscope.operators.fairness import with_q_values
from bidscope.plans import reports
from bidscope.plans.core import Core

DELTA_SECONDS = 5
PERMUTATIONS = 10000


def clean_bid_events(spark: SparkSession, base: str) -> DataFrame:
    return Y.require_rows(Y.clean_bid_events(Core(spark, base).bids), "clean_bid_events")


def cross_bid_pairs(spark: SparkSession, base: str) -> DataFrame:
    return Y.cross_bid_pairs(clean_bid_events(spark, base))


def synchrony_statistic(spark: SparkSession, base: str) -> DataFrame:
    return Y.synchrony_statistic(clean_bid_events(spark, base), DELTA_SECONDS)


def bid_synchrony_permutation_test(spark: SparkSession, base: str) -> DataFrame:
    """The test of every procurement, also written as JSON with its parameters."""
    tests = Y.synchrony_permutation_test(Y.clean_bid_events(Core(spark, base).bids), DELTA_SECONDS, PERMUTATIONS)
    return reports.publish(spark, base, "bid_synchrony", tests,
                           partial(reports.write_synchrony_report, delta=DELTA_SECONDS, permutations=PERMUTATIONS))


def pair_synchrony_test(spark: SparkSession, base: str) -> DataFrame:
    return Y.pair_synchrony_test(Y.clean_bid_events(Core(spark, base).bids), DELTA_SECONDS, PERMUTATIONS)


def blocked_permutation_test(spark: SparkSession, base: str) -> DataFrame:
    events = Core(spark, base).bids.filter("submitted_at IS NOT NULL").select(
        "bid_id", "procurement_id", "participant_inn", "submitted_at", "stage"
    )
    return Y.blocked_permutation_test(events, DELTA_SECONDS, PERMUTATIONS)


def sensitivity_analysis(spark: SparkSession, base: str) -> DataFrame:
    return Y.sensitivity_analysis(clean_bid_events(spark, base), (1, 5, 30))


def fdr_adjust(spark: SparkSession, base: str) -> DataFrame:
    return Y.fdr_adjust(bid_synchrony_permutation_test(spark, base))


def bid_steps(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return B.bid_steps(c.bids, c.procurements)


def bid_trajectories(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return B.bid_trajectories(c.bids, c.procurements)


def passive_bidders(spark: SparkSession, base: str) -> DataFrame:
    return B.passive_bidders(bid_trajectories(spark, base))


def role_sequences(spark: SparkSession, base: str) -> DataFrame:
    return B.role_sequences(Core(spark, base).bids)


def trajectory_grid(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return B.trajectory_grid(c.bids, c.procurements)


def price_change_correlation(spark: SparkSession, base: str) -> DataFrame:
    return B.price_change_correlation(Core(spark, base).bids)


def trajectory_dtw(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return B.trajectory_dtw(c.bids, c.procurements)


def price_ladder(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return B.price_ladder(c.participations, c.procurements, c.bids, c.contracts, c.t.execution_events)


def bidding_turns(spark: SparkSession, base: str) -> DataFrame:
    return turns.bidding_turns(Core(spark, base).bids)


def pair_synchrony_study(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of bidders over all its common auctions, also written as JSON with the parameters."""
    study = Y.pair_synchrony_study(Y.clean_bid_events(Core(spark, base).bids), DELTA_SECONDS, PERMUTATIONS)
    # The adjustment reads the p-values twice, so they are kept.
    return reports.publish(spark, base, "pair_synchrony", with_q_values(study.checkpoint()), partial(
        reports.write_synchrony_report, delta=DELTA_SECONDS, permutations=PERMUTATIONS,
        statistic="bid pairs of two bidders with gap <= delta, summed over their common procurements"))
