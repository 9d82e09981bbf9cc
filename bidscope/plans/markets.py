"""Price and market jobs, each a function of (spark, base folder) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import fairness
from bidscope.operators import markets as M
from bidscope.operators import prices as P
from bidscope.operators.lots import lot_price_steps as price_steps_of_lots
from bidscope.plans import reports
from bidscope.plans.core import Core


def price_metrics(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return P.price_metrics(c.participations, c.procurements)


def reduction_summary(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return P.reduction_summary(P.price_metrics(c.participations, c.procurements), c.participations, c.procurements)


def reduction_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return P.reduction_quantiles_approx(P.price_metrics(c.participations, c.procurements), c.procurements)


def rank_by_reduction(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return P.rank_by_reduction(P.price_metrics(c.participations, c.procurements), k=100)


def price_reduction_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All priced participations by reduction, also written as a report with its summary."""
    c = Core(spark, base)
    out = reports.new_report_path(spark, base, "price_reduction")
    metrics = P.price_metrics(c.participations, c.procurements)
    ranked = P.ranked_reductions(metrics, c.procurements).checkpoint()
    reports.write_price_report(ranked, P.reduction_summary(metrics, c.participations, c.procurements), out)
    return ranked


def enrich_participations(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    P.assert_unique(c.procurements, ["procurement_id"], "procurements")
    return P.enrich_participations(c.participations, c.procurements)


def reduction_outliers(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return P.reduction_outliers(P.price_metrics(c.participations, c.procurements), c.procurements)


def competition_rate(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return P.competition_rate(c.participations, c.procurements)


def win_matrix(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return P.win_matrix(c.participations, c.procurements)


def co_bidding_pairs(spark: SparkSession, base: str) -> DataFrame:
    return M.co_bidding_pairs(Core(spark, base).participations)


def recurring_groups(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return M.recurring_groups(c.participations, c.procurements)


def frequent_bidder_subsets(spark: SparkSession, base: str) -> DataFrame:
    return M.frequent_bidder_subsets(Core(spark, base).participations)


def winner_rotation(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return M.winner_rotation(c.participations, c.procurements)


def rotation_test(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return M.rotation_test(c.participations, c.procurements)


def rotation_permutation_test(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return M.rotation_permutation_test(c.participations, c.procurements)


def distinct_bidders_approx(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return M.distinct_bidders_approx(c.participations, c.procurements)


def price_clusters(spark: SparkSession, base: str) -> DataFrame:
    return M.price_clusters(Core(spark, base).participations)


def peer_suppliers(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return M.peer_suppliers(c.participations, c.procurements)


def lot_price_steps(spark: SparkSession, base: str) -> DataFrame:
    t = Core(spark, base).t
    return price_steps_of_lots(t.lots, t.lot_bids)


def market_concentration(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return M.market_concentration(c.participations, c.procurements)


def exact_win_test(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return fairness.exact_win_test(c.participations, c.procurements)


def territory_division_test(spark: SparkSession, base: str) -> DataFrame:
    c = Core(spark, base)
    return fairness.territory_division_test(c.participations, c.procurements)
