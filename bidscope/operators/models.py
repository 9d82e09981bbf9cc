"""Inference on the core tables: win model, fixed-effect residuals, control groups.

* The logistic win model is MLlib's ``GeneralizedLinearRegression`` (binomial,
  logit), fitted by iteratively reweighted least squares: each iteration is one
  distributed pass that aggregates a 4x4 normal matrix, so it is exact and scales
  with rows.
* Control procedures are matched by equi-joins on region, product prefix and a
  90-day time bucket (with its neighbours), then the exact band predicates.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.effects import residuals

# Method name of an electronic auction, compared ignoring case.
AUCTION_METHOD = "электронный аукцион"
WIN_FEATURES = ["log10_nmck", "bidders", "auction"]


def win_exit_rows(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    sizes = participations.groupBy("procurement_id").agg(F.count(F.lit(1)).cast("double").alias("bidders"))
    p = procurements.filter((F.col("nmck") > 0) & F.col("procurement_method").isNotNull()).select(
        "procurement_id", F.log10(F.col("nmck").cast("double")).alias("log10_nmck"),
        (F.lower("procurement_method") == AUCTION_METHOD).cast("double").alias("auction"),
    )
    rows = participations.filter(F.col("admitted") & F.col("rank").isNotNull()).select(
        "procurement_id", (F.col("rank") == 1).cast("double").alias("won"))
    return rows.join(p, "procurement_id").join(sizes, "procurement_id")


def win_exit_model(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    """Unpenalised maximum-likelihood logistic coefficients, one row per feature."""
    rows = win_exit_rows(participations, procurements)
    data = VectorAssembler(inputCols=WIN_FEATURES, outputCol="features").transform(rows)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="won", featuresCol="features",
                                      regParam=0.0, maxIter=100, tol=1e-12, fitIntercept=True)
    model = glm.fit(data)
    n = model.summary.numInstances
    coef = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(WIN_FEATURES, model.coefficients.toArray())
    ]
    spark = participations.sparkSession
    return spark.createDataFrame([(f, c, int(n)) for f, c in coef], "feature string, coefficient double, n bigint")


def fixed_effects_residuals(metrics: DataFrame, procurements: DataFrame, max_steps: int = 10_000) -> DataFrame:
    """Price reductions net of bidder and customer effects, and their mean per bidder."""
    rows = metrics.join(procurements.select("procurement_id", "customer_inn"), "procurement_id").filter(
        F.col("customer_inn").isNotNull()).select("procurement_id", "participant_inn", "customer_inn", "reduction_pct")
    net = residuals(rows, ["participant_inn", "customer_inn"], "reduction_pct", max_steps=max_steps).checkpoint()
    means = net.groupBy("participant_inn").agg(F.avg("residual").alias("mean_residual_by_bidder"))
    return net.join(means, "participant_inn").select("procurement_id", "participant_inn", "residual", "mean_residual_by_bidder")


DAY_SECONDS = 86400


def focal_bidder(participations: DataFrame) -> DataFrame:
    """The INN with most participations (ties: smallest), as a one-row frame."""
    counts = participations.groupBy("participant_inn").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), "participant_inn").limit(1).select(
        F.col("participant_inn").alias("focal"))


def control_groups(participations: DataFrame, procurements: DataFrame, window_days: int = 90) -> DataFrame:
    focal = focal_bidder(participations)
    tagged = participations.join(F.broadcast(focal), F.col("participant_inn") == F.col("focal"), "left")
    has_focal = tagged.groupBy("procurement_id").agg(F.max(F.col("focal").isNotNull()).alias("_f"))
    p = procurements.join(has_focal, "procurement_id", "left").withColumn("_f", F.coalesce("_f", F.lit(False)))
    p = p.withColumn("_ts", F.unix_seconds("published_at")).withColumn("_okpd", F.substring("okpd2", 1, 5))
    p = p.withColumn("_bucket", F.floor(F.col("_ts") / (window_days * DAY_SECONDS)))
    targets = p.filter("_f")
    cands = p.filter(~F.col("_f"))
    t = targets.filter(F.col("region").isNotNull() & F.col("okpd2").isNotNull() & F.col("_ts").isNotNull()).select(
        F.col("procurement_id").alias("target_id"), "region", "_okpd", F.col("nmck").alias("_tn"),
        F.col("_ts").alias("_tt"), F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1))
        .alias("_bucket"))
    c = cands.filter(F.col("region").isNotNull() & F.col("okpd2").isNotNull() & F.col("_ts").isNotNull()).select(
        F.col("procurement_id").alias("control_id"), "region", "_okpd", F.col("nmck").alias("_cn"),
        F.col("_ts").alias("_ct"), "_bucket")
    subject = t.join(c, ["region", "_okpd", "_bucket"]).filter(
        (F.col("_cn") * 2 >= F.col("_tn")) & (F.col("_cn") * 2 <= F.col("_tn") * 3)
        & (F.abs(F.col("_ct") - F.col("_tt")) <= window_days * DAY_SECONDS)
    ).select("target_id", "control_id", F.lit("subject").alias("kind"))
    rivals_t = tagged.filter(F.col("focal").isNull()).join(targets.select("procurement_id"), "procurement_id").select(
        F.col("procurement_id").alias("target_id"), "participant_inn")
    rivals_c = participations.join(cands.select("procurement_id"), "procurement_id").select(
        F.col("procurement_id").alias("control_id"), "participant_inn")
    rivals = rivals_t.join(rivals_c, "participant_inn").select(
        "target_id", "control_id", F.lit("rivals").alias("kind")).distinct()
    return subject.unionByName(rivals)


def control_comparison(groups: DataFrame, metrics: DataFrame, participations: DataFrame,
                       synchrony: DataFrame) -> DataFrame:
    winners = participations.filter(F.col("rank") == 1).select("procurement_id", "participant_inn")
    red = metrics.join(winners, ["procurement_id", "participant_inn"]).groupBy("procurement_id").agg(
        F.min_by("reduction_pct", "participant_inn").alias("reduction"))
    near = synchrony.select("procurement_id", F.col("near_fraction").alias("near"))
    g = groups.filter(F.col("kind") == "subject")
    tv = red.select(F.col("procurement_id").alias("target_id"), F.col("reduction").alias("target_reduction"))
    tn = near.select(F.col("procurement_id").alias("target_id"), F.col("near").alias("target_near"))
    cv = red.select(F.col("procurement_id").alias("control_id"), F.col("reduction").alias("_cr"))
    cn = near.select(F.col("procurement_id").alias("control_id"), F.col("near").alias("_cnr"))
    j = g.join(cv, "control_id", "left").join(cn, "control_id", "left").join(tv, "target_id", "left").join(
        tn, "target_id", "left")
    out = j.groupBy("target_id").agg(
        F.first("target_reduction").alias("target_reduction"),
        F.count("_cr").alias("control_n"),
        F.avg("_cr").alias("control_mean"),
        F.try_divide(F.count_if(F.col("_cr") < F.col("target_reduction")), F.count("_cr")).alias("_below"),
        F.first("target_near").alias("target_near"),
        F.avg("_cnr").alias("control_near_mean"),
    )
    return out.select(
        "target_id", "target_reduction", "control_n", "control_mean",
        (F.col("target_reduction") - F.col("control_mean")).alias("diff"),
        F.when(F.col("target_reduction").isNotNull() & (F.col("control_n") > 0), F.col("_below")).alias("below_share"),
        "target_near", "control_near_mean",
    )
