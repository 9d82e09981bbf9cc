"""Price steps inside the lots of a procedure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lot_price_steps(lots: DataFrame, lot_bids: DataFrame) -> DataFrame:
    """Per timed and priced bid: its place in the lot, reduction and drop from the bid before.

    Prices are compared only with prices on the lot's own basis (with or without VAT, per unit
    or in total). Other bids stay in the result, marked as not comparable and without figures.
    """
    basis = F.lower(F.trim("price_basis"))
    terms = lots.select("lot_id", "procurement_id", "nmck", basis.alias("_lot_basis"))
    bids = lot_bids.filter(F.col("submitted_at").isNotNull() & F.col("price").isNotNull()).select(
        "lot_bid_id", "lot_id", F.trim("participant_inn").alias("participant_inn"), "submitted_at", "price", basis.alias("_basis"))
    rows = bids.join(terms, "lot_id").withColumn("comparable", F.coalesce(F.col("_basis") == F.col("_lot_basis"), F.lit(False)))
    lot = Window.partitionBy("lot_id", "comparable")
    order = lot.orderBy("submitted_at", "lot_bid_id")
    own = Window.partitionBy("lot_id", "comparable", "participant_inn").orderBy("submitted_at", "lot_bid_id")
    previous = F.lag("price").over(order)
    drop = (previous - F.col("price")).cast("decimal(19,2)")

    def percent(part, whole):
        return F.try_divide(part.cast("double") * 100, whole.cast("double"))

    figures = {
        "step_index": F.row_number().over(order),
        "reduction_pct": percent(F.col("nmck") - F.col("price"), F.col("nmck")),
        "step_drop": drop,
        "step_drop_pct": percent(drop, previous),
        "is_final": F.lead("lot_bid_id").over(own).isNull(),
    }
    return rows.select("lot_bid_id", "lot_id", "procurement_id", "participant_inn", "comparable",
                       *[F.when(F.col("comparable"), value).alias(name) for name, value in figures.items()])
