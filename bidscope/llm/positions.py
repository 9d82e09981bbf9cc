"""Positions of rows within their group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0 within the group, in the given order) and ``group_size``.

    Rows are range-partitioned by group and order, so a group that holds most of the table
    spreads over many tasks; each partition then only needs to know how many rows of its group
    stand before it. Group columns must not be NULL; NULLs in order columns come first. Rows that
    are equal in all these columns get neighbouring positions in any order. ``rows`` is read
    twice, so it should be a stored table.
    """
    keys = [*group, *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    runs = placed.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(whole).alias("group_size"))
    return placed.join(runs, [*group, "_part"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")
