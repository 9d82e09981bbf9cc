"""Directors who leave one firm and later head another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.rules import fold_text
from bidscope.operators.links import DEBARRED_STATUS


def director_moves(extracts: DataFrame, participations: DataFrame) -> DataFrame:
    """Each person's next firm after one they left, with what makes the change worth a look.

    A person leaves a firm when a later extract names somebody else. Namesakes count as one
    person. The next start after a departure is read off one sorted pass over a person's dates,
    so a common name doesn't pair all its firms.
    """
    person = F.trim(fold_text("director_name"))
    seen = extracts.select(F.trim("inn").alias("inn"), "extract_date", person.alias("person"), F.col("status").eqNullSafe(F.lit(DEBARRED_STATUS)).alias("_debarred"))
    firms = seen.groupBy("inn").agg(F.max("_debarred").alias("from_debarred"),
                                    F.max(F.when(F.col("person") != "", F.col("extract_date"))).alias("_latest"))
    stays = seen.filter(F.col("person") != "").groupBy("person", "inn").agg(
        F.min("extract_date").alias("first_seen"), F.max("extract_date").alias("last_seen"))
    left = stays.join(firms, "inn").filter(F.col("_latest") > F.col("last_seen")).select(
        "person", F.col("inn").alias("from_inn"), "last_seen", "from_debarred")

    # Backwards in time, the last start passed before a departure is the next one after it.
    dates = left.select("person", F.col("last_seen").alias("_day"), F.lit(None).cast("date").alias("_start")).distinct().unionByName(
        stays.select("person", F.col("first_seen").alias("_day"), F.col("first_seen").alias("_start")).distinct())
    back = Window.partitionBy("person").orderBy(F.col("_day").desc(), F.col("_start").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    following = dates.withColumn("first_seen", F.last("_start", ignorenulls=True).over(back)).filter(F.col("_start").isNull()).select(
        "person", F.col("_day").alias("last_seen"), "first_seen")
    moves = left.join(following, ["person", "last_seen"]).join(
        stays.select("person", "first_seen", F.col("inn").alias("to_inn")), ["person", "first_seen"])

    entries = participations.select("procurement_id", "participant_inn")
    both = moves.select("from_inn", "to_inn").distinct().join(entries.withColumnRenamed("participant_inn", "from_inn"), "from_inn").join(
        entries.withColumnRenamed("participant_inn", "to_inn"), ["procurement_id", "to_inn"]).groupBy("from_inn", "to_inn").agg(
        F.count(F.lit(1)).alias("_shared"))
    return moves.join(both, ["from_inn", "to_inn"], "left").select(
        "person", "from_inn", "to_inn", "last_seen", "first_seen", "from_debarred", F.coalesce("_shared", F.lit(0)).cast("bigint").alias("shared_procedures"))
