"""Money that reaches a rival, or its payer again, through other firms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions import rules as R
from bidscope.operators.links import distinct_events
from bidscope.session import shared_dir


def dated_transfers(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Payments and subcontracts between two firms: contract_id, payer, payee and day."""
    suppliers = contracts.filter(F.col("supplier_inn").isNotNull()).select("contract_id", F.col("supplier_inn").alias("payer"))
    return distinct_events(events).filter(F.col("event_type").isin("payment", "subcontract") & F.col("event_date").isNotNull()).select(
        "contract_id", R.blank_to_null("counterparty_inn").alias("payee"), F.col("event_date").alias("day")).join(
        suppliers, "contract_id").filter(F.col("payer") != F.col("payee"))


OPENING = ["supplier", "opened", "day"]


def _arrivals(openings: DataFrame, steps: DataFrame, own_steps: DataFrame | None = None) -> DataFrame:
    """Where money can get after an opening transfer: fewest transfers and earliest day per firm.

    ``openings`` are distinct (supplier, opened, day): on that day the supplier paid the firm
    ``opened``. Each round follows only firms reached for the first time or earlier than before,
    so circles end by themselves. A way through the same firm twice is never needed, since its
    short cut leaves as early. The supplier may be an end but is not passed through. ``own_steps``
    are further transfers that only the opening they name may follow.
    """
    key = [*OPENING, "firm"]
    front = openings.select("supplier", "opened", "day", F.col("opened").alias("firm"), F.col("day").alias("arrival")).checkpoint()
    known, transfers = None, 1
    while not front.isEmpty():
        transfers += 1
        passing = front.filter(F.col("firm") != F.col("supplier"))
        moves = passing.join(steps, (F.col("firm") == F.col("payer")) & (F.col("paid") >= F.col("arrival"))).select(*OPENING, "payee", "paid")
        if own_steps is not None:
            moves = moves.unionByName(passing.join(own_steps.withColumnRenamed("payer", "firm"), key).filter("paid >= arrival").select(*OPENING, "payee", "paid"))
        reached = moves.filter(F.col("payee") != F.col("opened")).groupBy("supplier", "opened", "day", F.col("payee").alias("firm")).agg(
            F.min("paid").alias("arrival")).withColumn("transfers", F.lit(transfers))
        if known is None:
            known = reached.withColumn("moved", F.lit(True)).checkpoint()
        else:
            before = known.select(*key, F.col("arrival").alias("_arrival"), F.col("transfers").alias("_transfers"))
            earlier = F.col("_arrival").isNull() | (F.col("arrival") < F.col("_arrival"))
            known = before.join(reached, key, "full").select(
                *key, F.least("arrival", "_arrival").alias("arrival"), F.coalesce("_transfers", "transfers").alias("transfers"),
                F.coalesce(earlier, F.lit(False)).alias("moved")).checkpoint()
        front = known.filter("moved").select(*key, "arrival")
    return known if known is not None else front.withColumn("transfers", F.lit(0))


def _arrivals_at(ends: DataFrame, openings: DataFrame, steps: DataFrame) -> DataFrame:
    """As ``_arrivals``, but complete only for the firms that ``ends`` names for each opening.

    One firm may be paid by many and pay many, and then leads from nearly every payer to nearly
    every firm. A chain passes it once at most. So it is left out at first, and openings that reach
    it then follow only those of its payments from which money can still get to one of their ends.
    """
    paid_by, paid_to = (steps.groupBy(F.col(c).alias("firm")).agg(F.count(F.lit(1)).alias(n)) for c, n in (("payer", "_out"), ("payee", "_in")))
    busiest = paid_by.join(paid_to, "firm").orderBy((F.col("_out") * F.col("_in")).desc(), "firm").first()
    if busiest is None:  # no firm passes money on
        return _arrivals(openings, steps)
    hub = F.lit(busiest["firm"])
    others = steps.filter(F.col("payer") != hub).checkpoint()
    direct = _arrivals(openings, others)
    through = openings.filter((F.col("opened") == hub) & (F.col("supplier") != hub)).unionByName(
        direct.filter((F.col("firm") == hub) & (F.col("supplier") != hub)).select(*OPENING)).distinct().checkpoint()
    wanted = ends.filter(F.col("firm") != hub).join(through, OPENING, "left_semi").select(*OPENING, F.col("firm").alias("end")).distinct().checkpoint()

    # Backwards in time from the ends: the last day on which money at a firm can still leave for the end.
    day = F.unix_date("paid")
    back = others.filter(F.col("payee") != hub).select(F.col("payee").alias("payer"), F.col("payer").alias("payee"), (-day).alias("paid"))
    never = F.lit(-(2**31 - 1))
    targets = wanted.select(F.lit("").alias("supplier"), F.col("end").alias("opened"), never.alias("day")).distinct()
    leaving = _arrivals(targets, back).select(F.col("opened").alias("end"), F.col("firm").alias("payee"), (-F.col("arrival")).alias("last")).unionByName(
        targets.select(F.col("opened").alias("end"), F.col("opened").alias("payee"), (-never).alias("last")))
    useful = steps.filter(F.col("payer") == hub).join(leaving, "payee").filter(day <= F.col("last")).select("end", "payer", "payee", "paid")
    own_steps = wanted.join(useful, "end").drop("end").distinct().checkpoint()
    return direct.join(through, OPENING, "left_anti").unionByName(_arrivals(through, others, own_steps))


def payment_chains(events: DataFrame, contracts: DataFrame, participations: DataFrame) -> DataFrame:
    """Chains of two or more transfers from a contract's supplier to a rival of the same tender, or back.

    The first transfer is made under the contract, each further one by the firm just paid, on the
    same day or later. Chains of any length count. The search starts from the first transfers, and
    only the contract's own rivals are looked up among the firms reached, so a firm that everybody
    pays doesn't pair its clients with the firms that it pays.
    """
    shared_dir(events.sparkSession)
    transfers = dated_transfers(events, contracts).checkpoint()
    steps = transfers.select("payer", "payee", F.col("day").alias("paid")).distinct()
    opened = transfers.select("contract_id", F.col("payer").alias("supplier"), F.col("payee").alias("opened"), "day").distinct().join(
        contracts.select("contract_id", "procurement_id"), "contract_id")
    rivals = opened.join(participations.select("procurement_id", F.col("participant_inn").alias("firm")), "procurement_id").filter(
        F.col("firm") != F.col("supplier")).select(*opened.columns, "firm", F.lit("rival").alias("kind"))
    ends = rivals.unionByName(opened.select("*", F.col("supplier").alias("firm"), F.lit("round trip").alias("kind")))
    ends = ends.checkpoint()
    arrivals = _arrivals_at(ends, opened.select(*OPENING).distinct(), steps)
    return ends.join(arrivals, [*OPENING, "firm"]).groupBy(
        "contract_id", "procurement_id", F.col("supplier").alias("supplier_inn"), F.col("firm").alias("end_inn"), "kind").agg(
        F.min("transfers").cast("int").alias("transfers"), F.min("arrival").alias("arrival_date"))
