"""Report sinks: header CSV for tables, JSON Lines for rows and summaries.

Each summary carries the run parameters and the caveat that the figures are
screening indicators for manual review. Text is written as UTF-8 without escaping
non-ASCII characters; CSV files always have a header, also when empty.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import contract_audit as A
from bidscope.operators.synchrony import DEFAULT_SEED
from bidscope.session import shared_dir
from bidscope.sources.tables import read_if_written

CAVEAT = ("Screening indicators for manual review. They are not findings of collusion or other wrongdoing; "
          "every flag needs documents and an explanation of legitimate causes before any conclusion.")


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV; fails if ``path`` exists (a report never replaces someone's files)."""
    df.write.mode("errorifexists").option("header", "true").option("encoding", "UTF-8").csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").json(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def report_dir(spark: SparkSession, base: str, name: str) -> str:
    """Where the reports of one job over one input folder are kept."""
    return f"{shared_dir(spark)}/reports-{hashlib.sha256(base.encode()).hexdigest()[:16]}/{name}"


def new_report_path(spark: SparkSession, base: str, name: str) -> str:
    """A folder for one run's report. It sorts by time and is never that of another run."""
    return f"{report_dir(spark, base, name)}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, base: str, name: str, result: DataFrame, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Compute a result once, write it as this run's report and return it."""
    path = new_report_path(spark, base, name)
    result = result.checkpoint()
    write(result, path)
    return result


def log_once(spark: SparkSession, base: str, name: str, rows: DataFrame) -> DataFrame:
    """Append the rows that a log doesn't hold yet, and return all rows of this run."""
    path = report_dir(spark, base, name)
    rows = rows.checkpoint()
    known = read_if_written(spark, path)
    (rows if known is None else rows.subtract(known)).write.mode("append").parquet(path)
    return rows


def with_parameters(summary: DataFrame, params: dict) -> DataFrame:
    """The summary rows plus a struct of the run parameters and the caveat."""
    p = F.struct(*[F.lit(v).alias(k) for k, v in params.items()])
    return summary.select(F.struct(*summary.columns).alias("summary"), p.alias("parameters"),
                          F.lit(CAVEAT).alias("caveat"))


def write_price_report(ranked: DataFrame, summary: DataFrame, out: str) -> None:
    write_csv(ranked, f"{out}/ranked_reductions")
    params = {"winner_rule": "role contains 'победитель' ignoring case",
              "strict_winner_rule": "role starts with 'победитель' ignoring case",
              "quantiles": "linear interpolation, position p*(n-1)"}
    write_json(with_parameters(summary, params).coalesce(1), f"{out}/summary")


def write_contract_audit(rows: DataFrame, summary: DataFrame, out: str) -> None:
    write_csv(rows, f"{out}/contracts_csv")
    write_json(rows, f"{out}/contracts_json")
    write_audit_summary(summary, f"{out}/summary")


def write_audit_summary(summary: DataFrame, path: str) -> None:
    params = {"allowed_hosts": ",".join(A.ALLOWED_AUTHORITIES), "categories": ",".join(A.STATUS_STEMS)}
    write_json(with_parameters(summary, params).coalesce(1), path)


def write_synchrony_report(tests: DataFrame, path: str, delta: float, permutations: int, seed: int = DEFAULT_SEED,
                           statistic: str = "share of cross-bidder bid pairs with gap <= delta") -> None:
    params = {"delta_seconds": float(delta), "permutations": permutations, "seed": seed,
              "null_model": "bidder labels permuted uniformly among a procurement's bids, keeping times and counts",
              "statistic": statistic}
    write_json(with_parameters(tests, params), path)
