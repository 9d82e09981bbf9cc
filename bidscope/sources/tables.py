"""Readers for the Parquet tables a deployment provides.

Each table lives at ``<base>/<name>.parquet``. Readers return plain DataFrames so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if nothing was ever written there. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class Tables:
    """Lazy accessors for every input table under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def procurements_raw(self) -> DataFrame:
        return self.read("procurements_raw")

    @cached_property
    def participants_raw(self) -> DataFrame:
        return self.read("participants_raw")

    @cached_property
    def contracts_raw(self) -> DataFrame:
        return self.read("contracts_raw")

    @cached_property
    def bids_raw(self) -> DataFrame:
        return self.read("bids_raw")

    @cached_property
    def contract_records(self) -> DataFrame:
        return self.read("contract_records")

    @cached_property
    def card_pages(self) -> DataFrame:
        return self.read("card_pages")

    @cached_property
    def export_files(self) -> DataFrame:
        return self.read("export_files")

    @cached_property
    def corporate_links(self) -> DataFrame:
        return self.read("corporate_links")

    @cached_property
    def registry_extracts(self) -> DataFrame:
        return self.read("registry_extracts")

    @cached_property
    def platform_logs(self) -> DataFrame:
        return self.read("platform_logs")

    @cached_property
    def evidence_documents(self) -> DataFrame:
        return self.read("evidence_documents")

    @cached_property
    def execution_events(self) -> DataFrame:
        return self.read("execution_events")

    @cached_property
    def lots(self) -> DataFrame:
        return self.read("lots")

    @cached_property
    def lot_bids(self) -> DataFrame:
        return self.read("lot_bids")

    @cached_property
    def search_responses(self) -> DataFrame:
        return self.read("search_responses")
