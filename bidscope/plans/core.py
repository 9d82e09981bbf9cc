"""The typed core tables, derived lazily from one folder of staging exports.

Each property is a DataFrame plan, not a materialised result; jobs that need several
core tables share one ``Core`` so the plans are built once per job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import staging as S
from bidscope.sources.tables import Tables


class Core:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.t = Tables(spark, base)

    @cached_property
    def procurement_keys(self) -> DataFrame:
        return S.procurement_keys(self.t.procurements_raw)

    @cached_property
    def participant_keys(self) -> DataFrame:
        return S.participant_keys(self.t.participants_raw)

    @cached_property
    def procurements(self) -> DataFrame:
        return S.normalize_procurements(self.t.procurements_raw)

    @cached_property
    def participants(self) -> DataFrame:
        return S.merge_participants(self.t.participants_raw)

    @cached_property
    def participations(self) -> DataFrame:
        return S.normalize_participations(self.t.participants_raw, self.procurement_keys, self.participant_keys)

    @cached_property
    def contracts(self) -> DataFrame:
        return S.normalize_contracts(self.t.contracts_raw, self.procurement_keys, self.participant_keys)

    @cached_property
    def bids(self) -> DataFrame:
        return S.normalize_bids(self.t.bids_raw, self.procurement_keys, self.participant_keys)

    @cached_property
    def rejects(self) -> DataFrame:
        return S.staging_rejects(self.t.procurements_raw, self.t.participants_raw)
