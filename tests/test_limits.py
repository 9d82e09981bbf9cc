"""Inputs at the edge of what a job takes: wide files, few rows, exact steps, failed reads."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from bidscope.operators import models
from bidscope.sources.tables import read_if_written


def test_effects_that_do_not_converge_fail(spark):
    metrics = spark.createDataFrame(
        [("1", "a", 1.0), ("2", "a", 5.0), ("1", "b", 2.0), ("3", "b", 9.0)], "procurement_id string, participant_inn string, reduction_pct double")
    customers = spark.createDataFrame([("1", "x"), ("2", "y"), ("3", "x")], "procurement_id string, customer_inn string")
    with pytest.raises(RuntimeError, match="converge"):
        models.fixed_effects_residuals(metrics, customers, max_steps=1)


def test_only_a_missing_table_counts_as_unwritten(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_written(spark, str(tmp_path / "broken"))
