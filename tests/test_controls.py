"""Control procedures at the limits of what counts as comparable. All procedures are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bidscope.operators.models import control_groups

T0 = dt.datetime(2024, 1, 1)


def test_controls_at_the_limits(spark):
    day = dt.timedelta(days=1)
    notices = [
        ("T", "n", "43.11.1", Decimal("100000.26"), T0), ("upper", "n", "43.11.9", Decimal("150000.39"), T0 + 90 * day),
        ("lower", "n", "43.11", Decimal("50000.13"), T0 - 90 * day), ("dear", "n", "43.11.1", Decimal("150000.40"), T0),
        ("cheap", "n", "43.11.1", Decimal("50000.12"), T0), ("late", "n", "43.11.1", Decimal(100000), T0 + 91 * day),
        ("elsewhere", "s", "43.11.1", Decimal(100000), T0), ("other product", "n", "43.12.1", Decimal(100000), T0),
        ("unpriced", "n", "43.11.1", None, T0), ("T2", None, "43.11.1", Decimal(100000), T0)]
    procurements = spark.createDataFrame(notices, "procurement_id string, region string, okpd2 string, nmck decimal(18,2), published_at timestamp")
    entries = spark.createDataFrame([("T", "focal"), ("T2", "focal"), ("T", "rival"), ("late", "rival"), ("cheap", "x")], "procurement_id string, participant_inn string")
    # "focal" and "rival" both bid twice; the smaller INN is the focal bidder.
    got = sorted(tuple(r) for r in control_groups(entries, procurements).collect())
    assert got == [("T", "late", "rivals"), ("T", "lower", "subject"), ("T", "upper", "subject")]
