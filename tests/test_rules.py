"""Scalar cleaning rules on hand-made odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bidscope.functions import rules as R


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(df["v"])).collect()]


def test_money(spark):
    got = _one(spark, R.parse_money, ["1 234,56", "1.005", "-5", "1.234,56", "", None, "н/д",
                                      "99999999999999999999", "12 345,00", "118397.450"])
    assert got == [Decimal("1234.56"), Decimal("1.01"), None, None, None, None, None, None, None,
                   Decimal("118397.45")]


def test_inn_digits_and_validity(spark):
    df = spark.createDataFrame([("00-1234 5678",), ("12345678901",), (None,), ("123456789012",)], "v string")
    rows = df.select(R.digits_only("v").alias("d"), R.is_valid_inn(R.digits_only("v")).alias("ok")).collect()
    assert [(r.d, r.ok) for r in rows] == [("0012345678", True), ("12345678901", False), (None, False),
                                           ("123456789012", True)]


def test_boolean(spark):
    assert _one(spark, R.parse_bool, [" ДА ", "нет", "yes", "1", "0", "", None]) == [
        True, False, None, True, False, None, None]


def test_timestamps(spark):
    got = _one(spark, R.parse_timestamp, [
        "2021-04-07T11:39:11+03:00", "2019-07-31T17:22:13.219Z", "17.02.2019 11:51:05", "2021-07-27 03:51:35",
        "garbage", "", "32.13.2021 25:61", "2019-13-01 00:00:00", "2020-01-01T00:00:00-03:00",
    ])
    assert got[:4] == [dt.datetime(2021, 4, 7, 8, 39, 11), dt.datetime(2019, 7, 31, 17, 22, 13, 219000),
                       dt.datetime(2019, 2, 17, 11, 51, 5), dt.datetime(2021, 7, 27, 3, 51, 35)]
    assert got[4:] == [None] * 5


def test_contract_dates(spark):
    got = _one(spark, R.parse_contract_date, ["2020-01-05", "2020-01-05T00:00:00", "05.01.2020", "00.00.0000", ""])
    assert got == [dt.date(2020, 1, 5)] * 3 + [None, None]


def test_fold_text_collapses_unicode_space(spark):
    assert _one(spark, R.fold_text, ["Односторонний ОТКАЗ\n\tзаказчика"]) == ["односторонний отказ заказчика"]
