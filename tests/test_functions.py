"""Column functions: month keys, cancel dates, numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradeyard.functions import cleaning as fn


def test_previous_month_key(spark):
    times = ["2025-01-01 00:00:00", "2025-03-31 23:59:59", "2024-03-30 12:00:00", "2025-06-01 00:00:01",
             "2025-06-30 23:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(
        fn.previous_month_key(F.to_timestamp("t")).alias("k"))
    assert [r.k for r in df.collect()] == ["202412", "202502", "202402", "202505", "202505"]


def test_cancel_date(spark):
    df = spark.createDataFrame([("25.06.15",), ("25.02.30",), (None,), ("2025.06.15",)], "c string")
    got = [r.d for r in df.select(fn.cancel_date("c").alias("d")).collect()]
    assert got == [dt.date(2025, 6, 15), None, None, None]


def test_parse_int_and_decimal(spark):
    df = spark.createDataFrame([(" 05 ",), ("3.7",), ("-1",), ("2147483648",), ("B1",), ("",)], "v string")
    got = [(r.i, r.d) for r in df.select(fn.parse_int("v").alias("i"), fn.parse_decimal("v").alias("d")).collect()]
    assert got == [(5, None), (None, 3.7), (-1, -1.0), (None, 2147483648.0), (None, None), (None, None)]


def test_contract_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2024, 2, 29), (2025, 2, 29), (2025, 13, 1), (2025, 1, 0), (None, 1, 1)],
                               "y int, m int, d int")
    got = [r.x for r in df.select(fn.contract_date("y", "m", "d").alias("x")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None]
