"""Scalar expressions on edge-case values."""

import datetime

import pytest
from pyspark.sql import functions as F

from sirenflow.functions import bucket, clean_text, day_of_week, round_to, safe_int, safe_ratio, safe_timestamp


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("out")).collect()[0]["out"]


@pytest.mark.parametrize(
    "raw,want",
    [(" a ", "a"), ("\ta\t", "\ta\t"), ("　x ", "x"), ("  ", ""), (None, None), ("plain", "plain")],
)
def test_clean_text(spark, raw, want):
    assert _one(spark, clean_text, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [
        ("2025-05-01", datetime.datetime(2025, 5, 1)),
        ("2025-03-09T02:30:00", datetime.datetime(2025, 3, 9, 2, 30)),
        ("2025-04-24 07:52:50", datetime.datetime(2025, 4, 24, 7, 52, 50)),
        ("2025-04-24T08:49:06.123", datetime.datetime(2025, 4, 24, 8, 49, 6, 123000)),
        ("2025-02-30T00:00:00", None),
        ("0000-00-00T00:00:00", None),
        ("", None),
        ("n/a", None),
        ("TBD", None),
        ("2025", None),
        ("2025-05", None),
        ("2025-04-24T08:49:06Z", None),
    ],
)
def test_safe_timestamp(spark, raw, want):
    assert _one(spark, safe_timestamp, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [(" 12 ", 12), ("+12", 12), ("12.0", 12), ("12.4", 12), ("12.5", 13), ("-12.5", -13), ("1e2", 100), ("-7", -7),
     (" 12", 12), ("", None), ("abc", None), ("NaN", None), ("2147483648", None), ("2147483647", 2147483647),
     ("x", None), (None, None), ("0.4999999999999999999999", 0), ("0." + "4" + "9" * 40, 0), ("-0.5" + "0" * 40, -1)],
)
def test_safe_int(spark, raw, want):
    assert _one(spark, safe_int, raw) == want


@pytest.mark.parametrize("x,want", [(1.005, 1.0), (0.285, 0.28), (2.675, 2.67), (-1.005, -1.0), (449.5, 449.5)])
def test_round_to(spark, x, want):
    assert _one(spark, lambda c: round_to(c, 2), x, "v double") == want


def test_bucket_and_weekday_and_ratio(spark):
    df = spark.createDataFrame([(299,), (300,), (599,), (600,), (None,), (-5,)], "v int")
    got = [r[0] for r in df.select(bucket("v", [300, 600], ["Fast", "Moderate", "Slow"])).collect()]
    assert got == ["Fast", "Moderate", "Moderate", "Slow", "Slow", "Fast"]
    sunday = spark.createDataFrame([(datetime.datetime(2025, 5, 4, 10),)], "t timestamp_ntz")
    assert sunday.select(day_of_week("t")).collect()[0][0] == 0
    z = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a int, b int")
    assert [r[0] for r in z.select(safe_ratio("a", "b")).collect()] == [None, 0.25, None]
