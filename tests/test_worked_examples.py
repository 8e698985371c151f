"""Small hand-written inputs with the results they must give."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sirenflow.catalog import _fingerprint
from sirenflow.operators.sessions import gap_sessions
from sirenflow.plans.analytics import zip5

PAGE = "pull_id string, page_no int, attempt int, status_code int, requested_at timestamp, body string"


def _pages(spark, rows):
    at = dt.datetime(2025, 6, 1)
    return spark.createDataFrame([(p, n, a, s, at, b) for p, n, a, s, b in rows], PAGE)


@pytest.fixture
def pages(spark):
    record = '[{"cad_incident_id": "%s"}]'
    return _pages(
        spark,
        [
            # A long empty array is an empty page and ends the pull.
            ("long", 0, 1, 200, record % "1"),
            ("long", 1, 1, 200, "[" + " " * 80 + "]"),
            ("long", 2, 1, 200, record % "2"),
            # Only three attempts count.
            ("fourth", 0, 1, 500, None),
            ("fourth", 0, 2, 500, None),
            ("fourth", 0, 3, 500, None),
            ("fourth", 0, 4, 200, record % "3"),
        ],
    )


def test_digest_follows_a_replaced_file(spark):
    folder = tempfile.mkdtemp(prefix="with space ")
    spark.range(3).coalesce(1).write.parquet(f"{folder}/t")
    before = _fingerprint(spark, [f"{folder}/t"])
    assert before == _fingerprint(spark, [f"{folder}/t"])
    part = next(f for f in os.listdir(f"{folder}/t") if f.startswith("part-"))
    spark.range(9).coalesce(1).write.parquet(f"{folder}/u")
    other = next(f for f in os.listdir(f"{folder}/u") if f.startswith("part-"))
    os.replace(f"{folder}/u/{other}", f"{folder}/t/{part}")
    assert before != _fingerprint(spark, [f"{folder}/t"])


def test_sessions_count_events_at_the_same_instant(spark):
    t = dt.datetime(2025, 6, 1, 12)
    times = [t] * 40 + [t + dt.timedelta(minutes=30)] * 40 + [t + dt.timedelta(minutes=61)] * 40 + [None]
    df = spark.createDataFrame([("A", x) for x in times], "area string, at timestamp_ntz").repartition(8)
    found = gap_sessions(df, ["area"], "at", 30 * 60 * 1_000_000).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.events) for r in found] == [(times[0], times[40], 80), (times[80], times[80], 40)]


def test_zip_code_with_a_line_end_is_malformed(spark):
    rows = spark.createDataFrame([("12345",), ("12345\n",), ("12345-6789",), ("00000",), (None,)], "z string")
    assert [r[0] for r in rows.select(zip5(F.col("z"))).collect()] == ["12345", None, "12345", None, None]
