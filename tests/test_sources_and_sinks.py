"""Paged reads, record files, lookup CSVs, window extracts and raw loads."""

import datetime
import json
import os
import tempfile

import pytest

from sirenflow import schema as S
from sirenflow.plans.raw_audit import extract_window
from sirenflow.sources import  tables

HERE = os.path.dirname(os.path.abspath(__file__))


def _records(n, start=0):
    # made-up incident records for the tests; some keys missing, one number not quoted
    out = []
    for i in range(start, start + n):
        r = {"cad_incident_id": f"{250000000000 + i}", "incident_datetime": f"2025-06-0{1 + i % 9}T10:00:00.000", "borough": "BRONX"}
        if i % 3 == 0:
            r["policeprecinct"] = 40 + i
        if i % 4 == 0:
            r["unit_staging_note"] = "made up"
        out.append(r)
    return out


def _dump(rs):
    folder = tempfile.mkdtemp(prefix="pages-")
    path = os.path.join(folder, "records.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        for r in rs:
            fh.write(json.dumps(r) + "\n")
    return path


@pytest.fixture(scope="module")
def flaky(spark):
    spark.sparkContext.addPyFile(os.path.join(HERE, "paged_fixtures.py"))
    return "paged_fixtures:FlakyFetcher"


def test_window_bounds_inclusive(spark):
    # made-up rows on each bound and one millisecond outside
    times = ["2025-04-30T23:59:59.999", "2025-05-01T00:00:00.000", "2025-12-31T23:59:59.999", "2026-01-01T00:00:00.000"]
    rows = [tuple([f"{i}"] + [t] + [None] * (len(S.RAW_FIELDS) - 2) + ["r", None]) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, S.raw_schema())
    kept = sorted(r["incident_datetime"] for r in extract_window(df).collect())
    assert kept == times[1:3]


def test_lookup_csv_features(spark):
    # a made-up lookup with CRLF ends and no final newline, a quoted comma, a backslash,
    # a non-ASCII dash, trailing spaces and an empty row
    text = (
        "CODE,DESCRIPTION\r\n,\r\nA1,\"ARM, HAND\"\r\nB2,PAIN \\ DISCOMFORT\r\nC3,OVERDOSE – OPIOID\r\nD4,TRAILING  "
    )
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "lookup.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = tables.read_lookup(spark, path, "code", "description").collect()
    got = [(r["code"], r["description"]) for r in rows]
    assert got == [
        (None, None),
        ("A1", "ARM, HAND"),
        ("B2", "PAIN \\ DISCOMFORT"),
        ("C3", "OVERDOSE – OPIOID"),
        ("D4", "TRAILING  "),
    ]


def _batch(spark, n):
    rows = [tuple([f"{i}"] + [None] * (len(S.RAW_FIELDS) - 1)) for i in range(n)]
    return spark.createDataFrame(rows, S.record_schema())
