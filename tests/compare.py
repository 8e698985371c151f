"""Comparing a Spark result with a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("incident_feed", "api_pages", "call_types", "dispositions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each stored table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """The Spark result and the SQL result hold the same rows and column names."""
    got_pdf = spark_df.toPandas()
    want_pdf = duck(data_dir).execute(sql).fetchdf()
    assert list(got_pdf.columns) == list(want_pdf.columns)
    got, want = rows_of(got_pdf), rows_of(want_pdf)
    assert len(got) == len(want)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert g == w, (g, w)
