"""A twelve-row feed built here, with every result worked out by hand.

The incidents, codes and descriptions are made up for the test. Rows carry
the odd cases staging must handle: padded ids and codes, lower-case and
padded boroughs, an unknown borough, a NULL borough, NULL ids, an
unparseable time and number, a lower-case flag and a negative response.
"""

import datetime
import os
import tempfile

import pytest

from sirenflow import jobs
from sirenflow import schema as S

N = None
# id, incident, assigned, closed, borough, initial, final, disposition, dispatch s, response s, valid dispatch, valid incident, special event
ROWS = [
    (" 1", "2025-05-04T10:00:00.000", "2025-05-04T10:01:00.000", "2025-05-04T10:30:00.000", "bronx ", "A", "A", "82", "10", "100", "Y", "Y", "N"),
    ("1", "2025-05-04T10:00:00.000", "2025-05-04T10:01:00.000", "2025-05-04T11:00:00.000", "BRONX", "A", "B", "82", "20", "299", "Y", "Y", "Y"),
    ("2", "2025-05-05T08:00:00.000", "2025-05-05T08:01:00.000", N, "QUEENS", "A", "A", "82", "30", "100", "Y", "Y", "N"),
    ("2", "2025-05-05T08:00:00.000", "2025-05-05T08:02:00.000", N, " queens", " B", "C", "DUP", "40", "300", "Y", "Y", "N"),
    ("3", "2025-05-06T09:00:00.000", "2025-05-06T09:01:00.000", "2025-05-06T09:10:00.000", "BRONX", "A", "A", "82", "10", "100", "Y", "Y", "N"),
    ("3", "2025-05-06T09:00:00.000", "2025-05-06T09:01:00.000", "2025-05-06T09:20:00.000", "unknown", "A", "A", "82", "10", "100", "Y", "Y", "N"),
    ("4", "2025-07-01T00:00:00.000", "2025-07-01T00:01:00.000", "2025-07-01T00:30:00.000", "QUEENS", "C", "Z", "99", "51", "599", "Y", "Y", "Y"),
    ("5", "2024-07-06T23:00:00.000", "2024-07-06T23:01:00.000", "2024-07-06T23:30:00.000", "BROOKLYN", "A", "A", N, "60", "600", "Y", "y", "N"),
    ("6", "n/a", N, "2025-08-01T00:00:00.000", "BRONX", "Z", "A", "82", "x", N, "Y", "Y", "N"),
    ("7", "2025-08-01T12:00:00.000", "2025-08-01T12:01:00.000", "2025-08-01T12:30:00.000", N, "A", "A", "82", "10", "100", "Y", "Y", "N"),
    (N, "2025-06-02T12:00:00.000", "2025-06-02T12:01:00.000", "2025-06-02T12:10:00.000", "HARBOR", "A", "A", "82", "10", "100", "Y", "Y", "N"),
    (N, "2025-06-02T12:00:00.000", "2025-06-02T12:01:00.000", "2025-06-02T12:20:00.000", "HARBOR", "B", "A", "82", "5", "-1", "N", "Y", "N"),
]
FIELDS = [
    "cad_incident_id", "incident_datetime", "first_assignment_datetime", "incident_close_datetime", "borough",
    "initial_call_type", "final_call_type", "incident_disposition_code", "dispatch_response_seconds_qy",
    "incident_response_seconds_qy", "valid_dispatch_rspns_time_indc", "valid_incident_rspns_time_indc",
    "special_event_indicator",
]


@pytest.fixture(scope="module")
def folder(spark):
    d = tempfile.mkdtemp(prefix="golden-")
    at = datetime.datetime(2025, 9, 1)
    raw = []
    for r in ROWS:
        rec = dict(zip(FIELDS, r))
        raw.append(tuple(rec.get(f) for f in S.RAW_FIELDS) + ("run-1", at))
    spark.createDataFrame(raw, S.raw_schema()).coalesce(1).write.parquet(os.path.join(d, "incident_feed.parquet"))
    spark.createDataFrame([("A", "Alpha"), ("B", "Beta"), ("C", "Alpha")], "call_type_code string, call_type_description string").write.parquet(
        os.path.join(d, "call_types.parquet")
    )
    spark.createDataFrame([(N, N), ("82", "moved"), ("DUP", "repeat")], "disposition_code string, disposition_description string").write.parquet(
        os.path.join(d, "dispositions.parquet")
    )
    return d


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _bag(df, *cols):
    return sorted(_rows(df, *cols), key=str)


def test_staged_rows(spark, folder):
    s = jobs.stage_incidents(spark, folder)
    got = _bag(s, "cad_incident_id", "borough", "initial_call_type", "incident_response_seconds_qy")
    assert got == sorted(
        [("1", "BRONX", "A", 299), ("2", "QUEENS", "B", 300), ("4", "QUEENS", "C", 599), ("5", "BROOKLYN", "A", 600),
         ("6", "BRONX", "Z", None), (None, "HARBOR", "B", -1)],
        key=str,
    )


def test_enriched_columns(spark, folder):
    e = jobs.enrich_incidents(spark, folder)
    got = {r["cad_incident_id"]: (r["response_category"], r["day_of_week_of_incident"], r["Description"]) for r in e.collect()}
    assert got == {
        "1": ("Fast", 0, "moved"),
        "2": ("Moderate", 1, "repeat"),
        "4": ("Moderate", 2, None),
        "5": ("Slow", 6, None),
        "6": ("Slow", None, "moved"),
        None: ("Fast", 1, "moved"),
    }


def test_reports(spark, folder):
    assert _rows(jobs.avg_incident_open_to_close_time(spark, folder), "avg_incident_open_to_close_time") == [(-2100.0,)]
    assert _rows(jobs.avg_response_time_by_borough(spark, folder), "borough", "avg_dispatch_response_seconds", "avg_incident_response_seconds") == [
        ("BRONX", 20.0, 299.0), ("QUEENS", 45.5, 449.5)
    ]
    dow = jobs.incidents_by_borough_weekday(spark, folder)
    assert _bag(dow, "borough", "day_of_week_of_incident", "total_incidents") == sorted(
        [("QUEENS", "1", 1), ("QUEENS", "2", 1), ("HARBOR", "1", 1), ("BROOKLYN", "6", 1), ("BRONX", "0", 1), ("BRONX", None, 1)], key=str
    )
    assert [r["borough"] for r in dow.collect()] == ["QUEENS", "QUEENS", "HARBOR", "BROOKLYN", "BRONX", "BRONX"]
    assert _bag(jobs.monthly_incident_growth(spark, folder), "month_of_incident", "total_incidents", "mom_change", "mom_pct_change") == sorted(
        [(5, 2, None, None), (6, 0, -2, -1.0), (7, 2, 2, None), (None, 1, -1, -0.5)], key=str
    )
    assert _bag(jobs.borough_incident_rank(spark, folder), "borough", "total_incidents", "rank") == sorted(
        [("BRONX", 2, 1), ("QUEENS", 2, 1), ("BROOKLYN", 1, 3), ("HARBOR", 1, 3)], key=str
    )
    mix = _rows(jobs.response_category_by_borough(spark, folder), "borough", "response_category", "total_incidents")
    assert mix[0] == ("QUEENS", "Moderate", 2)
    assert sorted(mix[1:]) == [("BRONX", "Fast", 1), ("BRONX", "Slow", 1), ("BROOKLYN", "Slow", 1), ("HARBOR", "Fast", 1)]
    assert _bag(jobs.special_event_incidents_by_borough(spark, folder), "borough", "total_incidents_during_special_events") == [
        ("BRONX", 1), ("QUEENS", 1)
    ]
    assert _rows(jobs.incidents_by_final_call_type_desc(spark, folder), "final_call_type_desc", "total_incidents")[0] == ("Alpha", 4)
    assert _bag(jobs.incidents_by_final_call_type_desc(spark, folder), "final_call_type_desc", "total_incidents") == sorted(
        [("Alpha", 4), ("Beta", 1), (None, 1)], key=str
    )
    assert _bag(jobs.incidents_by_initial_call_type_desc(spark, folder), "inital_call_type_desc", "total_incidents") == sorted(
        [("Alpha", 3), ("Beta", 2), (None, 1)], key=str
    )


def test_quality_checks(spark, folder):
    assert jobs.check_unique_incident_id(spark, folder).count() == 0
    nulls = jobs.check_incident_id_not_null(spark, folder).collect()
    assert len(nulls) == 1 and nulls[0]["incident_response_seconds_qy"] == -1
    assert _rows(jobs.check_accepted_boroughs(spark, folder), "value_field", "n_records") == [("HARBOR", 1)]
    assert _bag(jobs.check_staged_quality(spark, folder), "test_name", "failures", "status") == sorted(
        [("unique_cad_incident_id", 0, "pass"), ("not_null_cad_incident_id", 1, "fail"), ("accepted_values_borough", 1, "fail")], key=str
    )


def test_refresh_counts_and_rerun(spark, folder):
    counts = dict(_rows(jobs.refresh_reporting_tables(spark, folder), "table_name", "row_count"))
    assert counts["stg_incident"] == 6 and counts["int_enrichment"] == 6
    assert counts["marts_avg_incident_open_to_close_time"] == 1 and counts["marts_rank_incidents"] == 4
    assert len(counts) == 11
    assert dict(_rows(jobs.refresh_reporting_tables(spark, folder), "table_name", "row_count")) == counts
