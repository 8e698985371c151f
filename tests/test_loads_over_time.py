"""What loads do to the staged table over time, on small hand-written loads."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sirenflow import jobs
from sirenflow.plans import history, monthly_parts, staging, timeline
from sirenflow.sources.tables import conform_raw
from sirenflow.streaming import incidents as stream

# Made-up loads: run id, day loaded, incident id, borough, incident time, close time.
LOADS = [
    ("a", "2025-05-01", "1", "BRONX", "2025-04-30T10:00:00.000", "2025-04-30T11:00:00.000"),
    ("a", "2025-05-01", "1", "BRONX", "2025-04-30T10:00:00.000", "2025-04-30T11:00:00.000"),
    ("a", "2025-05-01", "2", "QUEENS", "2025-04-30T10:00:00.000", "2025-04-30T11:00:00.000"),
    ("a", "2025-05-01", None, "QUEENS", "2025-04-30T10:00:00.000", "2025-04-30T11:00:00.000"),
    # The first incident moves to another borough, the second becomes unknown.
    ("b", "2025-06-02", "1", "QUEENS", "2025-04-30T10:00:00.000", "2025-04-30T12:00:00.000"),
    ("b", "2025-06-02", "2", "unknown", "2025-04-30T10:00:00.000", "2025-04-30T12:00:00.000"),
    # An older version changes nothing; the second incident comes back.
    ("c", "2025-08-03", "1", "BRONX", "2025-04-30T10:00:00.000", "2025-04-30T10:30:00.000"),
    ("c", "2025-08-03", "2", "QUEENS", "2025-05-01T10:00:00.000", "2025-05-01T13:00:00.000"),
    ("d", "2025-08-04", "1", "BRONX", "2025-04-30T10:00:00.000", "2025-04-30T10:30:00.000"),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = spark.createDataFrame(
        LOADS, "run_id string, day string, cad_incident_id string, borough string, incident_datetime string, incident_close_datetime string"
    )
    return conform_raw(rows.withColumn("ingestion_time", F.col("day").cast("timestamp_ntz")))


def test_changes_by_load(feed):
    found = {r.run_id: (r.created, r.replaced, r.removed) for r in history.changes_by_load(feed).collect()}
    assert found == {"a": (3, 0, 0), "b": (0, 1, 1), "c": (1, 0, 0), "d": (0, 0, 0)}


def test_monthly_revisions(feed):
    found = {tuple(map(str, r[:3])): tuple(r[3:]) for r in history.monthly_revisions(feed).collect()}
    assert found == {
        ("2025-05-01", "BRONX", "2025-04-01"): (1, 1),
        ("2025-05-01", "QUEENS", "2025-04-01"): (2, 2),
        ("2025-06-01", "BRONX", "2025-04-01"): (0, -1),
        ("2025-06-01", "QUEENS", "2025-04-01"): (2, 0),
        ("2025-08-01", "QUEENS", "2025-04-01"): (2, 0),
        ("2025-08-01", "QUEENS", "2025-05-01"): (1, 1),
    }
    assert history.monthly_revisions(feed.limit(0)).count() == 0


def months_restaged(feed):
    """Changes per load and month, by staging the feed anew after every load."""
    found, old, loads = {}, {}, []
    for run in "abcd":
        loads.append(run)
        staged = staging.stage_incidents(feed.where(F.col("run_id").isin(loads))).collect()
        new = {r.cad_incident_id: r for r in staged}
        held, changed = {}, {}
        for r in staged:
            month = r.incident_datetime and r.incident_datetime.strftime("%Y-%m-01")
            held[month] = held.get(month, 0) + 1
        for i in old.keys() | new.keys():
            if old.get(i) != new.get(i):
                for month in {r.incident_datetime and r.incident_datetime.strftime("%Y-%m-01") for r in (old.get(i), new.get(i)) if r}:
                    changed[month] = changed.get(month, 0) + 1
        found |= {(run, month): (held.get(month, 0), n) for month, n in changed.items()}
        old = new
    return found


def test_loads_rewrite_only_the_months_they_change(spark, feed):
    # One incident loses its time in the third load, and its month with it.
    feed = feed.withColumn("incident_datetime", F.when(F.expr("run_id = 'c' and cad_incident_id = '2'"), None).otherwise(F.col("incident_datetime")))
    lookups = (
        spark.createDataFrame([("A", "made up")], "call_type_code string, call_type_description string"),
        spark.createDataFrame([("1", "made up")], "disposition_code string, disposition_description string"),
    )
    parts = monthly_parts.MonthlyParts(spark, tempfile.mkdtemp(prefix="months-"), *lookups)
    assert parts.table().count() == 0 and parts.changes().count() == 0
    expected, before = months_restaged(feed), {}
    for loads in ("a", "bc", "d"):
        rewritten = parts.refresh(feed, list(loads))
        assert rewritten == sorted({month or "none" for run, month in expected if run in loads})
        after = parts.part_paths()
        assert all(after[p] == before[p] for p in before if p not in rewritten)
        before = after
    assert parts.refresh(feed) == []
    found = {(r.run_id, r.incident_month and str(r.incident_month)): (r.incidents, r.changed_incidents) for r in parts.changes().collect()}
    assert found == expected
    whole = staging.enrich_incidents(staging.stage_incidents(feed), *lookups)
    assert sorted(map(str, parts.table().collect())) == sorted(map(str, whole.collect()))


def test_months_of_stored_tables_add_up(spark, odd):
    months = {r.incident_month: r.incidents for r in jobs.refresh_changed_months(spark, odd).orderBy("ingestion_time", "run_id").collect()}
    month = F.trunc("incident_datetime", "month").alias("month")
    assert {m: n for m, n in months.items() if n} == dict(jobs.enrich_incidents(spark, odd).groupBy(month).count().collect())


def test_response_by_open_incidents_equals_brute_force(spark, odd):
    staged = jobs.stage_incidents(spark, odd)
    rows = staged.select(
        "borough", "incident_dispatch_area", "incident_datetime", "incident_close_datetime", "incident_response_seconds_qy",
        F.coalesce((F.col("valid_dispatch_rspns_time_indc") == "Y") & (F.col("valid_incident_rspns_time_indc") == "Y"), F.lit(False)),
    ).collect()
    by_area, expected = {}, {}
    for i, (_, area, at, close, _, _) in enumerate(rows):
        if at and close and close > at:
            by_area.setdefault(area, []).append((i, at, close))
    for i, (borough, area, at, _, seconds, valid) in enumerate(rows):
        if valid and area is not None and at and seconds is not None:
            others = sum(a <= at < c for j, a, c in by_area.get(area, ()) if j != i)
            expected.setdefault((borough, others), []).append(seconds)
    found = {(r[0], r[1]): (r[2], r[3]) for r in timeline.response_by_open_incidents(staged).collect()}
    assert found == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in expected.items()} and len(found) > 10


def test_alerts_are_raised_once_across_restarts(spark, feed):
    base = tempfile.mkdtemp(prefix="alerts-")
    for run, seconds in (("a", "1300"), ("b", "1500")):
        feed.where(F.col("run_id") == run).withColumn("incident_response_seconds_qy", F.lit(seconds)).write.mode("append").parquet(f"{base}/in")
        now = stream.long_response_alerts(spark, stream.read_raw_stream(spark, f"{base}/in"), f"{base}/state", f"{base}/checkpoint")
    assert {r.cad_incident_id: (r.max_response_seconds, r.borough) for r in now.collect()} == {"1": (1500, "QUEENS"), "2": (1500, "UNKNOWN")}
    assert {(r.cad_incident_id, r.response_seconds) for r in stream.raised_alerts(spark, f"{base}/state").collect()} == {("1", 1300), ("2", 1300)}
