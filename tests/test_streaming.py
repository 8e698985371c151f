"""Streaming jobs end where batch computations over the whole feed end, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sirenflow import jobs
from sirenflow import schema as S
from sirenflow.plans import analytics_sql
from sirenflow.streaming import incidents as stream
from sirenflow.streaming import incidents_sql as Q

from compare import assert_same_rows

CASES = [
    (jobs.stream_latest_incident_state, Q.STREAM_LATEST_INCIDENT_STATE_SQL),
    (jobs.stream_hourly_volume_with_lateness, Q.STREAM_HOURLY_VOLUME_WITH_LATENESS_SQL),
    (jobs.stream_long_response_alerts, Q.STREAM_LONG_RESPONSE_ALERTS_SQL),
    (jobs.stream_area_surge_windows, Q.STREAM_AREA_SURGE_WINDOWS_SQL),
    (jobs.stream_open_incidents, analytics_sql.STREAM_OPEN_INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stream_matches_sql(spark, data_root, job, sql, which):
    d = os.path.join(data_root, which)
    assert_same_rows(job(spark, d), sql, d)


def test_surges_found_at_lower_threshold(spark, sf001):
    raw = stream.read_raw_stream(spark, os.path.join(sf001, "incident_feed.parquet"))
    base = tempfile.mkdtemp(prefix="surge-")
    out = stream.area_surges(spark, raw, f"{base}/s", f"{base}/c", threshold=3)
    rows = out.collect()
    assert rows and all(r["incidents"] >= 3 for r in rows)


def test_restart_resumes_without_loss_or_repeat(spark, sf001):
    """Loads land as separate files; the stream stops after part of them and resumes later."""
    feed = spark.read.parquet(os.path.join(sf001, "incident_feed.parquet"))
    runs = [r[S.RUN_ID] for r in feed.groupBy(S.RUN_ID).agg(F.max(S.INGESTION_TIME).alias("t")).orderBy("t").collect()]
    base = tempfile.mkdtemp(prefix="landing-")
    landing = f"{base}/landing"
    half = len(runs) // 2
    feed.where(F.col(S.RUN_ID).isin(runs[:half])).repartition(4).write.parquet(landing, mode="append")
    state, ckpt = f"{base}/state", f"{base}/ckpt"
    first = stream.latest_incident_state(spark, stream.read_raw_stream(spark, landing, 2), state, ckpt)
    assert first.count() > 0
    feed.where(F.col(S.RUN_ID).isin(runs[half:])).repartition(4).write.parquet(landing, mode="append")
    final = stream.latest_incident_state(spark, stream.read_raw_stream(spark, landing, 2), state, ckpt)
    expected = jobs.stage_incidents(spark, sf001)
    assert final.exceptAll(expected).count() == 0
    assert expected.exceptAll(final).count() == 0
