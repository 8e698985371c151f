"""Zone-less times give the same results whatever the session time zone."""

import os

import pytest

from sirenflow import jobs
from sirenflow.plans import analytics_sql as A
from sirenflow.streaming import incidents_sql as Q

from compare import assert_same_rows


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_hourly_volume_with_lateness, Q.STREAM_HOURLY_VOLUME_WITH_LATENESS_SQL),
        (jobs.likely_duplicate_calls, A.LIKELY_DUPLICATE_CALLS_SQL),
        (jobs.peak_concurrent_open_incidents, A.PEAK_CONCURRENT_OPEN_INCIDENTS_SQL),
        (jobs.hourly_profile_by_borough, A.HOURLY_PROFILE_BY_BOROUGH_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_daylight_saving_zone(new_york, data_root, job, sql):
    d = os.path.join(data_root, "sf0.01")
    assert_same_rows(job(new_york, d), sql, d)
