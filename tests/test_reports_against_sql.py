"""Staging, checks and the nine reports agree with their SQL statements."""

import os

import pytest

from sirenflow import jobs
from sirenflow.plans import reports_sql, staging_sql

from compare import assert_same_rows

CASES = [
    (jobs.stage_incidents, staging_sql.STAGE_INCIDENTS_SQL),
    (jobs.enrich_incidents, staging_sql.ENRICH_INCIDENTS_SQL),
    (jobs.check_unique_incident_id, staging_sql.CHECK_UNIQUE_INCIDENT_ID_SQL),
    (jobs.check_incident_id_not_null, staging_sql.CHECK_INCIDENT_ID_NOT_NULL_SQL),
    (jobs.check_accepted_boroughs, staging_sql.CHECK_ACCEPTED_BOROUGHS_SQL),
    (jobs.check_staged_quality, staging_sql.CHECK_STAGED_QUALITY_SQL),
    (jobs.avg_incident_open_to_close_time, reports_sql.AVG_INCIDENT_OPEN_TO_CLOSE_TIME_SQL),
    (jobs.avg_response_time_by_borough, reports_sql.AVG_RESPONSE_TIME_BY_BOROUGH_SQL),
    (jobs.incidents_by_borough_weekday, reports_sql.INCIDENTS_BY_BOROUGH_WEEKDAY_SQL),
    (jobs.response_category_by_borough, reports_sql.RESPONSE_CATEGORY_BY_BOROUGH_SQL),
    (jobs.special_event_incidents_by_borough, reports_sql.SPECIAL_EVENT_INCIDENTS_BY_BOROUGH_SQL),
    (jobs.incidents_by_final_call_type_desc, reports_sql.INCIDENTS_BY_FINAL_CALL_TYPE_DESC_SQL),
    (jobs.incidents_by_initial_call_type_desc, reports_sql.INCIDENTS_BY_INITIAL_CALL_TYPE_DESC_SQL),
    (jobs.refresh_reporting_tables, reports_sql.REFRESH_REPORTING_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, odd, job, sql, which):
    d = odd if which == "odd" else os.path.join(data_root, which)
    assert_same_rows(job(spark, d), sql, d)
