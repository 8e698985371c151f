"""Pull replay, raw loads and raw-feed audits agree with their SQL statements."""

import os

import pytest

from sirenflow import jobs
from sirenflow.plans import raw_audit_sql, staging_sql
from sirenflow.sources import pulls_sql

from compare import assert_same_rows

CASES = [
    (jobs.land_api_pulls, pulls_sql.LAND_API_PULLS_SQL),
    (jobs.replace_raw_with_latest_pull, pulls_sql.REPLACE_RAW_WITH_LATEST_PULL_SQL),
    (jobs.pull_page_outcomes, pulls_sql.PULL_PAGE_OUTCOMES_SQL),
    (jobs.record_key_coverage, pulls_sql.RECORD_KEY_COVERAGE_SQL),
    (jobs.pull_repeated_records, pulls_sql.PULL_REPEATED_RECORDS_SQL),
    (jobs.upsert_staged_from_pulls, pulls_sql.UPSERT_STAGED_FROM_PULLS_SQL),
    (jobs.resume_incremental_staging, staging_sql.STAGE_INCIDENTS_SQL),
    (jobs.seed_lookup_tables, raw_audit_sql.SEED_LOOKUP_TABLES_SQL),
    (jobs.extract_incident_window, raw_audit_sql.EXTRACT_INCIDENT_WINDOW_SQL),
    (jobs.run_load_summary, raw_audit_sql.RUN_LOAD_SUMMARY_SQL),
    (jobs.quarantine_unparseable_fields, raw_audit_sql.QUARANTINE_UNPARSEABLE_FIELDS_SQL),
    (jobs.raw_field_profile, raw_audit_sql.RAW_FIELD_PROFILE_SQL),
    (jobs.exact_duplicate_raw_rows, raw_audit_sql.EXACT_DUPLICATE_RAW_ROWS_SQL),
    (jobs.stage_reconciliation, raw_audit_sql.STAGE_RECONCILIATION_SQL),
    (jobs.incident_version_counts, raw_audit_sql.INCIDENT_VERSION_COUNTS_SQL),
    (jobs.version_field_changes, raw_audit_sql.VERSION_FIELD_CHANGES_SQL),
    (jobs.late_arrival_delay_distribution, raw_audit_sql.LATE_ARRIVAL_DELAY_DISTRIBUTION_SQL),
    (jobs.trace_staged_incidents_to_loads, raw_audit_sql.TRACE_STAGED_INCIDENTS_TO_LOADS_SQL),
    (jobs.consolidate_incident_versions, raw_audit_sql.CONSOLIDATE_INCIDENT_VERSIONS_SQL),
    (jobs.approx_top_call_types, raw_audit_sql.APPROX_TOP_CALL_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    d = os.path.join(data_root, which)
    assert_same_rows(job(spark, d), sql, d)
