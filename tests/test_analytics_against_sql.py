"""Operational analytics agree with their SQL statements."""

import os

import pytest

from sirenflow import jobs
from sirenflow.plans import analytics_sql as A

from compare import assert_same_rows

CASES = [
    (jobs.response_time_percentiles_by_borough, A.RESPONSE_TIME_PERCENTILES_BY_BOROUGH_SQL),
    (jobs.response_stats_by_call_type_severity, A.RESPONSE_STATS_BY_CALL_TYPE_SEVERITY_SQL),
    (jobs.lifecycle_segment_durations_by_borough, A.LIFECYCLE_SEGMENT_DURATIONS_BY_BOROUGH_SQL),
    (jobs.response_sla_compliance_by_month, A.RESPONSE_SLA_COMPLIANCE_BY_MONTH_SQL),
    (jobs.special_event_response_comparison, A.SPECIAL_EVENT_RESPONSE_COMPARISON_SQL),
    (jobs.travel_time_by_dispatch_area, A.TRAVEL_TIME_BY_DISPATCH_AREA_SQL),
    (jobs.severity_change_rate_by_call_type, A.SEVERITY_CHANGE_RATE_BY_CALL_TYPE_SQL),
    (jobs.call_type_reclassification_matrix, A.CALL_TYPE_RECLASSIFICATION_MATRIX_SQL),
    (jobs.disposition_mix_by_borough, A.DISPOSITION_MIX_BY_BOROUGH_SQL),
    (jobs.transport_rate_by_call_type, A.TRANSPORT_RATE_BY_CALL_TYPE_SQL),
    (jobs.indicator_rates_by_borough, A.INDICATOR_RATES_BY_BOROUGH_SQL),
    (jobs.daily_volume_by_borough, A.DAILY_VOLUME_BY_BOROUGH_SQL),
    (jobs.hourly_profile_by_borough, A.HOURLY_PROFILE_BY_BOROUGH_SQL),
    (jobs.rolling_7day_volume_by_borough, A.ROLLING_7DAY_VOLUME_BY_BOROUGH_SQL),
    (jobs.year_month_growth_by_borough, A.YEAR_MONTH_GROWTH_BY_BOROUGH_SQL),
    (jobs.busiest_hour_per_borough, A.BUSIEST_HOUR_PER_BOROUGH_SQL),
    (jobs.top_dispatch_areas_per_borough, A.TOP_DISPATCH_AREAS_PER_BOROUGH_SQL),
    (jobs.incidents_by_zipcode, A.INCIDENTS_BY_ZIPCODE_SQL),
    (jobs.district_incident_counts, A.DISTRICT_INCIDENT_COUNTS_SQL),
    (jobs.weekday_hour_matrix, A.WEEKDAY_HOUR_MATRIX_SQL),
    (jobs.borough_month_rollup, A.BOROUGH_MONTH_ROLLUP_SQL),
    (jobs.unmatched_lookup_codes, A.UNMATCHED_LOOKUP_CODES_SQL),
    (jobs.lifecycle_order_violations, A.LIFECYCLE_ORDER_VIOLATIONS_SQL),
    (jobs.response_seconds_mismatch, A.RESPONSE_SECONDS_MISMATCH_SQL),
    (jobs.likely_duplicate_calls, A.LIKELY_DUPLICATE_CALLS_SQL),
    (jobs.adjusted_response_by_dispatch_area, A.ADJUSTED_RESPONSE_BY_DISPATCH_AREA_SQL),
    (jobs.explain_response_time_change, A.EXPLAIN_RESPONSE_TIME_CHANGE_SQL),
    (jobs.peak_concurrent_open_incidents, A.PEAK_CONCURRENT_OPEN_INCIDENTS_SQL),
    (jobs.area_activity_episodes, A.AREA_ACTIVITY_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    d = os.path.join(data_root, which)
    assert_same_rows(job(spark, d), sql, d)
