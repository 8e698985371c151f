"""Runnable jobs over a directory of incident tables.

Each job takes a Spark session and the directory holding the tables
(``incident_feed``, ``api_pages``, ``call_types``, ``dispositions`` as Parquet)
and returns a lazy DataFrame. Jobs that must publish tables write them below
the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow import schema as S
from sirenflow.catalog import IncidentTables
from sirenflow.plans import (
    analytics,
    forecasting,
    history,
    ingest,
    lookups,
    models,
    monthly_parts,
    pipeline,
    quality,
    raw_audit,
    reports,
    staging,
    timeline,
)
from sirenflow.session import scratch_path
from sirenflow.sources import pulls, sinks
from sirenflow.sources.tables import FEED, read_lookup, table_path
from sirenflow.streaming import incidents as stream


# Staging, checks and enrichment ------------------------------------------------


def stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged table, run its three checks, and return the staged rows."""
    t = IncidentTables(spark, data_dir)
    base = scratch_path(spark, "stage")
    staged = t.staged if t.share else sinks.publish(t.staged, f"{base}/{S.STAGED_TABLE}")
    sinks.publish(quality.staged_quality(staged), f"{base}/staged_quality_checks")
    return staged


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table once and return it."""
    t = IncidentTables(spark, data_dir)
    return t.enriched if t.share else sinks.publish(t.enriched, f"{scratch_path(spark, 'enrich')}/{S.ENRICHED_TABLE}")


def check_unique_incident_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_incident_id(IncidentTables(spark, data_dir).staged)


def check_incident_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incident_id_not_null(IncidentTables(spark, data_dir).staged)


def check_accepted_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_boroughs(IncidentTables(spark, data_dir).staged)


def check_staged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staged_quality(IncidentTables(spark, data_dir).staged)


def refresh_reporting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly build into a fresh folder; one row per published table with its row count."""
    t = IncidentTables(spark, data_dir)
    if t.share:
        t.enriched.schema  # written now, if not before
    return pipeline.refresh(spark, t.feed, t.call_types, t.dispositions, scratch_path(spark, "reporting"), t.written)


# The nine published reports -----------------------------------------------------


def avg_incident_open_to_close_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_open_to_close(IncidentTables(spark, data_dir).enriched)


def avg_response_time_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_response_time(IncidentTables(spark, data_dir).enriched)


def incidents_by_borough_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.incidents_by_weekday(IncidentTables(spark, data_dir).enriched)


def monthly_incident_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_growth(IncidentTables(spark, data_dir).enriched)


def borough_incident_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_ranking(IncidentTables(spark, data_dir).enriched)


def response_category_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.response_mix(IncidentTables(spark, data_dir).enriched)


def special_event_incidents_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.special_event_counts(IncidentTables(spark, data_dir).enriched)


def incidents_by_final_call_type_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counts_by_final_call_type(IncidentTables(spark, data_dir).enriched)


def incidents_by_initial_call_type_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counts_by_initial_call_type(IncidentTables(spark, data_dir).enriched)


# Paged pulls and raw loads ------------------------------------------------------


def land_api_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged pull into a fresh raw table (append mode) and return what landed.

    Pulls that ended on a failed page are written beside the table.
    """
    t = IncidentTables(spark, data_dir)
    base = scratch_path(spark, "land")
    landed = ingest.land_replayed_pulls(t.pages, f"{base}/raw_api_data")
    sinks.publish(ingest.failed_pulls(t.pages), f"{base}/failed_pulls")
    return landed


def replace_raw_with_latest_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a raw table with the latest pull's records."""
    pages = IncidentTables(spark, data_dir).pages
    return ingest.replace_with_latest_pull(pages, f"{scratch_path(spark, 'replace')}/raw_api_data")


def ingest_and_publish_reports(spark: SparkSession, data_dir: str, call_types_csv: str | None = None, dispositions_csv: str | None = None) -> DataFrame:
    """The daily run, from logged pulls to reports under fixed names; returns what readers then find.

    The pulls are appended to the raw table, and those that ended early are
    written beside it with what they landed. Lookups come from the stored
    tables, or from CSV files where their paths are given.
    """
    t = IncidentTables(spark, data_dir)
    base = scratch_path(spark, "daily")
    sinks.attach_raw(spark, f"{base}/raw_api_data", table_path(data_dir, FEED))
    raw = sinks.load_raw(pulls.land_pulls(t.pages), f"{base}/raw_api_data", mode="append")
    sinks.publish(ingest.failed_pulls(t.pages), f"{base}/failed_pulls")
    calls = read_lookup(spark, call_types_csv, S.CALL_TYPE_CODE, S.CALL_TYPE_DESCRIPTION) if call_types_csv else t.call_types
    outcomes = read_lookup(spark, dispositions_csv, S.DISPOSITION_CODE, S.DISPOSITION_DESCRIPTION) if dispositions_csv else t.dispositions
    pipeline.refresh(spark, raw, calls, outcomes, f"{base}/reporting")
    return pipeline.published_measures(spark, f"{base}/reporting")


def audit_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = IncidentTables(spark, data_dir)
    return pulls.pull_losses(t.pages, t.pull_totals)


def pull_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pulls.pull_outcomes(IncidentTables(spark, data_dir).pages)


def record_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pulls.record_key_coverage(IncidentTables(spark, data_dir).pages)


def seed_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both lookups as tables (codes kept as text) and return their rows, labelled."""
    t = IncidentTables(spark, data_dir)
    base = scratch_path(spark, "seed")
    calls = sinks.publish(t.call_types, f"{base}/call_types")
    outcomes = sinks.publish(t.dispositions, f"{base}/dispositions")
    return lookups.labelled_lookups(calls, outcomes)


def upsert_staged_from_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed, then merge the replayed pulls into it by incident id."""
    t = IncidentTables(spark, data_dir)
    base = scratch_path(spark, "upsert")
    state = sinks.publish(staging.latest_versions(staging.clean_records(t.feed)), f"{base}/latest-0")
    return ingest.upsert_staged(state, pulls.land_pulls(t.pages), f"{base}/latest-1")


def resume_incremental_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed load by load, stopping half-way and restarting, and return the staged table."""
    t = IncidentTables(spark, data_dir)
    stager = ingest.IncrementalStager(spark, scratch_path(spark, "incremental"))
    stager.run(t.feed, max_loads=len(stager.pending_loads(t.feed, [])) // 2)
    restarted = ingest.IncrementalStager(spark, stager.state_dir)
    restarted.run(t.feed)
    return restarted.staged()


def withdraw_load(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Take a bad load (by default the largest) out of the raw and the staged table; returns the staged rows."""
    t = IncidentTables(spark, data_dir)
    base = scratch_path(spark, "withdraw")
    raw = sinks.attach_raw(spark, f"{base}/raw_api_data", table_path(data_dir, FEED))
    stager = ingest.IncrementalStager(spark, f"{base}/state")
    stager.run(raw)
    run_id = run_id or ingest.largest_load(raw)
    if run_id is not None:
        sinks.withdraw_run(spark, f"{base}/raw_api_data", run_id)
        stager.withdraw(run_id)
    return sinks.publish(stager.staged(), f"{base}/{S.STAGED_TABLE}")


def trace_staged_incidents_to_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.trace_to_loads(IncidentTables(spark, data_dir).feed)


def consolidate_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.consolidate_versions(IncidentTables(spark, data_dir).feed)


def staged_changes_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.changes_by_load(IncidentTables(spark, data_dir).feed)


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the enriched table in monthly parts, and report which months each load changed.

    The backlog is applied at once, then the newest load by itself, which
    rewrites only the months that it changes.
    """
    t = IncidentTables(spark, data_dir)
    parts = monthly_parts.MonthlyParts(spark, scratch_path(spark, "months"), t.call_types, t.dispositions)
    loads = ingest.IncrementalStager.pending_loads(t.feed, ())
    for some in (loads[:-1], loads[-1:]):
        parts.refresh(t.feed, some)
    return parts.changes()


# Raw-feed audits ------------------------------------------------------------------


def extract_incident_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.extract_window(IncidentTables(spark, data_dir).feed)


def run_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.load_summary(IncidentTables(spark, data_dir).feed)


def quarantine_unparseable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of unparseable values and return it."""
    t = IncidentTables(spark, data_dir)
    return sinks.publish(raw_audit.unparseable_values(t.feed), f"{scratch_path(spark, 'quarantine')}/quarantine")


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.field_profile(IncidentTables(spark, data_dir).feed)


def exact_duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.exact_duplicates(IncidentTables(spark, data_dir).feed)


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.reconciliation(IncidentTables(spark, data_dir).feed)


def incident_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.version_counts(IncidentTables(spark, data_dir).feed)


def version_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.field_changes(IncidentTables(spark, data_dir).feed)


def late_arrival_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.arrival_delays(IncidentTables(spark, data_dir).feed)


def approx_distinct_incidents_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.approx_distinct_by_area_month(IncidentTables(spark, data_dir).feed)


def approx_top_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_audit.heavy_call_types(IncidentTables(spark, data_dir).feed)


# Operational analytics -----------------------------------------------------------------


def response_time_percentiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.response_percentiles(IncidentTables(spark, data_dir).enriched)


def approx_response_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_response_quantiles(IncidentTables(spark, data_dir).enriched)


def response_stats_by_call_type_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.response_stats_by_type_severity(IncidentTables(spark, data_dir).enriched)


def lifecycle_segment_durations_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lifecycle_segments(IncidentTables(spark, data_dir).enriched)


def response_sla_compliance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sla_compliance(IncidentTables(spark, data_dir).enriched)


def special_event_response_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.special_event_comparison(IncidentTables(spark, data_dir).enriched)


def adjusted_response_by_dispatch_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.adjusted_response_by_area(IncidentTables(spark, data_dir).staged)


def explain_response_time_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.response_change(IncidentTables(spark, data_dir).staged)


def travel_time_by_dispatch_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.travel_time_by_area(IncidentTables(spark, data_dir).enriched)


def iterative_trimmed_response_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.iterative_trimmed_mean(IncidentTables(spark, data_dir).enriched)


def severity_change_rate_by_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.severity_changes(IncidentTables(spark, data_dir).enriched)


def call_type_reclassification_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reclassification_matrix(IncidentTables(spark, data_dir).enriched)


def disposition_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.disposition_mix(IncidentTables(spark, data_dir).enriched)


def transport_rate_by_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.transport_rates(IncidentTables(spark, data_dir).enriched)


def indicator_rates_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.indicator_rates(IncidentTables(spark, data_dir).enriched)


def daily_volume_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_volume(IncidentTables(spark, data_dir).enriched)


def hourly_profile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_profile(IncidentTables(spark, data_dir).enriched)


def rolling_7day_volume_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_7day_volume(IncidentTables(spark, data_dir).enriched)


def year_month_growth_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.year_month_growth(IncidentTables(spark, data_dir).enriched)


def busiest_hour_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.busiest_hours(IncidentTables(spark, data_dir).enriched)


def top_dispatch_areas_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_areas(IncidentTables(spark, data_dir).enriched)


def incidents_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.by_zipcode(IncidentTables(spark, data_dir).enriched)


def district_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.district_counts(IncidentTables(spark, data_dir).enriched)


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_hour_matrix(IncidentTables(spark, data_dir).enriched)


def borough_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.borough_month_rollup(IncidentTables(spark, data_dir).enriched)


def unmatched_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = IncidentTables(spark, data_dir)
    return analytics.unmatched_codes(t.staged, t.call_types, t.dispositions)


def lifecycle_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lifecycle_violations(IncidentTables(spark, data_dir).staged)


def response_seconds_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.response_mismatches(IncidentTables(spark, data_dir).staged)


def likely_duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.likely_duplicates(IncidentTables(spark, data_dir).staged)


def stratified_incident_sample(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    return analytics.stratified_sample(IncidentTables(spark, data_dir).staged, seed=seed)


def peak_concurrent_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.peak_concurrency(IncidentTables(spark, data_dir).staged)


def response_time_by_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.response_by_open_incidents(IncidentTables(spark, data_dir).staged)


def area_activity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.activity_episodes(IncidentTables(spark, data_dir).staged)


# Streaming -------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def stream_latest_incident_state(spark: SparkSession, data_dir: str) -> DataFrame:
    state, ckpt = _stream_dirs(spark, "latest-stream")
    raw = stream.read_raw_stream(spark, table_path(data_dir, FEED))
    return stream.latest_incident_state(spark, raw, state, ckpt)


def stream_hourly_volume_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    state, ckpt = _stream_dirs(spark, "hourly-stream")
    raw = stream.read_raw_stream(spark, table_path(data_dir, FEED))
    return stream.hourly_volume(spark, raw, state, ckpt)


def stream_long_response_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    state, ckpt = _stream_dirs(spark, "alert-stream")
    raw = stream.read_raw_stream(spark, table_path(data_dir, FEED))
    return stream.long_response_alerts(spark, raw, state, ckpt)


def stream_area_surge_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    state, ckpt = _stream_dirs(spark, "surge-stream")
    raw = stream.read_raw_stream(spark, table_path(data_dir, FEED))
    return stream.area_surges(spark, raw, state, ckpt)


def stream_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed as a stream into the latest state, then list incidents still open."""
    staged = stream_latest_incident_state(spark, data_dir)
    return analytics.open_incidents(staged, IncidentTables(spark, data_dir).feed)


# History, forecasts and learned predictions ------------------------------------------------


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.version_history(IncidentTables(spark, data_dir).feed)


def monthly_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_revisions(IncidentTables(spark, data_dir).feed)


def forecast_daily_volume_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_daily(IncidentTables(spark, data_dir).enriched)


def detect_daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.daily_anomalies(IncidentTables(spark, data_dir).enriched)


def predict_incident_response_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.predict_response_seconds(IncidentTables(spark, data_dir).enriched)


def classify_transport_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.transport_probability(IncidentTables(spark, data_dir).enriched)


def predict_call_type_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reclassification_probability(IncidentTables(spark, data_dir).enriched)


def pull_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records landed more than once within one pull (overlapping pages)."""
    return pulls.repeated_records(IncidentTables(spark, data_dir).pages)
