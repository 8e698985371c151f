"""The nine reports and the reporting refresh, written as plain SQL.

Each statement restates one report over the enriched table (defined in
``staging_sql``) for comparison with the DataFrame version in the tests.
"""

from __future__ import annotations

from sirenflow.plans.staging_sql import STAGE_INCIDENTS_SQL, over_enriched

AVG_INCIDENT_OPEN_TO_CLOSE_TIME_SQL = over_enriched("""
SELECT CAST(SUM(CAST(epoch_us(incident_datetime) - epoch_us(incident_close_datetime) AS HUGEINT)) AS DOUBLE)
       / NULLIF(COUNT(epoch_us(incident_datetime) - epoch_us(incident_close_datetime)), 0)
       / 1000000.0 AS avg_incident_open_to_close_time
FROM enriched
""")



def exact_round_sql(x: str, digits: int = 2) -> str:
    """SQL for rounding a double by its exact binary value (see ``functions.round_to``)."""
    s = f"{10.0 ** digits!r}"
    p = f"(({x}) * {s})"
    hi = f"((({x}) * 134217729.0) - ((({x}) * 134217729.0) - ({x})))"
    err = f"(({hi} * {s} - {p}) + (({x}) - {hi}) * {s})"
    base = f"ROUND({p}, 0)"
    tie = f"({p} - floor({p}) = 0.5)"
    return (
        f"(CASE WHEN {tie} AND {p} > 0 AND {err} < 0 THEN {base} - 1 "
        f"WHEN {tie} AND {p} < 0 AND {err} > 0 THEN {base} + 1 ELSE {base} END) / {s}"
    )


AVG_RESPONSE_TIME_BY_BOROUGH_SQL = over_enriched(f"""
SELECT borough,
       {exact_round_sql('AVG(dispatch_response_seconds_qy)')} AS avg_dispatch_response_seconds,
       {exact_round_sql('AVG(incident_response_seconds_qy)')} AS avg_incident_response_seconds
FROM enriched
WHERE valid_incident_rspns_time_indc = 'Y' AND valid_dispatch_rspns_time_indc = 'Y'
GROUP BY borough
ORDER BY avg_dispatch_response_seconds ASC NULLS LAST, avg_incident_response_seconds DESC NULLS LAST
""")

INCIDENTS_BY_BOROUGH_WEEKDAY_SQL = over_enriched("""
SELECT borough, CAST(day_of_week_of_incident AS VARCHAR) AS day_of_week_of_incident,
       COUNT(*) AS total_incidents
FROM enriched
GROUP BY borough, day_of_week_of_incident
ORDER BY total_incidents ASC, borough DESC
""")

RESPONSE_CATEGORY_BY_BOROUGH_SQL = over_enriched("""
SELECT borough, response_category, COUNT(*) AS total_incidents
FROM enriched GROUP BY borough, response_category ORDER BY total_incidents DESC
""")

SPECIAL_EVENT_INCIDENTS_BY_BOROUGH_SQL = over_enriched("""
SELECT borough, COUNT(*) AS total_incidents_during_special_events
FROM enriched WHERE special_event_indicator = 'Y'
GROUP BY borough ORDER BY total_incidents_during_special_events DESC
""")

INCIDENTS_BY_FINAL_CALL_TYPE_DESC_SQL = over_enriched("""
SELECT final_call_type_desc, COUNT(*) AS total_incidents
FROM enriched GROUP BY final_call_type_desc ORDER BY total_incidents DESC
""")

INCIDENTS_BY_INITIAL_CALL_TYPE_DESC_SQL = over_enriched("""
SELECT inital_call_type_desc, COUNT(*) AS total_incidents
FROM enriched GROUP BY inital_call_type_desc ORDER BY total_incidents DESC
""")

_PUBLISHED = {
    "stg_incident": STAGE_INCIDENTS_SQL,
    "int_enrichment": over_enriched("SELECT * FROM enriched"),
    "marts_avg_incident_open_to_close_time": AVG_INCIDENT_OPEN_TO_CLOSE_TIME_SQL,
    "marts_avg_response_time": AVG_RESPONSE_TIME_BY_BOROUGH_SQL,
    "marts_incident_dow": INCIDENTS_BY_BOROUGH_WEEKDAY_SQL,
    "marts_incident_growth_MoM": over_enriched("SELECT DISTINCT month_of_incident FROM enriched"),
    "marts_rank_incidents": over_enriched("SELECT DISTINCT borough FROM enriched"),
    "marts_response_cat_borough": RESPONSE_CATEGORY_BY_BOROUGH_SQL,
    "marts_special_events": SPECIAL_EVENT_INCIDENTS_BY_BOROUGH_SQL,
    "marts_total_incidents_by_final_call_type": INCIDENTS_BY_FINAL_CALL_TYPE_DESC_SQL,
    "marts_total_incidents_by_initial_call_type_desc": INCIDENTS_BY_INITIAL_CALL_TYPE_DESC_SQL,
}

# Row count of every table a reporting refresh publishes.
REFRESH_REPORTING_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in _PUBLISHED.items()
)
