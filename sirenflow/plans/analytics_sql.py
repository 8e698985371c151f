"""The operational analytics written as plain SQL (DuckDB), for comparison in tests.

Each statement restates one analysis over the enriched or staged table
(defined in ``staging_sql``). Where the DataFrame version uses a scalable
shape (day-bucketed sweeps, band joins), the SQL here uses the direct one
(whole-timeline windows, range joins), as an independent check.
"""

from __future__ import annotations

from sirenflow.plans.staging_sql import over_enriched, over_staged

_VALID = "valid_dispatch_rspns_time_indc = 'Y' AND valid_incident_rspns_time_indc = 'Y'"


def _mean_seconds(start: str, end: str) -> str:
    d = f"(epoch_us({end}) - epoch_us({start}))"
    return f"CAST(SUM(CAST({d} AS HUGEINT)) AS DOUBLE) / NULLIF(COUNT({d}), 0) / 1000000.0"


RESPONSE_TIME_PERCENTILES_BY_BOROUGH_SQL = over_enriched(f"""
SELECT borough, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(quantile_cont(incident_response_seconds_qy, 0.5) AS DOUBLE) AS p50_response_seconds,
       CAST(quantile_cont(incident_response_seconds_qy, 0.9) AS DOUBLE) AS p90_response_seconds
FROM enriched WHERE {_VALID} AND incident_response_seconds_qy IS NOT NULL
GROUP BY borough
""")

RESPONSE_STATS_BY_CALL_TYPE_SEVERITY_SQL = over_enriched(f"""
SELECT final_call_type_desc, final_severity_level_code,
       CAST(COUNT(*) AS BIGINT) AS incidents,
       CAST(COUNT(incident_response_seconds_qy) AS BIGINT) AS with_response,
       AVG(incident_response_seconds_qy) AS avg_response_seconds,
       MIN(incident_response_seconds_qy) AS min_response_seconds,
       MAX(incident_response_seconds_qy) AS max_response_seconds,
       CAST(COUNT(*) FILTER (WHERE incident_response_seconds_qy < 600) AS DOUBLE)
         / NULLIF(COUNT(incident_response_seconds_qy), 0) AS share_under_600
FROM enriched WHERE {_VALID}
GROUP BY final_call_type_desc, final_severity_level_code
""")

LIFECYCLE_SEGMENT_DURATIONS_BY_BOROUGH_SQL = over_enriched(f"""
SELECT borough,
       {_mean_seconds('incident_datetime', 'first_assignment_datetime')} AS avg_to_assignment_seconds,
       {_mean_seconds('first_assignment_datetime', 'first_on_scene_datetime')} AS avg_to_scene_seconds,
       {_mean_seconds('first_on_scene_datetime', 'first_to_hosp_datetime')} AS avg_on_scene_seconds,
       {_mean_seconds('first_to_hosp_datetime', 'first_to_hosp_arrival_datetime')} AS avg_to_hospital_seconds,
       {_mean_seconds('incident_datetime', 'incident_close_datetime')} AS avg_to_close_seconds
FROM enriched GROUP BY borough
""")

RESPONSE_SLA_COMPLIANCE_BY_MONTH_SQL = over_enriched(f"""
SELECT borough, year_of_incident, month_of_incident,
       CAST(COUNT(*) AS BIGINT) AS measured,
       CAST(COUNT(*) FILTER (WHERE incident_response_seconds_qy < 600) AS BIGINT) AS within_target,
       CAST(COUNT(*) FILTER (WHERE incident_response_seconds_qy < 600) AS DOUBLE) / COUNT(*) AS compliance
FROM enriched
WHERE {_VALID} AND incident_datetime IS NOT NULL AND incident_response_seconds_qy IS NOT NULL
GROUP BY borough, year_of_incident, month_of_incident
""")

SPECIAL_EVENT_RESPONSE_COMPARISON_SQL = over_enriched(f"""
SELECT borough, coalesce(special_event_indicator = 'Y', false) AS special_event,
       CAST(COUNT(*) AS BIGINT) AS incidents,
       AVG(dispatch_response_seconds_qy) AS avg_dispatch_seconds,
       AVG(incident_response_seconds_qy) AS avg_response_seconds
FROM enriched WHERE {_VALID}
GROUP BY ALL
""")

TRAVEL_TIME_BY_DISPATCH_AREA_SQL = over_enriched("""
SELECT incident_dispatch_area, CAST(COUNT(*) AS BIGINT) AS incidents,
       CAST(COUNT(incident_travel_tm_seconds_qy) AS BIGINT) AS with_travel,
       AVG(incident_travel_tm_seconds_qy) AS avg_travel_seconds,
       MAX(incident_travel_tm_seconds_qy) AS max_travel_seconds,
       AVG(CASE WHEN response_category = 'Slow' THEN 1.0 ELSE 0.0 END) AS slow_share
FROM enriched GROUP BY incident_dispatch_area
""")

SEVERITY_CHANGE_RATE_BY_CALL_TYPE_SQL = over_enriched("""
, r AS (
  SELECT inital_call_type_desc,
         regexp_full_match(initial_severity_level_code, '[0-9]+')
           AND regexp_full_match(final_severity_level_code, '[0-9]+') AS digits,
         TRY_CAST(initial_severity_level_code AS DECIMAL(38,0)) AS a,
         TRY_CAST(final_severity_level_code AS DECIMAL(38,0)) AS b,
         initial_severity_level_code = final_severity_level_code AS same
  FROM enriched
  WHERE initial_severity_level_code IS NOT NULL AND final_severity_level_code IS NOT NULL
)
SELECT inital_call_type_desc, CAST(COUNT(*) AS BIGINT) AS incidents,
       CAST(COUNT(*) FILTER (WHERE digits AND b < a) AS BIGINT) AS upgraded,
       CAST(COUNT(*) FILTER (WHERE digits AND b > a) AS BIGINT) AS downgraded,
       CAST(COUNT(*) FILTER (WHERE digits AND same) AS BIGINT) AS unchanged,
       CAST(COUNT(*) FILTER (WHERE digits AND b <> a) AS DOUBLE) / COUNT(*) AS change_rate
FROM r GROUP BY inital_call_type_desc
""")

CALL_TYPE_RECLASSIFICATION_MATRIX_SQL = over_enriched("""
, pairs AS (
  SELECT initial_call_type, final_call_type, COUNT(*) AS total_incidents
  FROM enriched GROUP BY initial_call_type, final_call_type
)
SELECT initial_call_type, final_call_type, CAST(total_incidents AS BIGINT) AS total_incidents,
       initial_call_type IS DISTINCT FROM final_call_type AS reclassified,
       CAST(total_incidents AS DOUBLE) / SUM(total_incidents) OVER (PARTITION BY initial_call_type) AS share_of_initial
FROM pairs
""")

DISPOSITION_MIX_BY_BOROUGH_SQL = over_enriched("""
, c AS (
  SELECT borough, incident_disposition_code, max(Description) AS Description, COUNT(*) AS total_incidents
  FROM enriched GROUP BY borough, incident_disposition_code
)
SELECT borough, incident_disposition_code, Description, CAST(total_incidents AS BIGINT) AS total_incidents,
       CAST(total_incidents AS DOUBLE) / SUM(total_incidents) OVER (PARTITION BY borough) AS share
FROM c
""")

TRANSPORT_RATE_BY_CALL_TYPE_SQL = over_enriched(f"""
SELECT final_call_type_desc, CAST(COUNT(*) AS BIGINT) AS incidents,
       CAST(COUNT(first_to_hosp_datetime) AS BIGINT) AS transported,
       CAST(COUNT(first_to_hosp_datetime) AS DOUBLE) / COUNT(*) AS transport_rate,
       {_mean_seconds('first_to_hosp_datetime', 'first_to_hosp_arrival_datetime')} AS avg_to_hospital_seconds
FROM enriched GROUP BY final_call_type_desc
""")

_RATE = "AVG(CASE WHEN {c} = 'Y' THEN 1.0 ELSE 0.0 END) AS {n}_rate"
INDICATOR_RATES_BY_BOROUGH_SQL = over_enriched(
    "SELECT borough, CAST(COUNT(*) AS BIGINT) AS incidents, "
    + ", ".join(
        _RATE.format(c=c, n=n)
        for n, c in [
            ("held", "held_indicator"),
            ("reopen", "reopen_indicator"),
            ("standby", "standby_indicator"),
            ("transfer", "transfer_indicator"),
            ("special_event", "special_event_indicator"),
        ]
    )
    + " FROM enriched GROUP BY borough"
)

DAILY_VOLUME_BY_BOROUGH_SQL = over_enriched("""
SELECT borough, CAST(incident_datetime AS DATE) AS incident_date, CAST(COUNT(*) AS BIGINT) AS total_incidents,
       CAST(COUNT(*) FILTER (WHERE special_event_indicator = 'Y') AS BIGINT) AS special_event_incidents
FROM enriched WHERE incident_datetime IS NOT NULL GROUP BY ALL
""")

HOURLY_PROFILE_BY_BOROUGH_SQL = over_enriched("""
, t AS (SELECT * FROM enriched WHERE incident_datetime IS NOT NULL),
days AS (SELECT borough, COUNT(DISTINCT CAST(incident_datetime AS DATE)) AS days FROM t GROUP BY borough),
hours AS (SELECT borough, days, CAST(unnest(range(24)) AS BIGINT) AS hour_of_incident FROM days),
counts AS (SELECT borough, hour_of_incident, COUNT(*) AS n FROM t GROUP BY ALL)
SELECT h.borough, h.hour_of_incident, CAST(coalesce(c.n, 0) AS BIGINT) AS total_incidents,
       CAST(coalesce(c.n, 0) AS DOUBLE) / h.days AS avg_per_day
FROM hours h LEFT JOIN counts c ON h.borough = c.borough AND h.hour_of_incident = c.hour_of_incident
""")

ROLLING_7DAY_VOLUME_BY_BOROUGH_SQL = over_enriched("""
, daily AS (
  SELECT borough, CAST(incident_datetime AS DATE) AS d, COUNT(*) AS n
  FROM enriched WHERE incident_datetime IS NOT NULL GROUP BY ALL
),
spine AS (
  SELECT borough, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
  FROM daily GROUP BY borough
),
filled AS (
  SELECT s.borough, s.d, coalesce(daily.n, 0) AS n FROM spine s LEFT JOIN daily USING (borough, d)
)
SELECT borough, d AS incident_date, CAST(n AS BIGINT) AS daily_incidents,
       CAST(SUM(n) OVER (PARTITION BY borough ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling_7day_incidents
FROM filled
""")

YEAR_MONTH_GROWTH_BY_BOROUGH_SQL = over_enriched("""
, monthly AS (
  SELECT borough, date_trunc('month', incident_datetime)::DATE AS m, COUNT(*) AS n
  FROM enriched WHERE incident_datetime IS NOT NULL GROUP BY ALL
),
spine AS (
  SELECT borough, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM monthly GROUP BY borough
),
filled AS (SELECT s.borough, s.m, coalesce(monthly.n, 0) AS n FROM spine s LEFT JOIN monthly USING (borough, m))
SELECT borough, CAST(year(m) AS BIGINT) AS year_of_incident, CAST(month(m) AS BIGINT) AS month_of_incident,
       CAST(n AS BIGINT) AS total_incidents,
       CAST(n - LAG(n) OVER w AS BIGINT) AS mom_change,
       CAST(n - LAG(n) OVER w AS DOUBLE) / NULLIF(LAG(n) OVER w, 0) AS mom_pct_change
FROM filled WINDOW w AS (PARTITION BY borough ORDER BY m)
""")

BUSIEST_HOUR_PER_BOROUGH_SQL = over_enriched("""
, c AS (
  SELECT borough, hour_of_incident, COUNT(*) AS n FROM enriched
  WHERE incident_datetime IS NOT NULL GROUP BY ALL
)
SELECT borough, hour_of_incident, CAST(n AS BIGINT) AS total_incidents FROM c
QUALIFY n = max(n) OVER (PARTITION BY borough)
""")

TOP_DISPATCH_AREAS_PER_BOROUGH_SQL = over_enriched("""
, c AS (SELECT borough, incident_dispatch_area, COUNT(*) AS n FROM enriched GROUP BY ALL)
SELECT borough, incident_dispatch_area, CAST(n AS BIGINT) AS total_incidents,
       CAST(rank() OVER (PARTITION BY borough ORDER BY n DESC) AS BIGINT) AS area_rank
FROM c QUALIFY area_rank <= 3
""")

INCIDENTS_BY_ZIPCODE_SQL = over_enriched("""
SELECT CASE WHEN regexp_full_match(zipcode, '[0-9]{5}') AND zipcode <> '00000' THEN zipcode
            WHEN regexp_full_match(zipcode, '[0-9]{5}-[0-9]{4}') THEN substr(zipcode, 1, 5) END AS zip5,
       CAST(COUNT(*) AS BIGINT) AS total_incidents,
       AVG(incident_response_seconds_qy) AS avg_incident_response_seconds
FROM enriched GROUP BY 1
""")

DISTRICT_INCIDENT_COUNTS_SQL = over_enriched(
    "\nUNION ALL\n".join(
        f"SELECT '{k}' AS district_kind, {k} AS district, CAST(COUNT(*) AS BIGINT) AS total_incidents "
        f"FROM enriched GROUP BY {k}"
        for k in [
            "policeprecinct",
            "citycouncildistrict",
            "communitydistrict",
            "communityschooldistrict",
            "congressionaldistrict",
        ]
    )
)

WEEKDAY_HOUR_MATRIX_SQL = over_enriched(
    ", days AS (SELECT CAST(d AS BIGINT) AS day_of_week_of_incident FROM range(7) r(d))\n"
    "SELECT days.day_of_week_of_incident, "
    + ", ".join(
        f"CAST(COUNT(e.hour_of_incident) FILTER (WHERE e.hour_of_incident = {h}) AS BIGINT) AS h{h:02d}"
        for h in range(24)
    )
    + ", CAST(COUNT(e.hour_of_incident) AS BIGINT) AS total\n"
    "FROM days LEFT JOIN (SELECT * FROM enriched WHERE incident_datetime IS NOT NULL) e\n"
    "  ON e.day_of_week_of_incident = days.day_of_week_of_incident\n"
    "GROUP BY days.day_of_week_of_incident"
)

BOROUGH_MONTH_ROLLUP_SQL = over_enriched("""
SELECT 'month' AS level, borough, strftime(incident_datetime, '%Y-%m') AS year_month,
       CAST(COUNT(*) AS BIGINT) AS total_incidents
FROM enriched WHERE incident_datetime IS NOT NULL GROUP BY borough, year_month
UNION ALL
SELECT 'borough', borough, NULL, CAST(COUNT(*) AS BIGINT) FROM enriched GROUP BY borough
UNION ALL
SELECT 'total', NULL, NULL, CAST(COUNT(*) AS BIGINT) FROM enriched
""")

UNMATCHED_LOOKUP_CODES_SQL = over_staged("""
, used AS (
  SELECT 'initial_call_type' AS code_kind, initial_call_type AS code FROM staged
  UNION ALL SELECT 'final_call_type', final_call_type FROM staged
  UNION ALL SELECT 'incident_disposition_code', incident_disposition_code FROM staged
)
SELECT code_kind, code, CAST(COUNT(*) AS BIGINT) AS incidents FROM used
WHERE code IS NOT NULL
  AND NOT (code_kind IN ('initial_call_type', 'final_call_type')
           AND code IN (SELECT call_type_code FROM call_types WHERE call_type_code IS NOT NULL))
  AND NOT (code_kind = 'incident_disposition_code'
           AND code IN (SELECT disposition_code FROM dispositions WHERE disposition_code IS NOT NULL))
GROUP BY code_kind, code
""")

_LIFECYCLE = [
    "incident_datetime",
    "first_assignment_datetime",
    "first_activation_datetime",
    "first_on_scene_datetime",
    "first_to_hosp_datetime",
    "first_to_hosp_arrival_datetime",
    "incident_close_datetime",
]


def _violation_sql(i: int) -> str:
    later = _LIFECYCLE[i]
    prior = list(reversed(_LIFECYCLE[:i]))
    name = "coalesce(" + ", ".join(f"CASE WHEN {p} IS NOT NULL THEN '{p}' END" for p in prior) + ")"
    t = "coalesce(" + ", ".join(prior) + ")"
    return (
        f"SELECT cad_incident_id, {name} AS earlier_field, '{later}' AS later_field, "
        f"CAST(trunc((epoch_us({later}) - epoch_us({t})) / 1000000.0) AS BIGINT) AS gap_seconds "
        f"FROM staged WHERE {later} < {t}"
    )


LIFECYCLE_ORDER_VIOLATIONS_SQL = over_staged(
    "\nUNION ALL\n".join(_violation_sql(i) for i in range(1, len(_LIFECYCLE)))
)

RESPONSE_SECONDS_MISMATCH_SQL = over_staged("""
, r AS (
  SELECT cad_incident_id, incident_response_seconds_qy AS reported_seconds,
         CAST(trunc((epoch_us(first_on_scene_datetime) - epoch_us(incident_datetime)) / 1000000.0) AS BIGINT)
           AS computed_seconds
  FROM staged
  WHERE incident_datetime IS NOT NULL AND first_on_scene_datetime IS NOT NULL
    AND incident_response_seconds_qy IS NOT NULL
)
SELECT *, CAST(reported_seconds - computed_seconds AS BIGINT) AS difference FROM r
WHERE abs(reported_seconds - computed_seconds) > 60
""")

LIKELY_DUPLICATE_CALLS_SQL = over_staged("""
, b AS (
  SELECT * FROM staged
  WHERE cad_incident_id IS NOT NULL AND incident_dispatch_area IS NOT NULL
    AND final_call_type IS NOT NULL AND incident_datetime IS NOT NULL
)
SELECT x.cad_incident_id AS first_id, y.cad_incident_id AS second_id,
       x.incident_dispatch_area, x.final_call_type,
       CAST(floor(abs(epoch_us(x.incident_datetime) - epoch_us(y.incident_datetime)) / 1000000) AS BIGINT)
         AS seconds_apart,
       x.incident_disposition_code AS first_disposition, y.incident_disposition_code AS second_disposition
FROM b x JOIN b y
  ON x.incident_dispatch_area = y.incident_dispatch_area AND x.final_call_type = y.final_call_type
 AND x.cad_incident_id < y.cad_incident_id
 AND y.incident_datetime BETWEEN x.incident_datetime - INTERVAL 120 SECOND AND x.incident_datetime + INTERVAL 120 SECOND
""")

STREAM_OPEN_INCIDENTS_SQL = over_staged("""
SELECT cad_incident_id, borough, incident_datetime, (SELECT max(ingestion_time) FROM incident_feed) AS as_of,
       (epoch_us((SELECT max(ingestion_time) FROM incident_feed)) - epoch_us(incident_datetime)) / 3600000000.0
         AS open_hours
FROM staged WHERE incident_close_datetime IS NULL
""")

PEAK_CONCURRENT_OPEN_INCIDENTS_SQL = over_staged("""
, spans AS (
  SELECT borough, incident_datetime AS o, incident_close_datetime AS c FROM staged
  WHERE incident_datetime IS NOT NULL AND incident_close_datetime IS NOT NULL
    AND incident_close_datetime > incident_datetime
),
events AS (SELECT borough, o AS ts FROM spans UNION SELECT borough, c FROM spans),
days AS (
  SELECT borough, CAST(unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) AS DATE) AS d
  FROM events GROUP BY borough
),
candidates AS (
  SELECT borough, ts FROM events
  UNION SELECT borough, CAST(d AS TIMESTAMP) FROM days
),
counted AS (
  SELECT k.borough, k.ts, COUNT(s.o) AS open
  FROM candidates k LEFT JOIN spans s ON s.borough = k.borough AND s.o <= k.ts AND k.ts < s.c
  GROUP BY k.borough, k.ts
),
ranked AS (
  SELECT borough, CAST(ts AS DATE) AS incident_date, open, ts,
         row_number() OVER (PARTITION BY borough, CAST(ts AS DATE) ORDER BY open DESC, ts) AS rn
  FROM counted
)
SELECT borough, incident_date, CAST(open AS BIGINT) AS peak_open, ts AS peak_at
FROM ranked WHERE rn = 1 AND open >= 1
""")

AREA_ACTIVITY_EPISODES_SQL = over_staged("""
, r AS (
  SELECT incident_dispatch_area, incident_datetime AS t FROM staged
  WHERE incident_datetime IS NOT NULL AND incident_dispatch_area IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN LAG(t) OVER w IS NULL OR t - LAG(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY incident_dispatch_area ORDER BY t)
),
numbered AS (
  SELECT *, SUM(s) OVER (PARTITION BY incident_dispatch_area ORDER BY t ROWS UNBOUNDED PRECEDING) AS ep
  FROM flagged
)
SELECT incident_dispatch_area, min(t) AS episode_start, max(t) AS episode_end, CAST(COUNT(*) AS BIGINT) AS incidents
FROM numbered GROUP BY incident_dispatch_area, ep
""")

_KIND = "initial_call_type, initial_severity_level_code"

ADJUSTED_RESPONSE_BY_DISPATCH_AREA_SQL = over_staged(f"""
SELECT incident_dispatch_area, COUNT(*) AS incidents, AVG(incident_response_seconds_qy) AS avg_response_seconds,
       AVG(expected) AS expected_response_seconds, SUM(incident_response_seconds_qy) / NULLIF(SUM(expected), 0) AS response_ratio
FROM (
  SELECT *, AVG(incident_response_seconds_qy) OVER (PARTITION BY {_KIND}) AS expected
  FROM staged WHERE {_VALID} AND incident_response_seconds_qy IS NOT NULL
) GROUP BY incident_dispatch_area
""")

_SAME_KIND = "{0}.initial_call_type IS NOT DISTINCT FROM k.initial_call_type AND {0}.initial_severity_level_code IS NOT DISTINCT FROM k.initial_severity_level_code"

EXPLAIN_RESPONSE_TIME_CHANGE_SQL = over_staged(f"""
, kinds AS (
  SELECT borough, CAST(date_trunc('month', incident_datetime) AS DATE) AS month, {_KIND},
         COUNT(*) AS n, AVG(incident_response_seconds_qy) AS mean
  FROM staged WHERE {_VALID} AND incident_response_seconds_qy IS NOT NULL AND incident_datetime IS NOT NULL
  GROUP BY ALL
),
months AS (
  SELECT *, lag(month) OVER w AS month_0, lag(mean) OVER w AS mean_0, lag(incidents) OVER w AS incidents_0
  FROM (SELECT borough, month, CAST(SUM(n) AS BIGINT) AS incidents, SUM(n * mean) / SUM(n) AS mean FROM kinds GROUP BY borough, month)
  WINDOW w AS (PARTITION BY borough ORDER BY month)
),
present AS (SELECT DISTINCT m.*, {_KIND} FROM months m JOIN kinds k ON k.borough = m.borough AND k.month IN (m.month, m.month_0)),
compared AS (
  SELECT k.*, coalesce(now.n / k.incidents, 0) AS s, coalesce(old.n / k.incidents_0, 0) AS s0,
         coalesce(now.mean, old.mean) AS a, coalesce(old.mean, now.mean) AS a0
  FROM present k
  LEFT JOIN kinds now ON now.borough = k.borough AND now.month = k.month AND {_SAME_KIND.format("now")}
  LEFT JOIN kinds old ON old.borough = k.borough AND old.month = k.month_0 AND {_SAME_KIND.format("old")}
)
SELECT borough, month, incidents, mean AS avg_response_seconds, mean - mean_0 AS change_seconds,
       CASE WHEN month_0 IS NOT NULL THEN SUM((s - s0) * (a + a0) / 2) END AS mix_effect,
       CASE WHEN month_0 IS NOT NULL THEN SUM((a - a0) * (s + s0) / 2) END AS pace_effect
FROM compared GROUP BY borough, month, incidents, mean, mean_0, month_0
""")
