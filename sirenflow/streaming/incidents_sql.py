"""The streaming jobs' final results written as plain SQL (DuckDB) over ``incident_feed``.

A consumed stream must end where a batch computation over all rows ends;
these statements state that end result for comparison in tests.
"""

from __future__ import annotations

from sirenflow.plans.staging_sql import STAGE_INCIDENTS_SQL, int_sql, timestamp_sql, trim_sql

STREAM_LATEST_INCIDENT_STATE_SQL = STAGE_INCIDENTS_SQL

STREAM_HOURLY_VOLUME_WITH_LATENESS_SQL = f"""
WITH r AS (
  SELECT upper({trim_sql('borough')}) AS borough,
         date_trunc('hour', {timestamp_sql('incident_datetime')}) AS hour_start,
         {trim_sql('cad_incident_id')} AS id, ingestion_time
  FROM incident_feed
)
SELECT borough, hour_start, CAST(COUNT(DISTINCT id) AS BIGINT) AS incidents
FROM r
WHERE id IS NOT NULL AND hour_start IS NOT NULL AND ingestion_time <= hour_start + INTERVAL 49 HOUR
GROUP BY borough, hour_start
"""

STREAM_LONG_RESPONSE_ALERTS_SQL = f"""
WITH r AS (
  SELECT {trim_sql('cad_incident_id')} AS cad_incident_id, ingestion_time AS landed,
         {int_sql('incident_response_seconds_qy')} AS resp, upper({trim_sql('borough')}) AS borough
  FROM incident_feed
),
hot AS (SELECT * FROM r WHERE cad_incident_id IS NOT NULL AND resp > 1200)
SELECT cad_incident_id, min(landed) AS alerted_at,
       CAST(max(resp) AS INTEGER) AS max_response_seconds,
       arg_max(borough, (resp, -epoch_us(landed), borough)) AS borough
FROM hot GROUP BY cad_incident_id
"""

STREAM_AREA_SURGE_WINDOWS_SQL = f"""
WITH r AS (
  SELECT {trim_sql('incident_dispatch_area')} AS area, {trim_sql('cad_incident_id')} AS id,
         {timestamp_sql('incident_datetime')} AS t
  FROM incident_feed
),
m AS (
  SELECT DISTINCT area, id, time_bucket(INTERVAL 10 MINUTE, t) - k * INTERVAL 10 MINUTE AS window_start
  FROM r, (SELECT unnest([0, 1, 2]) AS k)
  WHERE area IS NOT NULL AND id IS NOT NULL AND t IS NOT NULL
)
SELECT area AS incident_dispatch_area, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       CAST(COUNT(*) AS BIGINT) AS incidents
FROM m GROUP BY area, window_start HAVING COUNT(*) >= 8
"""
