"""The raw-feed audits written as plain SQL (DuckDB) over the view ``incident_feed``.

Restated independently of ``raw_audit`` for comparison in tests. Pairs of
versions are built explicitly here, as a brute-force check of the counting
used by the DataFrame code.
"""

from __future__ import annotations

from sirenflow import schema as S
from sirenflow.plans.staging_sql import (
    CLEANED_RECORDS_SQL,
    LATEST_VERSIONS_SQL,
    STAGE_INCIDENTS_SQL,
    int_sql,
    timestamp_sql,
    trim_sql,
)

_TYPED = S.RAW_TIME_FIELDS + S.RAW_INT_FIELDS


def _parsed_sql(f: str) -> str:
    return timestamp_sql(f) if f in S.RAW_TIME_FIELDS else int_sql(f)


EXTRACT_INCIDENT_WINDOW_SQL = f"""
SELECT * FROM incident_feed
WHERE {timestamp_sql('incident_datetime')}
      BETWEEN TIMESTAMP '{S.EXTRACT_START}' AND TIMESTAMP '{S.EXTRACT_END}'
"""

RUN_LOAD_SUMMARY_SQL = f"""
WITH per_load AS (
  SELECT run_id, max(ingestion_time) AS ingestion_time, COUNT(*) AS rows,
         COUNT(DISTINCT {trim_sql('cad_incident_id')}) AS distinct_ids,
         COUNT(*) FILTER (WHERE {trim_sql('cad_incident_id')} IS NULL
                          OR length({trim_sql('cad_incident_id')}) = 0) AS null_ids,
         min({timestamp_sql('incident_datetime')}) AS min_incident_time,
         max({timestamp_sql('incident_datetime')}) AS max_incident_time
  FROM incident_feed GROUP BY run_id
),
distinct_rows AS (SELECT run_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM incident_feed) GROUP BY run_id)
SELECT p.run_id, p.ingestion_time, CAST(p.rows AS BIGINT) AS rows, CAST(p.distinct_ids AS BIGINT) AS distinct_ids,
       CAST(p.null_ids AS BIGINT) AS null_ids, CAST(p.rows - d.n AS BIGINT) AS repeated_rows,
       p.min_incident_time, p.max_incident_time
FROM per_load p JOIN distinct_rows d ON p.run_id = d.run_id
"""

QUARANTINE_UNPARSEABLE_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT run_id, {trim_sql('cad_incident_id')} AS cad_incident_id, '{f}' AS field, {f} AS raw_value "
    f"FROM incident_feed WHERE {f} IS NOT NULL AND {_parsed_sql(f)} IS NULL"
    for f in _TYPED
)

RAW_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, "
    f"CAST(COUNT(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(COUNT(*) FILTER (WHERE {f} IS NOT NULL AND length({trim_sql(f)}) = 0) AS BIGINT) AS blank_count, "
    f"CAST(COUNT(DISTINCT {f}) AS BIGINT) AS distinct_values, "
    + (
        f"CAST(COUNT(*) FILTER (WHERE {f} IS NOT NULL AND {_parsed_sql(f)} IS NULL) AS BIGINT)"
        if f in _TYPED
        else "CAST(NULL AS BIGINT)"
    )
    + f" AS unparseable_count, CAST(max(length({f})) AS INTEGER) AS max_length FROM incident_feed"
    for f in S.RAW_FIELDS
)

_RAW_LIST = ", ".join(S.RAW_FIELDS)

EXACT_DUPLICATE_RAW_ROWS_SQL = f"""
SELECT cad_incident_id, CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT run_id) AS BIGINT) AS loads
FROM incident_feed GROUP BY {_RAW_LIST} HAVING COUNT(*) >= 2
"""

STAGE_RECONCILIATION_SQL = f"""
SELECT
  CAST((SELECT COUNT(*) FROM incident_feed) AS BIGINT) AS raw_rows,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT {_RAW_LIST} FROM incident_feed)) AS BIGINT) AS distinct_raw_rows,
  CAST((SELECT COUNT(*) FROM incident_feed WHERE {trim_sql('cad_incident_id')} IS NULL
        OR length({trim_sql('cad_incident_id')}) = 0) AS BIGINT) AS null_id_rows,
  CAST((SELECT COUNT(*) FROM ({LATEST_VERSIONS_SQL})) AS BIGINT) AS id_groups,
  CAST((SELECT COUNT(*) FROM ({LATEST_VERSIONS_SQL}) WHERE borough IS NULL OR borough = 'UNKNOWN') AS BIGINT)
    AS dropped_borough,
  CAST((SELECT COUNT(*) FROM ({STAGE_INCIDENTS_SQL})) AS BIGINT) AS staged_rows
"""

_STAGED_LIST = ", ".join(S.STAGED_COLUMNS)

INCIDENT_VERSION_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_RECORDS_SQL}) WHERE cad_incident_id IS NOT NULL),
agg AS (
  SELECT cad_incident_id, COUNT(*) AS row_count, COUNT(DISTINCT run_id) AS loads,
         min(ingestion_time) AS first_loaded, max(ingestion_time) AS last_loaded
  FROM c GROUP BY cad_incident_id HAVING COUNT(*) >= 2
),
versions AS (
  SELECT cad_incident_id, COUNT(*) AS distinct_versions
  FROM (SELECT DISTINCT {_STAGED_LIST} FROM c) GROUP BY cad_incident_id
)
SELECT a.cad_incident_id, CAST(a.row_count AS BIGINT) AS row_count,
       CAST(v.distinct_versions AS BIGINT) AS distinct_versions, CAST(a.loads AS BIGINT) AS loads,
       a.first_loaded, a.last_loaded
FROM agg a JOIN versions v ON a.cad_incident_id = v.cad_incident_id
"""

_CHANGE_FIELDS = [c for c in S.STAGED_COLUMNS if c != "cad_incident_id"]

VERSION_FIELD_CHANGES_SQL = f"""
WITH versions AS (
  SELECT DISTINCT {_STAGED_LIST}, ingestion_time
  FROM ({CLEANED_RECORDS_SQL}) WHERE cad_incident_id IS NOT NULL
),
seqd AS (
  SELECT *, dense_rank() OVER (PARTITION BY cad_incident_id ORDER BY ingestion_time) AS seq FROM versions
),
pairs AS (
  SELECT {", ".join(f"v.{f} IS DISTINCT FROM p.{f} AS d_{f}" for f in _CHANGE_FIELDS)}, v.cad_incident_id AS id
  FROM seqd v JOIN seqd p ON v.cad_incident_id = p.cad_incident_id AND p.seq = v.seq - 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, CAST(COUNT(DISTINCT id) FILTER (WHERE d_{f}) AS BIGINT) AS changed_incidents, "
    f"CAST(COUNT(*) FILTER (WHERE d_{f}) AS BIGINT) AS changes FROM pairs"
    for f in _CHANGE_FIELDS
)

LATE_ARRIVAL_DELAY_DISTRIBUTION_SQL = f"""
WITH r AS (
  SELECT upper({trim_sql('borough')}) AS borough,
         (epoch_us(ingestion_time) - epoch_us({timestamp_sql('incident_datetime')})) / 3600000000.0 AS h
  FROM incident_feed WHERE {timestamp_sql('incident_datetime')} IS NOT NULL
)
SELECT borough,
       CASE WHEN h < 24 THEN 'under_1d' WHEN h < 168 THEN '1d_to_7d' WHEN h < 720 THEN '7d_to_30d'
            ELSE 'over_30d' END AS delay_bucket,
       CAST(COUNT(*) AS BIGINT) AS rows, max(h) AS max_delay_hours
FROM r GROUP BY ALL
"""

APPROX_TOP_CALL_TYPES_SQL = f"""
WITH c AS (SELECT {trim_sql('initial_call_type')} AS initial_call_type, COUNT(*) AS n FROM incident_feed GROUP BY 1)
SELECT initial_call_type, CAST(n AS BIGINT) AS approx_rows FROM c
WHERE n >= 0.02 * (SELECT COUNT(*) FROM incident_feed)
"""

SEED_LOOKUP_TABLES_SQL = """
SELECT 'call_types' AS lookup, call_type_code AS code, call_type_description AS description FROM call_types
UNION ALL
SELECT 'dispositions', disposition_code, disposition_description FROM dispositions
"""

TRACE_STAGED_INCIDENTS_TO_LOADS_SQL = f"""
WITH staged AS ({STAGE_INCIDENTS_SQL}), cleaned AS ({CLEANED_RECORDS_SQL})
SELECT s.cad_incident_id, min_by(c.run_id, (c.ingestion_time, c.run_id)) AS run_id, min(c.ingestion_time) AS ingestion_time,
       count(DISTINCT c.run_id) AS loads
FROM staged s JOIN cleaned c ON {" AND ".join(f"s.{c} IS NOT DISTINCT FROM c.{c}" for c in S.STAGED_COLUMNS)}
GROUP BY s.cad_incident_id
"""

_OTHERS = [c for c in S.STAGED_COLUMNS if c != "cad_incident_id"]
_RANK = ", ".join(f"{c} DESC NULLS LAST" for c in S.VERSION_ORDER + [c for c in _OTHERS if c not in S.VERSION_ORDER])

CONSOLIDATE_INCIDENT_VERSIONS_SQL = f"""
WITH ranked AS (
  SELECT * REPLACE (NULLIF(borough, 'UNKNOWN') AS borough), row_number() OVER (PARTITION BY cad_incident_id ORDER BY {_RANK}) AS place
  FROM ({CLEANED_RECORDS_SQL}) WHERE cad_incident_id <> ''
)
SELECT cad_incident_id, {", ".join(f"arg_min({c}, place) FILTER ({c} IS NOT NULL) AS {c}" for c in _OTHERS)}
FROM ranked GROUP BY cad_incident_id HAVING count(borough) > 0
"""
