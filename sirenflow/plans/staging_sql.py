"""Staging and enrichment written as plain SQL over the stored tables.

These statements restate, independently of the DataFrame code, what the
staged and enriched tables hold. They run in an embedded SQL engine (DuckDB)
over views named ``incident_feed``, ``call_types`` and ``dispositions``, and
the tests compare their results with the Spark jobs.
"""

from __future__ import annotations

from sirenflow import schema as S
from sirenflow.functions.text import SPACE_SEPARATORS

# The trimmed character set as an SQL expression.
_SPACES = " || ".join(f"chr({ord(c)})" for c in SPACE_SEPARATORS)
_ISO = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {_SPACES})"


def timestamp_sql(expr: str) -> str:
    t = trim_sql(expr)
    return f"CASE WHEN regexp_full_match({t}, '{_ISO}') THEN TRY_CAST({t} AS TIMESTAMP) END"


def int_sql(expr: str) -> str:
    return f"TRY_CAST(ROUND(TRY_CAST({trim_sql(expr)} AS DECIMAL(38,18)), 0) AS INTEGER)"


def cleaned_sql(raw_field: str) -> str:
    staged = S.RAW_TO_STAGED[raw_field]
    if staged in S.TIME_COLUMNS:
        return f"{timestamp_sql(raw_field)} AS {staged}"
    if staged in S.INT_COLUMNS:
        return f"{int_sql(raw_field)} AS {staged}"
    if staged in S.UPPERCASED_COLUMNS:
        return f"upper({trim_sql(raw_field)}) AS {staged}"
    if staged in S.TRIMMED_COLUMNS:
        return f"{trim_sql(raw_field)} AS {staged}"
    return f"{raw_field} AS {staged}"


_CLEANED_COLUMNS = ",\n  ".join(cleaned_sql(f) for f in S.RAW_FIELDS)
_TIE_BREAK = [c for c in S.STAGED_COLUMNS if c != "cad_incident_id" and c not in S.VERSION_ORDER]
_VERSION_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in S.VERSION_ORDER + _TIE_BREAK)
_STAGED_LIST = ", ".join(S.STAGED_COLUMNS)


def cleaned_records_sql(source: str = "incident_feed") -> str:
    """Raw rows of ``source`` cleaned and typed, one per raw row (lineage kept)."""
    return f"""
SELECT
  {_CLEANED_COLUMNS},
  run_id, ingestion_time
FROM {source}
"""


def latest_versions_sql(source: str = "incident_feed") -> str:
    """Latest version per trimmed id (NULL ids one group), before the borough filter."""
    return f"""
SELECT {_STAGED_LIST}
FROM ({cleaned_records_sql(source)}) cleaned
QUALIFY row_number() OVER (PARTITION BY cad_incident_id ORDER BY {_VERSION_ORDER_SQL}) = 1
"""


def stage_sql(source: str = "incident_feed") -> str:
    """The staged table over ``source``: latest versions whose borough is neither UNKNOWN nor NULL."""
    return f"""
SELECT * FROM ({latest_versions_sql(source)}) latest
WHERE borough <> 'UNKNOWN'
"""


CLEANED_RECORDS_SQL = cleaned_records_sql()
LATEST_VERSIONS_SQL = latest_versions_sql()
STAGE_INCIDENTS_SQL = stage_sql()

# The enriched table: staged columns, calendar parts, category, three descriptions.
ENRICH_INCIDENTS_SQL = f"""
WITH staged AS ({STAGE_INCIDENTS_SQL}),
calls AS (
  SELECT call_type_code AS code, min(call_type_description) AS description
  FROM call_types WHERE call_type_code IS NOT NULL GROUP BY call_type_code
),
outcomes AS (
  SELECT disposition_code AS code, min(disposition_description) AS description
  FROM dispositions WHERE disposition_code IS NOT NULL GROUP BY disposition_code
)
SELECT
  s.*,
  CAST(dayofweek(s.incident_datetime) AS BIGINT) AS day_of_week_of_incident,
  CAST(month(s.incident_datetime) AS BIGINT) AS month_of_incident,
  CAST(year(s.incident_datetime) AS BIGINT) AS year_of_incident,
  CAST(hour(s.incident_datetime) AS BIGINT) AS hour_of_incident,
  CASE WHEN s.incident_response_seconds_qy < 300 THEN 'Fast'
       WHEN s.incident_response_seconds_qy < 600 THEN 'Moderate'
       ELSE 'Slow' END AS response_category,
  o.description AS Description,
  ci.description AS inital_call_type_desc,
  cf.description AS final_call_type_desc
FROM staged s
LEFT JOIN outcomes o ON s.incident_disposition_code = o.code
LEFT JOIN calls ci ON s.initial_call_type = ci.code
LEFT JOIN calls cf ON s.final_call_type = cf.code
"""


def over_enriched(select: str) -> str:
    """Prefix a statement reading ``enriched`` with the enriched table's definition."""
    return f"WITH enriched AS ({ENRICH_INCIDENTS_SQL})\n{select}"


def over_staged(select: str) -> str:
    """Prefix a statement reading ``staged`` with the staged table's definition."""
    return f"WITH staged AS ({STAGE_INCIDENTS_SQL})\n{select}"


# The three staged-table checks.
CHECK_UNIQUE_INCIDENT_ID_SQL = over_staged(
    "SELECT cad_incident_id, COUNT(*) AS n_records FROM staged "
    "WHERE cad_incident_id IS NOT NULL GROUP BY cad_incident_id HAVING COUNT(*) > 1"
)
CHECK_INCIDENT_ID_NOT_NULL_SQL = over_staged("SELECT * FROM staged WHERE cad_incident_id IS NULL")
_ACCEPTED = ", ".join(f"'{b}'" for b in S.ACCEPTED_BOROUGHS)
CHECK_ACCEPTED_BOROUGHS_SQL = over_staged(
    f"SELECT borough AS value_field, COUNT(*) AS n_records FROM staged "
    f"WHERE borough IS NOT NULL AND borough NOT IN ({_ACCEPTED}) GROUP BY borough"
)
CHECK_STAGED_QUALITY_SQL = f"""
WITH counts AS (
  SELECT 'unique_cad_incident_id' AS test_name, (SELECT COUNT(*) FROM ({CHECK_UNIQUE_INCIDENT_ID_SQL})) AS failures
  UNION ALL
  SELECT 'not_null_cad_incident_id', (SELECT COUNT(*) FROM ({CHECK_INCIDENT_ID_NOT_NULL_SQL}))
  UNION ALL
  SELECT 'accepted_values_borough', (SELECT COUNT(*) FROM ({CHECK_ACCEPTED_BOROUGHS_SQL}))
)
SELECT test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
"""
