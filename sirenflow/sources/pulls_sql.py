"""Replaying the pull log, written as plain SQL (DuckDB) over the view ``api_pages``.

Restates the landing rules of ``pulls`` independently for comparison in tests.
"""

from __future__ import annotations

from sirenflow import schema as S
from sirenflow.plans.staging_sql import stage_sql

_RECORD_TYPE = "[{" + ", ".join(f'"{f}": "VARCHAR"' for f in S.RAW_FIELDS) + "}]"

# Per page: first successful attempt, emptiness, and its place in the walk.
PAGE_WALK_SQL = """
WITH results AS (
  SELECT pull_id, page_no,
         min(attempt) FILTER (WHERE status_code = 200) AS ok_attempt,
         arg_min(regexp_replace(body, '\\s', '', 'g') = '[]', attempt) FILTER (WHERE status_code = 200) AS empty
  FROM api_pages GROUP BY pull_id, page_no
),
flagged AS (
  SELECT *, (ok_attempt IS NOT NULL AND NOT empty) AS good FROM results
),
walked AS (
  SELECT *, coalesce(sum(CASE WHEN good THEN 1 ELSE 0 END) OVER (
      PARTITION BY pull_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = page_no AS prefix
  FROM flagged
)
SELECT pull_id, page_no, ok_attempt, empty, (good AND prefix) AS lands, (NOT good AND prefix) AS is_stop
FROM walked
"""

LANDED_RECORDS_SQL = f"""
WITH walk AS ({PAGE_WALK_SQL}),
bodies AS (
  SELECT p.pull_id, p.page_no, p.body
  FROM api_pages p JOIN walk w
    ON p.pull_id = w.pull_id AND p.page_no = w.page_no AND p.attempt = w.ok_attempt
  WHERE w.lands
),
times AS (SELECT pull_id, max(requested_at) AS ingestion_time FROM api_pages GROUP BY pull_id)
SELECT b.pull_id, b.page_no, unnest(from_json(b.body, '{_RECORD_TYPE}')) AS r, t.ingestion_time
FROM bodies b JOIN times t ON b.pull_id = t.pull_id
"""

LAND_API_PULLS_SQL = f"""
SELECT {", ".join(f"r.{f} AS {f}" for f in S.RAW_FIELDS)},
       pull_id AS run_id, CAST(ingestion_time AS TIMESTAMP) AS ingestion_time
FROM ({LANDED_RECORDS_SQL}) landed
"""

REPLACE_RAW_WITH_LATEST_PULL_SQL = f"""
WITH latest AS (
  SELECT pull_id FROM api_pages GROUP BY pull_id
  ORDER BY min(requested_at) DESC, pull_id DESC LIMIT 1
)
SELECT * FROM ({LAND_API_PULLS_SQL}) landed WHERE run_id IN (SELECT pull_id FROM latest)
"""

PULL_PAGE_OUTCOMES_SQL = f"""
WITH walk AS ({PAGE_WALK_SQL}),
req AS (
  SELECT pull_id, COUNT(*) AS requests,
         COUNT(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS failed_requests,
         COUNT(DISTINCT page_no) AS pages_requested,
         min(requested_at) AS first_request_at, max(requested_at) AS last_request_at
  FROM api_pages GROUP BY pull_id
),
w AS (
  SELECT pull_id, COUNT(*) FILTER (WHERE lands) AS pages_landed,
         bool_or(is_stop AND ok_attempt IS NOT NULL) AS reached_empty
  FROM walk GROUP BY pull_id
),
rec AS (SELECT pull_id, COUNT(*) AS records_landed FROM ({LANDED_RECORDS_SQL}) GROUP BY pull_id)
SELECT req.pull_id, CAST(requests AS BIGINT) AS requests, CAST(failed_requests AS BIGINT) AS failed_requests,
       CAST(pages_requested AS BIGINT) AS pages_requested,
       CAST(coalesce(pages_landed, 0) AS BIGINT) AS pages_landed,
       CAST(coalesce(records_landed, 0) AS BIGINT) AS records_landed,
       CASE WHEN coalesce(reached_empty, false) THEN 'complete' ELSE 'failed' END AS ended,
       CAST(first_request_at AS TIMESTAMP) AS first_request_at, CAST(last_request_at AS TIMESTAMP) AS last_request_at
FROM req LEFT JOIN w ON req.pull_id = w.pull_id LEFT JOIN rec ON req.pull_id = rec.pull_id
"""

_DECLARED = ", ".join(f"'{f}'" for f in S.RAW_FIELDS)

RECORD_KEY_COVERAGE_SQL = f"""
WITH walk AS ({PAGE_WALK_SQL}),
bodies AS (
  SELECT p.pull_id, p.body FROM api_pages p JOIN walk w
    ON p.pull_id = w.pull_id AND p.page_no = w.page_no AND p.attempt = w.ok_attempt
  WHERE w.lands
),
recs AS (SELECT pull_id, unnest(from_json(body, '["JSON"]')) AS rec FROM bodies),
totals AS (SELECT pull_id, COUNT(*) AS records FROM recs GROUP BY pull_id),
entries AS (
  SELECT pull_id, k AS field, json_type(rec -> ('$."' || k || '"')) AS t
  FROM (SELECT pull_id, rec, unnest(json_keys(rec)) AS k FROM recs)
),
seen AS (
  SELECT pull_id, field,
         COUNT(*) FILTER (WHERE t <> 'NULL') AS with_field,
         COUNT(*) FILTER (WHERE t NOT IN ('NULL', 'VARCHAR')) AS non_text
  FROM entries GROUP BY pull_id, field
),
fields AS (
  SELECT pull_id, unnest([{_DECLARED}]) AS field FROM totals
  UNION
  SELECT pull_id, field FROM seen
)
SELECT f.pull_id, f.field, f.field IN ({_DECLARED}) AS declared,
       CAST(coalesce(s.with_field, 0) AS BIGINT) AS records_with_field,
       CAST(t.records - coalesce(s.with_field, 0) AS BIGINT) AS records_without_field,
       CAST(coalesce(s.non_text, 0) AS BIGINT) AS non_text_values
FROM fields f JOIN totals t ON f.pull_id = t.pull_id
LEFT JOIN seen s ON f.pull_id = s.pull_id AND f.field = s.field
"""

# Staging over the feed together with every replayed pull.
UPSERT_STAGED_FROM_PULLS_SQL = stage_sql(f"(SELECT * FROM incident_feed UNION ALL BY NAME ({LAND_API_PULLS_SQL}))")

PULL_REPEATED_RECORDS_SQL = f"""
WITH walk AS ({PAGE_WALK_SQL}),
bodies AS (
  SELECT p.pull_id, p.page_no, p.body FROM api_pages p JOIN walk w
    ON p.pull_id = w.pull_id AND p.page_no = w.page_no AND p.attempt = w.ok_attempt
  WHERE w.lands
),
recs AS (SELECT pull_id, page_no, unnest(from_json(body, '["JSON"]')) AS rec FROM bodies)
SELECT pull_id, rec ->> 'cad_incident_id' AS cad_incident_id, CAST(COUNT(*) AS BIGINT) AS occurrences,
       min(page_no) AS first_page, max(page_no) AS last_page
FROM recs GROUP BY pull_id, CAST(rec AS VARCHAR) , rec ->> 'cad_incident_id' HAVING COUNT(*) >= 2
"""
