"""Queries whose answer is an estimate or a random draw, checked against exact brute force."""

import math
import os

import numpy as np
import pytest

from sirenflow import jobs
from sirenflow.plans import staging_sql

from compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_within_five_percent(spark, data_dir):
    got = {
        (r["incident_dispatch_area"], r["year_month"]): r["approx_incidents"]
        for r in jobs.approx_distinct_incidents_by_area_month(spark, data_dir).collect()
    }
    sql = f"""
    SELECT incident_dispatch_area, strftime(incident_datetime, '%Y-%m') AS ym, COUNT(DISTINCT cad_incident_id) AS n
    FROM ({staging_sql.CLEANED_RECORDS_SQL})
    WHERE cad_incident_id IS NOT NULL AND incident_datetime IS NOT NULL GROUP BY ALL
    """
    exact = {(a, ym): n for a, ym, n in duck(data_dir).execute(sql).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_quantiles_rank_error(spark, data_dir):
    rows = jobs.approx_response_quantiles_by_borough(spark, data_dir).collect()
    sql = f"""
    SELECT borough, list(incident_response_seconds_qy) FROM ({staging_sql.ENRICH_INCIDENTS_SQL})
    WHERE valid_dispatch_rspns_time_indc = 'Y' AND valid_incident_rspns_time_indc = 'Y'
      AND incident_response_seconds_qy IS NOT NULL GROUP BY borough
    """
    values = {b: sorted(v) for b, v in duck(data_dir).execute(sql).fetchall()}
    assert {r["borough"] for r in rows} == set(values)
    for r in rows:
        xs = values[r["borough"]]
        n = len(xs)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = r[col]
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            # some rank of v (repeats share ranks lo..hi) lies within 0.01 n of the target rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["borough"], col, v, target, lo, hi)


def test_stratified_sample_law(spark, data_dir):
    sample = jobs.stratified_incident_sample(spark, data_dir).toPandas()
    staged = jobs.stage_incidents(spark, data_dir).toPandas()
    assert list(sample.columns) == list(staged.columns)
    ids = sample["cad_incident_id"].dropna()
    assert not ids.duplicated().any()
    merged = sample.merge(staged, how="left", on=list(staged.columns), indicator=True)
    assert (merged["_merge"] == "both").all()
    for borough, n in staged.groupby("borough").size().items():
        k = int((sample["borough"] == borough).sum())
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, (borough, k, n)
    again = jobs.stratified_incident_sample(spark, data_dir).toPandas()
    assert sorted(again["cad_incident_id"].dropna()) == sorted(ids)


def _trim_loop(values):
    xs = np.asarray(values, dtype=float)
    kept = np.ones(len(xs), dtype=bool)
    passes = 0
    while True:
        passes += 1
        cur = xs[kept]
        m, s = cur.mean(), cur.std()
        drop = kept & (np.abs(xs - m) > 3 * s)
        if not drop.any():
            return m, int(kept.sum()), int((~kept).sum()), passes
        kept &= ~drop


def test_iterative_trimmed_mean_matches_loop(spark, data_dir):
    got = {r["final_call_type_desc"]: r for r in jobs.iterative_trimmed_response_mean(spark, data_dir).collect()}
    sql = f"""
    SELECT final_call_type_desc, list(incident_response_seconds_qy) FROM ({staging_sql.ENRICH_INCIDENTS_SQL})
    WHERE valid_dispatch_rspns_time_indc = 'Y' AND valid_incident_rspns_time_indc = 'Y'
      AND incident_response_seconds_qy IS NOT NULL GROUP BY final_call_type_desc
    """
    groups = duck(data_dir).execute(sql).fetchall()
    assert set(got) == {g for g, _ in groups}
    for g, vals in groups:
        m, kept, removed, passes = _trim_loop(vals)
        r = got[g]
        assert (r["kept"], r["removed"], r["iterations"]) == (kept, removed, passes), g
        assert abs(r["trimmed_mean"] - m) <= 1e-9 * max(1.0, abs(m)), g
