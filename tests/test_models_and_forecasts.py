"""Learned predictions, forecasts, anomaly flags and version history, judged on held-out data."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sirenflow import jobs
from sirenflow.catalog import IncidentTables
from sirenflow.plans.forecasting import daily_counts


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def _auc(y, p):
    y = np.asarray(y)
    r = pd.Series(np.asarray(p)).rank().to_numpy()
    pos = y == 1
    n1, n0 = pos.sum(), len(y) - pos.sum()
    return (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def _held_out(spark, d):
    e = IncidentTables(spark, d).enriched
    return e.where(F.col("incident_datetime") >= F.lit("2025-11-01").cast("timestamp_ntz"))


def test_response_model_beats_median(spark, d):
    valid = "valid_dispatch_rspns_time_indc = 'Y' AND valid_incident_rspns_time_indc = 'Y' AND incident_response_seconds_qy IS NOT NULL"
    e = IncidentTables(spark, d).enriched.where(valid).where(F.col("incident_datetime").isNotNull())
    cut = F.lit("2025-11-01").cast("timestamp_ntz")
    train = e.where(F.col("incident_datetime") < cut).select("incident_response_seconds_qy").toPandas()
    test = e.where(F.col("incident_datetime") >= cut).select("cad_incident_id", "incident_response_seconds_qy").toPandas()
    pred = jobs.predict_incident_response_seconds(spark, d).toPandas()
    assert len(pred) == len(test)
    m = test.merge(pred, on="cad_incident_id")
    y = m["incident_response_seconds_qy"]
    assert np.abs(y - m["predicted_seconds"]).mean() < np.abs(test["incident_response_seconds_qy"] - train.iloc[:, 0].median()).mean()


@pytest.mark.parametrize(
    "job,label,col",
    [
        (jobs.classify_transport_outcome, "first_to_hosp_datetime IS NOT NULL", "transport_probability"),
        (jobs.predict_call_type_reclassification, "NOT (initial_call_type <=> final_call_type)", "reclass_probability"),
    ],
)
def test_classifier_auc(spark, d, job, label, col):
    truth = _held_out(spark, d).select("cad_incident_id", F.expr(label).cast("int").alias("y")).toPandas()
    scored = job(spark, d).toPandas()
    assert len(scored) == len(truth)
    assert scored[col].between(0, 1).all()
    m = truth.merge(scored, on="cad_incident_id")
    assert _auc(m["y"], m[col]) >= 0.60


def test_forecast_beats_weekly_naive(spark, d):
    f = jobs.forecast_daily_volume_by_borough(spark, d).toPandas()
    assert len(f) == 5 * 31 and (f["forecast_incidents"] >= 0).all()
    actual = daily_counts(IncidentTables(spark, d).enriched).toPandas()
    act = {(r.borough, r.incident_date): r.incidents for r in actual.itertuples()}
    err = naive = 0.0
    for r in f.itertuples():
        y = act.get((r.borough, r.incident_date), 0)
        err += abs(y - r.forecast_incidents)
        naive += abs(y - act.get((r.borough, r.incident_date - datetime.timedelta(days=7)), 0))
    assert err < naive


def test_anomalies_cover_every_borough_day(spark, d):
    a = jobs.detect_daily_volume_anomalies(spark, d)
    daily = daily_counts(IncidentTables(spark, d).enriched)
    assert a.count() == daily.count()
    flagged = a.where("is_anomaly").toPandas()
    assert (flagged["z_score"].abs() > 3).all()


def test_history_current_rows_are_the_latest_versions(spark, d):
    from sirenflow.plans.staging import clean_records, latest_versions
    from sirenflow import schema as S

    h = jobs.incident_version_history(spark, d)
    current = h.where("is_current").select(*S.STAGED_COLUMNS)
    latest = latest_versions(clean_records(IncidentTables(spark, d).feed)).where(F.col("cad_incident_id").isNotNull())
    assert current.exceptAll(latest).count() == 0 and latest.exceptAll(current).count() == 0
    # intervals of one incident do not overlap and chain end to start
    w = h.toPandas().sort_values(["cad_incident_id", "valid_from"])
    nxt = w.groupby("cad_incident_id")["valid_from"].shift(-1)
    chained = w["valid_to"].isna() | (w["valid_to"] == nxt)
    assert chained.all()
