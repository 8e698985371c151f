"""Streaming jobs over the raw incident feed.

Each job reads raw rows as a stream (any streaming DataFrame with the raw
schema). Every micro-batch keeps its own reduced rows (latest versions, alerts,
ids per hour or window), and reading reduces those of all batches. This is
exact: late rows (landed weeks after the incident) are not lost to a
watermark, and a re-run batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow import schema as S
from sirenflow.functions import clean_text, safe_int, safe_timestamp
from sirenflow.plans.ingest import staged_from_latest
from sirenflow.plans.staging import clean_records, latest_versions
from sirenflow.streaming.fold import DeltaLog

# Zone-less origin for turning instants into numbers (wall-clock, whatever the session zone).
EPOCH = "1970-01-01 00:00:00"
LATENESS_HOURS = 48
ALERT_SECONDS = 1200


def read_raw_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Raw incident rows from Parquet under ``path`` as a stream, ``files_per_trigger`` files per micro-batch.

    ``path`` is a folder that loads land in, or a single landed file.
    """
    reader = spark.readStream.schema(S.raw_schema()).option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


# Latest state per incident --------------------------------------------------------------


def latest_incident_state(spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Consume the stream keeping one latest version per cleaned id; return the staged rows.

    Each batch keeps the latest version of its own ids (unknown boroughs
    included, so an older version that lands later cannot bring a dropped
    incident back).
    """
    log = DeltaLog(spark, state_dir, lambda batch, _: latest_versions(clean_records(batch)))
    state = log.run(stream, checkpoint)
    if state is None:
        return spark.createDataFrame([], S.staged_ddl())
    return staged_from_latest(latest_versions(state))


# Hourly volumes with a lateness bound ------------------------------------------------------


def on_time_hours(batch: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Distinct (borough, hour_start, id) of rows landed within the bound after their hour ended."""
    t = safe_timestamp("incident_datetime")
    rows = batch.select(
        clean_text("borough", upper=True).alias("borough"),
        F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)).alias("hour_start"),
        clean_text("cad_incident_id").alias("id"),
        F.col(S.INGESTION_TIME).alias("landed"),
    ).where(F.col("id").isNotNull() & F.col("hour_start").isNotNull())
    deadline = F.col("hour_start") + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    return rows.where(F.col("landed") <= deadline).select("borough", "hour_start", "id").distinct()


def hourly_volume(spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Distinct incidents per borough and hour among rows that landed on time.

    Each batch keeps only its own on-time (borough, hour, id) set; the count
    takes distinct ids over all committed batches.
    """
    state = DeltaLog(spark, state_dir, lambda batch, _: on_time_hours(batch)).run(stream, checkpoint)
    if state is None:
        return spark.createDataFrame([], "borough string, hour_start timestamp_ntz, incidents bigint")
    return state.groupBy("borough", "hour_start").agg(F.count_distinct("id").cast("bigint").alias("incidents"))


# Long-response alerts --------------------------------------------------------------------


def _alert_rows(batch: DataFrame, threshold: int) -> DataFrame:
    r = safe_int("incident_response_seconds_qy")
    rows = batch.select(
        clean_text("cad_incident_id").alias("cad_incident_id"),
        F.col(S.INGESTION_TIME).alias("at"),
        r.alias("r"),
        clean_text("borough", upper=True).alias("borough"),
    ).where(F.col("cad_incident_id").isNotNull() & (F.col("r") > threshold))
    # Rank key for the reported borough: greatest response, then earliest load, then greatest text.
    rank = F.struct(
        F.col("r"), (-F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("at"))).alias("early"), F.col("borough")
    )
    return rows.select("cad_incident_id", "at", rank.alias("best"))


def _alerts_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cad_incident_id").agg(F.min("at").alias("at"), F.max("best").alias("best"))


def new_alerts(batch: DataFrame, earlier, threshold: int = ALERT_SECONDS) -> DataFrame:
    """The batch's long responses by incident; ``raised`` marks those no earlier batch had."""
    found, known = _alerts_by_id(_alert_rows(batch, threshold)), earlier()
    if known is None:
        return found.withColumn("raised", F.lit(True))
    known = known.select("cad_incident_id", F.lit(False).alias("raised")).distinct()
    return found.join(known, "cad_incident_id", "left").fillna(True, ["raised"])


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Alerts as they were raised, one per incident however often the stream restarts."""
    state = DeltaLog(spark, state_dir, new_alerts).state()
    if state is None:
        return None
    return state.where("raised").select(
        "cad_incident_id", F.col("at").alias("alerted_at"), F.col("best.r").alias("response_seconds"), F.col("best.borough").alias("borough")
    )


def long_response_alerts(spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """One row per incident whose any loaded version reports a response over 1,200 seconds.

    Values cover all versions so far; ``raised_alerts`` has the alerts as raised.
    """
    state = DeltaLog(spark, state_dir, new_alerts).run(stream, checkpoint)
    if state is None:
        return spark.createDataFrame([], "cad_incident_id string, alerted_at timestamp_ntz, max_response_seconds int, borough string")
    state = _alerts_by_id(state).withColumnRenamed("at", "alerted_at")
    return state.select(
        "cad_incident_id",
        "alerted_at",
        F.col("best.r").alias("max_response_seconds"),
        F.col("best.borough").alias("borough"),
    )


# Dispatch-area surges ---------------------------------------------------------------------


def surge_memberships(batch: DataFrame, size_minutes: int = 30, slide_minutes: int = 10) -> DataFrame:
    """Distinct (area, window_start, id): each row joins every sliding window that contains its time."""
    t = safe_timestamp("incident_datetime")
    rows = batch.select(
        clean_text("incident_dispatch_area").alias("incident_dispatch_area"),
        clean_text("cad_incident_id").alias("id"),
        t.alias("t"),
    ).where(F.col("incident_dispatch_area").isNotNull() & F.col("id").isNotNull() & F.col("t").isNotNull())
    w = F.window("t", f"{size_minutes} minutes", f"{slide_minutes} minutes")
    return rows.select("incident_dispatch_area", w.start.alias("window_start"), "id").distinct()


def area_surges(
    spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint: str, threshold: int = 8, size_minutes: int = 30
) -> DataFrame:
    """(area, window) pairs whose distinct incidents reach ``threshold``."""
    state = DeltaLog(spark, state_dir, lambda batch, _: surge_memberships(batch)).run(stream, checkpoint)
    if state is None:
        return spark.createDataFrame(
            [], "incident_dispatch_area string, window_start timestamp_ntz, window_end timestamp_ntz, incidents bigint"
        )
    counts = state.groupBy("incident_dispatch_area", "window_start").agg(
        F.count_distinct("id").cast("bigint").alias("incidents")
    )
    return counts.where(F.col("incidents") >= threshold).select(
        "incident_dispatch_area",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {size_minutes} MINUTES")).alias("window_end"),
        "incidents",
    )
