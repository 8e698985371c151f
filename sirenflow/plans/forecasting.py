"""Daily volume forecasts and anomaly flags per borough.

Both start from a zero-filled daily count per borough (a spine of every date
between the borough's first and last incident, joined to grouped counts), so
a day without incidents is a zero, not a gap. All windows run over these
daily rows, partitioned by borough and weekday: a few hundred rows each.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow import schema as S


def daily_counts(e: DataFrame, boroughs: list[str] | None = None, until: datetime.date | None = None) -> DataFrame:
    """(borough, incident_date, incidents) for every date from the borough's first to its last, or to ``until``; zeros filled."""
    rows = e.where(F.col("incident_datetime").isNotNull())
    if boroughs is not None:
        rows = rows.where(F.col("borough").isin(boroughs))
    counts = rows.groupBy("borough", F.to_date("incident_datetime").alias("incident_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    bounds = counts.groupBy("borough").agg(F.min("incident_date").alias("d0"), F.max("incident_date").alias("d1"))
    if until is not None:
        bounds = bounds.withColumn("d1", F.lit(until))
    spine = bounds.select("borough", F.explode(F.sequence("d0", "d1")).alias("incident_date"))
    return spine.join(counts, ["borough", "incident_date"], "left").select(
        "borough", "incident_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("incidents")
    )


def forecast_daily(
    e: DataFrame,
    train_end: str = "2025-11-30",
    start: str = "2025-12-01",
    end: str = "2025-12-31",
    weeks: int = 6,
    boroughs: list[str] | None = None,
) -> DataFrame:
    """Forecast daily incidents per borough for [start, end] from counts up to ``train_end``.

    A seasonal mean: for each weekday, the mean count of that weekday over
    the last ``weeks`` weeks of training, scaled by the ratio of the last
    four training weeks to the whole window (a damped level adjustment).
    Nothing after ``train_end`` is read.
    """
    boroughs = boroughs or S.ACCEPTED_BOROUGHS
    cut = datetime.date.fromisoformat(train_end)
    first = cut - datetime.timedelta(days=7 * weeks - 1)
    recent = cut - datetime.timedelta(days=27)
    daily = daily_counts(e.where(F.to_date("incident_datetime") <= F.lit(cut)), boroughs, until=cut)
    window = daily.where(F.col("incident_date") >= F.lit(first))
    dow = F.dayofweek("incident_date")
    by_day = window.groupBy("borough", dow.alias("dow")).agg(F.avg("incidents").alias("mean"))
    level = window.groupBy("borough").agg(
        F.avg("incidents").alias("all_mean"),
        F.avg(F.when(F.col("incident_date") >= F.lit(recent), F.col("incidents"))).alias("recent_mean"),
    )
    ratio = F.when(F.col("all_mean") > 0, F.col("recent_mean") / F.col("all_mean")).otherwise(F.lit(1.0))
    level = level.select("borough", (F.lit(0.5) + F.lit(0.5) * ratio).alias("adj"))
    target = (
        e.sparkSession.createDataFrame([(b,) for b in boroughs], "borough string")
        .select("borough", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("incident_date"))
    )
    out = (
        target.withColumn("dow", F.dayofweek("incident_date"))
        .join(by_day, ["borough", "dow"], "left")
        .join(level, "borough", "left")
    )
    value = F.greatest(F.lit(0.0), F.coalesce(F.col("mean") * F.col("adj"), F.lit(0.0)))
    return out.select("borough", "incident_date", value.cast("double").alias("forecast_incidents"))


def daily_anomalies(e: DataFrame, weeks: int = 8, threshold: float = 3.0, min_history: int = 4) -> DataFrame:
    """Flag borough-days whose count departs from the same weekday's recent history.

    Baseline: mean and standard deviation of the same weekday over the
    previous ``weeks`` weeks (the day itself excluded). The spread is at least
    the Poisson spread sqrt(mean), so quiet weekdays are not flagged for
    tiny changes. A day is anomalous when |count - mean| exceeds
    ``threshold`` spreads and at least ``min_history`` weeks of history exist.
    """
    daily = daily_counts(e).withColumn("dow", F.dayofweek("incident_date"))
    w = Window.partitionBy("borough", "dow").orderBy("incident_date").rowsBetween(-weeks, -1)
    base = daily.select(
        "borough",
        "incident_date",
        "incidents",
        F.avg("incidents").over(w).alias("expected"),
        F.stddev_pop("incidents").over(w).alias("sd"),
        F.count("incidents").over(w).alias("history"),
    )
    spread = F.greatest(F.coalesce(F.col("sd"), F.lit(0.0)), F.sqrt(F.greatest(F.col("expected"), F.lit(1.0))))
    z = (F.col("incidents") - F.col("expected")) / spread
    return base.select(
        "borough",
        "incident_date",
        "incidents",
        "expected",
        z.alias("z_score"),
        ((F.col("history") >= min_history) & (F.abs(z) > threshold)).alias("is_anomaly"),
    )
