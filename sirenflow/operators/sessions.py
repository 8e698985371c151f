"""Splitting a timeline into sessions separated by quiet gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.operators.lookup import shuffled


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_micros: int,
    start: str = "session_start",
    end: str = "session_end",
    count: str = "events",
) -> DataFrame:
    """One row per session: per key, events split where the gap to the previous one exceeds ``gap_micros``.

    A gap of exactly ``gap_micros`` continues the session. Rows with a NULL
    time are ignored.

    The ordering windows never span a whole key: events are bucketed by
    calendar day, gaps are measured inside each (key, day), and the first
    event of a day looks back to the previous busy day of the key through a
    per-day summary (one row per key and day). Each event then takes the
    latest session start at or before it, either from its own day or carried
    from earlier days, and sessions are aggregated from those starts with
    partial aggregation, so a long session spanning many days is combined
    before the shuffle.
    """
    keys = list(keys)
    t = F.col(time)
    # Events at the same instant are one row, so no window orders tied times.
    ev = df.where(t.isNotNull()).groupBy(*keys, t.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    ev = ev.withColumn("_day", F.to_date("_t"))
    day_w = Window.partitionBy(*keys, "_day").orderBy("_t")
    ev = ev.withColumn("_prev", F.lag("_t").over(day_w))
    days = ev.groupBy(*keys, "_day").agg(F.max("_t").alias("_last"))
    days = days.withColumn("_prev_day_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")))
    ev = ev.join(shuffled(days.select(*keys, "_day", "_prev_day_last")), [*keys, "_day"])
    before = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    ev = ev.withColumn(
        "_is_start",
        before.isNull() | (F.timestamp_diff("MICROSECOND", before, F.col("_t")) > F.lit(gap_micros)),
    )
    ev = ev.withColumn(
        "_local_start",
        F.max(F.when(F.col("_is_start"), F.col("_t"))).over(day_w.rowsBetween(Window.unboundedPreceding, 0)),
    )
    day_starts = ev.groupBy(*keys, "_day").agg(F.max(F.when(F.col("_is_start"), F.col("_t"))).alias("_day_start"))
    carry_w = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("_carried", F.last("_day_start", ignorenulls=True).over(carry_w))
    ev = ev.join(shuffled(day_starts.select(*keys, "_day", "_carried")), [*keys, "_day"])
    ev = ev.withColumn("_session", F.coalesce("_local_start", "_carried"))
    return ev.groupBy(*keys, "_session").agg(
        F.min("_t").alias(start), F.max("_t").alias(end), F.sum("_n").cast("bigint").alias(count)
    ).drop("_session")
