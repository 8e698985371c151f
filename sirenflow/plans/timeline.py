"""Timeline analyses over staged incidents: concurrency peaks and busy episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.operators import shuffled, where_flags
from sirenflow.operators.sessions import gap_sessions
from sirenflow.plans.reports import VALIDITY_FLAGS

EPISODE_GAP_MICROS = 30 * 60 * 1_000_000


def _openings_and_closings(s: DataFrame, key: str) -> DataFrame:
    """+1 where an incident opens and -1 where it closes: the key, ``at`` and ``d``.

    Rows missing either time, or closing no later than they open, are never open.
    """
    o, c = F.col("incident_datetime"), F.col("incident_close_datetime")
    return s.where(c > o).select(key, F.inline(F.array(F.struct(o.alias("at"), F.lit(1).alias("d")), F.struct(c.alias("at"), F.lit(-1).alias("d")))))


def _open_counts(net: DataFrame, days: DataFrame, key: str) -> DataFrame:
    """Incidents open at each instant: those open at the day's start and the day's changes so far.

    ``net`` has one row per key and instant with its ``day``; ``days`` one row
    per key and day with ``day_d``, its net change. So a window holds one
    key's single day.
    """
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select(key, "day", F.coalesce(F.sum("day_d").over(before), F.lit(0)).alias("open_at_midnight"))
    within = Window.partitionBy(key, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return net.join(shuffled(starts), [key, "day"]).select(
        key, "day", "at", (F.col("open_at_midnight") + F.sum("d").over(within)).alias("open")
    )


def response_by_open_incidents(s: DataFrame) -> DataFrame:
    """Mean response seconds per borough and number of other incidents open in the dispatch area.

    Measured are incidents with both validity flags 'Y', response seconds, an
    incident time and an area. Others count from their incident time until
    just before they close, also those that begin at the same instant.
    """
    area, at, close = "incident_dispatch_area", F.col("incident_datetime"), F.col("incident_close_datetime")
    in_area = s.where(F.col(area).isNotNull())
    measured = where_flags(in_area, *VALIDITY_FLAGS).where(at.isNotNull() & F.col("incident_response_seconds_qy").isNotNull())
    own = F.coalesce(close > at, F.lit(False)).cast("int")
    calls = measured.groupBy(area, at.alias("at"), "borough", own.alias("own")).agg(
        F.count("*").alias("n"), F.sum("incident_response_seconds_qy").alias("seconds")
    )
    # An instant at which nothing opens or closes still needs its count.
    events = _openings_and_closings(in_area, area).unionByName(calls.select(area, "at", F.lit(0).alias("d")))
    net = events.groupBy(area, "at").agg(F.sum("d").alias("d")).withColumn("day", F.to_date("at"))
    counts = _open_counts(net, net.groupBy(area, "day").agg(F.sum("d").alias("day_d")), area)
    return (
        calls.join(shuffled(counts), [area, "at"])
        .groupBy("borough", (F.col("open") - F.col("own")).alias("others_open"))
        .agg(F.sum("n").alias("incidents"), (F.sum("seconds") / F.sum("n")).alias("avg_incident_response_seconds"))
    )


def peak_concurrency(s: DataFrame, key: str = "borough") -> DataFrame:
    """Per key and calendar day, the most incidents open at one instant, and the earliest such instant.

    An incident is open during [incident time, close time); rows missing
    either, or closing no later than they open, are ignored.

    A sweep over +1/-1 events, kept bounded: events are netted per instant,
    each day's running count starts from the count open at midnight (carried
    from a per-day summary summed over earlier days), and the running sum is
    a window over one key's single day. Days inside long incidents with no
    events of their own still appear, from a spine of days between the
    key's first and last event.
    """
    net = _openings_and_closings(s, key).groupBy(key, "at").agg(F.sum("d").alias("d")).withColumn("day", F.to_date("at"))
    per_day = net.groupBy(key, "day").agg(F.sum("d").alias("day_d"))
    bounds = per_day.groupBy(key).agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = bounds.select(key, F.explode(F.sequence("d0", "d1")).alias("day"))
    days = spine.join(per_day, [key, "day"], "left").withColumn("day_d", F.coalesce("day_d", F.lit(0)))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("open_at_midnight", F.coalesce(F.sum("day_d").over(before), F.lit(0)))
    counted = _open_counts(net, days, key)
    midnight = days.select(
        key, "day", F.col("day").cast("timestamp_ntz").alias("at"), F.col("open_at_midnight").alias("open")
    ).join(shuffled(net.select(key, "day", "at")), [key, "day", "at"], "left_anti")
    candidates = counted.unionByName(midnight)
    best = candidates.groupBy(key, "day").agg(
        F.max("open").alias("peak_open"),
        F.min_by("at", F.struct(-F.col("open"), F.col("at"))).alias("peak_at"),
    )
    return best.where(F.col("peak_open") >= 1).select(
        key, F.col("day").alias("incident_date"), F.col("peak_open").cast("bigint"), "peak_at"
    )


def activity_episodes(s: DataFrame, gap_micros: int = EPISODE_GAP_MICROS) -> DataFrame:
    """Busy episodes per dispatch area: incidents split where the quiet gap exceeds 30 minutes."""
    rows = s.where(F.col("incident_dispatch_area").isNotNull())
    return gap_sessions(
        rows,
        ["incident_dispatch_area"],
        "incident_datetime",
        gap_micros,
        start="episode_start",
        end="episode_end",
        count="incidents",
    )
