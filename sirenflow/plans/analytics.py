"""Operational analytics over the enriched (or staged) incident table.

Each function takes the enriched table ``e`` (or staged ``s``) and returns a
small aggregate. Grouped results are computed with partial aggregation first;
any window that follows runs over the grouped rows (per borough, area, day
or month), never over raw incidents of a whole borough in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow import schema as S
from sirenflow.functions import elapsed_micros, safe_ratio
from sirenflow.operators import exact_mean_seconds, rank_by, shuffled, sized_broadcast, where_flags
from sirenflow.plans.reports import VALIDITY_FLAGS
from sirenflow.session import ship_package

# Zone-less origin for turning instants into numbers (wall-clock, whatever the session zone).
EPOCH = "1970-01-01 00:00:00"

RESPONSE = "incident_response_seconds_qy"
DISPATCH = "dispatch_response_seconds_qy"
TRAVEL = "incident_travel_tm_seconds_qy"
SLA_SECONDS = 600


def _valid(e: DataFrame) -> DataFrame:
    return where_flags(e, *VALIDITY_FLAGS)


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _is_y(c: str) -> Column:
    return F.coalesce(F.col(c) == F.lit("Y"), F.lit(False))


def _rate(c: str) -> Column:
    return F.avg(F.when(_is_y(c), 1.0).otherwise(0.0))


# Response times ----------------------------------------------------------------------


def response_percentiles(e: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of valid response seconds per borough (linear interpolation).

    ``percentile`` keeps a count per distinct value, so memory follows the
    number of distinct response times, not of incidents.
    """
    v = _valid(e).where(F.col(RESPONSE).isNotNull())
    p = F.percentile(F.col(RESPONSE), [0.5, 0.9])
    return v.groupBy("borough").agg(_count().alias("n"), p.alias("_p")).select(
        "borough",
        "n",
        F.col("_p")[0].cast("double").alias("p50_response_seconds"),
        F.col("_p")[1].cast("double").alias("p90_response_seconds"),
    )


def approx_response_quantiles(e: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of valid response seconds per borough, approximately.

    Greenwald-Khanna summaries merged across tasks; each answer is a value
    from the data whose rank is within n/accuracy of the exact one.
    """
    v = _valid(e).where(F.col(RESPONSE).isNotNull())
    p = F.percentile_approx(F.col(RESPONSE), [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("borough").agg(_count().alias("n"), p.alias("_p")).select(
        "borough",
        "n",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"),
    )


def response_stats_by_type_severity(e: DataFrame) -> DataFrame:
    """Response statistics per final call-type description and final severity, valid incidents."""
    r = F.col(RESPONSE)
    return _valid(e).groupBy("final_call_type_desc", "final_severity_level_code").agg(
        _count().alias("incidents"),
        F.count(r).cast("bigint").alias("with_response"),
        F.avg(r).alias("avg_response_seconds"),
        F.min(r).alias("min_response_seconds"),
        F.max(r).alias("max_response_seconds"),
        safe_ratio(F.count(F.when(r < SLA_SECONDS, 1)), F.count(r)).alias("share_under_600"),
    )


# Lifecycle segments, each (name, start, end).
SEGMENTS = [
    ("to_assignment", "incident_datetime", "first_assignment_datetime"),
    ("to_scene", "first_assignment_datetime", "first_on_scene_datetime"),
    ("on_scene", "first_on_scene_datetime", "first_to_hosp_datetime"),
    ("to_hospital", "first_to_hosp_datetime", S.STAGED_ARRIVAL),
    ("to_close", "incident_datetime", "incident_close_datetime"),
]


def lifecycle_segments(e: DataFrame) -> DataFrame:
    """Mean seconds of each lifecycle segment per borough, over incidents with both ends."""
    return e.groupBy("borough").agg(
        *[exact_mean_seconds(elapsed_micros(a, b)).alias(f"avg_{n}_seconds") for n, a, b in SEGMENTS]
    )


def sla_compliance(e: DataFrame, target: int = SLA_SECONDS) -> DataFrame:
    """Share of valid incidents reached within ``target`` seconds per borough and calendar month."""
    v = _valid(e).where(F.col("incident_datetime").isNotNull() & F.col(RESPONSE).isNotNull())
    return v.groupBy("borough", "year_of_incident", "month_of_incident").agg(
        _count().alias("measured"),
        F.count(F.when(F.col(RESPONSE) < target, 1)).cast("bigint").alias("within_target"),
    ).withColumn("compliance", safe_ratio("within_target", "measured"))


def special_event_comparison(e: DataFrame) -> DataFrame:
    """Valid incidents per borough during special events and otherwise, with mean times."""
    return (
        _valid(e)
        .withColumn("special_event", _is_y("special_event_indicator"))
        .groupBy("borough", "special_event")
        .agg(
            _count().alias("incidents"),
            F.avg(DISPATCH).alias("avg_dispatch_seconds"),
            F.avg(RESPONSE).alias("avg_response_seconds"),
        )
    )


def travel_time_by_area(e: DataFrame) -> DataFrame:
    """Travel-time statistics and share of slow responses per dispatch area."""
    t = F.col(TRAVEL)
    return e.groupBy("incident_dispatch_area").agg(
        _count().alias("incidents"),
        F.count(t).cast("bigint").alias("with_travel"),
        F.avg(t).alias("avg_travel_seconds"),
        F.max(t).alias("max_travel_seconds"),
        F.avg(F.when(F.col("response_category") == "Slow", 1.0).otherwise(0.0)).alias("slow_share"),
    )


def _trim_group(pdf: pd.DataFrame, k: float) -> pd.DataFrame:
    """Iterate the k-sigma trim on one group's histogram (value, count)."""
    x = pdf["x"].to_numpy(dtype="float64")
    c = pdf["c"].to_numpy(dtype="float64")
    kept = np.ones(len(x), dtype=bool)
    passes = 0
    while True:
        passes += 1
        w = c[kept]
        n = w.sum()
        m = float((w * x[kept]).sum() / n)
        sd = float(np.sqrt((w * (x[kept] - m) ** 2).sum() / n))
        drop = kept & (np.abs(x - m) > k * sd)
        if not drop.any():
            break
        kept &= ~drop
    return pd.DataFrame(
        {
            "final_call_type_desc": [pdf["final_call_type_desc"].iloc[0]],
            "trimmed_mean": [m],
            "kept": [int(c[kept].sum())],
            "removed": [int(c[~kept].sum())],
            "iterations": [passes],
        }
    )


def iterative_trimmed_mean(e: DataFrame, k: float = 3.0) -> DataFrame:
    """Per final call-type description, a mean that repeatedly drops values beyond k std devs.

    Spark first reduces the valid responses to a histogram (description,
    value, count) with one partially aggregated shuffle, so a hot call type
    collapses before it moves. The iteration then runs per description on
    its histogram in a grouped pandas function: a group holds one row per
    distinct response value, bounded by the range of seconds, not by the
    number of incidents. Each pass takes the weighted mean and population
    standard deviation of the kept values and drops those more than ``k``
    deviations away, until a pass drops nothing (that pass is counted).
    """
    key = "final_call_type_desc"
    hist = (
        _valid(e)
        .where(F.col(RESPONSE).isNotNull())
        .groupBy(key, F.col(RESPONSE).alias("x"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    schema = f"{key} string, trimmed_mean double, kept bigint, removed bigint, iterations int"
    ship_package(e.sparkSession)
    return hist.groupBy(key).applyInPandas(lambda pdf: _trim_group(pdf, k), schema)


# Call types, severities and outcomes ----------------------------------------------


def severity_changes(e: DataFrame) -> DataFrame:
    """How often severity changes between initial and final coding, per initial call-type description."""
    a, b = F.col("initial_severity_level_code"), F.col("final_severity_level_code")
    digits = a.rlike(r"\A[0-9]+\z") & b.rlike(r"\A[0-9]+\z")
    na, nb = a.try_cast("decimal(38,0)"), b.try_cast("decimal(38,0)")
    rows = e.where(a.isNotNull() & b.isNotNull())
    out = rows.groupBy("inital_call_type_desc").agg(
        _count().alias("incidents"),
        F.count(F.when(digits & (nb < na), 1)).cast("bigint").alias("upgraded"),
        F.count(F.when(digits & (nb > na), 1)).cast("bigint").alias("downgraded"),
        F.count(F.when(digits & (a == b), 1)).cast("bigint").alias("unchanged"),
    )
    return out.withColumn("change_rate", safe_ratio(F.col("upgraded") + F.col("downgraded"), F.col("incidents")))


def reclassification_matrix(e: DataFrame) -> DataFrame:
    """Incidents per (initial, final) call-type code, whether reclassified, and share of the initial code."""
    pairs = e.groupBy("initial_call_type", "final_call_type").agg(_count().alias("total_incidents"))
    per_initial = F.sum("total_incidents").over(Window.partitionBy("initial_call_type"))
    return pairs.select(
        "initial_call_type",
        "final_call_type",
        "total_incidents",
        (~F.col("initial_call_type").eqNullSafe(F.col("final_call_type"))).alias("reclassified"),
        safe_ratio(F.col("total_incidents"), per_initial).alias("share_of_initial"),
    )


def disposition_mix(e: DataFrame) -> DataFrame:
    """Outcomes per borough with decoded descriptions and share of the borough's incidents."""
    counts = e.groupBy("borough", "incident_disposition_code").agg(
        F.max("Description").alias("Description"), _count().alias("total_incidents")
    )
    per_borough = F.sum("total_incidents").over(Window.partitionBy("borough"))
    return counts.withColumn("share", safe_ratio(F.col("total_incidents"), per_borough))


def transport_rates(e: DataFrame) -> DataFrame:
    """Share of incidents ending in a hospital transport, per final call-type description."""
    moved = F.col("first_to_hosp_datetime").isNotNull()
    out = e.groupBy("final_call_type_desc").agg(
        _count().alias("incidents"),
        F.count(F.when(moved, 1)).cast("bigint").alias("transported"),
        exact_mean_seconds(elapsed_micros("first_to_hosp_datetime", S.STAGED_ARRIVAL)).alias("avg_to_hospital_seconds"),
    )
    return out.select(
        "final_call_type_desc",
        "incidents",
        "transported",
        safe_ratio("transported", "incidents").alias("transport_rate"),
        "avg_to_hospital_seconds",
    )


INDICATORS = [
    ("held", "held_indicator"),
    ("reopen", "reopen_indicator"),
    ("standby", "standby_indicator"),
    ("transfer", "transfer_indicator"),
    ("special_event", "special_event_indicator"),
]


def indicator_rates(e: DataFrame) -> DataFrame:
    """Share of incidents flagged exactly 'Y' for each indicator, per borough."""
    return e.groupBy("borough").agg(
        _count().alias("incidents"), *[_rate(c).alias(f"{n}_rate") for n, c in INDICATORS]
    )


# Volumes over time ----------------------------------------------------------------------


def _timed(e: DataFrame) -> DataFrame:
    return e.where(F.col("incident_datetime").isNotNull())


def daily_volume(e: DataFrame) -> DataFrame:
    """Incidents and special-event incidents per borough and calendar day (days present)."""
    return (
        _timed(e)
        .groupBy("borough", F.to_date("incident_datetime").alias("incident_date"))
        .agg(
            _count().alias("total_incidents"),
            F.count(F.when(_is_y("special_event_indicator"), 1)).cast("bigint").alias("special_event_incidents"),
        )
    )


def hourly_profile(e: DataFrame) -> DataFrame:
    """Incidents per borough and hour of day (all 24 hours), and their mean per day of the borough."""
    t = _timed(e)
    counts = t.groupBy("borough", "hour_of_incident").agg(_count().alias("total_incidents"))
    days = t.groupBy("borough").agg(F.count_distinct(F.to_date("incident_datetime")).alias("days"))
    spine = days.select("borough", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_incident"))
    spine = spine.withColumn("hour_of_incident", F.col("hour_of_incident").cast("bigint"))
    return spine.join(counts, ["borough", "hour_of_incident"], "left").select(
        "borough",
        "hour_of_incident",
        F.coalesce("total_incidents", F.lit(0)).cast("bigint").alias("total_incidents"),
        safe_ratio(F.coalesce("total_incidents", F.lit(0)), "days").alias("avg_per_day"),
    )


def rolling_7day_volume(e: DataFrame) -> DataFrame:
    """Trailing seven-day incident totals per borough for every date between its first and last."""
    daily = daily_volume(e).select("borough", "incident_date", F.col("total_incidents").alias("n"))
    bounds = daily.groupBy("borough").agg(F.min("incident_date").alias("d0"), F.max("incident_date").alias("d1"))
    spine = bounds.select("borough", F.explode(F.sequence("d0", "d1")).alias("incident_date"))
    filled = spine.join(daily, ["borough", "incident_date"], "left").withColumn(
        "daily_incidents", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("borough").orderBy("incident_date").rowsBetween(-6, 0)
    return filled.select(
        "borough",
        "incident_date",
        "daily_incidents",
        F.sum("daily_incidents").over(w).cast("bigint").alias("rolling_7day_incidents"),
    )


def year_month_growth(e: DataFrame) -> DataFrame:
    """Month-over-month change per borough over every calendar month from its first to its last."""
    t = _timed(e).withColumn("month_start", F.trunc(F.to_date("incident_datetime"), "month"))
    monthly = t.groupBy("borough", "month_start").agg(_count().alias("n"))
    bounds = monthly.groupBy("borough").agg(F.min("month_start").alias("m0"), F.max("month_start").alias("m1"))
    spine = bounds.select(
        "borough", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = spine.join(monthly, ["borough", "month_start"], "left").withColumn(
        "total_incidents", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("borough").orderBy("month_start")
    prev = F.lag("total_incidents").over(w)
    return filled.select(
        "borough",
        F.year("month_start").cast("bigint").alias("year_of_incident"),
        F.month("month_start").cast("bigint").alias("month_of_incident"),
        "total_incidents",
        (F.col("total_incidents") - prev).cast("bigint").alias("mom_change"),
        safe_ratio(F.col("total_incidents") - prev, prev).alias("mom_pct_change"),
    )


def busiest_hours(e: DataFrame) -> DataFrame:
    """Per borough, the hour(s) of day with the most incidents (ties all kept)."""
    counts = _timed(e).groupBy("borough", "hour_of_incident").agg(_count().alias("total_incidents"))
    top = F.max("total_incidents").over(Window.partitionBy("borough"))
    return (
        counts.withColumn("_top", top)
        .where(F.col("total_incidents") == F.col("_top"))
        .select("borough", "hour_of_incident", "total_incidents")
    )


def top_areas(e: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest dispatch areas per borough by rank (ties share a rank, so maybe more rows)."""
    counts = e.groupBy("borough", "incident_dispatch_area").agg(_count().alias("total_incidents"))
    ranked = rank_by(counts, "total_incidents", name="area_rank", partition_by=["borough"])
    return ranked.where(F.col("area_rank") <= k)


def zip5(c: Column) -> Column:
    """Five-digit zip code: the code itself, or the first five of a ZIP+4; NULL otherwise."""
    return (
        F.when(c.rlike(r"\A[0-9]{5}\z") & (c != F.lit("00000")), c)
        .when(c.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), F.substring(c, 1, 5))
    )


def by_zipcode(e: DataFrame) -> DataFrame:
    """Incidents and mean response seconds per valid five-digit zip code; the rest in one NULL group."""
    return e.groupBy(zip5(F.col("zipcode")).alias("zip5")).agg(
        _count().alias("total_incidents"), F.avg(RESPONSE).alias("avg_incident_response_seconds")
    )


DISTRICTS = ["policeprecinct", "citycouncildistrict", "communitydistrict", "communityschooldistrict", "congressionaldistrict"]


def district_counts(e: DataFrame) -> DataFrame:
    """Incidents per district number for each of the five district kinds (NULL a group)."""
    cells = e.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("district_kind"), F.col(k).alias("district")) for k in DISTRICTS]))
    )
    return cells.groupBy("district_kind", "district").agg(_count().alias("total_incidents"))


def weekday_hour_matrix(e: DataFrame) -> DataFrame:
    """Incidents by day of week (rows 0-6, Sunday first) and hour (columns h00-h23), with totals."""
    hours = list(range(24))
    counts = _timed(e).groupBy("day_of_week_of_incident").pivot("hour_of_incident", hours).agg(_count())
    days = e.sparkSession.range(7).select(F.col("id").cast("bigint").alias("day_of_week_of_incident"))
    filled = days.join(counts, "day_of_week_of_incident", "left")
    cols = [F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours]
    out = filled.select("day_of_week_of_incident", *cols)
    total = sum((F.col(f"h{h:02d}") for h in hours), F.lit(0))
    return out.withColumn("total", total.cast("bigint"))


def borough_month_rollup(e: DataFrame) -> DataFrame:
    """Incidents per borough and year-month, with borough subtotals and a grand total.

    NULL-time incidents count only in the subtotals and the total.
    """
    ym = F.date_format("incident_datetime", "yyyy-MM").alias("year_month")
    rolled = e.rollup("borough", ym).agg(_count().alias("total_incidents"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "borough").otherwise("total")
    return rolled.where(~((F.col("_g") == 0) & F.col("year_month").isNull())).select(
        level.alias("level"), "borough", "year_month", "total_incidents"
    )


# Data-quality findings on staged incidents ----------------------------------------------


def unmatched_codes(s: DataFrame, call_types: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Staged codes the lookups do not know (exact match), per code column, with counts."""
    known = sized_broadcast(
        call_types.select(F.lit("initial_call_type").alias("code_kind"), F.col(S.CALL_TYPE_CODE).alias("code"))
        .unionByName(call_types.select(F.lit("final_call_type").alias("code_kind"), F.col(S.CALL_TYPE_CODE).alias("code")))
        .unionByName(
            dispositions.select(
                F.lit("incident_disposition_code").alias("code_kind"), F.col(S.DISPOSITION_CODE).alias("code")
            )
        )
        .where(F.col("code").isNotNull())
        .distinct()
    )
    kinds = ["initial_call_type", "final_call_type", "incident_disposition_code"]
    used = s.select(F.inline(F.array(*[F.struct(F.lit(k).alias("code_kind"), F.col(k).alias("code")) for k in kinds])))
    counts = used.where(F.col("code").isNotNull()).groupBy("code_kind", "code").agg(_count().alias("incidents"))
    return counts.join(known, ["code_kind", "code"], "left_anti")


LIFECYCLE = [
    "incident_datetime",
    "first_assignment_datetime",
    "first_activation_datetime",
    "first_on_scene_datetime",
    "first_to_hosp_datetime",
    S.STAGED_ARRIVAL,
    "incident_close_datetime",
]


def lifecycle_violations(s: DataFrame) -> DataFrame:
    """Instants that run backwards against the nearest earlier present instant in lifecycle order."""
    checks = []
    for i in range(1, len(LIFECYCLE)):
        later = LIFECYCLE[i]
        earlier_name = F.coalesce(
            *[F.when(F.col(p).isNotNull(), F.lit(p)) for p in reversed(LIFECYCLE[:i])]
        )
        earlier_time = F.coalesce(*[F.col(p) for p in reversed(LIFECYCLE[:i])])
        checks.append(
            F.struct(
                earlier_name.alias("earlier_field"),
                F.lit(later).alias("later_field"),
                F.timestamp_diff("SECOND", earlier_time, F.col(later)).alias("gap_seconds"),
                (F.col(later) < earlier_time).alias("bad"),
            )
        )
    rows = s.select("cad_incident_id", F.inline(F.array(*checks)))
    return rows.where("bad").select("cad_incident_id", "earlier_field", "later_field", F.col("gap_seconds").cast("bigint"))


def response_mismatches(s: DataFrame, tolerance: int = 60) -> DataFrame:
    """Incidents whose reported response seconds differ from incident-to-scene seconds by more than ``tolerance``."""
    computed = F.timestamp_diff("SECOND", F.col("incident_datetime"), F.col("first_on_scene_datetime"))
    rows = s.where(
        F.col("incident_datetime").isNotNull() & F.col("first_on_scene_datetime").isNotNull() & F.col(RESPONSE).isNotNull()
    ).select(
        "cad_incident_id",
        F.col(RESPONSE).alias("reported_seconds"),
        computed.cast("bigint").alias("computed_seconds"),
    )
    diff = (F.col("reported_seconds") - F.col("computed_seconds")).cast("bigint")
    return rows.withColumn("difference", diff).where(F.abs(F.col("difference")) > tolerance)


def likely_duplicates(s: DataFrame, max_seconds: int = 120) -> DataFrame:
    """Pairs of incidents in one dispatch area with one final call type, at most ``max_seconds`` apart.

    A band join: incidents are bucketed by time into ``max_seconds`` slots and
    each is matched only against its own and the neighbouring slots, so a
    busy (area, call type) never pairs all of its incidents with each other.
    Each unordered pair appears once, smaller id first.
    """
    micros = max_seconds * 1_000_000
    base = s.where(
        F.col("cad_incident_id").isNotNull()
        & F.col("incident_dispatch_area").isNotNull()
        & F.col("final_call_type").isNotNull()
        & F.col("incident_datetime").isNotNull()
    ).select(
        "cad_incident_id",
        "incident_dispatch_area",
        "final_call_type",
        "incident_datetime",
        "incident_disposition_code",
        F.floor(F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("incident_datetime")) / micros).alias("slot"),
    )
    left = base.select(*[F.col(c).alias(f"a_{c}") for c in base.columns])
    right = base.select(
        *[F.col(c).alias(f"b_{c}") for c in base.columns if c != "slot"],
        F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("b_slot"),
    )
    gap = F.abs(F.timestamp_diff("MICROSECOND", F.col("a_incident_datetime"), F.col("b_incident_datetime")))
    pairs = left.join(
        shuffled(right),
        (F.col("a_incident_dispatch_area") == F.col("b_incident_dispatch_area"))
        & (F.col("a_final_call_type") == F.col("b_final_call_type"))
        & (F.col("a_slot") == F.col("b_slot"))
        & (F.col("a_cad_incident_id") < F.col("b_cad_incident_id")),
    ).where(gap <= micros)
    return pairs.select(
        F.col("a_cad_incident_id").alias("first_id"),
        F.col("b_cad_incident_id").alias("second_id"),
        F.col("a_incident_dispatch_area").alias("incident_dispatch_area"),
        F.col("a_final_call_type").alias("final_call_type"),
        F.floor(gap / 1_000_000).cast("bigint").alias("seconds_apart"),
        F.col("a_incident_disposition_code").alias("first_disposition"),
        F.col("b_incident_disposition_code").alias("second_disposition"),
    )


def open_incidents(s: DataFrame, feed: DataFrame) -> DataFrame:
    """Staged incidents still without a close time, and hours open as of the latest load."""
    as_of = feed.agg(F.max(S.INGESTION_TIME)).scalar()
    still_open = s.where(F.col("incident_close_datetime").isNull()).select(
        "cad_incident_id", "borough", "incident_datetime", as_of.alias("as_of")
    )
    return still_open.select(
        "cad_incident_id",
        "borough",
        "incident_datetime",
        "as_of",
        (elapsed_micros("incident_datetime", "as_of").cast("double") / F.lit(3_600_000_000.0)).alias("open_hours"),
    )


def stratified_sample(s: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each staged incident kept independently with probability ``fraction`` (per borough alike).

    The draw is a hash of the incident id and the seed, so the same seed gives
    the same sample however the data is partitioned or retried.
    """
    scale = 1_000_000_000
    draw = F.pmod(F.xxhash64(F.col("cad_incident_id"), F.lit(seed)), F.lit(scale))
    return s.where(draw < F.lit(int(round(fraction * scale))))


# Response times given the calls -----------------------------------------------------

# Calls of one kind are expected to be answered alike.
KIND = ["initial_call_type", "initial_severity_level_code"]


def _measured_by(s: DataFrame, *groups: str) -> DataFrame:
    """Measured incidents (n) and their summed response seconds (total) per group and kind of call."""
    measured = _valid(s).where(F.col(RESPONSE).isNotNull())
    return measured.groupBy(*groups, *KIND).agg(_count().alias("n"), F.sum(RESPONSE).alias("total"))


def adjusted_response_by_area(s: DataFrame) -> DataFrame:
    """Per dispatch area: its mean response, and what the citywide means of its kinds of call would give."""
    kind = Window.partitionBy(*KIND)
    citywide = F.sum("total").over(kind) / F.sum("n").over(kind)
    areas = _measured_by(s, "incident_dispatch_area").withColumn("expected", F.col("n") * citywide)
    areas = areas.groupBy("incident_dispatch_area").agg(F.sum("n").alias("incidents"), F.sum("total").alias("total"), F.sum("expected").alias("expected"))
    return areas.select(
        "incident_dispatch_area",
        "incidents",
        (F.col("total") / F.col("incidents")).alias("avg_response_seconds"),
        (F.col("expected") / F.col("incidents")).alias("expected_response_seconds"),
        safe_ratio(F.col("total"), F.col("expected")).alias("response_ratio"),
    )


def response_change(s: DataFrame) -> DataFrame:
    """Per borough and month: the mean response, its change, and the shares of mix and pace in it.

    A month is compared with the borough's last one that has measured
    incidents. The mix effect weighs the changed share of each kind of call by
    its mean response, the pace effect its changed response by its mean share.
    """
    dated = s.where(F.col("incident_datetime").isNotNull()).withColumn("month", F.trunc("incident_datetime", "month"))
    kinds = _measured_by(dated, "borough", "month")
    in_order = Window.partitionBy("borough").orderBy("month")
    months = kinds.groupBy("borough", "month").agg(F.sum("n").alias("incidents"), (F.sum("total") / F.sum("n")).alias("mean"))
    months = months.withColumn("next_month", F.lead("month").over(in_order))
    shares = kinds.join(months, ["borough", "month"]).withColumn("share", F.col("n") / F.col("incidents")).withColumn("pace", F.col("total") / F.col("n"))
    # Each kind counts in its own month, and as the earlier one in the next.
    now = shares.select("borough", "month", *KIND, "share", "pace", F.lit(None).cast("double").alias("share_0"), F.lit(None).cast("double").alias("pace_0"))
    earlier = shares.where("next_month is not null").select(
        "borough", F.col("next_month").alias("month"), *KIND, F.lit(None).cast("double").alias("share"), F.lit(None).cast("double").alias("pace"),
        F.col("share").alias("share_0"), F.col("pace").alias("pace_0"),
    )
    both = now.unionByName(earlier).groupBy("borough", "month", *KIND).agg(*[F.max(c).alias(c) for c in ("share", "pace", "share_0", "pace_0")])
    share, share_0 = F.coalesce("share", F.lit(0.0)), F.coalesce("share_0", F.lit(0.0))
    pace, pace_0 = F.coalesce("pace", "pace_0"), F.coalesce("pace_0", "pace")
    effects = both.groupBy("borough", "month").agg(
        F.sum((share - share_0) * (pace + pace_0) / 2).alias("mix_effect"), F.sum((pace - pace_0) * (share + share_0) / 2).alias("pace_effect")
    )
    change = F.col("mean") - F.lag("mean").over(in_order)
    out = months.withColumn("change_seconds", change).join(effects, ["borough", "month"])
    compared = F.col("change_seconds").isNotNull()
    return out.select(
        "borough", "month", "incidents", F.col("mean").alias("avg_response_seconds"), "change_seconds",
        *[F.when(compared, F.col(c)).alias(c) for c in ("mix_effect", "pace_effect")],
    )
