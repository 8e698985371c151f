"""The nine published reports, each a function of the enriched table.

Every report aggregates first, so any window or sort that follows runs over a
handful of rows (one per borough, month or description) rather than over
incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.operators import count_by, mean_by, mean_elapsed, period_change, rank_by, where_flags

VALIDITY_FLAGS = ("valid_dispatch_rspns_time_indc", "valid_incident_rspns_time_indc")


def avg_open_to_close(enriched: DataFrame) -> DataFrame:
    """Mean of incident time minus close time, in seconds (negative when closes follow incidents)."""
    return mean_elapsed(enriched, "incident_close_datetime", "incident_datetime", "avg_incident_open_to_close_time")


def avg_response_time(enriched: DataFrame) -> DataFrame:
    """Mean dispatch and incident response seconds per borough over valid incidents, two decimals."""
    means = mean_by(
        where_flags(enriched, *VALIDITY_FLAGS),
        ["borough"],
        {
            "avg_dispatch_response_seconds": "dispatch_response_seconds_qy",
            "avg_incident_response_seconds": "incident_response_seconds_qy",
        },
        digits=2,
    )
    return means.orderBy(
        F.asc_nulls_last("avg_dispatch_response_seconds"), F.desc_nulls_last("avg_incident_response_seconds")
    )


def incidents_by_weekday(enriched: DataFrame) -> DataFrame:
    """Incidents per borough and weekday, the weekday as text '0' (Sunday) to '6'."""
    counts = count_by(
        enriched.withColumn("day_of_week_of_incident", F.col("day_of_week_of_incident").cast("string")),
        ["borough", "day_of_week_of_incident"],
    )
    return counts.orderBy(F.asc("total_incidents"), F.desc_nulls_last("borough"))


def monthly_growth(enriched: DataFrame) -> DataFrame:
    """Incidents with an id per month number (years pooled) and change from the previous month present."""
    monthly = count_by(enriched, ["month_of_incident"], of="cad_incident_id")
    return period_change(monthly, ["month_of_incident"], "total_incidents").select(
        "month_of_incident", "total_incidents", "mom_change", "mom_pct_change"
    )


def borough_ranking(enriched: DataFrame) -> DataFrame:
    """Incidents per borough with a rank (ties share a rank, then a gap)."""
    return rank_by(count_by(enriched, ["borough"]), "total_incidents")


def response_mix(enriched: DataFrame) -> DataFrame:
    """Incidents per borough and response category, no validity filter."""
    return count_by(enriched, ["borough", "response_category"]).orderBy(F.desc("total_incidents"))


def special_event_counts(enriched: DataFrame) -> DataFrame:
    """Incidents flagged exactly 'Y' as special events, per borough."""
    flagged = where_flags(enriched, "special_event_indicator")
    name = "total_incidents_during_special_events"
    return count_by(flagged, ["borough"], name=name).orderBy(F.desc(name))


def counts_by_final_call_type(enriched: DataFrame) -> DataFrame:
    """Incidents per final call-type description; unmatched codes form the NULL group."""
    return count_by(enriched, ["final_call_type_desc"]).orderBy(F.desc("total_incidents"))


def counts_by_initial_call_type(enriched: DataFrame) -> DataFrame:
    """Incidents per initial call-type description; unmatched codes form the NULL group."""
    return count_by(enriched, ["inital_call_type_desc"]).orderBy(F.desc("total_incidents"))


# Published report tables, by name, with the function that builds each.
REPORTS = {
    "marts_avg_incident_open_to_close_time": avg_open_to_close,
    "marts_avg_response_time": avg_response_time,
    "marts_incident_dow": incidents_by_weekday,
    "marts_incident_growth_MoM": monthly_growth,
    "marts_rank_incidents": borough_ranking,
    "marts_response_cat_borough": response_mix,
    "marts_special_events": special_event_counts,
    "marts_total_incidents_by_final_call_type": counts_by_final_call_type,
    "marts_total_incidents_by_initial_call_type_desc": counts_by_initial_call_type,
}
