"""Staging and enrichment of incident records.

``stage_incidents`` turns raw landed records into one typed row per incident;
``enrich_incidents`` adds calendar parts, a response-speed category and three
decoded descriptions. Every report reads the enriched table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow import schema as S
from sirenflow.functions import bucket, calendar_parts, clean_text, safe_int, safe_timestamp
from sirenflow.operators import exclude_value, keep_latest, lookup, prepare_lookup


def _trimmed(raw_field: str) -> Column:
    """First step: every field that staging trims or parses, trimmed once."""
    staged = S.RAW_TO_STAGED[raw_field]
    c = F.col(raw_field)
    if staged in S.TIME_COLUMNS or staged in S.INT_COLUMNS or staged in S.TRIMMED_COLUMNS:
        return clean_text(c, upper=staged in S.UPPERCASED_COLUMNS).alias(raw_field)
    return c.alias(raw_field)


def cleaned_column(raw_field: str, trimmed: bool = False) -> Column:
    """The staged value of one raw field: trimmed, upper-cased or parsed.

    With ``trimmed``, the input field was already trimmed by ``_trimmed``.
    """
    staged = S.RAW_TO_STAGED[raw_field]
    c = F.col(raw_field)
    if staged in S.TIME_COLUMNS:
        return safe_timestamp(c, trimmed=trimmed).alias(staged)
    if staged in S.INT_COLUMNS:
        return safe_int(c, trimmed=trimmed).alias(staged)
    if staged in S.TRIMMED_COLUMNS and not trimmed:
        return clean_text(c, upper=staged in S.UPPERCASED_COLUMNS).alias(staged)
    return c.alias(staged)


def clean_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-row cleaning: the 31 staged columns, typed, in staged order.

    Unparseable times and numbers become NULL and the row stays. Columns named
    in ``keep`` (for instance the lineage columns) are carried after them.
    Trimming is one projection and parsing the next, so each value is trimmed
    once even though its parser looks at it twice (the optimizer does not
    merge projections that would repeat such work).
    """
    trimmed = raw.select(*[_trimmed(f) for f in S.RAW_FIELDS], *keep)
    return trimmed.select(*[cleaned_column(f, trimmed=True) for f in S.RAW_FIELDS], *keep)


def latest_versions(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned id: latest close, then assignment, then incident time.

    NULLs sort last in each; remaining ties go to the greater values of the
    other staged columns in order. All NULL ids form one group.
    """
    return keep_latest(cleaned.select(*S.STAGED_COLUMNS), ["cad_incident_id"], S.VERSION_ORDER)


def latest_by_id(cleaned: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The latest version of each id (and of each value of ``per``) of rows that meet by id before they are sorted.

    Sorting whole files of wide rows to combine them before the shuffle
    overflows memory, and saves little where most ids have few versions. Rows
    without an id are one large group, so these alone are combined first.
    """
    has_id = F.col("cad_incident_id").isNotNull()
    keys = [*per, "cad_incident_id"]
    met = keep_latest(cleaned.where(has_id).repartition("cad_incident_id"), keys, S.VERSION_ORDER)
    return met.unionByName(keep_latest(cleaned.where(~has_id), keys, S.VERSION_ORDER))


def latest_of_raw(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """``latest_by_id`` of raw records: the staged columns and those of ``per``."""
    return latest_by_id(clean_records(raw, keep=per), per)


def stage_incidents(raw: DataFrame) -> DataFrame:
    """Clean, keep the latest version of each incident, then drop unknown boroughs.

    The borough filter runs after the version choice: an incident whose latest
    version says UNKNOWN (or has no borough) leaves the table even when an
    earlier version named a borough.
    """
    return exclude_value(latest_of_raw(raw), "borough", S.UNKNOWN_BOROUGH)


def enrich_incidents(staged: DataFrame, call_types: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Staged columns, then calendar parts, response category and three descriptions.

    Calendar parts come from ``incident_datetime`` (Sunday is day 0). The
    category is Fast below 300 s, Moderate below 600 s and Slow otherwise,
    NULL included. Codes are decoded by exact match against lookups that are
    reduced to unique codes and broadcast after a size check, so the fact
    table never shuffles for them and never multiplies.
    """
    calls = prepare_lookup(call_types, S.CALL_TYPE_CODE, S.CALL_TYPE_DESCRIPTION)
    outcomes = prepare_lookup(dispositions, S.DISPOSITION_CODE, S.DISPOSITION_DESCRIPTION)
    extra = calendar_parts("incident_datetime")
    extra["response_category"] = bucket("incident_response_seconds_qy", S.RESPONSE_BOUNDS, S.RESPONSE_LABELS)
    out = staged.withColumns(extra)
    out = lookup(out, outcomes, "incident_disposition_code", S.DISPOSITION_CODE, S.DISPOSITION_DESCRIPTION, "Description")
    out = lookup(out, calls, "initial_call_type", S.CALL_TYPE_CODE, S.CALL_TYPE_DESCRIPTION, "inital_call_type_desc")
    out = lookup(out, calls, "final_call_type", S.CALL_TYPE_CODE, S.CALL_TYPE_DESCRIPTION, "final_call_type_desc")
    return out.select(*S.ENRICHED_COLUMNS)
