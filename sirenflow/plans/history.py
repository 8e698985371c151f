"""Slowly changing history of incidents across loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow import schema as S
from sirenflow.operators import keep_latest
from sirenflow.operators.lookup import sized_broadcast
from sirenflow.plans.staging import clean_records


def _winners(rows: DataFrame, step: str) -> DataFrame:
    """Per incident id and ``step`` with rows of it: the staging winners after and before that step.

    Columns: cad_incident_id, the step, ``now`` and ``before`` (the staged
    columns but the id; ``before`` is NULL at an id's first step). Each step is
    first reduced to one version per id, so repeated rows and a hot id, such as
    NULL, never reach the window.
    """
    rest = [c for c in S.STAGED_COLUMNS if c != "cad_incident_id" and c not in S.VERSION_ORDER]
    best = rows.groupBy("cad_incident_id", step).agg(F.max(F.struct(*S.VERSION_ORDER, *rest)).alias("v"))
    upto = Window.partitionBy("cad_incident_id").orderBy(step)
    return best.select(
        "cad_incident_id",
        step,
        F.max("v").over(upto.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.max("v").over(upto.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )


def _is_staged(version: str) -> Column:
    """Whether an incident with this winning version is in the staged table."""
    return F.coalesce(F.col(version)["borough"] != S.UNKNOWN_BOROUGH, F.lit(False))


def changes_by_load(feed: DataFrame) -> DataFrame:
    """Per load: how many staged incidents it created, replaced and removed.

    Loads apply in the order of their least ingestion time, then run id. An
    incident is removed when its winning version turns to an unknown or NULL
    borough, and created again when it comes back. Every load has a row, also
    one that changes nothing.
    """
    loads = feed.groupBy(S.RUN_ID).agg(F.min(S.INGESTION_TIME).alias(S.INGESTION_TIME))
    order = loads.select(S.RUN_ID, F.struct(S.INGESTION_TIME, S.RUN_ID).alias("load"))
    # One version per id and load, before the load's place is joined.
    versions = keep_latest(clean_records(feed, keep=(S.RUN_ID,)), [S.RUN_ID, "cad_incident_id"], S.VERSION_ORDER)
    steps = _winners(versions.join(sized_broadcast(order), S.RUN_ID), "load")
    now, before = _is_staged("now"), _is_staged("before")
    changes = steps.groupBy(F.col("load")[S.RUN_ID].alias(S.RUN_ID)).agg(
        F.count_if(now & ~before).alias("created"),
        F.count_if(now & before & ~F.col("now").eqNullSafe(F.col("before"))).alias("replaced"),
        F.count_if(~now & before).alias("removed"),
    )
    return loads.join(changes, S.RUN_ID)


def changes_by_month(rows: DataFrame, step: str) -> DataFrame:
    """Per ``step`` and month of the incident time in which it changed staged incidents.

    ``rows`` are staged columns and the step that brought them; those whose step
    is NULL are the state before the first one. ``changed_incidents`` joined or left
    the month or differ in any column; ``incidents`` are the month's afterwards.
    """
    now, before = _is_staged("now"), _is_staged("before")
    to, since = (F.trunc(F.col(v)["incident_datetime"], "month") for v in ("now", "before"))
    stays = now & before & to.eqNullSafe(since)
    entry = [
        F.when(now, F.struct(to.alias("incident_month"), F.when(stays, 0).otherwise(1).alias("d"))),
        F.when(before & ~stays, F.struct(since.alias("incident_month"), F.lit(-1).alias("d"))),
    ]
    same = F.col("now").eqNullSafe(F.col("before"))
    moves = _winners(rows, step).where(~same).select(step, F.inline(F.array_compact(F.array(*entry))))
    each = moves.groupBy(step, "incident_month").agg(F.sum("d").alias("d"), F.count("*").alias("changed_incidents"))
    upto = Window.partitionBy("incident_month").orderBy(step)
    return each.withColumn("incidents", F.sum("d").over(upto)).where(F.col(step).isNotNull()).drop("d")


def monthly_revisions(feed: DataFrame) -> DataFrame:
    """Incidents per borough and month as published at the end of each load month, with the change since.

    A publication shows the staged table of all rows loaded before its month's
    end. A winner that changes takes one incident from its old month and adds
    one to its new month, so no publication is staged anew.
    """
    load_month = F.trunc(S.INGESTION_TIME, "month")
    published = [r[0] for r in feed.select(load_month).distinct().collect()]  # one date per calendar month
    rows = clean_records(feed, keep=(S.INGESTION_TIME,)).withColumn("published_month", load_month)
    steps = _winners(rows, "published_month").where(~F.col("now").eqNullSafe(F.col("before")))

    def counted(version: str, by: int) -> DataFrame:
        v = F.col(version)
        return steps.where(_is_staged(version)).select(
            "published_month", v["borough"].alias("borough"), F.trunc(v["incident_datetime"], "month").alias("incident_month"), F.lit(by).alias("d")
        )

    keys = ["published_month", "borough", "incident_month"]
    moves = counted("now", 1).unionByName(counted("before", -1)).groupBy(*keys).agg(F.sum("d").alias("d"))
    # A borough's month has a row in every publication, also one that leaves it as it was.
    months = F.explode(F.array(*map(F.lit, published)).cast("array<date>")).alias("published_month")
    still = moves.select("borough", "incident_month").distinct().select(months, "borough", "incident_month", F.lit(0).alias("d"))
    revised = moves.unionByName(still).groupBy(*keys).agg(F.sum("d").alias("revision"))
    upto = Window.partitionBy("borough", "incident_month").orderBy("published_month")
    totals = revised.select(*keys, F.sum("revision").over(upto).alias("total_incidents"), "revision")
    return totals.where((F.col("total_incidents") > 0) | (F.col("revision") != 0))


def version_history(feed: DataFrame) -> DataFrame:
    """One row per cleaned version that was ever current, with the loads during which it was.

    After each load the current version of an incident is the staging winner
    over every row loaded so far (latest close, then assignment, then
    incident time, then the other columns). A version is current from the
    load that made it win (``valid_from``) until the load that superseded it
    (``valid_to``, NULL while current). Rows without an id are left out.

    """
    rows = clean_records(feed, keep=(S.INGESTION_TIME,)).where(F.col("cad_incident_id").isNotNull())
    running = _winners(rows, S.INGESTION_TIME).withColumnRenamed("now", "current")
    spans = running.groupBy("cad_incident_id", "current").agg(F.min(S.INGESTION_TIME).alias("valid_from"))
    nxt = F.lead("valid_from").over(Window.partitionBy("cad_incident_id").orderBy("valid_from"))
    seq = F.row_number().over(Window.partitionBy("cad_incident_id").orderBy("valid_from"))
    out = spans.select(
        "cad_incident_id",
        "current",
        seq.cast("int").alias("version_no"),
        "valid_from",
        nxt.alias("valid_to"),
    )
    return out.select(
        "cad_incident_id",
        *[F.col("current").getField(c).alias(c) for c in S.STAGED_COLUMNS if c != "cad_incident_id"],
        "version_no",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def trace_to_loads(feed: DataFrame) -> DataFrame:
    """Per staged incident: the load that first brought its current content, and how many loads did.

    Rows count as the same content if all staged columns are equal once
    cleaned. With one load, withdrawing it would change or remove the incident.
    """
    rows = clean_records(feed, keep=(S.RUN_ID, S.INGESTION_TIME))
    per_load = rows.groupBy(*S.STAGED_COLUMNS, S.RUN_ID).agg(F.min(S.INGESTION_TIME).alias("t"))
    contents = per_load.groupBy(*S.STAGED_COLUMNS).agg(F.min(F.struct("t", S.RUN_ID)).alias("first"), F.count("*").alias("loads"))
    current = keep_latest(contents, ["cad_incident_id"], S.VERSION_ORDER).where(F.col("borough") != S.UNKNOWN_BOROUGH)
    return current.select("cad_incident_id", f"first.{S.RUN_ID}", F.col("first.t").alias(S.INGESTION_TIME), "loads")


def consolidate_versions(feed: DataFrame) -> DataFrame:
    """One complete record per incident: what its latest version lacks comes from its next best ones.

    Every column by itself takes its value from the latest version that has
    one; an unknown borough is none. Rows without an id, and incidents for which
    no version names a borough, are left out.
    """
    rows = clean_records(feed).where("cad_incident_id <> ''")
    rest = [c for c in S.STAGED_COLUMNS if c != "cad_incident_id"]
    version = F.struct(*S.VERSION_ORDER, *[c for c in rest if c not in S.VERSION_ORDER])
    # Distinct versions first, so repeated rows don't reach the wider aggregate. Its partial
    # results hold a version for every column, so rows meet by id before any of it.
    versions = rows.repartition("cad_incident_id").distinct().withColumn("version", version)
    known = {c: F.col(c).isNotNull() for c in rest} | {"borough": F.col("borough") != S.UNKNOWN_BOROUGH}
    filled = versions.groupBy("cad_incident_id").agg(*[F.max_by(c, F.when(known[c], F.col("version"))).alias(c) for c in rest])
    return filled.where("borough is not null").select(*S.STAGED_COLUMNS)
