"""The enriched table in monthly parts, of which a load rewrites only those it changes."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow import schema as S
from sirenflow.operators import exclude_value
from sirenflow.operators.lookup import sized_broadcast
from sirenflow.plans import history
from sirenflow.plans.staging import enrich_incidents, latest_by_id, latest_of_raw

_NO_TIME = "none"
# The ids that a refresh brings are broadcast up to this many.
_MOST_IDS = 1_000_000


def _part(month: Column) -> Column:
    return F.coalesce(month.cast("string"), F.lit(_NO_TIME))


class MonthlyParts:
    """Keeps the enriched table below ``target_dir``, one part per month of the incident time.

    ``refresh`` applies the loads that are new in the feed. It writes the parts
    they change to a new folder and then notes the loads and these parts in one
    row of a log, so a crash leaves the table as it was, and readers see all
    parts of a refresh or none. Other parts stay the files they were. Incidents
    without a time form a part of their own.
    """

    _LOG = "number long, loads array<string>, versions string, changes string, parts map<string, string>"

    def __init__(self, spark: SparkSession, target_dir: str, call_types: DataFrame, dispositions: DataFrame):
        self.spark = spark
        self.target_dir = target_dir.rstrip("/")
        self.log_dir = f"{self.target_dir}/refreshes"
        self.lookups = (call_types, dispositions)

    def _log(self) -> list:
        try:
            return self.spark.read.schema(self._LOG).parquet(self.log_dir).orderBy("number").collect()
        except AnalysisException:
            return []

    def _versions(self, log: list) -> DataFrame:
        """The versions that the noted loads brought, one per incident and load."""
        paths = [entry.versions for entry in log]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], f"{S.staged_ddl()}, {S.RUN_ID} string")

    def part_paths(self) -> dict[str, str]:
        """The folder of every part with incidents, by the month's first day, or ``none``."""
        newest = {}
        for entry in self._log():
            newest |= entry.parts
        return {part: path for part, path in newest.items() if path}

    def table(self) -> DataFrame:
        """The enriched table as it stands."""
        paths = self.part_paths().values()
        if not paths:
            return enrich_incidents(self.spark.createDataFrame([], S.staged_ddl()), *self.lookups)
        return self.spark.read.parquet(*paths)

    def changes(self) -> DataFrame:
        """Per load and month that it changed: the month's incidents afterwards, and how many changed.

        An incident that moves to another month counts in both.
        """
        paths = [entry.changes for entry in self._log()]
        if not paths:
            ddl = f"{S.RUN_ID} string, {S.INGESTION_TIME} timestamp_ntz, incident_month date, incidents long, changed_incidents long"
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.parquet(*paths)

    def refresh(self, feed: DataFrame, loads: list[str] | None = None) -> list[str]:
        """Apply new loads (of ``loads``, if given) and return the parts that were rewritten.

        Loads apply in the order of their least ingestion time, then run id.
        Several new loads are told apart in ``changes``, but each part they
        change is written once.
        """
        log = self._log()
        done = {run_id for entry in log for run_id in entry.loads}
        order = feed.groupBy(S.RUN_ID).agg(F.min(S.INGESTION_TIME).alias(S.INGESTION_TIME))
        # One row per load.
        new = [r for r in order.collect() if r[S.RUN_ID] not in done and (loads is None or r[S.RUN_ID] in loads)]
        if not new:
            return []
        order = self.spark.createDataFrame(new, order.schema)
        target = f"{self.target_dir}/refresh-{uuid.uuid4().hex}"
        versions, changes = f"{target}/versions", f"{target}/changes"
        rows = feed.join(sized_broadcast(order.select(S.RUN_ID)), S.RUN_ID, "left_semi")
        latest_of_raw(rows, per=(S.RUN_ID,)).select(*S.STAGED_COLUMNS, S.RUN_ID).write.parquet(versions)
        new_versions = self.spark.read.parquet(versions)
        # Only incidents that the new loads bring can change; others are neither compared nor chosen anew.
        earlier = self._versions(log).select(*S.STAGED_COLUMNS)
        if log:
            ids = sized_broadcast(new_versions.select(F.col("cad_incident_id").alias("id")).distinct(), _MOST_IDS)
            is_brought = F.col("cad_incident_id").eqNullSafe(F.col("id"))
            earlier = earlier.join(ids, is_brought, "left_semi")

        # Incidents as they were come first, as a step without a load.
        step = F.struct(S.INGESTION_TIME, S.RUN_ID)
        brought = new_versions.join(sized_broadcast(order), S.RUN_ID).withColumn("load", step)
        before = latest_by_id(earlier).withColumn("load", F.lit(None).cast(brought.schema["load"].dataType))
        steps = before.unionByName(brought.select(before.columns))
        by_month = self._changes_by_month(steps.repartition("cad_incident_id"))
        if log:
            others = self.table().join(ids, is_brought, "left_anti").groupBy(F.trunc("incident_datetime", "month").alias("month")).agg(F.count("*").alias("n"))
            by_month = by_month.join(F.broadcast(others), F.col("incident_month").eqNullSafe(F.col("month")), "left")
            by_month = by_month.withColumn("incidents", F.col("incidents") + F.coalesce("n", F.lit(0))).drop("month", "n")
        by_month.write.parquet(changes)

        # Parts are bounded by the calendar.
        changed = [r.part for r in self.spark.read.parquet(changes).select(_part(F.col("incident_month")).alias("part")).distinct().collect()]
        state = exclude_value(latest_by_id(earlier.unionByName(new_versions.select(*S.STAGED_COLUMNS))), "borough", S.UNKNOWN_BOROUGH)
        stored = [path for p, path in self.part_paths().items() if p in changed]
        if stored:
            others = self.spark.read.parquet(*stored).select(*S.STAGED_COLUMNS)
            state = state.unionByName(others.join(ids, is_brought, "left_anti"))
        part = _part(F.trunc("incident_datetime", "month"))
        enriched = enrich_incidents(state.where(part.isin(changed)), *self.lookups).withColumn("part", part)
        # A rebalance gives each part few files, and splits a month that holds most rows.
        enriched.hint("rebalance", "part").write.partitionBy("part").parquet(f"{target}/enriched")
        filled = self._filled(changes)
        parts = {p: f"{target}/enriched/part={p}" if p in filled else None for p in changed}
        note = (len(log) + 1, [r[S.RUN_ID] for r in new], versions, changes, parts)
        self.spark.createDataFrame([note], self._LOG).coalesce(1).write.mode("append").parquet(self.log_dir)
        return sorted(changed)

    def _filled(self, changes: str) -> set[str]:
        """Changed parts that still hold incidents."""
        last = F.max_by("incidents", F.struct(S.INGESTION_TIME, S.RUN_ID)).alias("incidents")
        rows = self.spark.read.parquet(changes).groupBy(_part(F.col("incident_month")).alias("part")).agg(last)
        return {r.part for r in rows.where("incidents > 0").collect()}

    @staticmethod
    def _changes_by_month(steps: DataFrame) -> DataFrame:
        return history.changes_by_month(steps, "load").select(
            f"load.{S.RUN_ID}", f"load.{S.INGESTION_TIME}", "incident_month", "incidents", "changed_incidents"
        )
