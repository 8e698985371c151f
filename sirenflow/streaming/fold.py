"""Keeping what each micro-batch of a stream contributes, exactly once.

A streaming query hands each micro-batch to ``foreachBatch``. ``DeltaLog``
writes only the batch's own contribution, so the cost of a batch follows the
batch and not the state, and readers reduce the contributions of all batches.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DeltaLog:
    """Keeps each micro-batch's contribution as its own folder.

    A batch writes ``contribute(batch, earlier)`` to a new folder and appends a
    commit row naming it; calling ``earlier`` gives the rows of the batches
    before it, or None. A batch run again
    after a failure writes another folder; readers take one folder per batch
    id (the newest commit), so a re-run batch counts once.
    """

    def __init__(self, spark: SparkSession, state_dir: str, contribute: Callable[[DataFrame, Callable], DataFrame]):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.log_dir = f"{self.state_dir}/commits"
        self.contribute = contribute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.state_dir}/delta-{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        self.contribute(batch, lambda: self.state(batch_id)).write.parquet(target)
        commit = self.spark.createDataFrame(
            [(batch_id, target, time.time_ns())], "batch_id long, path string, written_ns long"
        )
        commit.coalesce(1).write.mode("append").parquet(self.log_dir)

    def state(self, before: int | None = None) -> DataFrame | None:
        """Rows of every committed batch (``before`` a batch id), or None without one.

        Only folder names (one per batch) reach the driver, never rows.
        """
        try:
            log = self.spark.read.parquet(self.log_dir)
        except AnalysisException:
            return None
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        chosen = log.groupBy("batch_id").agg(F.max_by("path", "written_ns").alias("path"))
        paths = [r["path"] for r in chosen.collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame | None:
        """Consume everything available from ``stream``, then return the committed rows."""
        query = (
            stream.writeStream.foreachBatch(self)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.state()
