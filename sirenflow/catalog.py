"""Access to one directory of incident tables, with staging and enrichment on top."""

from __future__ import annotations

import datetime
import hashlib
import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow import schema as S
from sirenflow.plans import staging
from sirenflow.session import checkpoint_dir
from sirenflow.sources import tables

# Session setting: write the staged and enriched tables once per input and
# let later jobs on the same input read them ("true" by default).
SHARE_SETTING = "sirenflow.shareIntermediates"


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the input files' names, sizes and change times, as Spark lists them."""
    h = hashlib.sha1()
    for p in paths:
        files = spark.read.format("binaryFile").load(p).select("path", "length", "modificationTime")
        n, total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        h.update(f"{p}:{n}:{total};".encode())
    return h.hexdigest()[:20]


class IncidentTables:
    """The raw feed, page log and lookups stored as Parquet under ``data_dir``.

    ``staged`` and ``enriched`` are built from them. Unless the session sets
    ``sirenflow.shareIntermediates`` to ``false``, both are written once per
    distinct input (below the checkpoint folder, named by a digest of the
    input files) and read back, so every report of the same input starts
    from the written tables instead of restaging the raw feed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, share: bool | None = None):
        self.spark = spark
        self.data_dir = data_dir
        if share is None:
            share = spark.conf.get(SHARE_SETTING, "true").lower() == "true"
        self.share = share
        # Where the written copies lie, by table name.
        self.written: dict[str, str] = {}

    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.data_dir)

    @cached_property
    def pages(self) -> DataFrame:
        return tables.read_pages(self.spark, self.data_dir)

    @cached_property
    def pull_totals(self) -> DataFrame:
        return tables.read_table(self.spark, tables.table_path(self.data_dir, tables.PULL_TOTALS))

    @cached_property
    def call_types(self) -> DataFrame:
        return tables.read_call_types(self.spark, self.data_dir)

    @cached_property
    def dispositions(self) -> DataFrame:
        return tables.read_dispositions(self.spark, self.data_dir)

    @cached_property
    def _shared_dir(self) -> str:
        names = [tables.FEED, tables.CALL_TYPES, tables.DISPOSITIONS]
        digest = _fingerprint(self.spark, [tables.table_path(self.data_dir, n) for n in names])
        return f"{checkpoint_dir(self.spark).rstrip('/')}/shared-{digest}"

    def _materialized(self, name: str, build) -> DataFrame:
        """Read the newest written copy of ``name`` for this input, or write one.

        Every writer uses a folder of its own and then records it in a commit
        folder of its own, so concurrent jobs never overwrite or delete files
        another job may be reading; readers take the newest commit.
        """
        commits = f"{self._shared_dir}/{name}.commits"
        try:
            rows = self.spark.read.parquet(f"{commits}/*").orderBy(F.desc("written_at")).limit(1).collect()
        except AnalysisException:
            rows = []
        if rows:
            self.written[name] = rows[0]["path"]
            return self.spark.read.parquet(rows[0]["path"])
        token = uuid.uuid4().hex
        path = f"{self._shared_dir}/{name}-{token}"
        build().write.parquet(path)
        record = self.spark.createDataFrame(
            [(path, datetime.datetime.now().isoformat())], "path string, written_at string"
        )
        record.coalesce(1).write.parquet(f"{commits}/{token}")
        self.written[name] = path
        return self.spark.read.parquet(path)

    @cached_property
    def staged(self) -> DataFrame:
        if not self.share:
            return staging.stage_incidents(self.feed)
        return self._materialized(S.STAGED_TABLE, lambda: staging.stage_incidents(self.feed))

    def _enrich(self) -> DataFrame:
        return staging.enrich_incidents(self.staged, self.call_types, self.dispositions)

    @cached_property
    def enriched(self) -> DataFrame:
        if not self.share:
            return self._enrich()
        return self._materialized(S.ENRICHED_TABLE, self._enrich)
