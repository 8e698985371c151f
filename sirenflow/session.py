"""Spark session set-up and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster's own configuration may add more.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sirenflow", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the default settings (and ``conf`` on top)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a folder every executor can
    reach). Only a local-mode session without it gets a fresh folder under the
    system temporary directory, recorded in the session so later calls agree.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        d = tempfile.mkdtemp(prefix="sirenflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint folder for a job's own tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in a local session's Python workers.

    Grouped pandas functions and Python data sources run inside Python
    workers, which import this package by name. On a cluster the package is
    installed on the executors (or passed with ``--py-files``); a local
    session gets a zip of it added once, so workers started from any folder
    find it.
    """
    key = id(spark.sparkContext)
    if key in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    import os
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="sirenflow-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "sirenflow"), "zip", os.path.dirname(pkg), "sirenflow")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
