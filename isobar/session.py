"""Session construction and the shared work folder.

Library functions never build their own session; they take one. ``build_session`` is a
convenience for command-line runs and tests. ``work_dir`` returns the shared folder that
jobs use for checkpoints and published tables: the cluster names it in
``spark.checkpoint.dir``. Only when that setting is absent on a local-mode session is a
private folder made and recorded in the setting, so repeated calls agree.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "isobar", **conf: str) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a fresh private
    folder, recorded in the setting; a cluster session without it is an error, because a
    folder on one machine is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="isobar-work-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder below the work folder, for one write."""
    return os.path.join(work_dir(spark), *parts, f"run-{uuid.uuid4().hex}")
