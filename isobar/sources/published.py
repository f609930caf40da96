"""Atomic publication of whole tables on plain files.

A table is a folder of immutable versions. Each write goes to a new version folder; the
folder only counts once it holds Spark's ``_SUCCESS`` marker and a ``_COMMITTED`` marker
written after it, and readers take the newest counted version. A write can be staged
first (written but not committed), audited, and then committed without being copied. A
failed or interrupted write, or a staged version that fails its audit, is never visible.
Version names sort by creation time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


COMMITTED = "_COMMITTED"


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a published table, oldest first."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v-"):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
            if done and fs.exists(jvm.org.apache.hadoop.fs.Path(p, COMMITTED)):
                names.append(p.toString())
    return sorted(names)


def stage(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new, not yet visible version of the table; returns its path."""
    version = f"{table_dir.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(version)
    return version


def commit(spark: SparkSession, version: str) -> str:
    """Make a staged version visible to readers."""
    fs, path, jvm = _fs(spark, version)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, COMMITTED), False).close()
    return version


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table, visible once complete; returns its path."""
    return commit(df.sparkSession, stage(df, table_dir))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest completed version, or None when nothing has been published."""
    versions = complete_versions(spark, table_dir)
    return spark.read.parquet(versions[-1]) if versions else None


def fresh_state_dir(root: str, name: str) -> str:
    """A new folder name for the state of one job run below ``root``."""
    return f"{root.rstrip('/')}/{name}/state-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_children(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` that hold a finished Spark write (a ``_SUCCESS`` marker)."""
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            done.append(p.toString())
    return sorted(done)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the folders in ``folder``."""
    fs, root, _ = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]


def unique_name(prefix: str) -> str:
    """A folder name that sorts by creation time and is never reused."""
    return f"{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
