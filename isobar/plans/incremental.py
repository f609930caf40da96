"""Incremental rebuild of the daily metrics after a load.

A city's metrics depend only on that city's raw rows, so after a load only the cities that the
batch touched are computed and written. The metrics table consists of parts, one for the first
build and one for each refresh, and of a list that names the part holding each city's newest rows.
Publishing a new list makes a refresh visible at once; before that, readers see the table as it
was. Nothing is overwritten or deleted. Rows that a later part replaces stay in their files until
the table is built anew.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import load as ld
from ..operators.summary import city_summary
from ..session import work_dir
from ..sources import published, tables
from .ingest import run_batch, run_defaults
from .models import metrics_from_raw


def _cities_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "cities")


def _part_dir(table_dir: str, part: str, kind: str = "data") -> str:
    return os.path.join(table_dir, kind, f"part={part}")


def is_published(spark: SparkSession, table_dir: str) -> bool:
    return bool(published.complete_versions(spark, _cities_dir(table_dir)))


def _write_part(metrics: DataFrame, table_dir: str, part: str, summaries: bool) -> DataFrame:
    """Write metrics, and their city summaries if asked for; returns the written metrics."""
    path = _part_dir(table_dir, part)
    metrics.write.parquet(path)
    written = metrics.sparkSession.read.parquet(path)
    if summaries:
        city_summary(written).write.parquet(_part_dir(table_dir, part, "summaries"))
    return written


def write_metrics_table(raw: DataFrame, codes: DataFrame, table_dir: str, summaries: bool = False) -> None:
    """Build the whole metrics table, with city summaries if asked for, and publish it."""
    part = published.unique_name("p")
    cities = _write_part(metrics_from_raw(raw, codes), table_dir, part, summaries).select("city").distinct()
    published.publish(cities.withColumn("part", F.lit(part)), _cities_dir(table_dir))


def city_parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``city`` and the ``part`` that holds its newest rows."""
    current = published.read_current(spark, _cities_dir(table_dir))
    if current is None:
        raise ValueError(f"no published metrics table in {table_dir}")
    return current


def _newest(spark: SparkSession, table_dir: str, kind: str) -> DataFrame:
    cities = city_parts(spark, table_dir)
    parts = [_part_dir(table_dir, r.part, kind) for r in cities.select("part").distinct().collect()]
    root = os.path.join(table_dir, kind)
    rows = spark.read.option("basePath", root).parquet(*(parts or [root]))
    return rows.join(cities, on=["city", "part"], how="left_semi")


def read_metrics_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest rows of every city."""
    return _newest(spark, table_dir, "data").select(*schemas.METRICS_COLUMNS)


def read_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest summary of every city, from the same parts as its metrics."""
    return _newest(spark, table_dir, "summaries").select(*schemas.SUMMARY_COLUMNS)


def refresh_cities(spark: SparkSession, table_dir: str, raw: DataFrame, codes: DataFrame,
                   touched: DataFrame, summaries: bool = False) -> None:
    """Recompute the ``touched`` cities from ``raw`` and publish their rows as a new part."""
    part = published.unique_name("p")
    chosen = touched.select("city").distinct().withColumn("part", F.lit(part))
    others = city_parts(spark, table_dir).join(chosen, on="city", how="left_anti")
    version = published.stage(others.unionByName(chosen), _cities_dir(table_dir))
    chosen = spark.read.parquet(version).where(F.col("part") == part).select("city")
    _write_part(metrics_from_raw(raw, codes, chosen), table_dir, part, summaries)
    published.commit(spark, version)


def build_incremental_metrics_refresh(spark: SparkSession, base_dir: str, run_id: str | None = None,
                                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """Metrics after loading the run, rebuilding only the cities the run touched.

    The table is first built in full from the current raw table, as a scheduled job would
    find it; the run is then loaded and only its cities are recomputed.
    """
    responses = tables.read_api_responses(spark, base_dir)
    run, stamp = run_defaults(responses, run_id, loaded_at)
    raw = tables.read_daily_raw(spark, base_dir)
    codes = tables.read_condition_codes(spark, base_dir)
    table_dir = published.fresh_state_dir(work_dir(spark), "daily_metrics")
    write_metrics_table(raw, codes, table_dir)
    batch = run_batch(responses, run, stamp)
    refresh_cities(spark, table_dir, ld.replace_ranges(raw, batch), codes, batch.select("city"))
    return read_metrics_table(spark, table_dir)
