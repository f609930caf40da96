"""Finished metrics published for dashboards, so that a filtered read skips most of them.

Each year has its folder, and the files of a year hold neighbouring cities, sorted. A date filter then
leaves out whole years, and a city filter the files and row groups of other cities.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import charts
from ..session import work_dir
from ..sources import published
from .models import build_daily_metrics

_COLUMNS = ("city", "date", *(column for _, column in charts.SERIES.values()))


def publish_dashboard(metrics: DataFrame, table_dir: str) -> str:
    """Publish the columns that the dashboard series need; returns the new version's path."""
    rows = metrics.select(*_COLUMNS, F.year("date").alias("year")).repartitionByRange("year", "city", "date")
    version = published.stage(rows.sortWithinPartitions("year", "city", "date"), table_dir, partition_by=["year"])
    return published.commit(metrics.sparkSession, version)


def read_dashboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest published metrics, with their ``year``."""
    versions = published.complete_versions(spark, table_dir)
    if not versions:
        raise ValueError(f"no published dashboard in {table_dir}")
    types = {"city": "string", "date": "date", "dry_spell_length_days": "bigint"}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in _COLUMNS)
    return spark.read.schema(f"{schema}, year int").parquet(versions[-1])


def dashboard_window(spark: SparkSession, table_dir: str, name: str, cities: Sequence[str] | None = None,
                     start: dt.date | None = None, end: dt.date | None = None, limit: int = charts.ROW_LIMIT) -> DataFrame:
    """A series for the chosen cities and ``start <= date < end``, as ``charts.filtered`` gives it."""
    rows = read_dashboard(spark, table_dir)
    if start is not None:
        rows = rows.where(F.col("year") >= start.year)
    if end is not None:
        rows = rows.where(F.col("year") <= end.year)
    return charts.filtered(rows, name, cities, start, end, limit)


def build_dashboard_last_year(spark: SparkSession, base_dir: str, name: str = "chart_moving_average",
                              cities: Sequence[str] | None = None) -> DataFrame:
    """Publish the metrics, then read a series over the newest 365 days from what was published."""
    table_dir = published.fresh_state_dir(work_dir(spark), "dashboard")
    publish_dashboard(build_daily_metrics(spark, base_dir), table_dir)
    newest = read_dashboard(spark, table_dir).agg(F.max("date")).first()[0]
    start = newest - dt.timedelta(days=364) if newest else None
    return dashboard_window(spark, table_dir, name, cities, start)
