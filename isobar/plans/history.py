"""History jobs and reports: capture, time travel, churn, restatements, forecast skill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.instants import instant, latest_instant
from ..operators import history as hist
from ..session import work_dir
from ..sources import published, tables
from ..sources.versions import VersionTable
from .models import build_staging_daily


def next_capture_time(versions: DataFrame) -> dt.datetime:
    """One day after the newest capture: the time of the next daily capture."""
    return latest_instant(versions, "valid_from") + dt.timedelta(days=1)


def midpoint_of_captures(versions: DataFrame) -> dt.datetime:
    """The whole second halfway between the first and the newest capture."""
    row = versions.agg(
        F.min(F.unix_seconds("valid_from")).alias("lo"), F.max(F.unix_seconds("valid_from")).alias("hi")
    ).first()
    return instant((row.lo + row.hi) // 2 * 1_000_000)


def capture_history(versions: DataFrame, staged: DataFrame, captured_at: dt.datetime, table_dir: str) -> DataFrame:
    """Capture staged rows into the history in ``table_dir``, which starts as ``versions``; returns all of it.

    A rerun after a stop compares against the newest published history, so it adds no versions.
    """
    table = VersionTable.open(versions, table_dir)
    return table.publish(hist.capture(table.open_versions(), staged, captured_at)).rows()


def build_scd2_snapshot(spark: SparkSession, base_dir: str, captured_at: dt.datetime | None = None,
                        suite_passed: bool = True) -> DataFrame:
    """The history after capturing the staged rows, or as it was if the check suite failed."""
    versions = tables.read_daily_versions(spark, base_dir)
    if not suite_passed:
        return versions
    at = captured_at if captured_at is not None else next_capture_time(versions)
    staged = build_staging_daily(spark, base_dir)
    return capture_history(versions, staged, at, published.fresh_state_dir(work_dir(spark), "daily_versions"))


def build_snapshot_as_of(spark: SparkSession, base_dir: str, moment: dt.datetime | Column | None = None) -> DataFrame:
    versions = tables.read_daily_versions(spark, base_dir)
    at = moment if moment is not None else midpoint_of_captures(versions)
    return hist.as_of(versions, at)


def build_version_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.version_churn(tables.read_daily_versions(spark, base_dir))


def build_observed_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.observed_restatements(tables.read_daily_versions(spark, base_dir))


def build_forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.forecast_accuracy(tables.read_daily_versions(spark, base_dir))


def build_forecast_bias_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast skill per city, lead time and calendar month of the forecast date."""
    return hist.forecast_accuracy(tables.read_daily_versions(spark, base_dir), by_month=True)


def build_history_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired version history, published as a whole."""
    repaired = hist.repair(tables.read_daily_versions(spark, base_dir))
    target = published.fresh_state_dir(work_dir(spark), "daily_versions")
    return spark.read.parquet(published.publish(repaired, target))
