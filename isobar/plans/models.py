"""The modelling layer: staging, calendar, daily metrics and city summary.

Each ``build_*`` function takes a session and the folder holding the tables and returns
a lazy DataFrame. They compose the operators so Catalyst sees one plan: the raw table is
deduplicated by ``(city, date)`` with a map-side combined aggregate, repartitioned once by
city, and every later step (gap fill, windows, summary) reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.instants import latest_instant
from ..operators import calendar as cal
from ..operators import metrics as met
from ..operators import summary as summ
from ..operators.rolling import rolling_aggregate
from ..operators.staging import attach_conditions, stage_daily
from ..sources import tables


def staging_from_raw(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Staged rows, hash partitioned by city for the per-city steps downstream.

    Deduplication shuffles on ``(city, date)``, which spreads a busy city over many
    tasks; only the deduplicated rows (at most one per city and day) are then moved to
    their city's partition.
    ``columns`` limits the staged columns (and so the columns read from the raw table).
    """
    return stage_daily(raw, columns=columns).repartition("city")


def metrics_from_raw(raw: DataFrame, codes: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Daily metrics of all cities, or of those in ``cities`` (column ``city``).

    The cities are chosen among deduplicated rows. If their list is small enough to broadcast, Spark
    moves the choice below the deduplication; if not, a busy city's raw rows still stay spread out.
    """
    staged = stage_daily(raw)
    if cities is not None:
        staged = staged.join(cities, on="city", how="left_semi")
    return met.daily_metrics(cal.calendar_gap_fill(staged.repartition("city")), codes)


def build_staging_daily(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Staging model: latest raw row per city and date, keyed and enriched."""
    return stage_daily(tables.read_daily_raw(spark, base_dir), columns=columns)


def build_dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table with exactly one row, the most recently loaded, per city and date."""
    from ..operators.dedup import latest_per_key

    return latest_per_key(tables.read_daily_raw(spark, base_dir))


def build_condition_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staged day's weather code with its description and category."""
    staged = build_staging_daily(spark, base_dir, ("weather_key", "weather_code"))
    labelled = attach_conditions(staged, tables.read_condition_codes(spark, base_dir))
    return labelled.select("weather_key", "weather_code", "weather_description", "weather_category")


def build_calendar(spark: SparkSession, base_dir: str, measures: tuple[str, ...] | None = None) -> DataFrame:
    """One row per city and calendar day between its first and last staged dates.

    With ``measures`` only those measures are carried (and read from the raw table).
    """
    columns = None if measures is None else ("city", "date", "is_forecast", *measures)
    return cal.calendar_gap_fill(staging_from_raw(tables.read_daily_raw(spark, base_dir), columns=columns))


def build_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily metrics model: 29 columns for every calendar day of every city."""
    return metrics_from_raw(
        tables.read_daily_raw(spark, base_dir), tables.read_condition_codes(spark, base_dir)
    )


def newest_load_time(spark: SparkSession, base_dir: str) -> dt.datetime | None:
    """The latest ``loaded_at`` of the raw table: the moment its content is current as of."""
    return latest_instant(tables.read_daily_raw(spark, base_dir), "loaded_at")


def build_city_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """City summary model, stamped with ``as_of`` (default: the newest load time)."""
    metrics = build_daily_metrics(spark, base_dir)
    stamp = as_of if as_of is not None else newest_load_time(spark, base_dir)
    return summ.city_summary(metrics, stamp)


def build_observed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.observed_history(build_daily_metrics(spark, base_dir))


def build_trailing_30d_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.trailing_kpis(build_daily_metrics(spark, base_dir))


def build_latest_day_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.latest_day_kpis(build_daily_metrics(spark, base_dir))


def build_forecast_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.forecast_kpis(build_daily_metrics(spark, base_dir))


def _derived(spark: SparkSession, base_dir: str, measure: str, *names: str) -> DataFrame:
    return met.metric_columns(build_calendar(spark, base_dir, (measure,)), *names)


def build_moving_average_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived(spark, base_dir, "temp_mean_c", "temp_mean_ma_7d_c")


def build_moving_average_30d(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived(spark, base_dir, "temp_mean_c", "temp_mean_ma_30d_c")


def build_rolling_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived(spark, base_dir, "precipitation_mm", "precip_rolling_7d_mm", "precip_rolling_30d_mm")


def build_rolling_wet_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived(spark, base_dir, "is_wet_day", "wet_days_30d")


def build_temperature_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived(spark, base_dir, "temp_mean_c", "temp_baseline_30d_c", "temp_anomaly_c", "temp_anomaly_zscore")


def build_dry_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived(spark, base_dir, "is_wet_day", "dry_spell_length_days")


def build_rolling_aggregate(spark: SparkSession, base_dir: str, measure: str = "precipitation_hours",
                            agg: str = "avg", days: int = 14) -> DataFrame:
    """Trailing ``agg`` of ``measure`` over ``days`` calendar rows, ungated and unrounded."""
    return rolling_aggregate(build_calendar(spark, base_dir, (measure,)), measure, agg, days)
