"""Report and dashboard queries over the models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import is_wet, round_half_away
from ..functions.instants import latest_instant
from ..operators import charts
from ..operators import reports as rep
from ..operators.calendar import calendar_gap_fill
from ..operators.history import as_of
from ..operators.ingest import accepted, conform_raw, latest_run_id
from ..operators.metrics import metric_columns
from ..sources import tables
from .ingest import latest_good_response_rows
from .models import build_calendar, build_daily_metrics, build_staging_daily, newest_load_time


def build_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.gap_report(build_calendar(spark, base_dir, ("temp_mean_c",)))


def build_stale_forecast_rows(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stale forecast rows as of ``as_of`` (default: the newest load time)."""
    moment = as_of if as_of is not None else newest_load_time(spark, base_dir)
    staged = build_staging_daily(spark, base_dir, ("weather_key", "city", "date", "loaded_at", "is_forecast"))
    return rep.stale_forecasts(staged, moment)


def build_coordinate_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.read_daily_raw(spark, base_dir)
    return rep.coordinate_changes(raw, build_staging_daily(spark, base_dir, ("city", "latitude", "longitude")))


def build_location_roster_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.roster_diff(tables.read_locations(spark, base_dir), tables.read_daily_raw(spark, base_dir))


def build_approx_city_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = build_staging_daily(spark, base_dir, ("city", "temp_mean_c", "is_forecast"))
    return rep.observed_temperature_quantiles(staged)


def _chart(name: str):
    def build(spark: SparkSession, base_dir: str) -> DataFrame:
        return charts.series(build_daily_metrics(spark, base_dir), name)

    build.__name__ = f"build_{name}"
    build.__doc__ = f"Dashboard series {name}: one value per date and city."
    return build


build_chart_mean_temperature = _chart("chart_mean_temperature")
build_chart_moving_average = _chart("chart_moving_average")
build_chart_rainfall = _chart("chart_rainfall")
build_chart_anomaly = _chart("chart_anomaly")
build_chart_dry_spell = _chart("chart_dry_spell")


def build_chart_filtered(spark: SparkSession, base_dir: str, name: str = "chart_moving_average",
                         cities: Sequence[str] | None = None, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """A dashboard series with city and date filters, capped at the dashboard's row limit."""
    return charts.filtered(build_daily_metrics(spark, base_dir), name, cities, start, end)


def build_dashboard_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return charts.dashboard_series(build_daily_metrics(spark, base_dir))


def build_city_month_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and calendar month: observed days, average mean, extremes, rain and wet share."""
    columns = ("city", "date", "temp_max_c", "temp_min_c", "temp_mean_c", "precipitation_mm", "is_wet_day",
               "is_forecast")
    return rep.monthly_climatology(build_staging_daily(spark, base_dir, columns))


def build_city_extremes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the record warmest, coldest and wettest observed days."""
    columns = ("city", "date", "temp_max_c", "temp_min_c", "precipitation_mm", "is_forecast")
    return rep.temperature_and_rain_records(build_staging_daily(spark, base_dir, columns))


def build_refresh_alerts(spark: SparkSession, base_dir: str, run_id: str | None = None, max_age_days: int = 3) -> DataFrame:
    """Cities that need attention after the run (default: the greatest run id)."""
    responses = tables.read_api_responses(spark, base_dir)
    run = run_id if run_id is not None else latest_run_id(responses)
    staged = build_staging_daily(spark, base_dir, ("city", "date", "is_forecast"))
    return rep.refresh_alerts(tables.read_locations(spark, base_dir), responses.where(F.col("run_id") == run), staged, max_age_days)


def series_of_versions(rows: DataFrame) -> DataFrame:
    """The dashboard series of one state of the version history."""
    staged = rows.select("city", "date", "temp_mean_c", "precipitation_mm", "is_forecast", is_wet("precipitation_mm").alias("is_wet_day"))
    derived = ("temp_mean_c", "temp_mean_ma_7d_c", "precip_rolling_7d_mm", "temp_anomaly_c", "dry_spell_length_days")
    metrics = metric_columns(calendar_gap_fill(staged.repartition("city")), *derived)
    return charts.dashboard_series(metrics.withColumn("temp_mean_c", round_half_away("temp_mean_c")))


def build_dashboard_revisions(spark: SparkSession, base_dir: str, moment: dt.datetime | None = None) -> DataFrame:
    """The dashboard as the history knew it at ``moment`` (default: a week before the newest capture) and now."""
    versions = tables.read_daily_versions(spark, base_dir)
    newest = latest_instant(versions, "valid_from")
    then = moment if moment is not None else newest - dt.timedelta(days=7)
    return charts.revisions(*(series_of_versions(as_of(versions, at)) for at in (then, newest)))


def build_monthly_climate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's months against the same month of earlier years."""
    return rep.monthly_climate(build_staging_daily(spark, base_dir, ("city", "date", "temp_mean_c", "precipitation_mm", "is_forecast")))


def build_verify_loaded_run(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Every day on which the raw table differs from what the service answered in a run (default: the newest one loaded)."""
    responses, raw = tables.read_api_responses(spark, base_dir), tables.read_daily_raw(spark, base_dir)
    loaded = raw.select(F.col("load_run_id").alias("run_id")).distinct()
    run = run_id if run_id is not None else latest_run_id(responses.join(loaded, "run_id", "left_semi"))
    rows = latest_good_response_rows(responses.where(F.col("run_id") == run))
    answered = accepted(conform_raw(rows, run, F.lit(None)))
    compared = [c for c in schemas.RAW_COLUMNS if c not in ("city", "date", "load_run_id", "loaded_at")]
    return rep.load_differences(answered, raw.where(F.col("load_run_id") == run), compared)
