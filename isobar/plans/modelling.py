"""Model queries beyond the core tables: next-day temperatures, corrected forecasts, and how sure forecasts are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.forecast_confidence import forecast_confidence
from ..operators.forecast_correction import correct_forecasts
from ..operators.temperature_model import predict_next_day
from ..sources import tables
from .models import staging_from_raw


def build_next_day_temperature_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out next-day mean-temperature predictions for each city's last 30 observed days."""
    columns = ("city", "date", "temp_mean_c", "is_forecast")
    return predict_next_day(staging_from_raw(tables.read_daily_raw(spark, base_dir), columns=columns))


def build_forecast_correction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecasts of the last two weeks of captures with corrected mean temperatures."""
    return correct_forecasts(tables.read_daily_versions(spark, base_dir))


def build_forecast_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecasts of the last two weeks of captures with a likely temperature range and the chance of a wet day."""
    return forecast_confidence(tables.read_daily_versions(spark, base_dir))
