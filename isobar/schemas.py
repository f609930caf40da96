"""Spark schemas of the tables the pipeline reads and writes.

Measures are 64-bit doubles, coordinates ``decimal(9,6)`` and times UTC timestamps.
Column order is the order every function returns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight daily variables requested from the forecast service, in request order,
# each with the raw-table column it fills.
DAILY_VARIABLES = (
    ("temperature_2m_max", "temp_max_c"),
    ("temperature_2m_min", "temp_min_c"),
    ("temperature_2m_mean", "temp_mean_c"),
    ("precipitation_sum", "precipitation_mm"),
    ("rain_sum", "rain_mm"),
    ("precipitation_hours", "precipitation_hours"),
    ("wind_speed_10m_max", "wind_speed_max_kmh"),
    ("weather_code", "weather_code"),
)
VARIABLE_NAMES = tuple(name for name, _ in DAILY_VARIABLES)

COORD = T.DecimalType(9, 6)

LOCATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("past_days", T.IntegerType()),
        T.StructField("forecast_days", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The JSON body of a successful response. Codes may be written 3 or 3.0, so every
# array, the codes included, is read as doubles.
PAYLOAD = T.StructType(
    [
        T.StructField("timezone", T.StringType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField(
            "daily",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in VARIABLE_NAMES]
            ),
        ),
    ]
)

MEASURES = (
    "temp_max_c",
    "temp_min_c",
    "temp_mean_c",
    "precipitation_mm",
    "rain_mm",
    "precipitation_hours",
    "wind_speed_max_kmh",
)

RAW = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
        T.StructField("timezone", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("is_forecast", T.BooleanType()),
        T.StructField("load_run_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW.fields)

CONDITION_CODES = T.StructType(
    [
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

STAGING_COLUMNS = (
    "weather_key", "city", "latitude", "longitude", "timezone", "date",
    "temp_max_c", "temp_min_c", "temp_mean_c", "diurnal_range_c",
    "precipitation_mm", "rain_mm", "precipitation_hours", "wind_speed_max_kmh",
    "weather_code", "is_wet_day", "is_forecast", "loaded_at",
)

CALENDAR_COLUMNS = (
    "weather_key", "city", "date", "latitude", "longitude", "timezone",
    "temp_max_c", "temp_min_c", "temp_mean_c", "diurnal_range_c",
    "precipitation_mm", "rain_mm", "precipitation_hours", "wind_speed_max_kmh",
    "weather_code", "is_wet_day", "is_forecast", "is_missing_day",
)

METRICS_COLUMNS = (
    "weather_key", "city", "date", "latitude", "longitude", "timezone",
    "is_forecast", "is_missing_day", "temp_max_c", "temp_min_c", "temp_mean_c",
    "diurnal_range_c", "precipitation_mm", "rain_mm", "precipitation_hours",
    "wind_speed_max_kmh", "weather_code", "weather_description", "weather_category",
    "is_wet_day", "temp_mean_ma_7d_c", "temp_mean_ma_30d_c", "temp_baseline_30d_c",
    "temp_anomaly_c", "temp_anomaly_zscore", "precip_rolling_7d_mm",
    "precip_rolling_30d_mm", "wet_days_30d", "dry_spell_length_days",
)

SUMMARY_COLUMNS = (
    "city", "first_observed_date", "last_observed_date", "observed_days_total",
    "observed_days_30d", "avg_temp_30d_c", "max_temp_30d_c", "min_temp_30d_c",
    "total_precip_30d_mm", "wet_days_30d", "latest_temp_ma_7d_c", "latest_temp_anomaly_c",
    "current_dry_spell_days", "longest_dry_spell_days", "forecast_days",
    "forecast_avg_temp_c", "forecast_max_temp_c", "forecast_total_precip_mm",
    "forecast_max_dry_spell_days", "updated_at",
)

VERSION_COLUMNS = (
    "weather_key", "city", "date", "temp_max_c", "temp_min_c", "temp_mean_c",
    "precipitation_mm", "is_forecast", "loaded_at", "valid_from", "valid_to",
)

VERSIONS = T.StructType(
    [
        T.StructField("weather_key", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("temp_max_c", T.DoubleType()),
        T.StructField("temp_min_c", T.DoubleType()),
        T.StructField("temp_mean_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("is_forecast", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)
