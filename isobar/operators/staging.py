"""Staging: the latest raw row per city and date, keyed and enriched.

Adds the surrogate key, imputes a missing mean from the maximum and minimum, derives the
diurnal range and the wet-day flag, and drops the load run id. Nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import impute_mean, is_wet, weather_key
from .dedup import latest_per_key

WET_DAY_THRESHOLD_MM = 1.0

def stage_daily(raw: DataFrame, wet_threshold_mm: float = WET_DAY_THRESHOLD_MM,
                columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Deduplicate the raw table and derive the staged columns (all 18, or ``columns``).

    The row kept per key is chosen by ``loaded_at``, precipitation and run id, and rows
    still tied by the rest of the row, so every query picks the same row for a key. That
    whole-row tie-break is why the choice reads every raw column; ``columns`` only trims
    what is carried after it.
    """
    wanted = [c for c in schemas.STAGING_COLUMNS if columns is None or c in columns]
    latest = latest_per_key(raw.select(*schemas.RAW_COLUMNS))
    derived = {
        "weather_key": weather_key("city", "date"),
        "temp_mean_c": impute_mean("temp_mean_c", "temp_max_c", "temp_min_c"),
        "diurnal_range_c": F.col("temp_max_c") - F.col("temp_min_c"),
        "is_wet_day": is_wet("precipitation_mm", wet_threshold_mm),
    }
    return latest.select(*[derived.get(c, F.col(c)).alias(c) for c in wanted])


def attach_conditions(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Add description and category of each row's weather code; unknown codes keep the row."""
    from .lookup import join_dimension

    labels = codes.select(
        "weather_code",
        F.col("description").alias("weather_description"),
        F.col("category").alias("weather_category"),
    )
    return join_dimension(staged, labels, "weather_code")
