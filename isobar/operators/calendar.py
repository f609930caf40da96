"""Calendar gap fill: one row per entity and calendar day.

Instead of joining a generated calendar back to the data (a sort-merge join on
``(city, date)`` followed by another shuffle for the windows), each staged row is expanded
into itself plus the empty days up to the entity's next staged date, using ``lead`` and
``sequence``. Entity-level attributes come from a whole-partition frame of the same window.
All of it shares one hash partitioning by entity, so the rolling windows that follow need
no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import weather_key

CALENDAR_MAX_DAYS = 3660

FILLED_MEASURES = (
    "temp_max_c", "temp_min_c", "temp_mean_c", "diurnal_range_c",
    "precipitation_mm", "rain_mm", "precipitation_hours", "wind_speed_max_kmh",
    "weather_code", "is_wet_day",
)


def fill_calendar(
    staged: DataFrame,
    entity: str = "city",
    date: str = "date",
    measures: Sequence[str] = FILLED_MEASURES,
    entity_attributes: Sequence[str] = ("latitude", "longitude", "timezone"),
    max_days: int | None = CALENDAR_MAX_DAYS,
) -> DataFrame:
    """Every date from each entity's first to last staged date, gaps marked missing.

    ``entity_attributes`` take the entity's greatest value, each column separately, nulls
    ignored. Measures of a missing day are null and its ``is_forecast`` is false. With
    ``max_days`` set, only the first ``max_days`` dates of each entity are produced.
    Expects at most one staged row per entity and date; measures and attributes absent
    from ``staged`` are left out.
    """
    measures = [m for m in measures if m in staged.columns]
    entity_attributes = [a for a in entity_attributes if a in staged.columns]
    ordered = Window.partitionBy(entity).orderBy(date)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spread = staged.select(
        entity,
        date,
        *measures,
        "is_forecast",
        F.lead(date).over(ordered).alias("_next"),
        F.min(date).over(whole).alias("_first"),
        *[F.max(a).over(whole).alias(a) for a in entity_attributes],
    )
    last_of_run = F.coalesce(F.date_sub("_next", 1), F.col(date))
    if max_days is not None:
        spread = spread.where(F.datediff(date, "_first") < max_days)
        last_of_run = F.least(last_of_run, F.date_add("_first", max_days - 1))
    days = spread.select(
        "*", F.explode(F.sequence(F.col(date), last_of_run)).alias("_day")
    )
    present = F.col("_day") == F.col(date)
    filled = days.select(
        weather_key(entity, "_day").alias("weather_key"),
        F.col(entity),
        F.col("_day").alias(date),
        *entity_attributes,
        *[F.when(present, F.col(m)).alias(m) for m in measures],
        F.when(present, F.col("is_forecast")).otherwise(F.lit(False)).alias("is_forecast"),
        (~present).alias("is_missing_day"),
    )
    return filled


def calendar_gap_fill(staged: DataFrame, max_days: int | None = CALENDAR_MAX_DAYS) -> DataFrame:
    """The weather calendar (18 columns, or those ``staged`` can fill) from staged rows."""
    filled = fill_calendar(staged, max_days=max_days)
    return filled.select(*[c for c in schemas.CALENDAR_COLUMNS if c in filled.columns])
