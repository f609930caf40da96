"""Column expressions shared by the operators; all are built-in Spark functions."""

from .columns import (
    impute_mean,
    is_wet,
    local_today,
    null_safe_differs,
    round_half_away,
    utc_date,
    weather_key,
)

__all__ = [
    "impute_mean",
    "is_wet",
    "local_today",
    "null_safe_differs",
    "round_half_away",
    "utc_date",
    "weather_key",
]
