"""Dashboard series over the finished daily metrics.

Each series groups by ``(date, city)``. The metrics are hash partitioned by city, which
already clusters every ``(date, city)`` group, so the grouping adds no shuffle. Filters
apply to the finished metrics and never change a rolling value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_LIMIT = 5000

# Chart name -> (aggregate, metrics column) of the five dashboard series.
SERIES = {
    "chart_mean_temperature": ("avg", "temp_mean_c"),
    "chart_moving_average": ("avg", "temp_mean_ma_7d_c"),
    "chart_rainfall": ("max", "precip_rolling_7d_mm"),
    "chart_anomaly": ("avg", "temp_anomaly_c"),
    "chart_dry_spell": ("max", "dry_spell_length_days"),
}

_AGG = {"avg": F.avg, "max": F.max}


def series(metrics: DataFrame, name: str) -> DataFrame:
    """``(date, city, value)`` for one dashboard series."""
    agg, column = SERIES[name]
    return metrics.groupBy("date", "city").agg(_AGG[agg](column).alias("value"))


def dashboard_series(metrics: DataFrame) -> DataFrame:
    """All five series in one pass over the metrics."""
    return metrics.groupBy("date", "city").agg(
        F.avg("temp_mean_c").alias("mean_temp_c"),
        F.avg("temp_mean_ma_7d_c").alias("ma_7d_c"),
        F.max("precip_rolling_7d_mm").alias("rainfall_7d_mm"),
        F.avg("temp_anomaly_c").alias("anomaly_c"),
        F.max("dry_spell_length_days").alias("dry_spell_days"),
    )


def revisions(then: DataFrame, now: DataFrame) -> DataFrame:
    """Two states of ``dashboard_series`` side by side, for every date and city in either."""
    names = [c for c in now.columns if c not in ("date", "city")]
    sides = {"then": then, "now": now}
    then, now = (rows.withColumnsRenamed({c: f"{side}_{c}" for c in names}) for side, rows in sides.items())
    both = then.unionByName(now, allowMissingColumns=True)
    return both.groupBy("date", "city").agg(*[F.max(f"{side}_{c}").alias(f"{side}_{c}") for c in names for side in sides])


def filtered(
    metrics: DataFrame,
    name: str,
    cities: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    limit: int = ROW_LIMIT,
) -> DataFrame:
    """A series for the chosen cities and ``start <= date < end``, first ``limit`` by date, city."""
    rows = metrics
    if cities is not None:
        rows = rows.where(F.col("city").isin(list(cities)))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") < F.lit(end))
    out = series(rows, name).select("date", "city", F.col("value").cast("double").alias("value"))
    return out.orderBy("date", "city").limit(limit)
