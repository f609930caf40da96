"""Corrections of the service's mean-temperature forecasts, learned from how earlier ones turned out.

A forecast is compared with what else was known when it came: the earlier forecasts for the same day,
nearer ones counting more, and the forecasts for the days before and after it. For each lead time a
regression tells how much of these differences to follow. It rests on sums over pairs of a forecast
and its first observation, added up in the order in which the observations came. So a forecast is
corrected by the sums as they stood at its own capture, and later rows never change a correction.

The sums hold one row for each lead time and capture, however many cities there are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from ..functions.instants import latest_instant
from .history import distinct_versions

#: Keeps the regression solvable while few pairs are known (°C²).
RIDGE = 1.0


def _with_differences(forecasts: DataFrame) -> DataFrame:
    """``x``: how far earlier and neighbouring forecasts lie from each forecast; 0 where there is none."""
    weight = F.pow(F.greatest("lead_days", F.lit(0)) + 1.0, F.lit(-1.5))
    earlier = Window.partitionBy("weather_key").orderBy("first_from").rowsBetween(Window.unboundedPreceding, -1)
    together = Window.partitionBy("city", "first_from").orderBy("date")
    temp = F.col("temp_mean_c")

    def neighbour(step: int) -> Column:
        days = F.abs(F.datediff(F.lag("date", step).over(together), "date"))
        return F.when(days == 1, F.lag("temp_mean_c", step).over(together))

    near = [F.sum(weight * temp).over(earlier) / F.sum(weight).over(earlier), neighbour(1), neighbour(-1)]
    return forecasts.withColumn("x", F.array(*(F.coalesce(value - temp, F.lit(0.0)) for value in near)))


def _solve(sums: pd.Series) -> pd.Series:
    """The coefficients from the nine sums of products and the three sums with the error."""
    found = np.stack(sums.to_numpy())
    squares = found[:, :9].reshape(-1, 3, 3) + RIDGE * np.eye(3)
    return pd.Series(list(np.linalg.solve(squares, found[:, 9:, None])[:, :, 0]))


def correct_forecasts(versions: DataFrame, days: int = 14) -> DataFrame:
    """The forecast versions of the newest ``days`` days of captures with a corrected mean temperature.

    Forecasts without a mean temperature are left out. Before any pair is known, or for a lead time
    without one, a forecast stays as it is.
    """
    newest = latest_instant(versions, "valid_from")
    once = distinct_versions(versions).where("temp_mean_c is not null")
    lead = F.datediff(F.col("date"), utc_date("loaded_at"))
    forecasts = _with_differences(once.where("is_forecast").withColumn("lead_days", lead))
    observed = once.where("not is_forecast").groupBy("weather_key").agg(
        F.min_by("temp_mean_c", "first_from").alias("observed"), F.min("first_from").alias("seen")
    )
    pairs = forecasts.join(observed, "weather_key").withColumn("y", F.col("observed") - F.col("temp_mean_c"))
    products = [F.col("x")[i] * F.col("x")[j] for i in range(3) for j in range(3)] + [F.col("x")[i] * F.col("y") for i in range(3)]
    names = [f"s{i}" for i in range(len(products))]
    learned = pairs.groupBy("lead_days", F.greatest("seen", "first_from").alias("first_from")).agg(
        *(F.sum(product).alias(name) for product, name in zip(products, names))
    )
    recent = forecasts.where(F.col("first_from") > F.lit(newest - dt.timedelta(days=days) if newest else None))
    moments = recent.select("lead_days", "first_from").distinct()
    known = Window.partitionBy("lead_days").orderBy("first_from")
    sums = F.array(*(F.coalesce(F.sum(name).over(known), F.lit(0.0)) for name in names))
    solved = learned.unionByName(moments, allowMissingColumns=True).select("lead_days", "first_from", sums.alias("sums"))
    solved = solved.groupBy("lead_days", "first_from").agg(F.first("sums").alias("sums"))
    solve = F.pandas_udf(_solve, "array<double>")
    corrected = recent.join(solved.withColumn("b", solve("sums")), ["lead_days", "first_from"])
    change = F.aggregate(F.zip_with("x", "b", lambda x, b: x * b), F.lit(0.0), lambda total, part: total + part)
    return corrected.select(
        "weather_key", F.col("first_from").alias("valid_from"), "city", "date", F.col("temp_mean_c").alias("forecast_temp_mean_c"),
        (F.col("temp_mean_c") + change).alias("corrected_temp_mean_c"),
    )
