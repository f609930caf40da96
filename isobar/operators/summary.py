"""Per-city summaries over the daily metrics.

The metrics table is already hash partitioned by city, so the last observed date (a
whole-partition window) and the single conditional ``groupBy("city")`` that follows need
no further shuffle. Observed rows are neither forecasts nor missing days; the trailing
block covers the 30 calendar days ending at each city's own last observed date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import round_half_away

TRAILING_DAYS = 30


def _observed() -> Column:
    return ~F.col("is_forecast") & ~F.col("is_missing_day")


def _with_last_observed(metrics: DataFrame) -> DataFrame:
    whole = Window.partitionBy("city")
    return metrics.select(
        "*", F.max(F.when(_observed(), F.col("date"))).over(whole).alias("_last_observed")
    )


def observed_history(metrics: DataFrame) -> DataFrame:
    obs = metrics.where(_observed())
    return obs.groupBy("city").agg(
        F.min("date").alias("first_observed_date"),
        F.max("date").alias("last_observed_date"),
        F.count(F.lit(1)).alias("observed_days_total"),
        F.max("dry_spell_length_days").alias("longest_dry_spell_days"),
    )


def trailing_kpis(metrics: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    obs = _with_last_observed(metrics.where(_observed()))
    recent = obs.where(F.col("date") > F.date_sub("_last_observed", days))
    return recent.groupBy("city").agg(
        F.count(F.lit(1)).alias("observed_days_30d"),
        round_half_away(F.avg("temp_mean_c")).alias("avg_temp_30d_c"),
        F.max("temp_max_c").alias("max_temp_30d_c"),
        F.min("temp_min_c").alias("min_temp_30d_c"),
        round_half_away(F.sum("precipitation_mm")).alias("total_precip_30d_mm"),
        F.count_if(F.col("is_wet_day")).alias("wet_days_30d"),
    )


def latest_day_kpis(metrics: DataFrame) -> DataFrame:
    obs = metrics.where(_observed())
    latest = F.max_by(
        F.struct("temp_mean_ma_7d_c", "temp_anomaly_c", "dry_spell_length_days"), F.col("date")
    )
    return obs.groupBy("city").agg(F.max("date").alias("last_observed_date"), latest.alias("_l")).select(
        "city",
        "last_observed_date",
        F.col("_l.temp_mean_ma_7d_c").alias("latest_temp_ma_7d_c"),
        F.col("_l.temp_anomaly_c").alias("latest_temp_anomaly_c"),
        F.col("_l.dry_spell_length_days").alias("current_dry_spell_days"),
    )


def forecast_kpis(metrics: DataFrame) -> DataFrame:
    fc = metrics.where(F.col("is_forecast"))
    return fc.groupBy("city").agg(
        F.count(F.lit(1)).alias("forecast_days"),
        round_half_away(F.avg("temp_mean_c")).alias("forecast_avg_temp_c"),
        F.max("temp_max_c").alias("forecast_max_temp_c"),
        round_half_away(F.sum("precipitation_mm")).alias("forecast_total_precip_mm"),
        F.max("dry_spell_length_days").alias("forecast_max_dry_spell_days"),
    )


def city_summary(metrics: DataFrame, as_of: dt.datetime | Column | None = None,
                 days: int = TRAILING_DAYS) -> DataFrame:
    """One row per city with an observed day: history, trailing, latest-day and forecast KPIs.

    Computed in one pass: a window for the last observed date, then one ``groupBy`` with
    conditional aggregates. Forecast KPIs are null, ``forecast_days`` included, for a city
    without forecast rows. ``updated_at`` is ``as_of`` (default: the current time).
    """
    obs = _observed()
    fc = F.col("is_forecast")
    enriched = _with_last_observed(metrics)
    recent = obs & (F.col("date") > F.date_sub("_last_observed", days))
    on_last = obs & (F.col("date") == F.col("_last_observed"))

    def when(cond: Column, c: str) -> Column:
        return F.when(cond, F.col(c))

    agg = enriched.groupBy("city").agg(
        F.min(F.when(obs, F.col("date"))).alias("first_observed_date"),
        F.max(F.when(obs, F.col("date"))).alias("last_observed_date"),
        F.count_if(obs).alias("observed_days_total"),
        F.count_if(recent).alias("observed_days_30d"),
        round_half_away(F.avg(when(recent, "temp_mean_c"))).alias("avg_temp_30d_c"),
        F.max(when(recent, "temp_max_c")).alias("max_temp_30d_c"),
        F.min(when(recent, "temp_min_c")).alias("min_temp_30d_c"),
        round_half_away(F.sum(when(recent, "precipitation_mm"))).alias("total_precip_30d_mm"),
        F.count_if(recent & F.col("is_wet_day")).alias("wet_days_30d"),
        F.max(F.when(on_last, F.struct("temp_mean_ma_7d_c", "temp_anomaly_c", "dry_spell_length_days"))).alias("_l"),
        F.max(when(obs, "dry_spell_length_days")).alias("longest_dry_spell_days"),
        F.count_if(fc).alias("_fc_days"),
        round_half_away(F.avg(when(fc, "temp_mean_c"))).alias("forecast_avg_temp_c"),
        F.max(when(fc, "temp_max_c")).alias("forecast_max_temp_c"),
        round_half_away(F.sum(when(fc, "precipitation_mm"))).alias("forecast_total_precip_mm"),
        F.max(when(fc, "dry_spell_length_days")).alias("forecast_max_dry_spell_days"),
    )
    if as_of is None:
        updated = F.current_timestamp()
    elif isinstance(as_of, Column):
        updated = as_of
    else:
        updated = F.lit(as_of).cast("timestamp")
    return agg.where(F.col("observed_days_total") > 0).select(
        "city", "first_observed_date", "last_observed_date", "observed_days_total",
        "observed_days_30d", "avg_temp_30d_c", "max_temp_30d_c", "min_temp_30d_c",
        "total_precip_30d_mm", "wet_days_30d",
        F.col("_l.temp_mean_ma_7d_c").alias("latest_temp_ma_7d_c"),
        F.col("_l.temp_anomaly_c").alias("latest_temp_anomaly_c"),
        F.col("_l.dry_spell_length_days").alias("current_dry_spell_days"),
        "longest_dry_spell_days",
        F.nullif(F.col("_fc_days"), F.lit(0).cast("long")).alias("forecast_days"),
        "forecast_avg_temp_c", "forecast_max_temp_c", "forecast_total_precip_mm",
        "forecast_max_dry_spell_days",
        updated.cast("timestamp").alias("updated_at"),
    ).select(*schemas.SUMMARY_COLUMNS)
