"""Daily metrics over the gap-filled calendar.

Moving averages, rolling rainfall, wet-day counts, the lagged anomaly baseline and dry
spells are columns of one window specification, computed from unrounded values. Each
value is gated by how many calendar rows its frame holds (and, for temperature averages,
how many of them carry a temperature), then rounded to 2 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import round_half_away
from .rolling import frame_rows, series_window, trailing

SHORT_DAYS = 7
LONG_DAYS = 30
MIN_TEMPERATURES_30D = 20

ROUNDED_DERIVED = (
    "temp_mean_ma_7d_c", "temp_mean_ma_30d_c", "temp_baseline_30d_c", "temp_anomaly_c",
    "temp_anomaly_zscore", "precip_rolling_7d_mm", "precip_rolling_30d_mm",
)


def dry_spell_length(wet: Column | str = "is_wet_day", entity: str = "city", date: str = "date") -> tuple[Column, Column]:
    """Two-step expressions for the current dry-spell length.

    Returns ``(dry_count, spell)``: ``dry_count`` is the running number of dry rows and must
    be materialised as column ``_dry_count`` before ``spell`` is evaluated. The spell is the
    dry rows since the latest wet row, null on unknown rows, 0 on wet rows; unknown rows
    neither count nor reset. Both use the same running frame, so no extra sort is needed.
    """
    w = F.col(wet) if isinstance(wet, str) else wet
    running = series_window(entity, date).rowsBetween(Window.unboundedPreceding, 0)
    dry_count = F.count_if(w == F.lit(False)).over(running)
    last_wet = F.max(F.when(w, F.col("_dry_count"))).over(running)
    spell = (
        F.when(w.isNull(), F.lit(None).cast("long"))
        .when(w, F.lit(0).cast("long"))
        .otherwise(F.col("_dry_count") - F.coalesce(last_wet, F.lit(0).cast("long")))
    )
    return dry_count, spell


def add_rolling_metrics(calendar: DataFrame, entity: str = "city", date: str = "date",
                        min_temperatures: int = MIN_TEMPERATURES_30D) -> DataFrame:
    """Append the derived metric columns (unrounded) to a dense calendar.

    All nine need ``temp_mean_c``, ``precipitation_mm`` and ``is_wet_day``; a calendar with
    only some of them gets the metrics those inputs allow.
    """
    mean = F.col("temp_mean_c")
    precip = F.col("precipitation_mm")
    w7 = trailing(SHORT_DAYS, entity, date)
    w30 = trailing(LONG_DAYS, entity, date)
    base = trailing(LONG_DAYS, entity, date, skip_current=True)
    n = frame_rows(entity, date)
    dry_count, spell = dry_spell_length("is_wet_day", entity, date)

    has = set(calendar.columns)
    running = series_window(entity, date).rowsBetween(Window.unboundedPreceding, 0)
    # Frame counts are differences of running counts: exact, and O(1) per row, whereas a
    # sliding frame re-aggregates its whole frame for every row.
    helpers = [n.alias("_n")]
    if "temp_mean_c" in has:
        helpers += [
            F.avg(mean).over(w7).alias("_avg7"),
            F.avg(mean).over(w30).alias("_avg30"),
            F.count(mean).over(running).alias("_cnt"),
            F.avg(mean).over(base).alias("_base_avg"),
            F.stddev_samp(mean).over(base).alias("_base_sd"),
        ]
    if "precipitation_mm" in has:
        helpers += [F.sum(precip).over(w7).alias("_p7"), F.sum(precip).over(w30).alias("_p30")]
    if "is_wet_day" in has:
        helpers += [F.count_if(F.col("is_wet_day")).over(running).alias("_wet_run"), dry_count.alias("_dry_count")]
    staged = calendar.select("*", *helpers)
    ordered = series_window(entity, date)

    def trailing_count(col: str, days: int, skip_current: bool = False) -> Column:
        end = F.lag(col, 1, 0).over(ordered) if skip_current else F.col(col)
        return end - F.lag(col, days + (1 if skip_current else 0), 0).over(ordered)

    if "temp_mean_c" in has:
        staged = staged.select(
            "*",
            trailing_count("_cnt", LONG_DAYS).alias("_obs30"),
            trailing_count("_cnt", LONG_DAYS, skip_current=True).alias("_base_obs"),
        )
    if "is_wet_day" in has:
        staged = staged.select("*", trailing_count("_wet_run", LONG_DAYS).alias("_wet30"))
    full7 = F.col("_n") >= SHORT_DAYS
    full30 = F.col("_n") >= LONG_DAYS
    baseline_ok = (F.col("_n") > LONG_DAYS) & (F.col("_base_obs") >= min_temperatures)
    anomaly = mean - F.col("_base_avg")
    outputs = []
    if "temp_mean_c" in has:
        outputs += [
            F.when(full7, F.col("_avg7")).alias("temp_mean_ma_7d_c"),
            F.when(full30 & (F.col("_obs30") >= min_temperatures), F.col("_avg30")).alias("temp_mean_ma_30d_c"),
            F.when(baseline_ok, F.col("_base_avg")).alias("temp_baseline_30d_c"),
            F.when(baseline_ok, anomaly).alias("temp_anomaly_c"),
            F.when(baseline_ok & (F.col("_base_sd") > 0), F.try_divide(anomaly, F.col("_base_sd"))).alias(
                "temp_anomaly_zscore"
            ),
        ]
    if "precipitation_mm" in has:
        outputs += [
            F.when(full7, F.col("_p7")).alias("precip_rolling_7d_mm"),
            F.when(full30, F.col("_p30")).alias("precip_rolling_30d_mm"),
        ]
    if "is_wet_day" in has:
        outputs += [F.when(full30, F.col("_wet30")).alias("wet_days_30d"), spell.alias("dry_spell_length_days")]
    return staged.select(*calendar.columns, *outputs)


def daily_metrics(calendar: DataFrame, codes: DataFrame) -> DataFrame:
    """The daily metrics model (29 columns) from the calendar and the code dimension."""
    from .lookup import join_dimension

    derived = add_rolling_metrics(calendar)
    labels = codes.select(
        "weather_code",
        F.col("description").alias("weather_description"),
        F.col("category").alias("weather_category"),
    )
    labelled = join_dimension(derived, labels, "weather_code")
    rounded = {c: round_half_away(c) for c in ("temp_mean_c", "diurnal_range_c", *ROUNDED_DERIVED)}
    return labelled.select(*[rounded.get(c, F.col(c)).alias(c) for c in schemas.METRICS_COLUMNS])


def metric_columns(metrics_or_calendar: DataFrame, *names: str, rounded: bool = True) -> DataFrame:
    """``city``, ``date`` and selected derived columns, optionally rounded."""
    derived = add_rolling_metrics(metrics_or_calendar)
    cols = [round_half_away(c).alias(c) if rounded and c in ROUNDED_DERIVED else F.col(c) for c in names]
    return derived.select("city", "date", *cols)
