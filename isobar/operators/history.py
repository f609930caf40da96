"""Type-2 version history of staged daily rows, and reports over it.

A capture compares each staged row with its key's newest open version on five tracked
columns, null-safely. Everything per key is an aggregate combined map-side, never a window
over a key's rows, so a key with very many versions (or copies of one version) is never
gathered into a single task. Only the repair needs a key's versions in order; it drops copies first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import null_safe_differs, utc_date

TRACKED = ("temp_max_c", "temp_min_c", "temp_mean_c", "precipitation_mm", "is_forecast")
CAPTURED = ("weather_key", "city", "date", "temp_max_c", "temp_min_c", "temp_mean_c",
            "precipitation_mm", "is_forecast", "loaded_at")


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def capture(versions: DataFrame, staged: DataFrame, captured_at: dt.datetime | Column) -> DataFrame:
    """The whole history after capturing ``staged`` at ``captured_at``.

    A staged key without an open version gets a new open version. When the newest open
    version differs in a tracked column it is closed at the capture time and a new version
    opens. Otherwise nothing changes. Closed versions, other open versions and keys absent
    from staging are kept as they are, so capturing the same rows twice adds nothing.

    The newest open version per key is an aggregate (combined map-side, so a key with many
    versions or copies never lands whole in one task); comparing it with the staged row is a
    join of two one-row-per-key tables. The stored history is only touched to close the
    versions that changed, by a join on ``(weather_key, valid_from)``: adaptive execution
    measures the closing side at run time and broadcasts it when it is small, and splits a
    skewed key otherwise, so the closing rows are never computed twice to size them.
    """
    at = _ts(captured_at)
    open_newest = (
        versions.where(F.col("valid_to").isNull())
        .groupBy("weather_key")
        .agg(F.max_by(F.struct(*TRACKED, "valid_from"), F.col("valid_from")).alias("_open"))
    )
    incoming = staged.select(*CAPTURED)
    decided = incoming.join(open_newest, on="weather_key", how="left")
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | null_safe_differs(F.col(f"_open.{c}"), F.col(c))
    decided = decided.withColumn("_opens", F.col("_open").isNull() | differs)
    opened = decided.where("_opens").select(
        *CAPTURED, at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )
    closing = decided.where(F.col("_opens") & F.col("_open").isNotNull()).select(
        F.col("weather_key").alias("_key"), F.col("_open.valid_from").alias("_from"), F.lit(True).alias("_close")
    )
    match = (F.col("weather_key") == F.col("_key")) & (F.col("valid_from") == F.col("_from"))
    kept = versions.join(closing, on=match, how="left").select(
        *[c for c in schemas.VERSION_COLUMNS if c != "valid_to"],
        F.when(F.col("_close") & F.col("valid_to").isNull(), at).otherwise(F.col("valid_to")).alias("valid_to"),
    )
    return kept.unionByName(opened).select(*schemas.VERSION_COLUMNS)


def as_of(versions: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """Each key's version valid at ``moment`` (newest ``valid_from`` among the valid ones)."""
    at = _ts(moment)
    valid = versions.where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )
    cols = [c for c in schemas.VERSION_COLUMNS if c not in ("weather_key", "valid_to")]
    picked = valid.groupBy("weather_key").agg(
        F.max_by(F.struct(*cols), F.col("valid_from")).alias("_v")
    )
    return picked.select("weather_key", *[F.col(f"_v.{c}").alias(c) for c in cols])


def repair(versions: DataFrame) -> DataFrame:
    """The history with one gapless chain of versions per key, whose last one is open.

    A version that repeats the tracked values of the one before it goes, and each version ends
    where the next one starts. Sound keys stay as they are.
    """
    ordered = Window.partitionBy("weather_key").orderBy("valid_from")
    tracked = F.struct(*TRACKED)
    compared = versions.dropDuplicates(["weather_key", "valid_from"]).withColumn(
        "_changed", null_safe_differs(tracked, F.lag(tracked).over(ordered))
    )
    kept = compared.where("_changed").withColumn("valid_to", F.lead("valid_from").over(ordered))
    return kept.select(*schemas.VERSION_COLUMNS)


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Each version once, with the first and the last capture that opened it.

    Rows that are equal in all but their validity are one version: copies, or a version opened twice.
    """
    return versions.groupBy(*CAPTURED).agg(F.min("valid_from").alias("first_from"), F.max("valid_from").alias("last_from"))


def version_churn(versions: DataFrame) -> DataFrame:
    return versions.groupBy("weather_key").agg(
        F.first("city").alias("city"),
        F.first("date").alias("date"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_forecast")).alias("forecast_versions"),
        F.count_if(~F.col("is_forecast")).alias("observed_versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
    )


def observed_restatements(versions: DataFrame) -> DataFrame:
    """Keys observed with more than one version, with their first and latest observed values."""
    values = F.struct("temp_mean_c", "precipitation_mm")
    first = F.min_by(values, F.struct(F.col("first_from"), -F.unix_micros("loaded_at")))
    latest = F.max_by(values, F.struct("last_from", "loaded_at"))
    per_key = distinct_versions(versions.where(~F.col("is_forecast"))).groupBy("weather_key").agg(
        F.first("city").alias("city"),
        F.first("date").alias("date"),
        F.count(F.lit(1)).alias("_n"),
        first.alias("_first"),
        latest.alias("_latest"),
    )
    return per_key.where(F.col("_n") >= 2).select(
        "weather_key", "city", "date",
        (F.col("_n") - 1).alias("restatements"),
        F.col("_first.temp_mean_c").alias("first_temp_mean_c"),
        F.col("_latest.temp_mean_c").alias("latest_temp_mean_c"),
        F.col("_first.precipitation_mm").alias("first_precipitation_mm"),
        F.col("_latest.precipitation_mm").alias("latest_precipitation_mm"),
    )


def forecast_accuracy(versions: DataFrame, by_month: bool = False) -> DataFrame:
    """Forecast error against each key's final observation, per city and lead time.

    Copies of a forecast version count once.

    With ``by_month`` the groups are also split by the calendar month of the forecast date
    (column ``month``), to show seasonal skill.

    The observation per key is an aggregate (combined map-side) joined back to the forecast
    versions; the grouping by ``(city, lead_days)`` is combined map-side before its shuffle.
    """
    observed = (
        versions.where(~F.col("is_forecast"))
        .groupBy("weather_key")
        .agg(F.max_by(F.struct("temp_mean_c", "temp_max_c", "precipitation_mm"),
                      F.struct("valid_from", "loaded_at")).alias("_obs"))
    )
    forecasts = distinct_versions(versions.where(F.col("is_forecast")))
    paired = forecasts.join(observed, on="weather_key", how="inner")
    lead = F.datediff(F.col("date"), utc_date("loaded_at")).cast("int")
    err = F.col("temp_mean_c") - F.col("_obs.temp_mean_c")
    keys = [F.col("city"), lead.alias("lead_days")]
    if by_month:
        keys.append(F.month("date").cast("int").alias("month"))
    return paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(err).alias("temp_mean_bias_c"),
        F.avg(F.abs(err)).alias("temp_mean_mae_c"),
        F.avg(F.abs(F.col("temp_max_c") - F.col("_obs.temp_max_c"))).alias("temp_max_mae_c"),
        F.avg(F.abs(F.col("precipitation_mm") - F.col("_obs.precipitation_mm"))).alias("precip_mae_mm"),
    )
