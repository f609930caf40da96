"""Operational reports over the raw table, staging, the calendar and the location list."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from .ingest import decode_responses, is_well_formed, location_violations

QUANTILE_ACCURACY = 10_000


def gap_report(calendar: DataFrame) -> DataFrame:
    """Per city: span, calendar days, missing days, longest outage, days without a mean.

    Outages are islands of consecutive missing rows, numbered by the running count of
    present rows; grouping by ``(city, island)`` and then by city reuses the calendar's
    city partitioning, so neither aggregation shuffles.
    """
    missing = F.col("is_missing_day")
    running = Window.partitionBy("city").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    islands = calendar.select(
        "city", "date", "is_missing_day", "temp_mean_c",
        F.count_if(~missing).over(running).alias("_island"),
    )
    per_island = islands.groupBy("city", "_island").agg(
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
        F.count(F.lit(1)).alias("_days"),
        F.count_if(missing).alias("_missing"),
        F.count_if(~missing & F.col("temp_mean_c").isNull()).alias("_null_mean"),
    )
    return per_island.groupBy("city").agg(
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.sum("_days").alias("calendar_days"),
        F.sum("_missing").alias("missing_days"),
        F.max("_missing").alias("longest_gap_days"),
        F.sum("_null_mean").alias("null_mean_days"),
    )


def stale_forecasts(staged: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Staged forecast rows dated before the day before ``as_of`` (UTC)."""
    today = utc_date(as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp"))
    return staged.where(F.col("is_forecast") & (F.col("date") < F.date_sub(today, 1))).select(
        "weather_key", "city", "date", "loaded_at",
        F.datediff(today, F.col("date")).cast("int").alias("days_overdue"),
    )


def coordinate_changes(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Cities stored under several coordinate pairs, with the coordinates metrics carry."""
    pairs = raw.groupBy("city").agg(F.count_distinct("latitude", "longitude").alias("coordinate_pairs"))
    carried = staged.groupBy("city").agg(
        F.max("latitude").alias("metrics_latitude"), F.max("longitude").alias("metrics_longitude")
    )
    return pairs.where(F.col("coordinate_pairs") > 1).join(carried, on="city", how="left")


def roster_diff(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Configured cities against cities with rows, with each city's latest load and date."""
    configured = locations.where(F.col("city").isNotNull()).select("city").distinct().withColumn(
        "configured", F.lit(True)
    )
    stored = raw.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.max("loaded_at").alias("last_loaded_at"), F.max("date").alias("last_date")
    ).withColumn("has_rows", F.lit(True))
    both = configured.join(stored, on="city", how="full")
    return both.select(
        "city",
        F.coalesce(F.col("configured"), F.lit(False)).alias("configured"),
        F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows"),
        "last_loaded_at",
        "last_date",
    )


def observed_temperature_quantiles(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of observed daily mean per city.

    ``percentile_approx`` keeps a mergeable sketch per group, so a city of any size is
    summarised map-side before the shuffle; the rank error is at most ``n / accuracy``.
    """
    obs = staged.where(~F.col("is_forecast") & F.col("temp_mean_c").isNotNull())
    q = F.percentile_approx("temp_mean_c", [0.1, 0.5, 0.9], accuracy)
    return obs.groupBy("city").agg(F.count(F.lit(1)).alias("observed_days"), q.alias("_q")).select(
        "city", "observed_days",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def monthly_climatology(staged: DataFrame) -> DataFrame:
    """Per city and calendar month, the observed climate over all years.

    Observed staged rows only. Averages are rounded to 2 decimals; the wet-day share is the
    fraction of days with known precipitation that were wet, rounded to 3 decimals. One
    grouping, combined map-side, so a city of any size is summarised before the shuffle.
    """
    from ..functions import round_half_away

    obs = staged.where(~F.col("is_forecast"))
    per_month = obs.groupBy("city", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.avg("temp_mean_c").alias("_avg_mean"),
        F.max("temp_max_c").alias("max_temp_c"),
        F.min("temp_min_c").alias("min_temp_c"),
        F.avg("precipitation_mm").alias("_avg_precip"),
        F.count_if(F.col("is_wet_day")).alias("_wet"),
        F.count("is_wet_day").alias("_known"),
    )
    return per_month.select(
        "city",
        F.col("month").cast("int").alias("month"),
        "observed_days",
        round_half_away(F.col("_avg_mean")).alias("avg_temp_mean_c"),
        "max_temp_c",
        "min_temp_c",
        round_half_away(F.col("_avg_precip")).alias("avg_daily_precip_mm"),
        round_half_away(F.try_divide(F.col("_wet"), F.col("_known")), 3).alias("wet_day_share"),
    )


def temperature_and_rain_records(staged: DataFrame) -> DataFrame:
    """Per city, the warmest, coldest and wettest observed days; the earliest of days that share a record.

    One grouping, combined map-side. A city without any value for a record has null for it and its date.
    """
    earlier = (-F.unix_date("date")).alias("earlier")

    def greatest(value: str) -> Column:
        return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("value"), earlier, "date")))

    coldest = F.min(F.when(F.col("temp_min_c").isNotNull(), F.struct(F.col("temp_min_c").alias("value"), "date")))
    records = staged.where(~F.col("is_forecast")).groupBy("city").agg(
        greatest("temp_max_c").alias("warmest"), coldest.alias("coldest"), greatest("precipitation_mm").alias("wettest")
    )
    return records.select(
        "city",
        F.col("warmest.date").alias("warmest_date"), F.col("warmest.value").alias("warmest_temp_max_c"),
        F.col("coldest.date").alias("coldest_date"), F.col("coldest.value").alias("coldest_temp_min_c"),
        F.col("wettest.date").alias("wettest_date"), F.col("wettest.value").alias("wettest_precipitation_mm"),
    )


def refresh_alerts(locations: DataFrame, responses: DataFrame, staged: DataFrame, max_age_days: int = 3) -> DataFrame:
    """The cities that need attention after a run, one row per ``city`` and ``alert``.

    ``responses`` are those of the run. A configured city has ``invalid_location``, ``fetch_failed``
    (no successful answer), ``malformed_response`` (no usable one among them) or ``outdated`` (nothing
    observed in the ``max_age_days`` before the run). ``unconfigured`` cities have rows, but no location.
    """
    configured = locations.where("city IS NOT NULL").select("city", F.lit(True).alias("configured")).distinct()
    invalid = location_violations(locations).where("city IS NOT NULL").select("city", F.lit(True).alias("invalid")).distinct()
    observed = staged.where("city IS NOT NULL").groupBy("city").agg(
        F.max(F.when(~F.col("is_forecast"), F.col("date"))).alias("last_observed_date")
    )
    answered = decode_responses(responses).groupBy("city").agg(F.bool_or(is_well_formed()).alias("usable"))
    oldest = responses.agg(F.date_sub(utc_date(F.min("requested_at")), max_age_days).alias("oldest"))
    cities = (
        configured.join(observed, on="city", how="full").join(invalid, on="city", how="left")
        .join(answered, on="city", how="left").join(F.broadcast(oldest))
    )
    stale = F.col("last_observed_date").isNull() | (F.col("last_observed_date") < F.col("oldest"))
    alerts = {
        "invalid_location": F.col("invalid"),
        "fetch_failed": F.col("configured") & F.col("usable").isNull(),
        "malformed_response": F.col("configured") & ~F.col("usable"),
        "outdated": F.col("configured") & stale,
        "unconfigured": F.col("configured").isNull(),
    }
    raised = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in alerts.items()]))
    return cities.select("city", F.explode(raised).alias("alert"), "last_observed_date")


def monthly_climate(staged: DataFrame, min_days: int = 20) -> DataFrame:
    """How warm and wet each city's months were, against the same month of earlier years.

    A month counts if it has ``min_days`` observed mean temperatures. The comparison looks at one row for
    each earlier year, so it stays small however many days there are.
    """
    months = staged.where(~F.col("is_forecast")).groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count("temp_mean_c").alias("_days"),
        F.avg("temp_mean_c").alias("mean_temp_c"),
        F.avg("precipitation_mm").alias("precipitation_mm_per_day"),
    )
    earlier = Window.partitionBy("city", F.month("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    def rank(name: str) -> Column:
        """1 plus the number of earlier values that are greater by more than the error of an average."""
        above = F.filter(F.collect_list(name).over(earlier), lambda x: x > F.col(name) + 1e-9)
        return F.when(F.col(name).isNotNull(), F.size(above).cast("long") + 1)

    return months.where(F.col("_days") >= min_days).select(
        "city", "month", "mean_temp_c", "precipitation_mm_per_day",
        F.count(F.lit(1)).over(earlier).alias("earlier_years"),
        F.avg("mean_temp_c").over(earlier).alias("normal_temp_c"),
        F.avg("precipitation_mm_per_day").over(earlier).alias("normal_precipitation_mm_per_day"),
        rank("mean_temp_c").alias("warm_rank"),
        rank("precipitation_mm_per_day").alias("wet_rank"),
    )


def load_differences(answered: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The days on which stored rows differ from the answered ones, in ``columns`` or in number.

    ``differing_columns`` names the columns in which some stored value equals no answered one; it is null
    without such a column, and where one side has no row. Equal days, most by far, are settled by one
    aggregate. Only the others are compared column by column, as values with their counts, so that
    no day's rows are gathered in one place.
    """
    packed = F.struct(*columns)
    both = answered.select("city", "date", *columns, F.lit(1).alias("_a"), F.lit(0).alias("_s")).unionByName(
        stored.select("city", "date", *columns, F.lit(0).alias("_a"), F.lit(1).alias("_s"))
    )
    days = both.groupBy("city", "date").agg(
        F.sum("_a").alias("answered_rows"), F.sum("_s").alias("stored_rows"), F.min(packed).alias("_lo"), F.max(packed).alias("_hi")
    )
    equal = (F.col("answered_rows") == 1) & (F.col("stored_rows") == 1) & F.col("_lo").eqNullSafe(F.col("_hi"))
    days = days.where(~equal).drop("_lo", "_hi")
    two_sided = days.where((F.col("answered_rows") > 0) & (F.col("stored_rows") > 0)).select("city", "date")

    def text(name: str) -> Column:
        plain = F.col(name) + F.lit(0.0) if both.schema[name].dataType.typeName() == "double" else F.col(name)  # no negative zero
        return plain.cast("string")

    values = F.array(*(F.struct(F.lit(i).alias("place"), text(c).alias("value")) for i, c in enumerate(columns)))
    differing = (
        both.join(two_sided, ["city", "date"], "left_semi").select("city", "date", "_a", "_s", F.inline(values))
        .groupBy("city", "date", "place", "value").agg(F.max("_a").alias("_a"), F.max("_s").alias("_s"))
        .where("_s = 1 AND _a = 0")
        .groupBy("city", "date").agg(F.array_sort(F.collect_set("place")).alias("_places"))
    )
    names = F.array(*map(F.lit, columns))
    return days.join(differing, ["city", "date"], "left").select(
        "city", "date", "answered_rows", "stored_rows",
        F.array_join(F.transform("_places", lambda i: F.get(names, i)), ",").alias("differing_columns"),
    )
