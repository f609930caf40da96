"""How sure a forecast is: a likely range for the mean temperature, and the chance of a wet day.

Both come from how earlier forecasts turned out. Forecasts are paired with the first observation of
their day. The range holds the middle part of the errors that forecasts of the same lead time had.
The chance is the share of wet days among forecasts of a similar amount of rain and the same lead time.

A forecast rests on pairs that were complete before the UTC day of its own capture, so later rows never
change it. The pairs are first counted by day, lead time and rounded value, and only these counts are
added up over time; their number does not grow with the number of cities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import is_wet, utc_date
from ..functions.instants import latest_instant
from .history import distinct_versions

#: Lead times with fewer pairs take the range of all lead times together.
MIN_PAIRS = 30
#: The distance of both ends of the range from the forecast before any pair is known (°C).
FIRST_GUESS_C = 3.0
#: Forecast amounts of rain (mm) at which a new class starts.
RAIN_CLASSES_MM = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0)
#: How many pairs of its own a lead time needs to count as much as all lead times together.
SHARED_WEIGHT = 10.0


def _rain_class() -> Column:
    edges = F.array(*map(F.lit, RAIN_CLASSES_MM))
    return F.size(F.filter(edges, lambda edge: edge <= F.col("precipitation_mm")))


def _for_all_leads(pairs: DataFrame) -> DataFrame:
    """Every pair twice: for its own lead time, and for all together (null)."""
    return pairs.withColumn("lead_days", F.explode(F.array("lead_days", F.lit(None))))


def _known_by(counts: DataFrame, first: Column, last: Column) -> DataFrame:
    """The counts repeated for each ``day`` from ``first`` to ``last`` that comes after their own one."""
    start = F.greatest(F.date_add("known", 1), first)
    return counts.where(start <= last).withColumn("day", F.explode(F.sequence(start, last)))


def _own_and_shared(learned: DataFrame, keys: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    own = learned.where("lead_days is not null").select("lead_days", *keys, *columns)
    shared = learned.where("lead_days is null").select(*keys, *(F.col(c).alias(f"all_{c}") for c in columns))
    return own, shared


def forecast_confidence(versions: DataFrame, days: int = 14, coverage: float = 0.8) -> DataFrame:
    """The forecast versions of the newest ``days`` days of captures with their range and chance.

    The range is meant to hold a share of ``coverage`` of the observed mean temperatures. It is null
    for a forecast without a mean temperature, and the chance for one without an amount of rain.
    """
    newest = latest_instant(versions, "valid_from")
    since = F.lit(newest - dt.timedelta(days=days) if newest else None).cast("timestamp")
    first, last = utc_date(since), utc_date(F.lit(newest).cast("timestamp"))
    once = distinct_versions(versions)
    forecasts = once.where("is_forecast").select(
        "weather_key", "first_from", "city", "date", F.datediff("date", utc_date("loaded_at")).alias("lead_days"),
        "temp_mean_c", "precipitation_mm", _rain_class().alias("rain"), utc_date("first_from").alias("day"),
    )
    seen = F.struct(F.col("temp_mean_c").alias("temp"), is_wet("precipitation_mm").alias("wet"), F.col("first_from").alias("at"))
    observed = once.where("not is_forecast").groupBy("weather_key").agg(F.min_by(seen, "first_from").alias("seen"))
    pairs = forecasts.join(observed, "weather_key").select(
        "lead_days", "rain", F.round(F.col("seen.temp") - F.col("temp_mean_c"), 1).alias("error"),
        F.when(F.col("precipitation_mm").isNotNull(), F.col("seen.wet")).alias("wet"), F.greatest("day", utc_date("seen.at")).alias("known"),
    )

    errors = pairs.where("error is not null").groupBy("lead_days", "known", "error").agg(F.count("*").alias("n"))
    tails = F.array(F.lit((1 - coverage) / 2), F.lit((1 + coverage) / 2))
    ranges = _known_by(_for_all_leads(errors), first, last).groupBy("lead_days", "day").agg(
        F.percentile("error", tails, F.col("n")).alias("range"), F.sum("n").alias("pairs")
    )
    rain = pairs.where("wet is not null").groupBy("lead_days", "known", "rain").agg(F.count("*").alias("n"), F.count_if("wet").alias("wet"))
    chances = _known_by(_for_all_leads(rain), first, last).groupBy("lead_days", "day", "rain").agg(F.sum("n").alias("n"), F.sum("wet").alias("wet"))

    found = forecasts.where(F.col("first_from") > since)
    for learned, keys, columns in ((ranges, ["day"], ["range", "pairs"]), (chances, ["day", "rain"], ["n", "wet"])):
        own, shared = _own_and_shared(learned, keys, columns)
        found = found.join(own, ["lead_days", *keys], "left").join(shared, keys, "left")
    first_guess = F.array(F.lit(-FIRST_GUESS_C), F.lit(FIRST_GUESS_C))
    spread = F.coalesce(F.when(F.col("pairs") >= MIN_PAIRS, F.col("range")), F.col("all_range"), first_guess)
    shared_chance = (F.coalesce("all_wet", F.lit(0)) + 0.5) / (F.coalesce("all_n", F.lit(0)) + 1)
    chance = (F.coalesce("wet", F.lit(0)) + SHARED_WEIGHT * shared_chance) / (F.coalesce("n", F.lit(0)) + SHARED_WEIGHT)
    return found.select(
        "weather_key", F.col("first_from").alias("valid_from"), "city", "date", "lead_days",
        (F.col("temp_mean_c") + spread[0]).alias("temp_low_c"), (F.col("temp_mean_c") + spread[1]).alias("temp_high_c"),
        F.when(F.col("precipitation_mm").isNotNull(), chance).alias("wet_chance"),
    )
