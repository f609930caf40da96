"""Ingest: locations to requests, landed responses to typed daily rows.

Responses are parsed with ``from_json`` against an explicit schema and transposed with
``inline(arrays_zip(...))``, so decoding runs as whole-stage code on the executors; only
counts and short error samples ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import local_today

DEFAULT_PAST_DAYS = 90
DEFAULT_FORECAST_DAYS = 7
MIN_LOCATIONS = 2
CITY_MAX_CHARS = 50
TIMEZONE_MAX_CHARS = 50
RUN_ID_MAX_CHARS = 250
REASON_MAX_CHARS = 300
#: Why a row is not loaded; the first that applies counts.
REJECT_REASONS = ("missing_required", "city_too_long", "timezone_too_long", "run_id_too_long")

# A body is read as the first element of a list whose second one ends it.
_ENDED_PAYLOAD = T.ArrayType(T.StructType([*schemas.PAYLOAD.fields, T.StructField("end", T.BooleanType())]))


# -- locations ---------------------------------------------------------------------------

def has_empty_name() -> Column:
    """Whether a location has no name. A blank one is a name."""
    return F.col("city").isNull() | (F.col("city") == "")


def has_bad_coordinates() -> Column:
    """Whether a location's coordinates are missing or lie outside the globe."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNull() | lon.isNull() | ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)


def location_violations(locations: DataFrame, min_locations: int = MIN_LOCATIONS) -> DataFrame:
    """Every broken rule of the location list as ``(city, latitude, longitude, rule)``.

    Names compare exactly; two null names are repeats. A blank name is not empty.
    """
    loc = locations.select("city", "latitude", "longitude")
    empty = loc.where(has_empty_name()).withColumn("rule", F.lit("empty_name"))
    repeated = (
        loc.groupBy("city").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select(F.col("city").alias("_name"))
    )
    duplicate = loc.join(repeated, on=loc["city"].eqNullSafe(F.col("_name")), how="left_semi").select(
        "city", "latitude", "longitude", F.lit("duplicate_name").alias("rule")
    )
    bad = loc.where(has_bad_coordinates()).withColumn("rule", F.lit("bad_coordinates"))
    too_few = (
        loc.agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") < min_locations)
        .select(
            F.lit(None).cast("string").alias("city"),
            F.lit(None).cast("double").alias("latitude"),
            F.lit(None).cast("double").alias("longitude"),
            F.lit("too_few").alias("rule"),
        )
    )
    return reduce(DataFrame.unionByName, [too_few, empty, duplicate, bad])


def build_requests(locations: DataFrame, past_days: int = DEFAULT_PAST_DAYS,
                   forecast_days: int = DEFAULT_FORECAST_DAYS) -> DataFrame:
    """One forecast request per location row, repeats kept."""
    return locations.select(
        "city",
        "latitude",
        "longitude",
        F.lit(",".join(schemas.VARIABLE_NAMES)).alias("daily"),
        F.lit(past_days).cast("int").alias("past_days"),
        F.lit(forecast_days).cast("int").alias("forecast_days"),
        F.coalesce(F.col("timezone"), F.lit("auto")).alias("timezone"),
    )


# -- responses ---------------------------------------------------------------------------

def _decode(responses: DataFrame) -> DataFrame:
    # The parsed body is produced by a generator (one element per row), so later filters
    # on its fields stay above it and every body is parsed exactly once.
    # An empty body, several values and any text after the JSON break the list or change its length.
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',{"end":true}]')), _ENDED_PAYLOAD)
    parsed = responses.select(
        "response_id", "run_id", "city", "latitude", "longitude", "requested_at", "http_status",
        F.explode(F.array(listed)).alias("_p"),
    )
    whole = (F.size("_p") == 2) & F.col("_p")[1]["end"]
    parsed = parsed.withColumn("_p", F.when(whole, F.col("_p")[0]))
    return parsed.select(
        "response_id", "run_id", "city", "latitude", "longitude",
        F.col("_p.timezone").alias("timezone"),
        F.when(F.col("_p").isNotNull(), F.coalesce(F.col("_p.utc_offset_seconds"), F.lit(0))).alias("utc_offset_seconds"),
        F.col("_p.daily.time").alias("time"),
        *[F.col(f"_p.daily.{name}").alias(name) for name in schemas.VARIABLE_NAMES],
        "requested_at", "http_status",
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Typed fields and parallel daily arrays of every landed 200 response.

    The configured city and coordinates are kept; the service's grid point is ignored.
    A body that is not JSON of the expected shape gives null for every decoded column.
    """
    return _decode(responses.where(F.col("http_status") == 200)).drop("http_status")


def _shape_problems() -> Column:
    """Array of ``(variable, actual_length)`` for each missing or misaligned array.

    Without a ``time`` list, no array is aligned.
    """
    expected = F.array_size("time")
    checks = [
        F.when(
            F.col(name).isNull() | ~F.array_size(name).eqNullSafe(expected),
            F.struct(F.lit(name).alias("variable"), F.array_size(name).alias("actual_length")),
        )
        for name in schemas.VARIABLE_NAMES
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def payload_shape_violations(decoded: DataFrame) -> DataFrame:
    """``(response_id, city, variable, expected_length, actual_length)`` per bad array."""
    return decoded.select(
        "response_id", "city", F.array_size("time").alias("expected_length"),
        F.explode(_shape_problems()).alias("_v"),
    ).select(
        "response_id", "city", "_v.variable", "expected_length", "_v.actual_length"
    )


def is_well_formed() -> Column:
    """True when no daily array is missing or misaligned with ``time``."""
    aligned = [F.coalesce(F.array_size(name) == F.array_size("time"), F.lit(False)) for name in schemas.VARIABLE_NAMES]
    return reduce(Column.__and__, aligned)


def responses_to_rows(decoded: DataFrame, run_id: str | None = None, keep_response_id: bool = True,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per day of each well-formed response.

    ``is_forecast`` is frozen here: a date is a forecast when it is on or after the city's
    local date at request time (``requested_at`` shifted by the response's UTC offset).
    ``carry`` names decoded columns (``run_id``, ``requested_at``) to keep on every row.
    """
    src = decoded if run_id is None else decoded.where(F.col("run_id") == run_id)
    good = src.where(is_well_formed())
    zipped = F.arrays_zip(F.col("time"), *[F.col(n) for n in schemas.VARIABLE_NAMES])
    days = good.select(
        "response_id", "run_id", "city", "latitude", "longitude", "timezone",
        "utc_offset_seconds", "requested_at", F.inline(zipped),
    )
    today = local_today("requested_at", "utc_offset_seconds")
    date = F.try_to_date(F.col("time"))
    cols = [F.col("response_id")] if keep_response_id else []
    return days.select(
        *cols,
        "city",
        F.col("latitude").try_cast(schemas.COORD).alias("latitude"),
        F.col("longitude").try_cast(schemas.COORD).alias("longitude"),
        "timezone",
        date.alias("date"),
        *[F.col(api).alias(col) for api, col in schemas.DAILY_VARIABLES if col != "weather_code"],
        F.col("weather_code").try_cast("int").alias("weather_code"),
        (date >= today).alias("is_forecast"),
        *carry,
    )


def failed_fetches(responses: DataFrame, max_chars: int = REASON_MAX_CHARS) -> DataFrame:
    """Run and city pairs without any 200 response, with the last answer's start."""
    answer = F.struct("http_status", F.substring("body", 1, max_chars).alias("reason"))
    last = F.max_by(answer, F.struct("requested_at", "response_id"))
    per_city = responses.groupBy("run_id", "city").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == 200).alias("_ok"),
        last.alias("_last"),
    )
    return per_city.where(F.col("_ok") == 0).select(
        "run_id", "city", "attempts",
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.reason").alias("reason"),
    )


def fetch_summary(responses: DataFrame) -> DataFrame:
    """Per run: cities requested, succeeded, retried and failed, responses, malformed, window."""
    flagged = _decode(responses).select(
        "run_id", "city", "requested_at", "http_status",
        ((F.col("http_status") == 200) & ~is_well_formed()).alias("_bad"),
    )
    per_city = flagged.groupBy("run_id", "city").agg(
        F.count(F.lit(1)).alias("_responses"),
        F.count_if(F.col("http_status") == 200).alias("_ok"),
        F.count_if(F.col("_bad")).alias("_malformed"),
        F.min("requested_at").alias("_first"),
        F.max("requested_at").alias("_last"),
    )
    return per_city.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count_if(F.col("_ok") > 0).alias("succeeded"),
        F.count_if(F.col("_responses") > 1).alias("retried"),
        F.count_if(F.col("_ok") == 0).alias("failed"),
        F.sum("_responses").alias("responses"),
        F.sum("_malformed").alias("malformed"),
        F.min("_first").alias("first_request"),
        F.max("_last").alias("last_request"),
    )


def latest_run_id(responses: DataFrame) -> str | None:
    """The greatest run id among landed responses (a single value on the driver)."""
    return responses.agg(F.max("run_id")).first()[0]


# -- conforming --------------------------------------------------------------------------

def conform_raw(rows: DataFrame, run_id: str | Column, loaded_at: dt.datetime | Column,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw-schema rows with lineage and a ``reject_reason`` (null when accepted).

    Rows of several runs name their run and load time in columns. ``carry`` names further columns to keep.
    The first failing rule of ``REJECT_REASONS`` is the reason. Lengths count characters.
    """
    run = F.lit(run_id).cast("string")
    missing = (
        F.col("city").isNull() | (F.col("city") == "") | F.col("latitude").isNull()
        | F.col("longitude").isNull() | F.col("date").isNull() | F.col("is_forecast").isNull()
    )
    reason = (
        F.when(missing, F.lit("missing_required"))
        .when(F.char_length("city") > CITY_MAX_CHARS, F.lit("city_too_long"))
        .when(F.char_length("timezone") > TIMEZONE_MAX_CHARS, F.lit("timezone_too_long"))
        .when(F.char_length(run) > RUN_ID_MAX_CHARS, F.lit("run_id_too_long"))
    )
    typed = [
        F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schemas.RAW.fields
        if f.name not in ("load_run_id", "loaded_at")
    ]
    return rows.select(
        *typed,
        run.alias("load_run_id"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        reason.alias("reject_reason"),
        *carry,
    )


def accepted(conformed: DataFrame) -> DataFrame:
    """The loadable rows of a conformed batch, in the raw schema."""
    return conformed.where(F.col("reject_reason").isNull()).select(*schemas.RAW_COLUMNS)


def rejected(conformed: DataFrame) -> DataFrame:
    """The quarantined rows of a conformed batch, with their reason."""
    return conformed.where(F.col("reject_reason").isNotNull())
