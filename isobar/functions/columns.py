"""Scalar column expressions.

Everything here compiles to built-in expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value this close to a decimal half (in units of the last kept digit) rounds away
# from zero. It absorbs the binary error of multiplying a decimal value by 100 while
# staying far below the 1e-9 tolerance that defines "a half".
HALF_NUDGE = 5e-8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves going away from zero.

    Written as sign, floor and scale so it gives the same double on any engine that
    follows IEEE arithmetic, and never returns negative zero. Null stays null.
    """
    scale = float(10**digits)
    if isinstance(c, str):
        # One SQL expression is built in a single call instead of one call per operator.
        x = "`" + c.replace("`", "``") + "`"
        up = f"(CAST(floor(abs({x}) * {scale!r} + {0.5 + HALF_NUDGE!r}) AS DOUBLE) / {scale!r})"
        return F.expr(f"(CASE WHEN {x} < 0 THEN -{up} ELSE {up} END + 0.0D)")
    x = c
    up = F.floor(F.abs(x) * scale + (0.5 + HALF_NUDGE)).cast("double") / scale
    return F.when(x < 0, -up).otherwise(up) + F.lit(0.0)


def weather_key(city: Column | str = "city", date: Column | str = "date") -> Column:
    """City, a vertical bar, then the ISO date; null when either part is null."""
    return F.concat(_col(city), F.lit("|"), F.date_format(_col(date), "yyyy-MM-dd"))


def impute_mean(mean: Column | str, tmax: Column | str, tmin: Column | str) -> Column:
    """The stored mean, or the midpoint of maximum and minimum when it is null."""
    return F.coalesce(_col(mean), (_col(tmax) + _col(tmin)) / 2)


def is_wet(precipitation: Column | str, threshold: float = 1.0) -> Column:
    """A wet day has at least ``threshold`` mm; unknown precipitation gives null."""
    return _col(precipitation) >= F.lit(float(threshold))


def local_today(at: Column | str, utc_offset_seconds: Column | str) -> Column:
    """Calendar date of a UTC instant shifted by a fixed offset in seconds."""
    seconds = F.unix_seconds(_col(at)) + F.coalesce(_col(utc_offset_seconds), F.lit(0)).cast("long")
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_date(at: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(at)) / F.lit(86400)).cast("int"))



def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the two values differ, treating null as equal to null only."""
    return ~a.eqNullSafe(b)
