"""Moments read from tables as zone-aware datetimes, whatever the machine's or the session's zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def instant(micros: int | None) -> dt.datetime | None:
    """The moment so many microseconds after the epoch."""
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)


def latest_instant(df: DataFrame, column: str) -> dt.datetime | None:
    """The greatest value of a timestamp column."""
    return instant(df.agg(F.max(F.unix_micros(column))).first()[0])
