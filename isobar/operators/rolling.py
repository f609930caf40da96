"""Trailing-window aggregates over a dense daily calendar.

All frames are ``ROWS`` frames of one window specification (partition by entity, order by
date), so Spark evaluates them in one sort and one ``Window`` operator over the calendar's
existing hash partitioning. Completeness gates count frame rows with ``row_number``.

Spark computes a sliding frame anew for every row, so its cost grows with the frame. Long frames
are therefore put together from two running aggregates: each series is cut into blocks as long as
the frame, and a frame is the end of one block and the start of the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "stddev_samp": F.stddev_samp,
}

#: Longer frames are put together from blocks. Up to about this length a sliding frame is the faster way.
LONGEST_SLIDING_FRAME = 180


def series_window(entity: str = "city", date: str = "date") -> WindowSpec:
    return Window.partitionBy(entity).orderBy(date)


def trailing(days: int, entity: str = "city", date: str = "date", skip_current: bool = False) -> WindowSpec:
    """The ``days`` rows ending at the current row, or at the row before it."""
    end = -1 if skip_current else 0
    return series_window(entity, date).rowsBetween(end - days + 1, end)


def rolling(agg: str | Callable[[Column], Column], expr: Column | str, days: int,
            entity: str = "city", date: str = "date") -> Column:
    """``agg(expr)`` over the trailing ``days`` rows, today included, without a gate."""
    fn = AGGREGATES[agg] if isinstance(agg, str) else agg
    value = F.col(expr) if isinstance(expr, str) else expr
    return fn(value).over(trailing(days, entity, date))


def frame_rows(entity: str = "city", date: str = "date") -> Column:
    """Position of the row in its series: the row count of any frame ending at it."""
    return F.row_number().over(series_window(entity, date))


def rolling_aggregate(calendar: DataFrame, measure: str, agg: str, days: int,
                      entity: str = "city", date: str = "date") -> DataFrame:
    """``agg`` of ``measure`` over the last ``days`` calendar rows per entity, no gate.

    ``count`` gives 0 for a frame without values; the other aggregates give null, and
    ``stddev_samp`` needs two values. The cost of frames beyond
    ``LONGEST_SLIDING_FRAME`` rows does not grow with ``days``.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; choose from {sorted(AGGREGATES)}")
    if days > LONGEST_SLIDING_FRAME:
        return _from_blocks(calendar.select(entity, date, F.col(measure).cast("double").alias("_x")), agg, days, entity, date)
    value = rolling(agg, F.col(measure).cast("double"), days, entity, date).cast("double")
    return calendar.select(entity, date, value.alias("value"))


def _from_blocks(rows: DataFrame, agg: str, days: int, entity: str, date: str) -> DataFrame:
    """``agg`` of ``_x`` over trailing frames of ``days`` rows, from running aggregates of blocks of ``days`` rows."""
    series = series_window(entity, date)
    rows = rows.withColumn("_block", F.floor((F.row_number().over(series) - 1) / days))
    block = Window.partitionBy(entity, "_block")
    parts = {"count": ["count"], "avg": ["count", "sum"], "sum": ["count", "sum"], "stddev_samp": ["count", "avg", "var_pop"]}.get(agg, [agg])

    def running(order: Column | str) -> Column:
        frame = block.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.struct(*(getattr(F, part)("_x").over(frame).alias(part) for part in parts))

    rows = rows.withColumns({"_start": running(date), "_end": running(F.desc(date))})
    # The end of the block before, from the frame's first row on; none if the frame is a whole block.
    first, own = F.lag(F.struct("_block", "_end"), days - 1).over(series), F.col("_start")
    rows = rows.withColumn("_before", F.when(first["_block"] < F.col("_block"), first["_end"]))
    before = F.col("_before")
    if agg in ("min", "max"):
        value = (F.least if agg == "min" else F.greatest)(own[agg], before[agg])
        return rows.select(entity, date, value.alias("value"))
    none = F.lit(0.0)
    n1, n2 = own["count"], F.coalesce(before["count"], F.lit(0))
    n = n1 + n2
    if agg == "count":
        value = n.cast("double")
    elif agg == "stddev_samp":
        apart = F.coalesce(F.pow(own["avg"] - before["avg"], F.lit(2.0)) * n1 * n2 / n, none)
        squares = F.coalesce(own["var_pop"] * n1, none) + F.coalesce(before["var_pop"] * n2, none) + apart
        value = F.when(n > 1, F.sqrt(squares / (n - 1)))
    else:
        total = F.coalesce(own["sum"], none) + F.coalesce(before["sum"], none)
        value = F.when(n > 0, total / n if agg == "avg" else total)
    return rows.select(entity, date, value.alias("value"))
