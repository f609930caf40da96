"""Where a pattern matches in a text, as column expressions.

Patterns are Java's. Matches are the leftmost ones that do not overlap, and positions count code
points from 0. The text is cut at the matches, so a match starts where the cuts before it end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"


def _cut(text: Column, pattern: Column) -> tuple[Column, Column]:
    return F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))


def find_spans(text: Column, pattern: Column, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """``start``, ``end`` (exclusive) and ``value`` of every match that is ``valid``."""
    gaps, values = _cut(text, pattern)
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        spans = F.when(pair["value"].isNotNull() & F.coalesce(valid(pair["value"]), F.lit(False)), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    found = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def replace_spans(text: Column, pattern: Column, tag: Column, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """The text with ``tag`` in place of every match that is ``valid``."""
    gaps, values = _cut(text, pattern)
    pieces = F.zip_with(
        gaps, values, lambda gap, value: F.concat(gap, F.when(value.isNull(), F.lit("")).when(valid(value), tag).otherwise(value))
    )
    return F.when(F.regexp_like(text, pattern), F.array_join(pieces, "")).otherwise(text)
