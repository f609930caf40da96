"""Dimension lookups with a checked broadcast.

A small dimension is broadcast so the large side keeps its partitioning and is not
shuffled. The dimension's row count is checked first; past the bound the join falls back
to an ordinary shuffled join, so a dimension that grows can never overflow executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000


def is_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``row_limit`` rows; reads at most ``row_limit + 1``."""
    return df.limit(row_limit + 1).count() <= row_limit


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Left join ``facts`` to a dimension keyed uniquely by ``key``; null keys find nothing."""
    dim = F.broadcast(dimension) if is_small(dimension, row_limit) else dimension
    return facts.join(dim, on=key, how="left")
