"""Keep one row per key: the most recently loaded.

The choice is an aggregate, not a window: ``max`` over a struct whose leading fields are
the ordering (``loaded_at``, then ``precipitation_mm``, then ``load_run_id``, nulls lowest)
and whose remaining fields are the rest of the row, so equal orderings still resolve the
same way on every run. Being an aggregate, it is combined map-side before the shuffle on
``(city, date)``: a key written thousands of times, or one city holding a large share of
all rows, reaches the reducers as one partial row per key and map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ORDER = ("loaded_at", "precipitation_mm", "load_run_id")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("city", "date"),
    order: Sequence[str] = DEFAULT_ORDER,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, its nulls kept.

    Rows whose key holds a null are kept as their own group, like any other key value.
    Output columns keep the input order. Applying it twice equals applying it once.
    """
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)]).alias("_latest")
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return picked.select(*[F.col(k) for k in keys], "_latest.*").select(*columns)
