"""Vectors in Arrow columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def fixed_point(column: pa.ListArray, scale: int, offset: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors as integers ``floor(scale * c) + offset``, one matrix for each length of vector.

    Yields the rows' places in the column and the matrix. A vector that is null, empty, or holds a
    null, NaN or infinite entry is left out.
    """
    bounds = column.offsets.to_numpy()
    lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(bounds), 0)
    entries = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null becomes NaN
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = entries[bounds[rows, None] + np.arange(length)]
        usable = np.isfinite(matrix).all(1)
        yield rows[usable], np.floor(scale * matrix[usable]).astype(np.int64) + offset
