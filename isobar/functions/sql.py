"""Helpers for writing the reference SQL that tests run on DuckDB.

Each query's reference SQL states what the query returns in plain SQL over tables
registered under their own names. The helpers keep rounding identical to
``round_half_away`` so the two engines agree to the bit.
"""

from __future__ import annotations

from .columns import HALF_NUDGE


def round2(expr: str) -> str:
    """SQL for rounding ``expr`` to 2 decimals, halves away from zero."""
    up = f"(floor(abs({expr}) * 100.0 + {0.5 + HALF_NUDGE!r}) / 100.0)"
    return f"(CASE WHEN ({expr}) < 0 THEN -{up} ELSE {up} END + 0.0)"
