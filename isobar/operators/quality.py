"""Data-quality checks.

Every check returns a DataFrame of violations (or of per-test counts), so it runs on the
executors at any size; a gate then reads only a bounded summary on the driver. A
predicate that evaluates to null is not a violation, as in a SQL ``WHERE`` clause.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """Raised by a gate; the message names the failing tests."""


def null_counts(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(model, column_name, failing_rows)`` for each column, in one pass over ``df``."""
    counts = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(c).alias("column_name"),
            F.count_if(F.col(c).isNull()).alias("failing_rows"),
        )
        for c in columns
    ]
    return df.agg(F.array(*counts).alias("_t")).select(F.inline("_t"))


def repeated_values(model: str, df: DataFrame, column: str) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for each non-null value on several rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
    )


def temperature_order_violations(staged: DataFrame) -> DataFrame:
    """Staged days whose minimum is above their maximum."""
    return staged.where(F.col("temp_min_c") > F.col("temp_max_c")).select(
        "weather_key", "temp_min_c", "temp_max_c"
    )


def rainfall_violations(metrics: DataFrame) -> DataFrame:
    """Negative daily or 7-day rainfall, or a 30-day total below the 7-day total."""
    p, p7, p30 = F.col("precipitation_mm"), F.col("precip_rolling_7d_mm"), F.col("precip_rolling_30d_mm")
    return metrics.where((p < 0) | (p7 < 0) | (p30 < p7)).select(
        "weather_key", "precipitation_mm", "precip_rolling_7d_mm", "precip_rolling_30d_mm"
    )


def dry_spell_violations(metrics: DataFrame) -> DataFrame:
    """Wet days with a non-zero spell, or dry days with a spell below 1."""
    wet, spell = F.col("is_wet_day"), F.col("dry_spell_length_days")
    return metrics.where((wet & (spell != 0)) | (~wet & (spell < 1))).select(
        "weather_key", "is_wet_day", "dry_spell_length_days"
    )


def coverage_violations(metrics: DataFrame, summary: DataFrame) -> DataFrame:
    """Cities of the metrics without a summary row."""
    cities = metrics.select("city").distinct()
    return cities.join(summary.select("city"), on="city", how="left_anti")


def open_version_violations(versions: DataFrame) -> DataFrame:
    """History keys whose number of open versions is not exactly one."""
    return (
        versions.groupBy("weather_key")
        .agg(F.count_if(F.col("valid_to").isNull()).alias("open_versions"))
        .where(F.col("open_versions") != 1)
    )


def duplicate_keys(raw: DataFrame, keys: Sequence[str] = ("city", "date")) -> DataFrame:
    """Every key on more than one row, exact repeats included, with its row count."""
    return (
        raw.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def first_keys(violations: DataFrame, keys: Sequence[str], n: int = 5) -> list[tuple]:
    """The first ``n`` violating keys in key order, for a failure message."""
    return [tuple(r) for r in violations.select(*keys).orderBy(*keys).limit(n).collect()]


def require_no_duplicate_keys(raw: DataFrame, keys: Sequence[str] = ("city", "date")) -> None:
    sample = first_keys(duplicate_keys(raw, keys), keys)
    if sample:
        raise CheckFailed(f"duplicate keys in the raw table, first {len(sample)}: {sample}")


def count_rows(name: str, violations: DataFrame) -> DataFrame:
    """One row ``(check_name, failures)`` counting a violation frame's rows."""
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), "failures"
    )


def as_suite_row(check_name: Column, failures: Column) -> list[Column]:
    return [check_name.alias("check_name"), failures.alias("failures"), (failures == 0).alias("passed")]


def require_passed(suite: DataFrame) -> list[tuple[str, int]]:
    """Raise ``CheckFailed`` naming every failed test; returns all ``(name, failures)``."""
    rows = [(r["check_name"], r["failures"]) for r in suite.collect()]
    failed = [f"{name} ({n})" for name, n in rows if n]
    if failed:
        raise CheckFailed("data tests failed: " + ", ".join(failed))
    return rows
