"""The data-test suite over raw, staging, metrics, summary and the code dimension.

The suite is one DataFrame of 22 rows: fourteen not-null tests, four uniqueness tests and
four rule tests. Its plan reads the raw table once per distinct subtree; Spark reuses the
shared shuffles (deduplication, the city partitioning) across branches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calendar as cal
from ..operators import metrics as met
from ..operators import quality as q
from ..operators import summary as summ
from ..session import work_dir
from ..sources import tables
from ..operators.staging import stage_daily
from .models import newest_load_time, staging_from_raw

NOT_NULL_TESTS = (
    ("daily_raw", ("city", "date", "is_forecast")),
    ("staging_daily", ("weather_key", "city", "date")),
    ("daily_metrics", ("weather_key", "city", "date", "is_forecast", "is_missing_day")),
    ("city_summary", ("city", "last_observed_date")),
    ("condition_codes", ("weather_code",)),
)

UNIQUE_TESTS = (
    ("staging_daily", "weather_key"),
    ("daily_metrics", "weather_key"),
    ("city_summary", "city"),
    ("condition_codes", "weather_code"),
)


@dataclass
class ModelSet:
    """The tables a check suite reads, as DataFrames."""

    daily_raw: DataFrame
    staging_daily: DataFrame
    daily_metrics: DataFrame
    city_summary: DataFrame
    condition_codes: DataFrame

    def frame(self, name: str) -> DataFrame:
        return getattr(self, name)


def models_from_raw(raw: DataFrame, codes: DataFrame, as_of: dt.datetime | None = None) -> ModelSet:
    staged = staging_from_raw(raw)
    metrics = met.daily_metrics(cal.calendar_gap_fill(staged), codes)
    return ModelSet(raw, staged, metrics, summ.city_summary(metrics, as_of), codes)


def unwritten_models(spark: SparkSession, base_dir: str) -> ModelSet:
    """The models as plans only, for a single test that needs few of their columns."""
    return models_from_raw(tables.read_daily_raw(spark, base_dir), tables.read_condition_codes(spark, base_dir))


def load_models(spark: SparkSession, base_dir: str) -> ModelSet:
    """The models built from the tables and materialised once.

    Staging and metrics are checkpointed to the shared work folder (as the modelling job
    writes them as tables), so the checks scan finished tables instead of recomputing the
    models once per test; the summary is one small aggregate over the finished metrics.
    """
    work_dir(spark)
    raw = tables.read_daily_raw(spark, base_dir)
    codes = tables.read_condition_codes(spark, base_dir)
    staged = staging_from_raw(raw).checkpoint(eager=True)
    metrics = met.daily_metrics(cal.calendar_gap_fill(staged), codes).checkpoint(eager=True)
    summary = summ.city_summary(metrics, newest_load_time(spark, base_dir))
    return ModelSet(raw, staged, metrics, summary, codes)


def not_null_report(models: ModelSet) -> DataFrame:
    parts = [q.null_counts(m, models.frame(m), cols) for m, cols in NOT_NULL_TESTS]
    return reduce(DataFrame.unionByName, parts)


def unique_report(models: ModelSet) -> DataFrame:
    parts = [q.repeated_values(m, models.frame(m), c) for m, c in UNIQUE_TESTS]
    return reduce(DataFrame.unionByName, parts)


def _counts(df: DataFrame, tests: list[tuple[str, F.Column]]) -> DataFrame:
    """``(check_name, failures)`` for several row-level tests in one pass over ``df``."""
    packed = [F.struct(F.lit(name).alias("check_name"), F.count_if(cond).alias("failures")) for name, cond in tests]
    return df.agg(F.array(*packed).alias("_t")).select(F.inline("_t"))


def suite_report(models: ModelSet) -> DataFrame:
    """All 22 tests as ``(check_name, failures, passed)``, always 22 rows.

    Row-level tests (not-null and the rule checks) are counted together in one pass per
    model; each uniqueness test is one grouping; coverage is one anti join.
    """
    rules = {
        "staging_daily": [("temp_min_not_above_max", F.col("temp_min_c") > F.col("temp_max_c"))],
        "daily_metrics": [
            ("rainfall_consistent",
             (F.col("precipitation_mm") < 0) | (F.col("precip_rolling_7d_mm") < 0)
             | (F.col("precip_rolling_30d_mm") < F.col("precip_rolling_7d_mm"))),
            ("dry_spell_consistent",
             (F.col("is_wet_day") & (F.col("dry_spell_length_days") != 0))
             | (~F.col("is_wet_day") & (F.col("dry_spell_length_days") < 1))),
        ],
    }
    per_model = []
    for model, columns in NOT_NULL_TESTS:
        tests = [(f"not_null:{model}.{c}", F.col(c).isNull()) for c in columns]
        per_model.append(_counts(models.frame(model), tests + rules.get(model, [])))
    unique = [
        q.count_rows(f"unique:{m}.{c}", q.repeated_values(m, models.frame(m), c)) for m, c in UNIQUE_TESTS
    ]
    coverage = q.count_rows(
        "every_city_summarized", q.coverage_violations(models.daily_metrics, models.city_summary)
    )
    report = reduce(DataFrame.unionByName, [*per_model, *unique, coverage])
    return report.select(*q.as_suite_row(F.col("check_name"), F.col("failures")))


def build_check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen not-null tests with their failing-row counts."""
    return not_null_report(unwritten_models(spark, base_dir))


def build_check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value repeated in a column that the four uniqueness tests cover."""
    return unique_report(unwritten_models(spark, base_dir))


def build_check_temperature_order(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = stage_daily(tables.read_daily_raw(spark, base_dir), columns=("weather_key", "temp_min_c", "temp_max_c"))
    return q.temperature_order_violations(staged)


def build_check_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.rainfall_violations(unwritten_models(spark, base_dir).daily_metrics)


def build_check_dry_spell(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.dry_spell_violations(unwritten_models(spark, base_dir).daily_metrics)


def build_check_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    models = unwritten_models(spark, base_dir)
    return q.coverage_violations(models.daily_metrics, models.city_summary)


def build_check_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 22 data tests in one result."""
    return suite_report(load_models(spark, base_dir))


def build_check_open_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.open_version_violations(tables.read_daily_versions(spark, base_dir))


def build_check_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.duplicate_keys(tables.read_daily_raw(spark, base_dir))
