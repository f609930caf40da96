"""Streaming queries run to completion over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources import published, tables
from ..streaming import conditions, ingest, refresh


def build_latest_observed_conditions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the newest observed day after streaming every raw-table load."""
    state = published.fresh_state_dir(work_dir(spark), "conditions_stream")
    return conditions.run_conditions_stream(spark, tables.table_path(base_dir, "daily_raw"), state)


def build_streaming_response_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table after streaming every landed response into it."""
    state = published.fresh_state_dir(work_dir(spark), "response_stream")
    return ingest.run_response_ingest(
        spark, tables.table_path(base_dir, "api_responses"), tables.read_daily_raw(spark, base_dir), state
    )


def build_continuous_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city summaries after streaming every landed response, each touched city rebuilt as its answers arrive."""
    state = published.fresh_state_dir(work_dir(spark), "continuous_refresh")
    return refresh.run_refresh(
        spark, tables.table_path(base_dir, "api_responses"), tables.read_daily_raw(spark, base_dir),
        tables.read_condition_codes(spark, base_dir), state,
    )
