"""Ingest queries: locations, requests, landed responses and their decoded rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.instants import latest_instant
from ..operators import ingest as ing
from ..operators.dedup import latest_per_key
from ..session import fresh_path, work_dir
from ..sources import tables


def build_validate_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the configured location list."""
    return ing.location_violations(tables.read_locations(spark, base_dir))


def build_build_requests(spark: SparkSession, base_dir: str, past_days: int = ing.DEFAULT_PAST_DAYS,
                         forecast_days: int = ing.DEFAULT_FORECAST_DAYS) -> DataFrame:
    """One forecast request per configured location."""
    return ing.build_requests(tables.read_locations(spark, base_dir), past_days, forecast_days)


def build_decode_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded fields and arrays of every landed 200 response."""
    return ing.decode_responses(tables.read_api_responses(spark, base_dir)).drop("requested_at")


def build_check_payload_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing or misaligned daily arrays of successful responses."""
    return ing.payload_shape_violations(ing.decode_responses(tables.read_api_responses(spark, base_dir)))


def build_responses_to_rows(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Typed daily rows of every well-formed response (of one run, or of all runs)."""
    return ing.responses_to_rows(ing.decode_responses(tables.read_api_responses(spark, base_dir)), run_id)


def build_failed_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.failed_fetches(tables.read_api_responses(spark, base_dir))


def build_run_fetch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.fetch_summary(tables.read_api_responses(spark, base_dir))


def run_defaults(responses: DataFrame, run_id: str | None, loaded_at: dt.datetime | None) -> tuple[str, dt.datetime]:
    """Resolve a run (default: the greatest run id) and a load time (default: its last request)."""
    run = run_id if run_id is not None else ing.latest_run_id(responses)
    if loaded_at is None:
        loaded_at = latest_instant(responses.where(F.col("run_id") == run), "requested_at")
    return run, loaded_at


def run_batch(responses: DataFrame, run_id: str, loaded_at: dt.datetime) -> DataFrame:
    """The run's typed rows in the raw schema, stamped with the run id and load time.

    The batch is decoded once and checkpointed to the shared work folder: the load reads
    it several times (ranges, gates, the insert) and must not re-parse the bodies each time.
    """
    work_dir(responses.sparkSession)
    rows = ing.responses_to_rows(ing.decode_responses(responses), run_id, keep_response_id=False)
    return accepted_rows(ing.conform_raw(rows, run_id, loaded_at))


def accepted_rows(conformed: DataFrame) -> DataFrame:
    """The loadable rows of a conformed batch; the others go to a fresh quarantine folder."""
    work_dir(conformed.sparkSession)
    conformed = conformed.checkpoint(eager=True)
    ing.rejected(conformed).write.parquet(fresh_path(conformed.sparkSession, "quarantine"))
    return conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def latest_good_response_rows(responses: DataFrame) -> DataFrame:
    """Rows, with their ``run_id``, of the latest well-formed 200 response of each run and city."""
    good = ing.decode_responses(responses).where(ing.is_well_formed())
    latest = latest_per_key(good, keys=("run_id", "city"), order=("requested_at", "response_id"))
    return ing.responses_to_rows(latest, keep_response_id=False, carry=("run_id",))


def build_conform_raw(spark: SparkSession, base_dir: str, run_id: str | None = None,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """A run's rows in the raw schema with lineage and a rejection reason."""
    responses = tables.read_api_responses(spark, base_dir)
    run, stamp = run_defaults(responses, run_id, loaded_at)
    rows = ing.responses_to_rows(ing.decode_responses(responses), run, keep_response_id=False)
    return ing.conform_raw(rows, run, stamp)
