"""Whole jobs: the modelling refresh and the scheduled daily refresh.

Each job records what it did as a small step report (one row per step). Tables are
published as new versions, so a failed step never leaves a half-written table behind, and
completed steps are marked per run so a restarted job skips them instead of repeating
them. History capture runs only after every data test passes; the rebuilt tables stay
visible either way.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..functions.instants import latest_instant
from ..operators import calendar as cal
from ..operators import metrics as met
from ..operators import summary as summ
from ..operators.staging import stage_daily
from ..session import work_dir
from ..sources import published, tables
from ..sources.fetch import RETRY_DELAY_S, Service, recorded_service
from ..sources.months import MonthTable
from ..sources.versions import VersionTable
from .checks import ModelSet, suite_report
from .history import capture_history, next_capture_time
from .ingest import run_defaults
from .load import LoadOutcome, daily_ingest, fetch_to_load, pilot_tables
from .models import staging_from_raw

REPORT_SCHEMA = "step string, status string, detail string"


def _done(spark: SparkSession, marker_dir: str) -> bool:
    return bool(published.complete_versions(spark, marker_dir))


def _mark(spark: SparkSession, marker_dir: str, detail: str) -> None:
    published.publish(spark.createDataFrame([(detail,)], "detail string").coalesce(1), marker_dir)


def refresh_models(spark: SparkSession, raw: DataFrame, codes: DataFrame, versions: DataFrame,
                   out_dir: str, as_of: dt.datetime, capture_at: dt.datetime) -> list[tuple[str, str, str]]:
    """Rebuild staging, metrics and summary, test them, then capture the history.

    Staging is registered as the temporary view ``staging_daily`` (over a checkpoint, so the
    metrics and the checks do not deduplicate the raw table again); metrics and summary are
    written in full as new table versions and the checks read those written tables.
    """
    steps = []
    codes_version = published.publish(codes, os.path.join(out_dir, "condition_codes"))
    codes = spark.read.parquet(codes_version)
    steps.append(("condition_codes", "published", codes_version))
    work_dir(spark)
    staged = staging_from_raw(raw).checkpoint(eager=True)
    staged.createOrReplaceTempView("staging_daily")
    steps.append(("staging_daily", "view", "staging_daily"))
    metrics_version = published.publish(
        met.daily_metrics(cal.calendar_gap_fill(staged), codes), os.path.join(out_dir, "daily_metrics")
    )
    metrics = spark.read.parquet(metrics_version)
    steps.append(("daily_metrics", "published", metrics_version))
    summary_version = published.publish(summ.city_summary(metrics, as_of), os.path.join(out_dir, "city_summary"))
    summary = spark.read.parquet(summary_version)
    steps.append(("city_summary", "published", summary_version))
    suite = suite_report(ModelSet(raw, staged, metrics, summary, codes))
    results = suite.collect()
    failed = [r.check_name for r in results if not r.passed]
    steps.append(("check_suite", "passed" if not failed else "failed", ", ".join(failed) or "22 of 22"))
    if failed:
        steps.append(("daily_versions", "skipped", "data tests failed"))
        return steps
    history_dir = os.path.join(out_dir, "daily_versions")
    captured = capture_history(versions, staged, capture_at, history_dir)
    steps.append(("daily_versions", "captured", str(captured.count())))
    return steps


def build_model_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the modelling job over the tables and return its step report."""
    raw = tables.read_daily_raw(spark, base_dir)
    versions = tables.read_daily_versions(spark, base_dir)
    as_of = latest_instant(raw, "loaded_at")
    out = published.fresh_state_dir(work_dir(spark), "models")
    steps = refresh_models(
        spark, raw, tables.read_condition_codes(spark, base_dir), versions, out, as_of, next_capture_time(versions)
    )
    return spark.createDataFrame(steps, REPORT_SCHEMA)


def load_then_model(spark: SparkSession, run: str, load: Callable[[], LoadOutcome], stored: DataFrame, codes: DataFrame,
                    versions: DataFrame, state_dir: str, as_of: dt.datetime, capture_at: dt.datetime) -> list[tuple[str, str, str]]:
    """A load, then the modelling job if the load succeeded; restartable for each run.

    ``load`` keeps the raw table in ``state_dir/daily_raw``. Each finished stage leaves a marker
    below ``state_dir/runs/<run>``; a restart skips marked stages and reads the tables that they
    published, so a run is never loaded or versioned twice.
    """
    run_dir = os.path.join(state_dir, "runs", run.replace("/", "_").replace(":", "_"))
    steps = []
    if _done(spark, os.path.join(run_dir, "load")):
        steps.append(("daily_ingest_run", "already_done", run))
    else:
        outcome = load()
        if not outcome.published:
            steps.append(("daily_ingest_run", f"failed:{outcome.failed_gate}", outcome.detail))
            return steps
        _mark(spark, os.path.join(run_dir, "load"), run)
        steps.append(("daily_ingest_run", "published", run))
    if _done(spark, os.path.join(run_dir, "models")):
        steps.append(("model_refresh_run", "already_done", run))
        return steps
    raw = MonthTable.open(stored, os.path.join(state_dir, "daily_raw")).rows()
    model_steps = refresh_models(spark, raw, codes, versions, os.path.join(state_dir, "models"), as_of, capture_at)
    steps.extend(model_steps)
    if all(status != "failed" for _, status, _ in model_steps):
        _mark(spark, os.path.join(run_dir, "models"), run)
    return steps


def daily_refresh(spark: SparkSession, base_dir: str, state_dir: str, run_id: str | None = None,
                  loaded_at: dt.datetime | None = None) -> list[tuple[str, str, str]]:
    """Load a landed run, then rebuild, test and capture the models."""
    responses = tables.read_api_responses(spark, base_dir)
    run, stamp = run_defaults(responses, run_id, loaded_at)
    stored, locations = tables.read_daily_raw_or_empty(spark, base_dir), tables.read_locations(spark, base_dir)
    versions = tables.read_daily_versions(spark, base_dir)
    current = VersionTable.open(versions, os.path.join(state_dir, "models", "daily_versions")).rows()
    newest, at = latest_instant(current, "valid_from"), stamp.astimezone(dt.timezone.utc)
    return load_then_model(
        spark, run, lambda: daily_ingest(locations, responses, stored, run, stamp, os.path.join(state_dir, "daily_raw")),
        stored, tables.read_condition_codes(spark, base_dir), versions, state_dir, at,
        at if newest is None or at > newest else newest + dt.timedelta(seconds=1),
    )


def full_cycle(spark: SparkSession, locations: DataFrame, service: Service, stored: DataFrame, codes: DataFrame,
               versions: DataFrame, state_dir: str, run_id: str, loaded_at: dt.datetime, capture_at: dt.datetime,
               retry_delay_s: float = RETRY_DELAY_S) -> list[tuple[str, str, str]]:
    """The whole scheduled day: fetch, load, rebuild the models, test them, capture the version history.

    All state lies below ``state_dir``. A restart with the same run goes on after the last finished
    round of requests, load or capture.
    """
    return load_then_model(
        spark, run_id, lambda: fetch_to_load(locations, service, stored, run_id, state_dir, loaded_at, retry_delay_s),
        stored, codes, versions, state_dir, loaded_at, capture_at,
    )


def build_full_daily_cycle(spark: SparkSession, base_dir: str, loaded_at: dt.datetime | None = None,
                           first_capture: dt.datetime | None = None, capture_at: dt.datetime | None = None,
                           state_dir: str | None = None) -> DataFrame:
    """The pilot's version history after one scheduled day, which starts from a first capture of its raw table."""
    locations, stored, recorded = pilot_tables(spark, base_dir)
    stamp = loaded_at or latest_instant(recorded, "answered_at")
    state = state_dir or published.fresh_state_dir(work_dir(spark), "full_cycle")
    history_dir = os.path.join(state, "models", "daily_versions")
    none = spark.createDataFrame([], schemas.VERSIONS)
    if VersionTable.open(none, history_dir).current is None:
        capture_history(none, stage_daily(stored), first_capture or stamp - dt.timedelta(days=1), history_dir)
    full_cycle(
        spark, locations, recorded_service(recorded), stored, tables.read_condition_codes(spark, base_dir), none, state,
        "full_cycle", stamp, capture_at or stamp + dt.timedelta(hours=1), retry_delay_s=0,
    )
    return VersionTable.open(none, history_dir).rows()


def build_daily_refresh_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the scheduled refresh for the newest landed run and return its step report."""
    state = published.fresh_state_dir(work_dir(spark), "daily_refresh")
    return spark.createDataFrame(daily_refresh(spark, base_dir, state), REPORT_SCHEMA)
