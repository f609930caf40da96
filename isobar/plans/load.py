"""Load jobs: replace ranges in the raw table behind gates and publish atomically."""

from __future__ import annotations

import datetime as dt
import json
import logging
import os
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.instants import instant, latest_instant
from ..operators import ingest as ing
from ..operators import load as ld
from ..operators import quality as q
from ..session import work_dir
from ..sources import published, tables
from ..sources.fetch import RETRY_DELAY_S, Service, fetch_forecasts, recorded_service
from ..sources.months import MonthTable, dated_within, month_of
from .ingest import accepted_rows, latest_good_response_rows, run_batch, run_defaults


def _inputs(spark: SparkSession, base_dir: str, run_id: str | None, loaded_at: dt.datetime | None):
    responses = tables.read_api_responses(spark, base_dir)
    run, stamp = run_defaults(responses, run_id, loaded_at)
    return tables.read_daily_raw(spark, base_dir), run_batch(responses, run, stamp), run, stamp


def build_load_statistics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    raw, batch, _, _ = _inputs(spark, base_dir, run_id, None)
    return ld.load_statistics(raw, batch)


def build_replace_range_load(spark: SparkSession, base_dir: str, run_id: str | None = None,
                             loaded_at: dt.datetime | None = None) -> DataFrame:
    """The raw table after replacing the run's date ranges; only the months of these ranges are written."""
    raw, batch, _, _ = _inputs(spark, base_dir, run_id, loaded_at)
    table = MonthTable.open(raw, published.fresh_state_dir(work_dir(spark), "daily_raw"))
    return _replaced(table, batch, touched_months(batch)).publish().rows()


def build_reconcile_counts(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    raw, batch, _, _ = _inputs(spark, base_dir, run_id, None)
    return ld.reconcile_counts(ld.replace_ranges(raw, batch), batch)


def build_load_run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ld.load_run_audit(tables.read_daily_raw(spark, base_dir))


@dataclass
class LoadOutcome:
    """The table readers see after a load, and why a load was refused."""

    table: DataFrame
    published: bool
    failed_gate: str | None = None
    detail: str = ""


def _refused(stored: DataFrame, gate: str, detail: str) -> LoadOutcome:
    logging.getLogger(__name__).warning("load refused by gate %s: %s", gate, detail)
    return LoadOutcome(stored, False, gate, detail)


def touched_months(batch: DataFrame) -> list[str]:
    """The months that the batch's date ranges reach into."""
    day = F.explode(F.sequence(F.trunc("first_date", "month"), F.trunc("last_date", "month"), F.expr("interval 1 month")))
    days = ld.batch_ranges(batch).select(day.alias("date")).distinct()
    return [r.month for r in days.select(month_of().alias("month")).collect()]


def _replaced(table: MonthTable, batch: DataFrame, months: Collection[str]) -> MonthTable:
    return table.stage(ld.replace_ranges(table.rows(months), batch), months)


def repeated_keys(rows: DataFrame) -> dict[str, int]:
    """How many keys occur more than once, for each month that has such keys."""
    found = q.duplicate_keys(rows.select("city", "date")).groupBy(month_of().alias("month")).count()
    return {r["month"]: r["count"] for r in found.collect()}


def audited_load(stored: DataFrame, batch: DataFrame, table_dir: str, batch_key_check: bool = False) -> LoadOutcome:
    """Replace ranges, then publish only if the batch is non-empty and every gate passes.

    The table in ``table_dir`` starts as ``stored``. A load writes the months that it changes, not yet
    visible to readers; the gates read them there, and passing every gate publishes them. Equal
    dates share a month, so the other months keep the number of repeated keys that an earlier load
    found in them; only a table's first load counts them all. On any failure the table stays as it was.
    """
    table = MonthTable.open(stored, table_dir)
    if batch.isEmpty():
        return _refused(table.rows(), "non_empty_batch", "the batch has no rows")
    if batch_key_check:
        sample = q.first_keys(q.duplicate_keys(batch), ("city", "date"))
        if sample:
            return _refused(table.rows(), "batch_keys", f"repeated batch keys, first: {sample}")
    months = touched_months(batch)
    candidate = _replaced(table, batch, months)
    repeated = table.repeated if table.repeated is not None else repeated_keys(table.rows().where(~dated_within(months)))
    repeated = {m: n for m, n in repeated.items() if m not in months} | repeated_keys(candidate.rows(months))
    if repeated:
        sample = q.first_keys(q.duplicate_keys(candidate.rows(repeated)), ("city", "date"))
        return _refused(table.rows(), "duplicate_keys", f"{sum(repeated.values())} duplicate keys, first: {sample}")
    mismatched = ld.reconcile_counts(candidate.rows(months), batch).where(F.col("expected") != F.col("found"))
    bad = [tuple(r) for r in mismatched.orderBy("city").limit(5).collect()]
    if bad:
        return _refused(table.rows(), "count_reconciliation", f"count mismatch, first: {bad}")
    return LoadOutcome(candidate.counted(repeated).publish().rows(), True)


def build_audited_publish(spark: SparkSession, base_dir: str, run_id: str | None = None,
                          loaded_at: dt.datetime | None = None) -> DataFrame:
    """The raw table after an audited load of the run, or unchanged when a gate fails."""
    raw, batch, _, _ = _inputs(spark, base_dir, run_id, loaded_at)
    return audited_load(raw, batch, published.fresh_state_dir(work_dir(spark), "daily_raw")).table


def _location_problem(locations: DataFrame) -> str:
    problems = ing.location_violations(locations).limit(5).collect()
    return f"location violations, first: {problems}" if problems else ""


def daily_ingest(locations: DataFrame, responses: DataFrame, stored: DataFrame, run_id: str, loaded_at: dt.datetime,
                 table_dir: str) -> LoadOutcome:
    """The whole load job for one run; every gate must pass or nothing changes.

    Gates in order: the location list is valid; every location has a well-formed 200
    response in the run (each city's latest is used); the batch is non-empty without
    repeated keys; after the load the whole table has no repeated key and every replaced
    range holds exactly the batch's rows.
    """
    problem = _location_problem(locations)
    if problem:
        return _refused(MonthTable.open(stored, table_dir).rows(), "validate_locations", problem)
    return _load_answers(locations, responses, stored, run_id, loaded_at, table_dir)


def _load_answers(locations: DataFrame, responses: DataFrame, stored: DataFrame, run_id: str, loaded_at: dt.datetime,
                  table_dir: str) -> LoadOutcome:
    """The load job after the location list was found valid."""
    cities = locations.select("city").distinct()
    asked = responses.where(F.col("run_id") == run_id).join(cities, on="city", how="left_semi")
    answered = ing.decode_responses(asked).where(ing.is_well_formed()).select("city").distinct()
    uncovered = cities.join(answered, on="city", how="left_anti").limit(5).collect()
    if uncovered:
        names = [r.city for r in uncovered]
        return _refused(MonthTable.open(stored, table_dir).rows(), "responses", f"locations without a usable response: {names}")
    batch = accepted_rows(ing.conform_raw(latest_good_response_rows(asked), run_id, loaded_at))
    return audited_load(stored, batch, table_dir, batch_key_check=True)


def build_daily_ingest_run(spark: SparkSession, base_dir: str, run_id: str | None = None,
                           loaded_at: dt.datetime | None = None) -> DataFrame:
    responses = tables.read_api_responses(spark, base_dir)
    run, stamp = run_defaults(responses, run_id, loaded_at)
    outcome = daily_ingest(
        tables.read_locations(spark, base_dir), responses, tables.read_daily_raw(spark, base_dir),
        run, stamp, published.fresh_state_dir(work_dir(spark), "daily_raw"),
    )
    return outcome.table


# -- from requests to the loaded table ------------------------------------------------------

def fetch_to_load(locations: DataFrame, service: Service, stored: DataFrame, run_id: str, state_dir: str,
                  loaded_at: dt.datetime | None = None, retry_delay_s: float = RETRY_DELAY_S) -> LoadOutcome:
    """Ask the service for every location and load the answers all together or not at all.

    An invalid location list stops the job before any request. The answers of the run and the raw
    table (``stored`` at first) are kept below ``state_dir``; a restarted job repeats no finished
    round of requests. ``loaded_at`` is the newest answer's time by default.
    """
    table_dir = os.path.join(state_dir, "daily_raw")
    problem = _location_problem(locations)
    if problem:
        return _refused(MonthTable.open(stored, table_dir).rows(), "validate_locations", problem)
    answers = fetch_forecasts(ing.build_requests(locations), run_id, service, answers_dir(state_dir, run_id), retry_delay_s=retry_delay_s)
    return _load_answers(locations, answers, stored, run_id, loaded_at or latest_instant(answers, "requested_at"), table_dir)


def answers_dir(state_dir: str, run_id: str) -> str:
    """Where a run's requests and answers are kept."""
    return os.path.join(state_dir, "runs", run_id.replace("/", "_").replace(":", "_"), "answers")


def fetch_to_load_report(locations: DataFrame, answers: DataFrame, stored: DataFrame, run_id: str) -> DataFrame:
    """What became of each location's requests: attempts, last status, and days decoded, rejected, loaded and replaced."""
    asked = answers.groupBy("city").agg(
        F.max("attempt").cast("long").alias("attempts"), F.max_by("http_status", "attempt").alias("last_status")
    )
    work_dir(stored.sparkSession)
    conformed = ing.conform_raw(latest_good_response_rows(answers), run_id, F.current_timestamp()).checkpoint(eager=True)
    reason = F.min(F.array_position(F.array(*map(F.lit, ing.REJECT_REASONS)), F.col("reject_reason")))
    days = conformed.groupBy("city").agg(
        F.count(F.lit(1)).alias("decoded_days"), F.count_if("is_forecast").alias("forecast_days"),
        F.count("reject_reason").alias("quarantined_days"), reason.cast("int").alias("_reason"),
    )
    replaced = ld.load_statistics(stored, ing.accepted(conformed)).select("city", F.col("deleted_rows").alias("replaced_rows"))
    found = locations.select("city").join(asked, "city", "left").join(days, "city", "left").join(replaced, "city", "left")

    def number(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast("long"))

    return found.select(
        "city", number("attempts").alias("attempts"), "last_status",
        *(number(c).alias(c) for c in ("decoded_days", "forecast_days", "quarantined_days")),
        F.get(F.array(*map(F.lit, ing.REJECT_REASONS)), F.col("_reason") - 1).alias("reject_reason"),
        (number("decoded_days") - number("quarantined_days")).alias("loaded_days"), number("replaced_rows").alias("replaced_rows"),
    )


def pilot_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The pilot deployment's locations, its raw table, and the recorded answers of its service."""
    return (
        tables.read_locations(spark, base_dir, "pilot_locations"), tables.read_daily_raw(spark, base_dir, "pilot_daily"),
        tables.read_table(spark, base_dir, "service_answers"),
    )


def build_fetch_to_load_run(spark: SparkSession, base_dir: str, run_id: str = "fetch_to_load",
                            loaded_at: dt.datetime | None = None) -> DataFrame:
    """The pilot's raw table after asking its recorded service for every location and loading the answers."""
    locations, stored, recorded = pilot_tables(spark, base_dir)
    state = published.fresh_state_dir(work_dir(spark), "fetch_to_load")
    stamp = loaded_at or latest_instant(recorded, "answered_at")
    return fetch_to_load(locations, recorded_service(recorded), stored, run_id, state, stamp, retry_delay_s=0).table


def build_fetch_to_load_report(spark: SparkSession, base_dir: str, run_id: str = "fetch_to_load") -> DataFrame:
    """The operator's report on asking the pilot's recorded service, one row for each location."""
    locations, stored, recorded = pilot_tables(spark, base_dir)
    folder = answers_dir(published.fresh_state_dir(work_dir(spark), "fetch_to_load"), run_id)
    answers = fetch_forecasts(ing.build_requests(locations), run_id, recorded_service(recorded), folder, retry_delay_s=0)
    return fetch_to_load_report(locations, answers, stored, run_id)


# -- backfill ------------------------------------------------------------------------------

def landed_runs(responses: DataFrame) -> list[tuple[str, dt.datetime]]:
    """``(run_id, last request)`` of every landed run, oldest first (one row per run)."""
    runs = responses.groupBy("run_id").agg(
        F.min("requested_at").alias("first_at"), F.max(F.unix_micros("requested_at")).alias("last_at")
    )
    return [(r.run_id, instant(r.last_at)) for r in runs.orderBy("first_at", "run_id").collect()]


def _read_progress(spark: SparkSession, progress_dir: str) -> list[str]:
    current = published.read_current(spark, progress_dir)
    if current is None:
        return []
    return json.loads(current.first()["applied"])


def replay_runs(spark: SparkSession, responses: DataFrame, stored: DataFrame, state_dir: str,
                runs_per_write: int = 30) -> DataFrame:
    """Apply every landed run in order as range replacements, without gates.

    Runs are applied in groups of ``runs_per_write``: each group is computed in one pass
    (equal to applying its runs one by one) and written as a new table version, and the list
    of applied runs is recorded with it. A restart resumes after the last recorded group, and
    the lineage never spans more than one group.
    """
    table_dir = os.path.join(state_dir, "table")
    progress_dir = os.path.join(state_dir, "progress")
    applied = _read_progress(spark, progress_dir)
    current = published.read_current(spark, table_dir) if applied else None
    table = current if current is not None else stored.select(*schemas.RAW_COLUMNS)
    pending = [(i, run, last) for i, (run, last) in enumerate(landed_runs(responses)) if run not in applied]
    for start in range(0, len(pending), runs_per_write):
        group = pending[start:start + runs_per_write]
        runs = F.broadcast(spark.createDataFrame(group, "_rank int, run_id string, last_at timestamp"))
        rows = latest_good_response_rows(responses.join(runs.select("run_id"), on="run_id", how="left_semi"))
        batches = accepted_rows(ing.conform_raw(rows.join(runs, on="run_id"), F.col("run_id"), F.col("last_at")))
        ranked = batches.join(runs.select("_rank", F.col("run_id").alias("load_run_id")), on="load_run_id")
        version = published.publish(ld.replace_in_order(table, ranked, "_rank", "_rank"), table_dir)
        table = spark.read.parquet(version)
        applied.extend(run_id for _, run_id, _ in group)
        marker = spark.createDataFrame([(json.dumps(applied),)], "applied string")
        published.publish(marker.coalesce(1), progress_dir)
    return table


def build_replay_landed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    state = published.fresh_state_dir(work_dir(spark), "replay")
    return replay_runs(
        spark, tables.read_api_responses(spark, base_dir), tables.read_daily_raw(spark, base_dir), state
    )
