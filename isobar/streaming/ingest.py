"""Continuous ingest: landed responses applied to the raw table as they arrive.

Each micro-batch decodes its responses and appends the day rows of every well-formed 200
response to a log; malformed responses go to a quarantine. The current table is the initial
one with all logged responses applied as range replacements in ``requested_at`` order, and is
computed when it is read. So the order holds whatever micro-batch a response came in, and no
micro-batch rewrites the table.

The log is folded into the table from time to time, so that reading does not grow with its age.
A fold writes only the months that the logged responses reach. It keeps, for every covered day, the
order of the newest response, so that an older one that arrives after the fold still loses.

Every attempt of a micro-batch writes to its own folders. A batch that is replayed after a stop
leaves several attempts, of which readers take one finished one.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import ingest as ing
from ..operators.load import RANGE_BROADCAST_LIMIT, covered_days
from ..operators.lookup import is_small
from ..session import work_dir
from ..sources import published
from ..sources.months import MonthTable, month_of
from .sources import read_stream

_ORDER = "struct<requested_at: timestamp, response_id: bigint>"


def _attempts(spark: SparkSession, folder: str, after: str | None = None) -> dict[str, str]:
    """One finished attempt of every micro-batch (of those after one of them), in order."""
    by_batch = {path.rsplit("/", 1)[1].split("-")[1]: path for path in published.complete_children(spark, folder)}
    return {batch: by_batch[batch] for batch in sorted(by_batch) if after is None or batch > after}


def decode_batch(responses: DataFrame, accepted_only: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The day rows to load with their order, the rows that ``conform_raw`` rejects, and the malformed responses.

    Rejected rows are loaded too unless ``accepted_only`` is set.
    """
    work_dir(responses.sparkSession)
    decoded = ing.decode_responses(responses).withColumn("_ok", ing.is_well_formed()).checkpoint(eager=True)
    malformed = responses.join(decoded.where(~F.col("_ok")).select("response_id"), on="response_id", how="left_semi")
    good = decoded.where(F.col("_ok")).drop("_ok")
    rows = ing.responses_to_rows(good, carry=("run_id", "requested_at"))
    rows = ing.conform_raw(rows, F.col("run_id"), F.col("requested_at"), carry=("response_id",))
    rows = rows.withColumn("_order", F.struct(F.col("loaded_at").alias("requested_at"), "response_id"))
    loaded = rows.where(F.col("reject_reason").isNull()) if accepted_only else rows
    return loaded.drop("reject_reason"), ing.rejected(rows), malformed


def log_batch(batch: DataFrame, batch_id: int, state_dir: str, accepted_only: bool = False) -> str:
    """Append a micro-batch's rows to the log and its malformed and rejected parts to the quarantine; returns the rows' folder."""
    attempt = published.unique_name(f"batch-{batch_id:012d}")
    rows, rejected, malformed = decode_batch(batch, accepted_only)
    malformed.write.mode("errorifexists").parquet(os.path.join(state_dir, "quarantine", attempt))
    if accepted_only:
        rejected.write.mode("errorifexists").parquet(os.path.join(state_dir, "rejected", attempt))
    path = os.path.join(state_dir, "rows", attempt)
    rows.write.mode("errorifexists").parquet(path)
    return path


def start_response_ingest(spark: SparkSession, responses_path: str, state_dir: str, files_per_trigger: int = 1000,
                          accepted_only: bool = False):
    """Start the ingest stream over landed responses; returns the running query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, batch_id, state_dir, accepted_only)

    stream = read_stream(spark, responses_path, schemas.API_RESPONSES, files_per_trigger)
    return (
        stream.writeStream.option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(write)
        .start()
    )


# -- the table and its log -------------------------------------------------------------------

def _folded(initial: DataFrame, state_dir: str) -> MonthTable:
    """The table up to the last fold. ``_covers`` marks rows that only hold the newest order of a covered day."""
    rows = initial.select(*schemas.RAW_COLUMNS, F.lit(None).cast(_ORDER).alias("_order"), F.lit(False).alias("_covers"))
    return MonthTable.open(rows, os.path.join(state_dir, "folded"))


def _log(spark: SparkSession, state_dir: str, after: str | None) -> tuple[DataFrame | None, str | None]:
    """The logged rows after a batch, and the last batch among them."""
    found = _attempts(spark, os.path.join(state_dir, "rows"), after)
    return (spark.read.parquet(*found.values()), max(found)) if found else (None, None)


def _apply(base: DataFrame, log: DataFrame, limit: int = RANGE_BROADCAST_LIMIT) -> DataFrame:
    """``base`` (as of ``_folded``) after the logged responses, each of which replaces the days of its range."""
    days = covered_days(log, "response_id", "_order")
    if is_small(days, limit):
        days = F.broadcast(days)
    newest = F.col("_later").isNull() | (F.col("_order") >= F.col("_later"))
    columns = base.columns
    kept = base.join(days, ["city", "date"], "left").where(newest).select(*columns)
    marks = days.select("city", "date", F.col("_later").alias("_order"), F.lit(True).alias("_covers"))
    rows = log.select(*schemas.RAW_COLUMNS, "_order", F.lit(False).alias("_covers"))
    rows = rows.join(days, ["city", "date"], "left").where(newest).select(*columns)
    settled = base.where("_covers").join(days, ["city", "date"], "left_semi").select("city", "date", F.col("_order").alias("_settled"))
    wins = F.col("_settled").isNull() | (F.col("_order") > F.col("_settled")) | ((F.col("_order") == F.col("_settled")) & ~F.col("_covers"))
    added = rows.unionByName(marks, allowMissingColumns=True).join(settled, ["city", "date"], "left").where(wins)
    return kept.unionByName(added.select(*columns))


def fold_log(spark: SparkSession, initial: DataFrame, state_dir: str) -> bool:
    """Write the logged responses into the table, month by month; False if there was nothing new.

    What readers see stays the same. The new months and the last folded batch are published together,
    so a stopped fold leaves nothing behind that counts. Only the log of a stream that loads accepted
    rows alone can be folded, as rows without a date belong to no month.
    """
    table = _folded(initial, state_dir)
    log, last = _log(spark, state_dir, table.through)
    if log is None:
        return False
    if not log.where(F.col("date").isNull()).isEmpty():
        raise ValueError("the log holds rows without a date; start the stream with accepted_only")
    reached = covered_days(log, "response_id", "_order").select(month_of().alias("month")).distinct()
    months = [r.month for r in reached.collect()]
    if months:
        table = table.stage(_apply(table.rows(months), log), months)
    replace(table, through=last).publish()
    return True


def read_ingested(spark: SparkSession, initial: DataFrame, state_dir: str) -> DataFrame:
    """The raw table: ``initial`` after every response that was logged so far."""
    table = _folded(initial, state_dir)
    log, _ = _log(spark, state_dir, table.through)
    rows = table.rows() if log is None else _apply(table.rows(), log)
    return rows.where(~F.col("_covers")).select(*schemas.RAW_COLUMNS)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The malformed 200 responses so far."""
    attempts = _attempts(spark, os.path.join(state_dir, "quarantine")).values()
    return spark.read.schema(schemas.API_RESPONSES).parquet(*attempts) if attempts else spark.createDataFrame([], schemas.API_RESPONSES)


def run_to_end(query) -> None:
    """Process everything that is available, then stop the stream."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_response_ingest(spark: SparkSession, responses_path: str, initial: DataFrame, state_dir: str,
                        files_per_trigger: int = 1000, accepted_only: bool = False) -> DataFrame:
    """Process every available response, stop, and return the resulting table."""
    run_to_end(start_response_ingest(spark, responses_path, state_dir, files_per_trigger, accepted_only))
    return read_ingested(spark, initial, state_dir)
