"""Gets a deployment running again whose loads keep failing.

A load is all or nothing: one repeated key in the raw table, one invalid location or one city without
an answer stops it. This job cleans the table and loads every city that can be loaded. Nothing gets
lost: removed rows and unused answers are kept with the reason, and so are the cities left out.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from ..operators import ingest as ing
from ..operators import load as ld
from ..operators import quality as q
from ..operators.dedup import latest_per_key
from ..session import work_dir
from ..sources import published, tables
from ..sources.months import MonthTable, month_of
from .ingest import run_defaults
from .load import repeated_keys, touched_months


@dataclass
class Recovery:
    """The table after the job, and what the job kept aside."""

    table: DataFrame
    #: Raw rows that the table no longer has, with a ``reason``: ``older_copy``, ``replaced`` or ``failed_data_test``.
    removed_rows: DataFrame
    #: Decoded days that no load accepts, with their ``reject_reason``.
    rejected_days: DataFrame
    #: Answers of the run that can't be loaded, with the ``problem``.
    unusable_answers: DataFrame
    #: Configured cities without a load, with the ``reason``.
    left_out: DataFrame


def fails_data_tests() -> Column:
    """Whether a raw row alone breaks a data test."""
    return F.coalesce(F.col("temp_min_c") > F.col("temp_max_c"), F.lit(False)) | F.coalesce(F.col("precipitation_mm") < 0, F.lit(False))


def judge_answers(answers: DataFrame, days: DataFrame) -> DataFrame:
    """``response_id``, ``city``, ``requested_at`` and ``problem`` of each answer; null if it can be loaded.

    ``days`` has the answers' conformed days with their ``response_id``.
    """
    dates = days.where("reject_reason is null").groupBy("response_id", "date").count()
    most = dates.groupBy("response_id").agg(F.max("count").alias("_most"))
    problem = (
        F.when(~F.col("http_status").eqNullSafe(200), "failed_request")
        .when(F.col("_most").isNull(), "no_usable_days")
        .when(F.col("_most") > 1, "repeated_dates")
    )
    return answers.join(most, "response_id", "left").select("response_id", "city", "requested_at", problem.alias("problem"))


def judge_cities(locations: DataFrame, judged: DataFrame) -> DataFrame:
    """Each configured city with the ``response_id`` to load, or the ``reason`` why there is none.

    A city's newest usable answer counts. Without one, the newest answer's problem is the reason.
    """
    newest = F.struct("requested_at", "response_id")
    usable = F.col("problem").isNull()
    answered = judged.groupBy("city").agg(
        F.max_by("response_id", F.when(usable, newest)).alias("_response"), F.max_by("problem", newest).alias("_problem")
    )
    cities = locations.groupBy("city").agg(F.bool_or(~ing.has_bad_coordinates()).alias("_placed"))
    reason = (
        F.when(ing.has_empty_name(), "empty_name").when(~F.col("_placed"), "bad_coordinates")
        .when(F.col("_response").isNull(), F.coalesce("_problem", F.lit("no_answer")))
    )
    found = cities.join(answered, "city", "left").withColumn("reason", reason)
    return found.select("city", F.when(F.col("reason").isNull(), F.col("_response")).alias("response_id"), "reason")


def recover_loads(locations: DataFrame, responses: DataFrame, stored: DataFrame, run_id: str, loaded_at: dt.datetime,
                  state_dir: str) -> Recovery:
    """Clean the raw table and load all cities of the run that can be loaded, in one publication.

    The table below ``state_dir`` starts as ``stored``; later loads go on with it. Only months with a repeated
    key, a failing row or new days are written. They are checked before readers see them, and a job
    that stops earlier leaves the table as it was. Repeating the job changes no row.
    """
    spark = stored.sparkSession
    kept_aside = os.path.join(state_dir, "quarantine", published.unique_name("run"))

    def kept(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(kept_aside, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    answers = responses.where(F.col("run_id") == run_id)
    decoded = ing.responses_to_rows(ing.decode_responses(answers))
    days = kept(ing.conform_raw(decoded, run_id, loaded_at, carry=("response_id",)), "days")
    judged = kept(judge_answers(answers, days), "answers")
    cities = kept(judge_cities(locations, judged), "cities")
    chosen = cities.where("response_id is not null").select("response_id")
    batch = ing.accepted(days.join(chosen, "response_id", "left_semi"))

    table = MonthTable.open(stored, os.path.join(state_dir, "daily_raw"))
    failing = table.rows().where(fails_data_tests()).select(month_of().alias("month")).distinct()
    months = {*touched_months(batch), *repeated_keys(table.rows()), *(r.month for r in failing.collect())}
    before = table.rows(months).select(*schemas.RAW_COLUMNS)
    newest = latest_per_key(before)
    loaded = ld.replace_ranges(newest, batch)
    removed = {
        "older_copy": before.exceptAll(newest),
        "replaced": ld.rows_inside(newest, ld.batch_ranges(batch)),
        "failed_data_test": loaded.where(fails_data_tests()),
    }
    for reason, rows in removed.items():
        kept(rows, f"removed/reason={reason}")
    candidate = table.stage(loaded.where(~fails_data_tests()), months)
    q.require_no_duplicate_keys(candidate.rows().select("city", "date"))
    return Recovery(
        candidate.counted({}).publish().rows(),
        spark.read.schema(StructType([*before.schema, StructField("reason", StringType())])).parquet(os.path.join(kept_aside, "removed")),
        ing.rejected(days), judged.where("problem is not null"), cities.where("reason is not null").select("city", "reason"),
    )


def build_blocked_load_recovery(spark: SparkSession, base_dir: str, run_id: str | None = None,
                                loaded_at: dt.datetime | None = None) -> DataFrame:
    """The cleaned raw table with every city of the run (default: the greatest run id) that can be loaded."""
    responses = tables.read_api_responses(spark, base_dir)
    run, stamp = run_defaults(responses, run_id, loaded_at)
    state = published.fresh_state_dir(work_dir(spark), "recovery")
    return recover_loads(tables.read_locations(spark, base_dir), responses, tables.read_daily_raw(spark, base_dir), run, stamp, state).table
