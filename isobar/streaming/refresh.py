"""City summaries kept current while forecast responses arrive.

Every micro-batch is logged, folded into the raw table, and followed by a rebuild of the cities that it
touches. Their metrics and summaries are written as a new part and become visible together. All steps
can be repeated: a batch that is replayed after a stop is logged under the same number, counts once
in the raw table, and rebuilds the same cities from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..plans import incremental
from .ingest import fold_log, log_batch, read_ingested, run_to_end
from .sources import read_stream


def models_dir(state_dir: str) -> str:
    """Where the metrics and summaries of a refresh lie."""
    return os.path.join(state_dir, "models")


def start_refresh(spark: SparkSession, responses_path: str, initial: DataFrame, codes: DataFrame, state_dir: str,
                  files_per_trigger: int = 1000, batches_per_fold: int = 1):
    """Start the stream; returns the running query. ``initial`` is the raw table before the first response.

    Folding less often writes less, but every rebuild then reads the log as well.
    """
    models = models_dir(state_dir)
    if not incremental.is_published(spark, models):
        incremental.write_metrics_table(initial, codes, models, summaries=True)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        path = log_batch(batch, batch_id, state_dir, accepted_only=True)
        if (batch_id + 1) % batches_per_fold == 0:
            fold_log(spark, initial, state_dir)
        touched = spark.read.parquet(path).select("city").distinct()
        if not touched.isEmpty():
            incremental.refresh_cities(spark, models, read_ingested(spark, initial, state_dir), codes, touched, summaries=True)

    stream = read_stream(spark, responses_path, schemas.API_RESPONSES, files_per_trigger)
    return stream.writeStream.option("checkpointLocation", os.path.join(state_dir, "checkpoint")).foreachBatch(refresh).start()


def run_refresh(spark: SparkSession, responses_path: str, initial: DataFrame, codes: DataFrame, state_dir: str,
                files_per_trigger: int = 1000, batches_per_fold: int = 1) -> DataFrame:
    """Process every available response, stop, and return the city summaries."""
    run_to_end(start_refresh(spark, responses_path, initial, codes, state_dir, files_per_trigger, batches_per_fold))
    return incremental.read_summaries(spark, models_dir(state_dir))
