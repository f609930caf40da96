"""Shards for documents by jump consistent hashing.

A document's id and the number of shards alone decide its shard. No table of shards is kept, and
when a shard is appended, only the rows that it takes change place.

* Rows with equal ids, null included, share a shard. Each keeps a slot of its own.
* A null text has no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Jumps that a key makes at most. Keys make about ln(shards) of them; ending the sequence here
#: leaves every other property as it is, because it ends at the same place for any shard count.
MAX_JUMPS = 64
#: Rows that are numbered in one task.
ROWS_PER_RANGE = 100_000
#: What a document takes beside its text.
HEADER_BYTES = 8


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key.

    A key jumps to ever higher shard numbers, each drawn from its own hash; its shard is the last
    one below ``shards``. It is at a given number with the odds that keep all shards equally full.
    """
    if shards < 1:
        raise ValueError("there must be a shard")

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        moved = F.struct(state["next"].alias("shard"), F.floor((state["next"] + 1) / draw).cast("double").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0.0).alias("shard"), F.lit(0.0).alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's size, checksum, shard, slot in the shard, and shard if one more is appended.

    Slots number the rows of a shard from 0 without gaps. Rows are numbered within small ranges of
    a shard, and each range starts where the ones before it end, so no task sees a whole shard.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    sized = sized.withColumns({"shard": jump_shard(F.col("id"), shards), "grown_shard": jump_shard(F.col("id"), shards + 1)})
    sized = stored(sized, "shards")
    ranges = 1 + sized.count() // (ROWS_PER_RANGE * shards)
    sized = sized.withColumn("range", F.pmod(F.xxhash64("row"), F.lit(ranges)))
    filled = sized.groupBy("shard", "range").count()
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    first = filled.select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("id", "row")) - 1
    return (
        sized.withColumn("place", place)
        .join(first, ["shard", "range"])
        .select(
            F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("first") + F.col("place")).alias("slot"), "grown_shard",
        )
    )
