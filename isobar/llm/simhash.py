"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where more than half of the hashes of its word
shingles have it set. Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
and linked documents form a group.

The links come from an inverted index over byte positions. Fingerprints that differ in three bits
share at least five of their eight bytes, at the same positions. A list for one position and byte
would hold a 256th of all fingerprints, so each list here stands for four positions and their
bytes. Fourteen sets of four positions are enough: whichever three positions differ, one set avoids
them all. A list that grows past ``LONG_LIST`` is divided by the byte at each further position; as
a fifth byte must match too, no link is lost. Pairs of a list are counted for shared bytes, those
with enough are verified on their bits.

Equal fingerprints take part once, so thousands of copies cost no more than one document.

* A null text counts as empty. Texts without a word have fingerprint zero and are linked as others.
* Texts with fewer words than a shingle have the whole text as their only shingle.
* Repeated rows each keep their row. A null id never names a group while the group has another id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

SEED = 42
LONG_LIST = 1000
#: Shingles whose hashes are held at once.
BLOCK = 1 << 16
#: The positions of four bytes each of which is the exclusive or of the other three.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash; A-Z count as lower case and ASCII white space separates words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "fingerprint"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(score, f"id {chosen.schema['id'].dataType.simpleString()}, fingerprint long")


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def fingerprint_links(prints: DataFrame, max_bits: int = 3, long_list: int = LONG_LIST) -> DataFrame:
    """Pairs of rows of ``prints`` (``node``, ``fingerprint``, each distinct) within ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("sets of four bytes find fingerprints that differ in at most three bits")
    masks = [sum(255 << 8 * p for p in s) for s in POSITION_SETS]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = F.array(
        *(F.struct(F.lit(n).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for n, m in enumerate(masks))
    )
    index = prints.select("node", "fingerprint", F.inline(entries))
    long_lists = index.groupBy("list", "bytes").count().where(F.col("count") > long_list).withColumn("long", F.lit(True))
    further = [
        F.array(*(F.struct(F.lit(p).alias("place"), _byte(F.col("fingerprint"), p).alias("fifth")) for p in range(8) if p not in s))
        for s in POSITION_SETS
    ]
    whole = F.array(F.struct(F.lit(-1).alias("place"), F.lit(0).cast("long").alias("fifth")))
    index = index.join(long_lists.drop("count"), ["list", "bytes"], "left").select(
        "node", "fingerprint", "list", "bytes", F.inline(F.when(F.col("long"), F.get(F.array(*further), F.col("list"))).otherwise(whole))
    )
    other = index.withColumnsRenamed({"node": "other", "fingerprint": "other_print"})
    differing = F.col("fingerprint").bitwiseXOR(F.col("other_print"))
    shared = sum((_byte(differing, p) == 0).cast("int") for p in range(8))
    return (
        index.join(other, ["list", "bytes", "place", "fifth"])
        .where((F.col("fingerprint") < F.col("other_print")) & (shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
        .select(F.col("node").alias("a"), F.col("other").alias("b"))
        .distinct()
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group; rows are told apart by their place, not by an id."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document"))
    rows = stored(rows, "documents")
    texts = rows.select("row", F.col("document").getField(text_col).alias("text"))
    first = near_duplicate_groups(texts, shingle_words, max_bits, "row").where("row = component_id")
    return rows.join(first.select("row"), "row", "left_semi").select("document.*")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its group."""
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprint-nodes")
    groups = connected_components(fingerprint_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
