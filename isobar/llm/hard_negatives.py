"""Hard negatives for contrastive training: rows of another label that an anchor nearly matches.

Scores are exact integers. The vectors' components become fixed-point numbers, and their inner
products are computed in a residue number system: one float32 matrix product for each of several
small primes, whose sums stay below 2^24 and are therefore exact, put together by the Chinese
remainder theorem. So the order of rows, tasks and machines never changes a score or a tie.

Each anchor's nearest rows of its own label are its positives. A positive's negatives are the best
rows of other labels whose score lies in a window relative to the positive's: close enough to be
hard, not so close that they may be unlabelled positives.

Anchors go through in blocks of at most ``BLOCK_COMPONENTS`` numbers. For each block the whole
table is read where it lies, each task keeps only its best rows for each anchor, and these are
merged. A label or a group of copies of any size is thus spread over all tasks.

* Rows with a null id or label, and vectors that are null, empty or hold a null or non-finite
  entry, take no part. Vectors of different lengths are never compared.
* Equal scores rank by the smaller id. Repeated rows count each for itself, but a row with the
  anchor's own id is neither its positive nor its negative.
* A table without anchors gives no rows. Other columns of the table are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path
from .storage import stored
from .vectors import fixed_point

#: Components of the anchors that are handed to every task at once (8 bytes each).
BLOCK_COMPONENTS = 1 << 21
#: Components that are multiplied at once, and the primes below 512, whose products then stay exact.
SPAN = 256
PRIMES = [p for p in range(509, 2, -2) if all(p % q for q in range(3, 23, 2))]
LARGEST_SCORE = 1 << 52
_NONE = -(1 << 60)

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all rows of ``a`` with all rows of ``b``, for integers."""
    largest = [float((m.astype(float) ** 2).sum(1).max(initial=0)) ** 0.5 for m in (a, b)]
    bound = largest[0] * largest[1] * 1.001 + 1
    if bound > LARGEST_SCORE:
        raise OverflowError("scores need more than 52 bits; use a smaller scale")
    total, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        half = prime // 2
        left, right = (((m + half) % prime - half).astype(np.float32) for m in (a, b))
        product = np.zeros(total.shape, np.int64)
        for at in range(0, a.shape[1], SPAN):
            product += (left[:, at : at + SPAN] @ right[:, at : at + SPAN].T).astype(np.int64)
        total += modulus * ((product - total) % prime * pow(modulus, -1, prime) % prime)
        modulus *= prime
        if modulus > 2 * bound + 1:
            break
    return np.where(total > modulus // 2, total - modulus, total)


class Best:
    """The best rows seen so far for each of several groups, by falling score, then rising id."""

    def __init__(self, groups: int, size: int):
        self.size = size
        self.scores = np.full((groups, size), _NONE)
        self.ids = np.zeros((groups, size), np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        touched = np.unique(group)
        group = np.concatenate([np.repeat(touched, self.size), group])
        score = np.concatenate([self.scores[touched].ravel(), score])
        row_id = np.concatenate([self.ids[touched].ravel(), row_id])
        order = np.lexsort((row_id, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.size
        self.scores[group[kept], place[kept]] = score[order][kept]
        self.ids[group[kept], place[kept]] = row_id[order][kept]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, score and id of every row held."""
        group, place = np.nonzero(self.scores > _NONE)
        return group, self.scores[group, place], self.ids[group, place]


class Anchors:
    """A block of anchors: their numbers, ids, labels and vectors, those of each length together."""

    def __init__(self, table: pa.Table, scale: int):
        table = table.combine_chunks()
        self.numbers, self.ids, self.labels = (table[c].to_numpy() for c in ("number", "id", "label"))
        chunks = table["vector"].chunks
        self.groups = {m.shape[1]: (rows, m) for rows, m in fixed_point(chunks[0], scale)} if chunks else {}


def _candidates(batches: Iterator[pa.RecordBatch], scale: int, groups: dict) -> Iterator[tuple]:
    """Ids, labels and vectors of the rows that can be compared with the anchors in ``groups``, in small parts."""
    step = 128  # a few rows first, so that later ones are held against good rows
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for rows, matrix in fixed_point(batch.column(2), scale):
            if matrix.shape[1] in groups:
                start = 0
                while start < len(rows):
                    part = rows[start : start + step]
                    yield ids[part], labels[part], matrix[start : start + step]
                    start, step = start + step, min(2 * step, 4096)


def _nearest_alike(anchors: Anchors, scale: int, size: int):
    """Per task, the best ``size`` rows with each anchor's label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors.ids), size)
        for ids, labels, matrix in _candidates(batches, scale, anchors.groups):
            places, vectors = anchors.groups[matrix.shape[1]]
            for label in np.intersect1d(labels, anchors.labels[places]):
                own, alike = np.flatnonzero(anchors.labels[places] == label), np.flatnonzero(labels == label)
                for part in np.array_split(own, -(-len(own) // 512)):
                    scores = exact_products(vectors[part], matrix[alike])
                    good = scores >= best.scores[places[part], -1][:, None]
                    good &= anchors.ids[places[part]][:, None] != ids[alike]
                    a, b = np.nonzero(good)
                    best.add(places[part][a], scores[a, b], ids[alike][b])
        group, score, row_id = best.rows()
        yield pa.RecordBatch.from_pydict({"number": anchors.numbers[group], "score": score, "id": row_id})

    return search


def _hardest(anchors: Anchors, positives: pa.Table, scale: int, size: int, window: tuple[int, int]):
    """Per task, the best ``size`` rows of other labels within each positive's window."""
    order = np.argsort(anchors.numbers)
    anchor = order[np.searchsorted(anchors.numbers[order], positives["number"].to_numpy())]
    slot, score = positives["slot"].to_numpy() - 1, positives["score"].to_numpy()
    low = np.full((len(anchors.ids), int(slot.max(initial=0)) + 1), -_NONE)
    high, positive = np.full(low.shape, _NONE), np.zeros(low.shape, np.int64)
    low[anchor, slot], high[anchor, slot] = -(-window[0] * score // 100), window[1] * score // 100
    positive[anchor, slot] = positives["id"].to_numpy()
    own_score = np.zeros(low.shape, np.int64)
    own_score[anchor, slot] = score

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, width = Best(low.size, size), low.shape[1]
        for ids, labels, matrix in _candidates(batches, scale, anchors.groups):
            places, vectors = anchors.groups[matrix.shape[1]]
            for at in range(0, len(places), 512):
                part = places[at : at + 512]
                scores = exact_products(vectors[at : at + 512], matrix)
                least = np.maximum(low[part], best.scores[:, -1].reshape(low.shape)[part])
                good = (scores >= least.min(1)[:, None]) & (scores <= high[part].max(1)[:, None])
                good &= (anchors.labels[part][:, None] != labels) & (anchors.ids[part][:, None] != ids)
                a, b = np.nonzero(good)
                found = scores[a, b]
                fits, slots = np.nonzero((found[:, None] >= least[a]) & (found[:, None] <= high[part][a]))
                best.add(part[a[fits]] * width + slots, found[fits], ids[b[fits]])
        group, score, row_id = best.rows()
        a, s = np.divmod(group, width)
        columns = [anchors.numbers[a], s.astype(np.int32), anchors.ids[a], positive[a, s], own_score[a, s], row_id, score]
        names = ["number", "slot", "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return search


def mine_hard_negatives(
    table: DataFrame, is_anchor: Column, scale: int, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The first ``negatives`` rows in the window of each anchor's first ``positives`` positives.

    ``window`` is the least and the greatest share of the positive's score, in percent. Components
    are multiplied as ``floor(scale * c)``. Returns the columns of ``RESULT``; ``rank`` counts from 1
    for each anchor and positive.
    """
    spark = table.sparkSession
    named = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("_anchor"),
    )
    named = named.where("id is not null and label is not null and vector is not null")
    rows = named.select("id", "label", "vector")
    numbered = named.where("_anchor").select(F.monotonically_increasing_id().alias("number"), "id", "label", "vector")
    anchors = stored(numbered, "anchors")
    blocks = -(-(anchors.agg(F.sum(F.size("vector"))).first()[0] or 0) // BLOCK_COMPONENTS)
    found = []
    for block in range(blocks):
        chosen = Anchors(anchors.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).toArrow(), scale)
        alike = rows.mapInArrow(_nearest_alike(chosen, scale, positives), "number long, score long, id long")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
        alike = alike.withColumn("slot", F.row_number().over(order)).where(F.col("slot") <= positives).toArrow()
        kind = "number long, slot int, anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
        hard = rows.mapInArrow(_hardest(chosen, alike, scale, negatives, window), kind)
        order = Window.partitionBy("number", "slot").orderBy(F.desc("negative_score"), "negative_id")
        hard = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        found.append(fresh_path(spark, "hard-negatives"))
        hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(found[-1])
    return spark.read.schema(RESULT).parquet(*found) if found else spark.createDataFrame([], RESULT)
