"""Packing of tokenised documents into as few training sequences of fixed length as possible.

Only the number of pieces of each length decides how sequences are filled, and there are at most as
many lengths as a sequence has tokens. So the corpus is encoded once, its lengths are counted, one
small plan is made from the counts, and every piece then finds its own place in the plan.

The plan fills many equal sequences at a time. It starts each with the longest piece left and asks
indexes of single lengths, of the sums of two and of the sums of three for pieces that fill the gap
exactly, as far as enough of them are left. Without such pieces the longest one that fits goes in,
and the rest of the gap is asked for again.

* A null text counts as empty; its document is the end token alone. Repeated rows each get a place.
* Documents longer than a sequence are cut into whole sequences and a rest. Others stay whole.
* An empty table gives no rows. Other columns of the table are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import encoder_for
from .storage import stored
from .token_files import LibraryMerger


class Complements:
    """Finds lengths that add up exactly to a gap. ``left`` counts the pieces left of each length."""

    def __init__(self, left: np.ndarray):
        present = left > 0
        self._pairs = np.zeros(len(left), bool)
        for length in np.flatnonzero(present):
            self._pairs[length:] |= present[: len(left) - length]

    def find(self, left: np.ndarray, gap: int) -> list[int]:
        """One, two or three lengths whose sum is ``gap``, or none."""
        return [gap] if left[gap] > 0 else self._pair(left, gap) or self._triple(left, gap)

    def _pair(self, left: np.ndarray, total: int) -> list[int]:
        if not self._pairs[total]:
            return []
        half = total // 2
        fits = (left[1 : half + 1] > 0) & (left[total - 1 : total - half - 1 : -1] > 0)
        if total == 2 * half and half and left[half] < 2:
            fits[-1] = False
        if not fits.any():
            self._pairs[total] = False  # counts only fall
            return []
        longest = len(fits) - int(fits[::-1].argmax())
        return [longest, total - longest]

    def _triple(self, left: np.ndarray, total: int) -> list[int]:
        for first in np.flatnonzero((left[1:total] > 0) & self._pairs[total - 1 : 0 : -1])[::-1] + 1:
            left[first] -= 1
            pair = self._pair(left, total - first)
            left[first] += 1
            if pair:
                return [int(first), *pair]
        return []


def plan_sequences(counts: np.ndarray) -> dict[int, np.ndarray]:
    """Where the pieces of each length go, given how many there are; ``len(counts) - 1`` fills a sequence.

    For each length, rows of (number of the first piece, first sequence, pieces in each sequence,
    place of the first piece in its sequence).
    """
    size, left = len(counts) - 1, np.array(counts, np.int64)
    index = Complements(left)
    given, sequence = np.zeros(size + 1, np.int64), 0
    places: dict[int, list[tuple[int, ...]]] = {}
    while left.any():
        chosen: Counter[int] = Counter()
        rest, gap = left.copy(), size
        while gap:
            lengths = np.flatnonzero(rest[: gap + 1])
            if not len(lengths):
                break
            longest = int(lengths[-1])
            exact = index.find(rest, gap) if chosen and gap <= 3 * longest else []
            # Far more room than three pieces can fill takes several equal ones at once.
            several = max(1, min(int(rest[longest]), gap // longest - 3))
            for length, number in Counter(exact).items() if exact else [(longest, several)]:
                chosen[length] += number
                rest[length] -= number
                gap -= length * number
        times = min(int(left[length]) // number for length, number in chosen.items())
        offset = 0
        for length, number in chosen.items():
            places.setdefault(length, []).append((int(given[length]), sequence, number, offset))
            given[length] += number * times
            left[length] -= number * times
            offset += length * number
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack_documents(
    docs: DataFrame, spec: str, end_id: int, size: int, value: Callable[[np.ndarray], object] = np.ndarray.tolist,
    kind: str = "array<long>", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The place of every document, or of its pieces, in sequences of at most ``size`` tokens.

    ``spec`` is the content of the vocabulary file; ``end_id`` ends each document. Returns the id
    column, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``sequence_id``, ``offset`` and ``value`` of the piece's ids, which is the ids themselves by default.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_kind = chosen.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(spec, LibraryMerger), np.array([end_id], np.uint32)
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows, starts, lengths, values = [], [], [], []
            for row, own in enumerate(encoder.encode(x.as_py() for x in batch.column(1))):
                ids = np.concatenate([own, end])
                for start in range(0, len(ids), size):
                    part = ids[start : start + size]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(part))
                    values.append(value(part))
            lengths, starts = np.array(lengths, np.int64), np.array(starts, np.int64)
            columns = {
                "id": batch.column(0).take(pa.array(rows, pa.int64())), "piece": (starts // size).astype(np.int32), "start": starts,
                "length": lengths, "task": np.full(len(rows), task), "nth": _numbered(lengths, seen), "value": values,
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {id_kind}, piece int, start long, length long, task long, nth long, value {kind}"
    pieces = stored(chosen.mapInArrow(cut, schema), "pieces")
    return _placed(pieces, size).withColumnRenamed("id", id_col)


def _numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's number among those of its length; ``seen`` counts on from call to call."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    out = np.empty(len(lengths), np.int64)
    out[order] = seen[ordered] + np.arange(len(order)) - np.searchsorted(ordered, ordered)
    seen += np.bincount(lengths, minlength=len(seen))
    return out


def _placed(pieces: DataFrame, size: int) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``. Nothing is gathered but one count for each length."""
    by_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                rows = plan[length]
                rows = rows[np.searchsorted(rows[:, 0], numbers[own], side="right") - 1]
                sequences, nth = np.divmod(numbers[own] - rows[:, 0], rows[:, 2])
                sequence[own], offset[own] = rows[:, 1] + sequences, rows[:, 3] + nth * length
            kept = [batch.column(name) for name in names[:4]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset), batch.column("value")], names)

    names = ["id", "piece", "start", "length", "sequence_id", "offset", "value"]
    numbered = pieces.join(first, ["length", "task"]).withColumn("number", F.col("first") + F.col("nth")).drop("task", "first", "nth")
    kinds = {f.name: f.dataType.simpleString() for f in pieces.schema}
    return numbered.mapInArrow(place, ", ".join(f"{name} {kinds.get(name, 'long')}" for name in names))
