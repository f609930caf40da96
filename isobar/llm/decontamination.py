"""Benchmark items that occur in documents, exactly or with small edits.

Items and documents are sequences of words. Windows of an item's size class are embedded by a
random walk: at each step the walk notes the word it stands on, and a random bit that depends on
the step and the word says whether it moves on. After an edit, two walks soon fall into step again,
so texts at a small edit distance differ in few of the noted words. Each repetition keeps a few of
them as a key. Keys of every window of an item are compared with keys of a document's windows.
Windows start at every word and are much shorter than the item, so a passage has many of them to be
found by, and some lie between its edits.

Each candidate is verified: the item's edit distance, in words, to the best-fitting stretch of the
document must be at most ``max_edits`` of the item's length.

* A-Z count as lower case, and ASCII punctuation is ignored.
* A null text, or one without words, contains nothing and is contained in nothing.
* Repeated documents and repeated items each get their own rows.

Items go to the executors in blocks of at most ``BLOCK_BYTES`` of text, with one pass over the
documents for each block. Benchmark sets usually fit into one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import word_codes, word_groups

BLOCK_BYTES = 32 << 20
REPETITIONS = 4
SAMPLED = 8
#: For items of at least so many words: the words of a window. Shorter items allow no edit and are
#: one window.
WINDOWS = {24: 12, 12: 8, 8: 6, 5: 3}

_ODD = np.random.default_rng(20_000).integers(0, 1 << 63, (REPETITIONS, 64), np.uint64) * np.uint64(2) + np.uint64(1)


def window_keys(words: np.ndarray, starts: np.ndarray, size: int, repetition: int) -> np.ndarray:
    """A key for the window of ``size`` words at each start: words that its random walk notes.

    The walk makes as many steps as the window has words, so it never leaves the window.
    """
    noted = np.linspace(size - 1, 0, min(SAMPLED, size)).astype(int)
    at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
    for step in range(size):
        seen = words[at] * _ODD[repetition, step % 64]
        if step in noted:
            keys = (keys ^ seen) * _ODD[repetition, 63 - step % 64]
        at += (seen >> np.uint64(63)).astype(np.int64)
    return keys


def fewest_edits(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """The item's least edit distance to a stretch of the region, and where that stretch ends."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for n, word in enumerate(item, 1):
        above = np.minimum(row[:-1] + (region != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[n], above]) - places) + places
    return int(row.min()), int(row.argmin())


@dataclass
class ItemIndex:
    """The keys of all windows of a block of items, by size class."""

    ids: list
    items: list[np.ndarray]
    max_edits: float

    def __post_init__(self) -> None:
        self.distinct = [set(words.tolist()) for words in self.items]
        groups: dict[int, list[int]] = {}
        for n, words in enumerate(self.items):
            if len(words):
                size = next((w for least, w in WINDOWS.items() if len(words) >= least), len(words))
                groups.setdefault(size, []).append(n)
        self.tables = []
        for size, members in groups.items():
            offsets = [np.arange(len(self.items[n]) - size + 1) for n in members]
            item, offset = np.repeat(members, [len(o) for o in offsets]), np.concatenate(offsets)
            for repetition in range(REPETITIONS if size > 1 else 1):
                keys = np.concatenate([window_keys(self.items[n], o, size, repetition) for n, o in zip(members, offsets)])
                order = np.argsort(keys, kind="stable")
                slots = np.zeros(1 << 20, bool)
                slots[keys >> np.uint64(44)] = True
                self.tables.append((size, repetition, keys[order], item[order], offset[order], slots))

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
        """Texts, items, and the places among the words where the items may start in the texts."""
        found: set[tuple[int, int, int]] = set()
        for size, repetition, keys, item, offset, slots in self.tables:
            starts = np.arange(len(words) - size + 1)
            own = window_keys(words, starts, size, repetition)
            likely = np.flatnonzero(slots[own >> np.uint64(44)])
            first, last = (np.searchsorted(keys, own[likely], side) for side in ("left", "right"))
            starts, first, last = (x[last > first] for x in (starts[likely], first, last))
            text = np.searchsorted(bounds, starts, "right") - 1
            for row, start, a, b in zip(text.tolist(), starts.tolist(), first.tolist(), last.tolist()):
                if start + size <= bounds[row + 1]:
                    found.update((row, n, start - o) for n, o in zip(item[a:b].tolist(), offset[a:b].tolist()))
        return sorted(found)

    def passages(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Text, item, end of the best-fitting passage in the text, and its edits."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, n, start in self.candidates(words, bounds):
            item, (low, high) = self.items[n], bounds[text : text + 2].tolist()
            allowed = int(self.max_edits * len(item))
            if best.get((text, n), (1,))[0] == 0:
                continue
            if start >= low and np.array_equal(words[start : min(high, start + len(item))], item):
                best[text, n] = (0, start - low + len(item))
                continue
            first = max(low, start - 2 * allowed)
            region = words[first : min(high, start + len(item) + 2 * allowed)]
            if len(self.distinct[n].difference(region.tolist())) > allowed:  # each missing word is an edit
                continue
            edits, end = fewest_edits(item, region)
            if edits <= allowed:
                here = (edits, first - low + end)
                best[text, n] = min(best.get((text, n), here), here)
        return [(text, n, end, edits) for (text, n), (edits, end) in sorted(best.items())]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """The items in each document: ``doc_id``, ``item_id``, ``end_word`` and ``edits``.

    ``end_word`` counts the document's words up to the end of the passage that fits best.
    Documents without an item have no row.
    """
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, end_word int, edits int"
    return reduce(DataFrame.union, (chosen.mapInArrow(_searcher(*block, max_edits), schema) for block in _item_blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item occurs."""
    place = docs.columns.index("text")
    for _, texts in _item_blocks(benchmark):
        docs = docs.mapInArrow(_cleaner(texts, place, max_edits), docs.schema)
    return docs


def _cleaner(texts: list[str], place: int, max_edits: float):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex([], [word_codes(t) for t in texts], max_edits)
        for batch in batches:
            kept = np.ones(batch.num_rows, bool)
            for first, words, bounds in word_groups(x.as_py() for x in batch.column(place)):
                kept[[first + text for text, *_ in index.passages(words, bounds)]] = False
            yield batch.filter(pa.array(kept))

    return clean


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The ids and texts of all items, a bounded number of bytes at a time."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 if size <= BLOCK_BYTES else 1 + 2 * size // BLOCK_BYTES
    for block in range(blocks):
        rows = sorted(items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect(), key=str)
        yield [r.item_id for r in rows], [r.text for r in rows]


def _searcher(ids: list, texts: list[str], max_edits: float):

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(ids, [word_codes(t) for t in texts], max_edits)
        for batch in batches:
            groups = word_groups(x.as_py() for x in batch.column(1))
            found = [(first + text, *x) for first, words, bounds in groups for text, *x in index.passages(words, bounds)]
            rows, items, ends, edits = zip(*found) if found else ((), (), (), ())
            numbers = [pa.array(x, pa.int32()) for x in (ends, edits)]
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([ids[n] for n in items], item_type), *numbers]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "end_word", "edits"])

    item_type = pa.array(ids).type if ids else pa.int64()
    return search
