"""Token ids of a corpus in files, packed to the fewest bits that the vocabulary needs.

A file row is a block: some whole documents in ascending order of their ids, the number of tokens
of each, the offset of the block's first token in its shard, and the packed tokens. Token ``i`` of
a block has the bits from ``i * width`` on, counted from the lowest bit of the first byte, so any
document can be unpacked without the ones before it. Shards follow one another in id order.

The blocks are Parquet rows. Spark commits them, so lost tasks leave nothing behind, and readers
find a document by the smallest and largest id of each block.

* A null text counts as empty; its document has the end token only.
* Documents with equal ids stay next to each other. Null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ..session import fresh_path
from .bpe import byte_characters, encoder_for, slices

BLOCK_TOKENS = 1 << 16


def bit_width(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids with ``width`` bits each. Eight ids fill ``width`` bytes."""
    columns = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    columns.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(columns), width + 1), np.uint8)
    for place in range(8):
        byte, shift = divmod(place * width, 8)
        moved = columns[:, place] << np.uint64(shift)
        for step in range((shift + width + 7) // 8):
            out[:, byte + step] |= (moved >> np.uint64(8 * step)).astype(np.uint8)
    return out[:, :width].tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to before ``stop``."""
    first, last = start // 8, -(-stop // 8)
    data = np.frombuffer(packed, np.uint8, (last - first) * width, first * width).reshape(-1, width).astype(np.uint64)
    out = np.zeros((last - first, 8), np.uint64)
    for place in range(8):
        byte, shift = divmod(place * width, 8)
        for step in range((shift + width + 7) // 8):
            out[:, place] |= data[:, byte + step] << np.uint64(8 * step)
        out[:, place] >>= np.uint64(shift)
    return (out.reshape(-1)[start - 8 * first : stop - 8 * first] & np.uint64((1 << width) - 1)).astype(np.uint32)


class LibraryMerger:
    """Turns words into ids with the tokenizers library."""

    def __init__(self, spec: str):
        self._library = Tokenizer.from_str(spec)
        self._library.normalizer = normalizers.Sequence([])
        self._library.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self._library.encode_special_tokens = True
        vocabulary = self._library.get_vocab()
        self._final = np.zeros(self._library.get_vocab_size(), bool)
        self._final[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        self._characters = {b: c for b, c in enumerate(byte_characters()) if b != ord("\n")}
        self._unchanged = bytes(b for b, c in enumerate(byte_characters()) if b < 128 and chr(b) == c) + b"\n"

    def __call__(self, joined: bytes) -> tuple[np.ndarray, np.ndarray]:
        words = joined.decode("latin-1")
        if joined.translate(None, self._unchanged):
            words = words.translate(self._characters)
        ids = np.array(self._library.encode_batch_fast([words], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self._final[ids]) + 1, prepend=0)


def write_token_files(docs: DataFrame, spec: str, end_id: int, path: str | None = None) -> str:
    """Encode every document, add ``end_id``, and write the blocks to a new folder; returns its path.

    ``spec`` is the content of the vocabulary file. The default folder lies below
    ``spark.checkpoint.dir``.
    """
    path = path or fresh_path(docs.sparkSession, "tokens")
    width = bit_width(Tokenizer.from_str(spec).get_vocab_size())
    chosen = docs.select(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = encoder_for(spec, LibraryMerger), TaskContext.get().partitionId(), 0
        end, ids, tokens, held = np.array([end_id], np.uint32), [], [], 0

        def block() -> pa.RecordBatch:
            counts = [len(t) for t in tokens]
            row = {
                "shard": shard, "first": first, "width": width, "doc_ids": ids, "counts": counts, "packed": pack(np.concatenate(tokens), width)
            }
            types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(id_type), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            id_type = batch.column(0).type
            for part in slices(batch):
                found = encoder.encode(x.as_py() for x in part.column(1))
                for doc_id, own in zip(part.column(0).to_pylist(), found):
                    ids.append(doc_id)
                    tokens.append(np.concatenate([own, end]))
                    held += len(tokens[-1])
                    if held >= BLOCK_TOKENS:
                        yield block()
                        first, ids, tokens, held = first + held, [], [], 0
        if ids:
            yield block()
        encoder.finish()

    schema = f"shard int, first long, width int, doc_ids array<{kind}>, counts array<int>, packed binary"
    written = ordered.mapInArrow(blocks, schema)
    written.withColumns({"low": F.array_min("doc_ids"), "high": F.array_max("doc_ids")}).write.parquet(path)
    return path


def checksum(ids: np.ndarray) -> int:
    """The unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def read_documents(blocks: DataFrame, value: Callable[[np.ndarray], object] = np.ndarray.tolist, kind: str = "array<long>") -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``value`` of the ids, for every document of the blocks.

    ``start`` counts the tokens of all documents before it. ``value`` is the ids themselves by
    default; pass a function and its Spark type to reduce them where they are unpacked.
    """
    return _unpacked(blocks, blocks, lambda ids: range(len(ids)), value, kind)


def _unpacked(blocks: DataFrame, wanted: DataFrame, places: Callable[[list], Iterable[int]], value: Callable, kind: str) -> DataFrame:
    """The documents at some ``places`` of the ``wanted`` blocks; all ``blocks`` count for where they start."""
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    chosen = wanted.join(F.broadcast(shards), "shard").select(
        "doc_ids", "counts", (F.col("shard_start") + F.col("first")).alias("start"), "width", "packed"
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, counts, start, width, packed = (c[row] for c in batch.columns)
                ends = np.cumsum([0, *counts.as_py()])
                data, bits = packed.as_buffer(), width.as_py()
                at = np.array(places(ids.as_py()), np.int64)
                if not len(at):
                    continue
                first, last = int(ends[at[0]]), int(ends[at[-1] + 1])
                tokens = unpack(data, bits, first, last)
                values = [value(tokens[a:b]) for a, b in zip((ends[at] - first).tolist(), (ends[at + 1] - first).tolist())]
                columns = [ids.values.take(pa.array(at)), pa.array(ends[at] + start.as_py()), pa.array(np.diff(ends)[at]), pa.array(values)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "value"])

    id_kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return chosen.mapInArrow(documents, f"doc_id {id_kind}, start long, n_tokens long, value {kind}")


def find_document(blocks: DataFrame, doc_id: int) -> DataFrame:
    """The ids of one document; only blocks that may hold it are read, and only its own tokens unpacked."""
    wanted = blocks.where(F.lit(doc_id).between(F.col("low"), F.col("high")))
    return _unpacked(blocks, wanted, lambda ids: [n for n, own in enumerate(ids) if own == doc_id], np.ndarray.tolist, "array<long>")
