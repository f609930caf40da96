"""Byte-pair encoding and decoding of whole texts with a published vocabulary file.

The vocabulary is a ``tokenizer.json`` file of the family that lower-cases, drops white space,
splits by a pattern and merges bytes with a word-end suffix. ``encode_documents`` gives every
document its token ids, ``TextEncoder.decode`` turns ids back into text.

Merging keeps, for each word, a segment tree over the ranks of its adjacent pairs. The root holds
the leftmost pair of the lowest rank; merging it changes three leaves and their ancestors. The
trees of many words are rows of one array, so numpy advances all of them together.

White space separates words for this family, so the encoder works on the stretches between white
space and remembers the ids of recent ones; memory for them is bounded by ``CACHE_BYTES``.

A null text counts as empty and gives no ids. Repeated rows each give their own result.
"""

from __future__ import annotations

import json
import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHE_BYTES = 96 << 20
#: Bytes of text that are encoded together.
GROUP_BYTES = 4 << 20

Merge = Callable[[bytes], tuple[np.ndarray, np.ndarray]]

#: Bytes of characters from U+0240. Below it, letters and numbers are the same in every Unicode
#: version, and no character combines with another.
_UNSETTLED = re.compile(b"[\xc9-\xff]")
_BREAK = ord("\n")
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_NONE = np.int64(1) << 62
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PairMerger:
    """Merges the bytes of words into token ids by the vocabulary's pair ranks."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self._base = np.int64(max(vocab.values()) + 2)
        characters = byte_characters()
        self._inner = np.array([vocab[c] for c in characters], np.int64)
        self._final = np.array([vocab[c + suffix] for c in characters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (
            np.array([vocab[x] for x in column], np.int64)
            for column in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])
        )
        codes = self._code(left, right)
        self._ranks = np.argsort(codes, kind="stable")
        self._codes = codes[self._ranks]
        self._merged = merged
        before, after = np.meshgrid(self._inner, np.concatenate([self._inner, self._final]), indexing="ij")
        self._byte_pairs = self._keys(before, after, np.int64(0), 1).ravel()

    def _code(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + 1) * self._base + right + 1

    def _keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """What a leaf holds: the pair's rank, then its position; ``_NONE`` for no mergeable pair."""
        code = self._code(left, right)
        at = np.minimum(np.searchsorted(self._codes, code), len(self._codes) - 1)
        return np.where(self._codes[at] == code, self._ranks[at] * width + position, _NONE)

    def __call__(self, joined: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that line feeds separate, one after another, and each word's number of ids."""
        raw = np.frombuffer(joined, np.uint8)
        ends = np.append(np.flatnonzero(raw == _BREAK), len(raw))
        starts = np.concatenate([[0], ends[:-1] + 1])
        lengths = ends - starts
        symbols = self._inner[raw]
        symbols[ends - 1] = self._final[raw[ends - 1]]
        last = np.zeros(len(raw), bool)
        last[ends - 1] = True
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        counts, merged = np.zeros(len(ends), np.int64), []
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width)
            for part in np.array_split(chosen, -(-len(chosen) * width // 1_000_000)):
                grid = np.full((len(part), width + 1), -1, np.int64)
                own, places = lengths[part], np.arange(width + 1)
                inside = places < own[:, None]
                source = (starts[part, None] + places)[inside]
                grid[inside] = symbols[source]
                leaves = np.full((len(part), width), _NONE)
                paired = places[:-1] < own[:, None] - 1
                at = (starts[part, None] + places[:-1])[paired]
                ranks = self._byte_pairs[raw[at] * np.int64(512) + raw[at + 1] + 256 * last[at + 1]]
                leaves[paired] = np.where(ranks < _NONE, ranks * width + np.nonzero(paired)[1], _NONE)
                self._merge(grid, leaves, width)
                kept = grid >= 0
                counts[part] = kept.sum(1)
                merged.append((part, grid[kept]))
        ids, firsts = np.empty(counts.sum(), np.uint32), np.cumsum(counts) - counts
        for part, found in merged:
            own = counts[part]
            ids[np.repeat(firsts[part] - np.cumsum(own) + own, own) + np.arange(len(found))] = found
        return ids, counts

    def _merge(self, grid: np.ndarray, leaves: np.ndarray, width: int) -> None:
        """Merge every row until no pair is left; a merged-away place holds -1."""
        n = len(grid)
        following = np.tile(np.arange(1, width + 2), (n, 1))
        preceding = np.tile(np.concatenate([[width], np.arange(width)]), (n, 1))
        tree = np.empty((n, 2 * width), np.int64)
        tree[:, width:] = leaves
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        flat = tree.reshape(-1)
        rows = np.arange(n)
        while True:
            root = tree[rows, 1]
            rows, root = rows[root < _NONE], root[root < _NONE]
            if not len(rows):
                return
            rank, at = np.divmod(root, width)
            gone, before = following[rows, at], preceding[rows, at]
            after, token = following[rows, gone], self._merged[rank]
            grid[rows, at], grid[rows, gone] = token, -1
            following[rows, at], preceding[rows, after] = after, at
            own = self._keys(token, grid[rows, after], at, width)
            first = before == width
            other = np.where(first, own, self._keys(grid[rows, before], token, before, width))
            offset = rows * 2 * width
            nodes = np.stack([gone, at, np.where(first, at, before)]) + width
            flat[offset + nodes[0]], flat[offset + nodes[1]] = _NONE, own
            flat[offset + nodes[2]] = other
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                below = offset + 2 * nodes
                flat[offset + nodes] = np.minimum(flat[below], flat[below + 1])


def settled_pattern(pattern: str) -> re.Pattern:
    """The splitting pattern with its letters and numbers spelt out, for text below U+0240."""
    for kind in "LN":
        members = "".join(re.escape(chr(c)) for c in range(0x240) if unicodedata.category(chr(c))[0] == kind)
        pattern = pattern.replace(f"[\\p{{{kind}}}]", f"[{members}]").replace(f"\\p{{{kind}}}", members)
    return re.compile(pattern.replace(r"\s", r" \t\n\v\f\r\x85\xa0"))


class TextEncoder:
    """Encodes and decodes whole texts by a vocabulary file's content.

    ``merger`` makes, from the vocabulary file's content, what turns words into ids.
    """

    def __init__(self, spec: str, merger: Callable[[str], Merge] = PairMerger):
        parsed = json.loads(spec)
        splitter, last = parsed["pre_tokenizer"]["pretokenizers"]
        kinds = [x["type"] for x in parsed["normalizer"]["normalizers"]]
        if kinds != _NORMALIZERS or splitter["behavior"] != "Removed" or last["use_regex"] or parsed["decoder"]:
            raise ValueError("the vocabulary must lower-case, drop white space and have no decoder of its own")
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"] for x in parsed["added_tokens"]):
            raise ValueError("added tokens must match by their plain text")
        self._library = Tokenizer.from_str(spec)
        self._pattern = settled_pattern(splitter["pattern"]["Regex"] + r"|\n")
        self._added = {x["content"].encode(): np.uint32(x["id"]).tobytes() for x in parsed["added_tokens"]}
        self._marks = re.compile(b"(" + b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + b")")
        self._merge = merger(spec)
        self._letters_stay = self._pattern.findall(string.ascii_lowercase * 9) == [string.ascii_lowercase * 9]
        self._tokens = [b""] * self._library.get_vocab_size()
        for token, number in self._library.get_vocab().items():
            self._tokens[number] = token.encode()
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words."""
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def finish(self) -> None:
        """Give memory back after a task, as Spark keeps the Python process waiting beside the executor's next ones."""
        self.forget()
        pa.default_memory_pool().release_unused()

    def _pieces(self, stretches: list[bytes]) -> list[str]:
        """The words of all stretches, with a line feed after each stretch."""
        joined = b"\n".join([*stretches, b""])
        if not _UNSETTLED.search(joined):
            return self._pattern.findall(joined.decode().lower())
        pieces = []
        for stretch in stretches:
            if _UNSETTLED.search(stretch):
                text = self._library.normalizer.normalize_str(stretch.decode())
                pieces += [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]
            else:
                pieces += self._pattern.findall(stretch.decode().lower())
            pieces.append("\n")
        return pieces

    def _learn(self, stretches: set[bytes]) -> None:
        marked = {}
        if self._marks.search(b"\n".join(stretches)):
            marked = {s: self._marks.split(s) for s in stretches if self._marks.search(s)}
            parts = {x for split in marked.values() for x in split if x and x not in self._added and x not in self._known}
            stretches = (stretches - marked.keys()) | parts
        letters = [s for s in stretches if s.isalpha()] if self._letters_stay else []
        if letters:  # each is one word
            self._remember(letters, b"\n".join(letters).lower(), np.arange(1, len(letters) + 1))
        others = list(stretches.difference(letters))
        if others:
            pieces = self._pieces(others)
            breaks = np.array([i for i, x in enumerate(pieces) if x == "\n"])
            self._remember(others, "\n".join([x for x in pieces if x != "\n"]).encode(), breaks - np.arange(len(breaks)))
        for stretch, split in marked.items():
            self._known[stretch] = b"".join(self._added.get(x) or self._known[x] for x in split if x)

    def _remember(self, stretches: list[bytes], words: bytes, ends: np.ndarray) -> None:
        """Keep the ids of stretches whose words follow one another; ``ends`` counts the words up to each stretch's end."""
        ids, counts = self._merge(words) if words else (np.empty(0, np.uint32), np.empty(0, np.int64))
        cuts = (4 * np.append(0, np.cumsum(counts))[ends]).tolist()
        packed = ids.tobytes()
        self._known.update(zip(stretches, [packed[a:b] for a, b in zip([0, *cuts], cuts)]))
        self._held += len(packed) + sum(map(len, stretches)) + 200 * len(stretches)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit integers."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            raw = (text or "").encode()
            lowered = raw.lower()
            group.append(raw if self._marks.search(lowered) else lowered)
            size += len(raw)
            if size >= GROUP_BYTES:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, group: list[bytes]) -> Iterator[np.ndarray]:
        """Look each different stretch of the texts up once, then put the ids in the texts' order."""
        if self._held > CACHE_BYTES:
            self.forget()
        joined = b"\n".join([*group, b""])
        ends = np.flatnonzero(_SPACE[np.frombuffer(joined, np.uint8)]) + 1
        offsets = np.append(0, ends).astype(np.int32)
        stretches = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
        coded = stretches.dictionary_encode()
        _, bounds, content = coded.dictionary.buffers()
        bounds, content = np.frombuffer(bounds, np.int32, len(coded.dictionary) + 1).tolist(), content.to_pybytes()
        different = [content[a : b - 1] for a, b in zip(bounds, bounds[1:])]
        self._learn(set(different) - self._known.keys())
        known = list(map(self._known.__getitem__, different))
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        places = coded.indices.to_numpy()
        own = sizes[places]
        after = np.cumsum(own)
        source = np.repeat((np.cumsum(sizes) - sizes)[places] - after + own, own)
        ids = np.frombuffer(b"".join(known), "<u4")[source + np.arange(len(source))]
        last = np.searchsorted(ends, np.cumsum([len(x) + 1 for x in group]))
        cuts = after[last].tolist()
        for start, end in zip([0, *cuts], cuts):
            yield ids[start:end]

    def decode(self, ids: Sequence[int]) -> bytes:
        """The tokens of the ids, special ones included, joined by spaces, in UTF-8."""
        return b" ".join(map(self._tokens.__getitem__, ids))


_encoders: dict[tuple, TextEncoder] = {}


def encoder_for(spec: str, merger: Callable[[str], Merge] = PairMerger) -> TextEncoder:
    """The process's encoder for a vocabulary, made at its first use; it remembers words between tasks."""
    key = (hash(spec), merger)
    if key not in _encoders:
        _encoders[key] = TextEncoder(spec, merger)
    return _encoders[key]


def encode_documents(docs: DataFrame, spec: str, decode: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and, unless ``decode`` is false, their decoded text for every document.

    ``spec`` is the content of the vocabulary file, so that executors need no copy of the file.
    Returns the id column, ``ids`` (array of int) and ``decoded`` (string).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(spec)
        for batch in batches:
            for part in slices(batch):
                ids = list(encoder.encode(x.as_py() for x in part.column(1)))
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)
                columns = {"id": part.column(0), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))}
                if decode:
                    columns["decoded"] = pa.array([encoder.decode(x.tolist()) for x in ids], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)
        encoder.finish()

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, ids array<int>{', decoded string' if decode else ''}"
    return chosen.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def slices(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``size`` bytes, one row at least, to bound what a task holds."""
    rows = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
