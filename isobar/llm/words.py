"""Words of texts as numbers, for operators that hash or compare word sequences."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text that are hashed together.
GROUP_BYTES = 1 << 20

_PUNCTUATION = string.punctuation.encode()
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(b" \t\n\v\f\r")] = False
_POWERS = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, np.uint64))
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def _hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where the words start."""
    data = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    codes = np.add.reduceat(data[inside[1:-1]] * _POWERS[within & 1023], firsts)
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    return codes ^ (codes >> np.uint64(29)), starts


def word_groups(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The words of neighbouring texts together, to spare small arrays.

    Yields the number of the group's first text, the hashes of its words, and each text's place
    among them: text ``i`` of the group has the words from ``bounds[i]`` to ``bounds[i + 1]``. A-Z
    count as lower case, ASCII punctuation is left out, and a null text has no words.
    """
    group: list[bytes] = []
    first = size = 0
    for text in texts:
        group.append((text or "").encode().translate(_LOWER, _PUNCTUATION))
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield first, *_group(group)
            first, group, size = first + len(group), [], 0
    if group:
        yield first, *_group(group)


def _group(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    raw = b" ".join([*group, b""])
    codes, starts, at = [], [], 0
    while at < len(raw):  # a very long text in stretches that end between words
        end = raw.find(b" ", at + 2 * GROUP_BYTES) + 1 or len(raw)
        found, where = _hashes(raw[at:end])
        codes.append(found)
        starts.append(where + at)
        at = end
    ends = np.cumsum([0, *(len(x) + 1 for x in group)])
    return np.concatenate(codes), np.searchsorted(np.concatenate(starts), ends)


def word_codes(text: str | None) -> np.ndarray:
    """The hashes of one text's words."""
    return next(word_groups([text]))[1]
