"""Packing of documents into sequences, on lengths and texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from isobar.llm.packing import pack_documents, plan_sequences


def places(counts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Each sequence's (place, length) pairs, from the plan."""
    found = defaultdict(list)
    for length, rows in plan_sequences(counts).items():
        ends = [*rows[1:, 0], counts[length]]
        for (first, sequence, each, offset), end in zip(rows.tolist(), ends):
            for n in range(int(end) - first):
                found[sequence + n // each].append((offset + n % each * length, length))
    return found


@pytest.mark.parametrize(
    ("size", "lengths"),
    [
        (10, [10, 7, 3, 5, 5, 4, 4, 2, 9, 1, 6, 2, 2]), (2048, [1] * 5000), (1, [1] * 4), (100, [51] * 9 + [49] * 4), (64, [3] * 50),
        (2048, [random.Random(i).randint(1, 2048) for i in range(4000)]),
        (2048, [min(2048, int(random.Random(i).lognormvariate(5, 1)) + 1) for i in range(4000)]),
    ],
)
def test_plan_places_every_piece_without_gaps(size, lengths):
    counts = np.bincount(lengths, minlength=size + 1)
    found = places(counts)
    assert sorted(length for pieces in found.values() for _, length in pieces) == sorted(lengths)
    for pieces in found.values():
        at = 0
        for place, length in sorted(pieces):
            assert place == at
            at += length
        assert at <= size
    fewest = max(-(-sum(lengths) // size), sum(2 * n > size for n in lengths))
    assert len(found) <= 1.01 * fewest + 1


def test_exact_complements_fill_sequences():
    # 9 + 6 + 3 + 2 and 8 + 7 + 5 fill 20 exactly; longest-first alone would leave gaps.
    assert len(places(np.bincount([9, 6, 3, 2, 8, 7, 5] * 30, minlength=21))) == 60


def test_documents_in_sequences(spark):
    spec = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    rng = random.Random(2)
    texts = [None, "", "one", "one", "a b c " * 40, "long " * 333] + ["x y " * rng.randint(0, 20) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 5, "z") for i, t in enumerate(texts)], "doc_id long, text string, length int, task string")
    packed = pack_documents(docs.repartition(5), spec, end_id=7, size=50)
    library, rows = Tokenizer.from_str(spec), packed.collect()
    whole, sequences = defaultdict(dict), defaultdict(dict)
    for row in rows:
        assert len(row.value) == row.length and row.start == 50 * row.piece
        whole[row.doc_id][row.piece] = row.value
        sequences[row.sequence_id][row.offset] = row.length
    for i, text in enumerate(texts):
        assert sum((whole[i][n] for n in sorted(whole[i])), []) == [*library.encode(text or "", add_special_tokens=False).ids, 7]
    for pieces in sequences.values():
        assert sorted(pieces) == np.cumsum([0, *(pieces[k] for k in sorted(pieces))])[:-1].tolist() and sum(pieces.values()) <= 50
    assert len(sequences) <= -(-sum(r.length for r in rows) // 50) + 1
    assert pack_documents(docs.where("false"), spec, end_id=7, size=50).count() == 0
