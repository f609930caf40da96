"""Quality rules: a few fixed limits and boosted trees over statistics of each text.

Documents that are too short or repeat themselves too much fail at once. For the others, trees
trained on labelled documents decide; more symbols, repeats, shouting or repeated lines can only
lower a document's chances.

Words are stretches without ASCII white space. A null or empty text has none and fails.
Training takes at most ``max_rows`` labelled documents, chosen by a hash of their ids; documents
without a label, or with a null one, are left out of it. Repeated rows each get their own result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees, fit

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: The probability of good quality from which the trees keep a document.
LEAST_QUALITY = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and whether more of it may raise (1) or lower (-1) the quality, or both (0).
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "capitals": -1,
    "digits": 0,
    "punctuation_per_word": 0,
    "exclamations_per_word": -1,
    "bars_per_word": -1,
    "words_per_line": 0,
}
_CAPITALS, _DIGITS, _MARKS = (x.encode() for x in (string.ascii_uppercase, string.digits, string.punctuation))


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The text's counts (``COUNTS``) and features (``FEATURES``)."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    counts = [n, chars, symbols, len(lines) - len(set(lines)), repeated_words(words)]
    each, size = max(n, 1), max(len(raw), 1)
    found = [
        np.log1p(n), chars / each, symbols / each, counts[3] / max(len(lines), 1), counts[4] / each,
        _share(raw, _CAPITALS, size), _share(raw, _DIGITS, size), _share(raw, _MARKS, each),
        raw.count(b"!") / each, raw.count(b"|") / each, n / max(len(lines), 1),
    ]
    return counts, found


def _share(raw: bytes, kind: bytes, of: int) -> float:
    return (len(raw) - len(raw.translate(None, kind))) / of


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words stand in a window of ``size`` words that occurs at least twice."""
    if len(words) <= size:
        return 0
    codes = pd.factorize(np.array(words, object))[0].astype(np.int64)
    windows = codes
    for step in range(1, size):
        windows = pd.factorize(windows[:-1] * len(words) + codes[step:])[0]
    twice = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for step in range(size):
        covered[step : step + len(twice)] |= twice
    return int(covered.sum())


def _measured(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the features of a batch, a row for each text."""
    found = [statistics(x.as_py()) for x in texts]
    counts = np.array([x for x, _ in found], np.int64).reshape(-1, len(COUNTS))
    return counts, np.array([x for _, x in found], float).reshape(-1, len(FEATURES))


def _failed(n_words, n_repeat_words):
    """Whether counts, as columns or arrays, break the fixed limits."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 8000) -> BoostedTrees:
    """Fit the trees on at most ``max_rows`` labelled documents, joined on ``doc_id``.

    Only the statistics of the sample reach the driver. Without any labelled document, the trees
    accept everything.
    """
    sample = labels.where(F.col(label_col).isNotNull()).select("doc_id", F.col(label_col).cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    joined = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(list(_measured(batch.column(1))[1]), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), features], ["label", "features"])

    rows = sorted(map(tuple, joined.select("label", "text").mapInArrow(measure, "label int, features array<double>").collect()))
    features = np.array([f for _, f in rows] or [[0.0] * len(FEATURES)])
    return fit(features, np.array([x for x, _ in rows] or [1], float), np.array(list(FEATURES.values())))


def judge_documents(
    docs: DataFrame, model: BoostedTrees, least: float = LEAST_QUALITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's counts, ``base_failed``, the trees' ``quality`` and the verdict ``kept``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measured(batch.column(1))
            columns = [batch.column(0), *map(pa.array, counts.T), pa.array(model.predict(features))]
            yield pa.RecordBatch.from_arrays(columns, ["id", *COUNTS, "quality"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, quality double"
    return (
        chosen.mapInArrow(judge, schema)
        .withColumn("base_failed", _failed(F.col("n_words"), F.col("n_repeat_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
        .withColumnRenamed("id", id_col)
    )


def keep_good(docs: DataFrame, model: BoostedTrees, least: float = LEAST_QUALITY) -> DataFrame:
    """The rows of ``docs`` whose text ``judge_documents`` would keep."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measured(batch.column(place))
            failed = _failed(counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")])
            yield batch.filter(pa.array(~failed & (model.predict(features) >= least)))

    return docs.mapInArrow(keep, docs.schema)
