"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is trained by follow-the-regularised-leader with a learning rate for each coordinate. Its
L1 penalty leaves few weights that are not zero, and those go to the executors. Features are the
words, the pairs of neighbouring words and the pairs with one word between them; each counts once
in a text, so long texts are not more toxic for their length.

Training takes at most ``max_rows`` labelled documents, half of them toxic where there are enough,
chosen by a hash of their ids, each with its whole text. The bias is then corrected to the share of
toxic documents among all labels, so scores mean the same for tables of any size. Scoring covers all
documents.

* A null or empty text has no features and gets the score of the bias alone.
* Documents without a label, or with a null one, are not trained on. Repeated labels count again.
* Without any label no text is called toxic: all get the same score below 0.5. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import word_groups

BITS = 20
_NEXT, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(words: np.ndarray) -> np.ndarray:
    """The slots of a text's words, word pairs and skip-grams, given the words' hashes; slots may repeat."""
    grams = np.concatenate([words, words[:-1] * _NEXT + words[1:], words[:-2] * _SKIP - words[2:]])
    return ((grams * _NEXT) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """The weights that are not zero."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.slots] = self.weights
        return table

    def score(self, found: np.ndarray, table: np.ndarray) -> float:
        """The probability that a text with these features is toxic."""
        known = np.unique(found[table[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + table[known].sum(dtype=np.float64), -50, 50))))


def _each(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, words, bounds in word_groups(x.as_py() for x in texts):
        yield from (features(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:]))


def fit(rows: list[np.ndarray], labels: np.ndarray, alpha=1.0, beta=1.0, l1=10.0, l2=0.1, passes: int = 6) -> ToxicityModel:
    """Train on the features and the label (0 or 1) of each row."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS
    rows = [np.append(np.unique(r), bias) for r in rows]
    penalty = np.full(len(z), l1)
    penalty[bias] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - labels[i]
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    final = weights(slice(None))
    slots = np.flatnonzero(final[:-1])
    return ToxicityModel(float(final[-1]), slots, final[slots])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 6000) -> ToxicityModel:
    """Fit on at most ``max_rows`` of the labelled documents.

    Both tables are joined on ``doc_id``. Only the sample's feature numbers reach the driver.
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for x in (0, 1)]
    sample = chosen[0].union(chosen[1])
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(x).astype("<i4").tobytes() for x in _each(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "features"])

    rows = texts.select("label", "text").mapInArrow(extract, "label int, features binary").collect()
    rows.sort(key=lambda r: (r.label, r.features))
    found = [np.frombuffer(r.features, "<i4") for r in rows]
    if not rows:
        return ToxicityModel(-1.0, np.empty(0, np.int64), np.empty(0))
    model = fit(found, np.array([r.label for r in rows], float))
    totals = {r.label: r["count"] for r in known.where("label in (0, 1)").groupBy("label").count().collect()}
    if len(totals) == 2:
        clean, toxic = (totals[x] / min(totals[x], max_rows // 2) for x in (0, 1))
        model.bias += float(np.log(toxic / clean))
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher for toxic) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.dense()
        for batch in batches:
            scores = [model.score(x, table) for x in _each(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
