"""Toxicity models trained on a part of the labels."""

from __future__ import annotations

import random

from isobar.llm import toxicity


def test_a_bounded_sample_keeps_the_share_of_toxic_documents(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=5)), int(i % 10 == 0)) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole, part = (toxicity.train(table, table.select("doc_id", "toxic"), max_rows=n) for n in (6000, 200))
    assert abs(whole.bias - part.bias) < 0.7


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words", 0.5), (2, None, 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        assert all(r.score < 0.5 for r in toxicity.score_documents(docs, toxicity.train(docs, known)).collect())
    assert toxicity.score_documents(docs.where("false"), toxicity.train(docs.where("false"), labels)).isEmpty()
