"""Secrets in texts: candidates, labels by format, and what the forest makes of unclear findings. All values are made up."""

from __future__ import annotations

import os
from collections import Counter

from isobar.llm import secret_scan
from isobar.sources.tables import read_table


def test_assigned_values_of_any_form_are_candidates(spark):
    texts = {
        'password = "Tr0ub4dor&3" end': "Tr0ub4dor&3", "é API_KEY=abcdefgh, next": "abcdefgh", '{"auth_token": "two words"}': "two words",
        "secret: 'x'": "x", "colour = blue, size: 12": None,
    }
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, value int")
    found = {r.id: (r.value, r.named) for r in secret_scan.find_candidates(docs, "source").collect()}
    assert found == {i: (value, 1.0) for i, value in enumerate(texts.values()) if value}


def test_labels_by_format(spark):
    rows = [
        (1.0, "9233A8EC11D04F7B9233A8EC11D04F7B", 1), (1.0, "aB3dE6gH9kL2mN5p", 1), (1.0, "Tr0ub4dor&3", 1), (0.0, "AKIA" + "Q7" * 8, 1),
        (1.0, "placeholder", None), (0.0, "9233a8ec11d04f7b9233a8ec11d04f7b", None), (0.0, "123456789012345678", 0),
    ]
    found = secret_scan.label_by_format(spark.createDataFrame(rows, "named double, value string, expected int")).collect()
    assert [r.label for r in found] == [r.expected for r in found]
    assert {r.named for r in found} == {0.0}


#: Findings labelled by hand that no format decides.
UNCLEAR = {
    'api_key = "qXvTzLkRwPbNsMdGhJfY"': 1, "token: ZkWqPxRvTnLbMcJd": 1, "secret='hGtRfDxSwQzNvBmK'": 1, "auth_token: wQzXcVbNmKjHgFdS": 1,
    "see 4fG7kQ2mX9vB3nZ8cL1pW6rT5yH0jD4sK2a": 1, "value 8Jk2Lm9Qw3Er7Ty5Ui1Op6As4Df0Gh8Jz": 1, "then xK9mQ2vL7nB4cR8tW3yZ6pH1jD5fG0sAe next": 1,
    "password = changeme": 0, "token: undefined": 0, "secret = placeholder": 0, "author: Smith": 0, "keyboard: german": 0, "auth: none": 0,
    "passenger = window": 0, "token = message": 0, "keyword: garden": 0, "path docs/guides/2024/release/notes/version12/index": 0,
}


def test_the_forest_judges_unclear_findings(spark, data_root):
    known = secret_scan.find_candidates(read_table(spark, os.path.join(data_root, "sf0.01"), "documents"), "source")
    model = secret_scan.train(secret_scan.label_by_format(known))
    docs = spark.createDataFrame([(i, t, "web") for i, t in enumerate(UNCLEAR)], "doc_id long, text string, source string")
    unclear = secret_scan.label_by_format(secret_scan.find_candidates(docs, "source"))
    expected = list(UNCLEAR.values())
    scored = secret_scan.score_candidates(unclear, model).collect()
    counts = Counter((expected[r.id], int(r.score >= 0.5)) for r in scored)
    recall, precision = counts[1, 1] / sum(expected), counts[1, 1] / max(counts[1, 1] + counts[0, 1], 1)
    # Labels by format hold no secret of letters alone, so the forest can't know the first four.
    assert recall >= 3 / 7 and precision >= 3 / 4, counts


def test_equal_or_missing_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "card 123456789012345678 and 9233a8ec11d04f7b9233a8ec11d04f7b", None)], "doc_id long, text string, source string")
    found = secret_scan.label_by_format(secret_scan.find_candidates(docs, "source"))
    for labelled, score in ((found, 0.0), (found.where("label is null"), 0.0), (found.selectExpr("* except (label)", "1 label"), 1.0)):
        assert {r.score for r in secret_scan.score_candidates(found, secret_scan.train(labelled)).collect()} == {score}
    empty = secret_scan.label_by_format(secret_scan.find_candidates(docs.where("false"), "source"))
    assert secret_scan.score_candidates(empty, secret_scan.train(empty)).isEmpty()
