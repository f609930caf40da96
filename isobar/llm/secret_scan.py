"""Credentials in texts, told from harmless strings by a random forest.

Every long run of letters and digits is a candidate, and so is every value that is assigned to a
credential's name, whatever its length and characters. Most are no secrets: card numbers, hashes,
paths, made-up examples. The forest is trained on labelled findings and sees a candidate's length,
how often it changes between digits, capitals and small letters, how much of it consists of words
that the corpus knows, the document's path, and the words next to it.

Where no reviewed findings exist, ``label_by_format`` labels the clear ones by the formats of
well-known credentials. The forest then judges the unclear ones by what it learned from these.

* A null or empty text has no candidates. A null path counts as an empty one.
* Repeated rows each give their own findings. An empty table gives none.
* If all labels are equal, every candidate gets that label as its score. Without labels it is 0.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import find_spans
from .storage import stored

_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
#: The first two conditions are cheap and rule out nearly all places. A quoted value ends at its quote.
_ASSIGNED = (
    r"(?<=[:=\s\"'])(?<=[:=]\s{0,4}[\"']?)(?<=(?i:pass|pwd|secret|token|key|auth|cred)[A-Za-z0-9_-]{0,24}[\"']?\s{0,4}[:=]\s{0,4}[\"']?)"
    r"(?:(?<=\")[^\"\r\n]++|(?<=')[^'\r\n]++|(?<![\"'])[^\s\"':=][^\s\"',;]*+)"
)
CANDIDATE = f"{_ASSIGNED}|{_RUN}"
#: Characters before and after a candidate that are looked at.
BEFORE, AFTER = 40, 20
#: Documents that must have a word for the dictionary to know it.
MIN_WORD_DOCUMENTS = 5

_ACCESS_KEY = "(?i)^AKIA[0-9A-Z]{16}$"
_MIXED = r"^(?=.*[0-9])(?=.*[A-Za-z])\S{8,}$"
_RANDOM = "^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/]{32,}$"

_NAMED = r"(?i)(?:pass|pwd|secret|token|key|auth|cred)[a-z0-9_-]*[\"']?\s*[:=]\s*[\"']?$"
_PRETENDED = r"(?i)example|sample|dummy|fake|your"
_TEST_PATH = r"(?i)test|example|sample|docs?/|mock|fixture"
_CHANGE = r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"

FEATURES = [
    "length", "changes", "digits", "capitals", "signs", "variety", "dictionary", "test_path", "path_depth", "named", "quoted", "pretended",
]


def find_candidates(docs: DataFrame, path_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after`` of every candidate, and ``FEATURES``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), text.alias("text"))
    found = chosen.withColumn("found", find_spans(F.col("text"), F.lit(CANDIDATE))).where(F.size("found") > 0)
    found = found.select("id", "path", "text", F.inline("found"))
    before = F.substring("text", F.greatest(F.col("start") - BEFORE, F.lit(0)) + 1, F.least("start", F.lit(BEFORE)))
    after = F.substring("text", F.col("end") + 1, F.lit(AFTER))
    found = stored(found.select("id", "path", "start", "end", "value", before.alias("before"), after.alias("after")), "secret-candidates")
    return _with_features(found, _coverage(found, chosen))


def _coverage(found: DataFrame, chosen: DataFrame) -> DataFrame:
    """The letters of each value that belong to words of the corpus."""
    words = chosen.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    known = words.where(F.length("word") >= 3).groupBy("word").count().where(F.col("count") >= MIN_WORD_DOCUMENTS)
    values = found.select("value").distinct()
    parts = values.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    return parts.join(known.select("word"), "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))


def _with_features(found: DataFrame, coverage: DataFrame) -> DataFrame:
    value, length = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "changes": share(_CHANGE),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "signs": share("[+/_-]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "dictionary": F.coalesce("covered", F.lit(0)) / length,
        "test_path": F.regexp_like("path", F.lit(_TEST_PATH)),
        "path_depth": F.regexp_count("path", F.lit("/")),
        "named": F.regexp_like("before", F.lit(_NAMED)),
        "quoted": F.regexp_like("after", F.lit("^[\"']")),
        "pretended": F.regexp_like(F.concat("before", F.lit(" "), "after"), F.lit(_PRETENDED)),
    }
    found = found.join(coverage, "value", "left")
    return found.select("id", "path", "start", "end", "value", "before", "after", *(c.cast("double").alias(n) for n, c in features.items()))


def label_by_format(candidates: DataFrame) -> DataFrame:
    """The candidates with ``label``: 1 for a clear secret, 0 for a clearly harmless string, null for others.

    A cloud access key is a secret, and so are letters mixed with digits that are assigned to a
    credential's name. Other assigned values and long mixed strings are unclear. ``named`` becomes 0,
    as a forest that saw the name would only learn this rule.
    """
    assigned = F.col("named") == 1
    secret = F.regexp_like("value", F.lit(_ACCESS_KEY)) | (assigned & F.regexp_like("value", F.lit(_MIXED)))
    unclear = assigned | F.regexp_like("value", F.lit(_RANDOM))
    return candidates.withColumn("label", F.when(secret, 1).when(~unclear, 0)).withColumn("named", F.lit(0.0))


def train(findings: DataFrame, max_rows: int = 20_000, trees: int = 30) -> RandomForestClassificationModel | float:
    """Fit on at most ``max_rows`` findings with ``FEATURES`` and a ``label`` (1 for a secret), chosen by a hash.

    Returns a score for all candidates instead of a forest if there are not two different labels.
    """
    chosen = findings.where("label is not null").orderBy(F.xxhash64("value", "start"), "value", "start").limit(max_rows)
    rows = _assembled(chosen).select(F.col("label").cast("double").alias("label"), "features")
    labels = [r.label for r in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        return labels[0] if labels else 0.0
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=1).fit(rows)


def score_candidates(candidates: DataFrame, model: RandomForestClassificationModel | float) -> DataFrame:
    """The candidates with ``score``, the forest's probability that each is a secret."""
    kept = [c for c in candidates.columns if c not in FEATURES]
    if isinstance(model, float):
        return candidates.select(*kept, F.lit(model).alias("score"))
    return model.transform(_assembled(candidates)).select(*kept, vector_to_array("probability")[1].alias("score"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
