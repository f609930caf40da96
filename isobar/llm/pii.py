"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Each of them is an
entity to protect. A word can reveal an entity even where the entity itself is removed, as a rare
name does that only occurs in texts with one address. How much it reveals is measured over the whole
corpus: the pointwise mutual information of word and entity, as a share of the entity's own
information. At 1 the word occurs only in texts with the entity. Words at ``REMOVED`` or more are removed
from the documents of that entity, and those at ``GENERALISED`` or more replaced by a general term.

Most entities are too rare to say anything about a word. So each kind of personal data is protected
like one more entity: a name that only occurs in texts with some address gives away an address seen once.

Copies of a text or of a passage say nothing new about a word. So what counts is how many different
words stand before it and after it, whichever are fewer. Each neighbour weighs by how often it occurs, which
makes a thousand near-copies count as about one. There must be ``MIN_CONTEXTS`` of them, and so many that chance
alone would hardly put any word of the corpus into texts with the entity that often. Long texts have
more words, so an entity's chance is its texts' share of all characters.

* A null text counts as empty. Repeated rows, and rows with equal or null ids, stay separate.
* An empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import find_spans, replace_spans
from .storage import stored

REMOVED, GENERALISED = 0.95, 0.85
MIN_CONTEXTS = 3.0
#: How many words of the corpus may seem to reveal an entity by chance.
CHANCE_WORDS = 0.01

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: A match starts where its run of characters starts, or where the last match ended. Runs that lead
#: nowhere are then read once, and possessive repeats keep long runs off the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.regexp_like(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": lambda value: F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")),
    "phone": lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15),
}


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"]))


def _words(text: Column) -> Column:
    """The words of at least three letters; those that touch a digit or @ belong to other data."""
    plain = F.array_join(F.regexp_extract_all(text, F.lit(r"(?<!\S)[^\s0-9@]++(?!\S)"), F.lit(0)), " ")
    return F.filter(F.split(F.lower(plain), r"[^\p{L}]+"), lambda word: F.length(word) >= 3)


def entity_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind of personal data."""
    return {kind: find_spans(text, F.lit(pattern), _VALID[kind]) for kind, pattern in PATTERNS.items()}


def _protected(found: DataFrame) -> DataFrame:
    """``row``, ``entity``, ``entity_rows`` and ``characters``: the documents of each kind, and of each entity in enough documents.

    Entities that occur in exactly the same documents are one, so copies of a long list of addresses count once.
    """
    spans = found.select("row", F.length("text").alias("length"), F.inline("base"))
    size = [F.count("*").alias("entity_rows"), F.sum("length").alias("characters")]
    single = spans.select("row", "length", F.lower("value").alias("value")).distinct()
    same = single.groupBy("value").agg(*size, F.bit_xor(F.xxhash64("row")).alias("rows")).where(F.col("entity_rows") >= MIN_CONTEXTS)
    same = same.withColumn("entity", F.concat_ws(":", "entity_rows", "rows"))
    kinds = spans.select("row", "length", F.col("kind").alias("entity")).distinct()
    columns = ["row", "entity", "entity_rows", "characters"]
    return single.join(same, "value").select(*columns).distinct().union(
        kinds.join(F.broadcast(kinds.groupBy("entity").agg(*size)), "entity").select(*columns)
    )


def revealing_words(found: DataFrame) -> DataFrame:
    """``row``, ``word`` and ``share``: how much of an entity's information a document's word discloses.

    ``found`` has the ``row``, ``text`` and ``base`` spans of every document. Shares below ``GENERALISED`` are left out.
    """
    rows, characters = found.agg(F.count("*"), F.sum(F.length("text"))).first()
    protected = stored(_protected(found), "protected-entities")
    words = found.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("word_rows"))
    words = stored(words.where(F.col("word_rows") >= MIN_CONTEXTS), "word-counts")
    # A word in more documents than this can't reach the least share, even if the entity is always there.
    most = F.col("entity_rows") * F.pow(rows / F.col("entity_rows"), F.lit(1 - GENERALISED))
    limit = protected.agg(F.max(most)).first()[0] or 0.0
    frequent = stored(words.where(F.col("word_rows") > limit).select("word"), "frequent-words")  # few, and of a known size
    holders = found.where(F.size("base") > 0)
    own = _words(F.col("text"))
    present = holders.select("row", F.explode(F.array_distinct(own)).alias("word")).join(frequent, "word", "left_anti")
    keys = ["entity", "word", "entity_rows", "characters", "word_rows"]
    together = present.join(words, "word").join(protected, "row").where(F.col("word_rows") <= most).groupBy(*keys).agg(F.count("*").alias("together"))
    hits = F.col("together") / F.col("word_rows")
    share = 1 + F.try_divide(F.log(hits), F.log(rows / F.col("entity_rows")))
    likely = stored(together.withColumn("share", share).where((F.col("share") >= GENERALISED) & (F.col("together") >= MIN_CONTEXTS)), "likely-words")

    neighbours = F.arrays_zip(own, F.concat(F.array(F.lit("")), own), F.slice(own, 2, F.greatest(F.size(own), F.lit(1))))
    places = holders.select("row", F.inline(neighbours).alias("word", "before", "after")).join(likely.select("word").distinct(), "word")
    places = places.groupBy("row", "word").agg(F.min(F.struct("before", "after")).alias("context"))
    places = stored(places.join(protected.select("row", "entity"), "row").join(likely, ["entity", "word"]), "words-with-entities")
    sides = places.select("entity", "word", F.posexplode(F.array("context.before", "context.after")).alias("side", "neighbour"))
    seen = sides.groupBy("entity", "word", "side", "neighbour").agg(F.count("*").cast("double").alias("n"))
    different = F.sum("n") * F.sum("n") / F.sum(F.col("n") * F.col("n"))
    contexts = seen.groupBy("entity", "word", "side").agg(different.alias("contexts")).groupBy("entity", "word").agg(F.min("contexts").alias("contexts"))
    # The bound for the tail of a binomial distribution, with contexts in place of documents.
    chance = F.col("characters") / max(characters or 0, 1)
    misses = F.when(hits < 1, (1 - hits) / hits * (F.log(1 - hits) - F.log(1 - chance))).otherwise(0.0)
    unlikely = F.col("contexts") * (F.log(hits) - F.log(chance) + misses) >= math.log(max(words.count(), 1) / CHANCE_WORDS)
    revealing = places.join(contexts, ["entity", "word"]).where((F.col("contexts") >= MIN_CONTEXTS) & (hits > chance) & unlikely)
    return revealing.groupBy("row", "word").agg(F.max("share").alias("share"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``text`` and ``spans``: personal data by kind, then revealing words (``term``).

    A span has ``kind``, ``start``, ``end`` (exclusive, in code points) and ``value``. ``removed``
    and ``generalised`` are patterns for the document's revealing words, or null. Other columns of
    ``docs`` are kept in ``document``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("document"), text.alias("text")
    )
    kinds = entity_spans(F.col("text"))
    named = [_named(kind, F.col(kind)) for kind in kinds]
    found = found.withColumns(kinds).select("row", "document", "text", F.concat(*named).alias("base"))
    found = stored(found, "personal-data")
    words = revealing_words(found)
    chosen = {"removed": F.col("share") >= REMOVED, "generalised": F.col("share") < REMOVED}
    patterns = words.groupBy("row").agg(*(F.collect_set(F.when(test, F.col("word"))).alias(name) for name, test in chosen.items()))
    patterns = patterns.select("row", *(F.when(F.size(name) > 0, _any_of(F.col(name))).alias(name) for name in chosen))
    patterns = stored(patterns, "revealing-words")  # its size is then known, and a small one spares a shuffle of all texts
    terms = _named("term", F.array_sort(F.concat(*(find_spans(F.col("text"), F.col(name)) for name in chosen))))
    return found.join(patterns, "row", "left").select(
        "document", "text", F.when(F.coalesce("removed", "generalised").isNull(), F.col("base")).otherwise(F.concat("base", terms)).alias("spans"),
        "removed", "generalised",
    )


def _any_of(words: Column) -> Column:
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.array_sort(words), "|"), F.lit(r")(?!\p{L})"))


def sanitise(found: DataFrame) -> DataFrame:
    """The result of ``find_personal_data`` with personal data and revealing words replaced in ``text``.

    Each kind is a step of its own, as the next one reads the text several times.
    """
    for kind, pattern in PATTERNS.items():
        found = found.withColumn("text", replace_spans(F.col("text"), F.lit(pattern), F.lit(f"[{kind}]"), _VALID[kind]))
    for name, tag in (("removed", ""), ("generalised", "[term]")):
        found = found.withColumn("text", F.coalesce(replace_spans(F.col("text"), F.col(name), F.lit(tag)), F.col("text")))
    return found
