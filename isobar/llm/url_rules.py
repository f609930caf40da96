"""Allow and block rules for URLs, by host and path.

A rule names a host and the start of a path, such as ``example.com`` and ``/en/``. It fits its host
and all subdomains where the URL's path starts with the rule's. The longest fitting rule decides.

Each URL is expanded into expressions: every suffix of its host at a dot with every start of its
path that ends in a slash. Rules are filed under the expression that their path reaches. The two
meet in an equi-join on the first four bytes of the expression's SHA-256 digest; the full digest and
the rest of the rule's path are confirmed after it. So the work follows the URLs, whatever the
number of rules.

* The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z are lower-cased.
  The path follows up to ``?`` or ``#``. A null URL, or one without ``://``, has neither.
* A URL that no rule fits is allowed.
* Of equally long rules, ``block`` goes before ``allow``. Repeated rules and rows are no problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digests(host: Column, folder: Column) -> Column:
    digest = F.sha2(F.concat(host, folder).cast("binary"), 256)
    return F.struct(F.substring(digest, 1, 8).alias("short"), digest.alias("digest"))


def _starts(parts: Column, first: int) -> Column:
    """The numbers from ``first`` to the array's size, or none."""
    return F.when(F.size(parts) >= first, F.sequence(F.lit(first), F.size(parts))).otherwise(F.array().cast("array<int>"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page's ``host``, ``path``, deciding ``rule`` (null for none) and ``verdict``.

    ``rules`` has ``host``, ``path`` (starting with a slash) and ``verdict`` (``allow`` or ``block``).
    """
    filed = rules.select(
        F.col("path").alias("rule_path"), F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"),
        F.inline(F.array(_digests(F.col("host"), F.regexp_extract("path", r"(?s)^(.*/)", 1)))),
    ).distinct()
    url = F.col(url_col).cast("string")
    asked = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path")
    )
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(_starts(labels, 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(_starts(folders, 2), lambda i: F.concat(F.array_join(F.slice(folders, 1, i - 1), "/"), F.lit("/")))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: _digests(s, p))))
    fitting = (
        asked.select("row", "path", F.inline(expressions))
        .join(filed.withColumnRenamed("digest", "rule_digest"), "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path")))
        .groupBy("row")
        .agg(F.max(F.struct(F.length("rule").alias("length"), F.col("rule_verdict").alias("verdict"), "rule")).alias("best"))
    )
    return asked.join(fitting, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict")
    )
