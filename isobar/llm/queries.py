"""Each operator applied to its whole table, as functions of a session and a folder of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import bpe, decontamination, packing, pii, quality, secret_scan, sharding, simhash, token_files, toxicity, url_rules, whitening
from . import hard_negatives as mining
from .storage import stored

#: Rules for the crawled pages: host, path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = 24
VOCABULARY = "word_bpe_49k.json"


def vocabulary(folder: str | None = None) -> str:
    """The content of the vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=3)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every crawled page with the rule that allows or blocks its URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages"), rules)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bpe.encode_documents(read_table(spark, sf_dir, "documents"), vocabulary())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there."""
    return sharding.assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents on which models are judged and never trained."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the held-out fifth's labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.where(~held_out()))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics and whether it is good enough to keep."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    judged = quality.judge_documents(docs, quality.train(docs, labels.where(~held_out())))
    return judged.select(*(c for c in judged.columns if c != "quality"), "quality")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that occur in documents, exactly or with a fifth of their words changed."""
    return decontamination.find_benchmark_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' tokens to packed files, and describe each document from the files."""
    path = token_files.write_token_files(read_table(spark, sf_dir, "documents"), vocabulary(), end_id=2)
    found = token_files.read_documents(spark.read.parquet(path), token_files.checksum, "long")
    return found.withColumnRenamed("value", "ids_crc32")


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every string in the documents that the forest takes for a secret."""
    candidates = secret_scan.find_candidates(read_table(spark, sf_dir, "documents"), path_col="source")
    candidates = stored(candidates, "scored-candidates")
    model = secret_scan.train(secret_scan.label_by_format(candidates))
    found = secret_scan.score_candidates(candidates.withColumn("named", F.lit(0.0)), model).where("score >= 0.5")
    return found.select(F.col("id").alias("doc_id"), "start", "end", "value", "score")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data and revealing words: counts, a digest, and all spans."""
    found = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "document.doc_id", *map(count, pii.PATTERNS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Negatives for every hundredth embedding, with a seventh of the labels moved on by one as label noise."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = read_table(spark, sf_dir, "embeddings").withColumn("label", moved)
    return mining.mine_hard_negatives(table, F.col("vec_id") % 100 == 0, scale=256)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's 32 strongest whitened components, one row for each."""
    table = read_table(spark, sf_dir, "embeddings")
    model = whitening.fit(table, components=32, scale=64, offset=1_000_000)
    error = whitening.identity_error(table, model)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    rows = whitening.whiten(table, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of its ids."""
    docs = read_table(spark, sf_dir, "documents")
    packed = packing.pack_documents(docs, vocabulary(), end_id=0, size=2048, value=token_files.checksum, kind="long")
    return packed.select("doc_id", "piece", "start", "length", F.col("value").alias("ids_crc32"), "sequence_id", "offset")
