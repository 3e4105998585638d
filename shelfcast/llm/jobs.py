"""The operators of this package applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document, page,
piece or hit, with digests where the operator itself yields texts or ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    clustering, cotraining, license_scan, mixing, packing, quality_rules, simhash, toxicity, url_rules, vector_search, warc, whitening,
)
from shelfcast.llm.text import small_batches, spaced_words
from shelfcast.session import table_path

URL_RULES_SQL = """
    SELECT * FROM VALUES
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, action)
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return license_scan.license_report(_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ratios and quality verdict of every document."""
    return quality_rules.quality_report(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of every document's words the mix of sources takes, beside its source's target."""
    spans, docs = mixing.mix(_table(spark, data_dir, "documents"), F.size(spaced_words(F.col("text"))))
    taken = spans.groupBy("row").agg(F.sum("take").alias("taken"))
    return docs.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def word_tokenizer(folder: str | None = None) -> str:
    """The definition of the tokenizer that packing uses; the folder defaults to TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 2048 tokens, and a checksum of their ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), word_tokenizer(), capacity=2048)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its metadata, learned from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = cotraining.page_quality(docs, labels.where(~held_out))
    return scored.withColumns({"held_out": held_out, "kept": F.col("score") >= 0.5})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record in the archives written from the pages table, in order of URL key and time."""
    found = warc.capture_histories(_table(spark, data_dir, "pages"), least_bytes=1000)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "place")


def fixed_point(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, null for a null or non-finite one; sizes stop at 2**53."""
    bound = F.lit(2**53)
    scaled = lambda x: F.greatest(-bound, F.least(bound, F.floor(x.cast("double") * scale)))
    return F.transform(vector, lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), scaled(x)))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, from 40 centroids and five rounds."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding"), 256).alias("embedding"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = clustering.cluster_vectors(vectors, order, k=40, rounds=5, width=64)
    long = lambda name: F.col(name).try_cast("long").alias(name)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return found.select(F.col("id").alias("vec_id"), "cluster", *map(long, ("distance", "cluster_inertia", "inertia")), digest)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen whitened components of every embedding, in a row each, with the vector's exact distance from the mean."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding"), 64).alias("embedding"))
    vectors = vectors.withColumn("embedding", F.transform("embedding", lambda x: x + 1_000_000))
    rows, model, error = whitening.whiten(vectors, components=16)
    n, middle, rest = F.lit(model.n).cast("long"), F.lit(model.middle).cast("array<long>"), F.lit([s % model.n for s in model.sums]).cast("array<long>")

    def squares(kind: str) -> Column:
        """The sum of (n * x - S)**2; the mean goes off first, so that no product is larger than the difference."""
        parts = F.zip_with(F.zip_with("vector", middle, lambda x, m: (x - m).cast(kind) * n), rest, lambda x, r: x - r)
        return F.aggregate(parts, F.lit(0).cast(kind), lambda total, x: total + x * x)

    deviation = F.when(squares("double") < 9.2e18, squares("long"))
    rows = rows.select(F.col("id").alias("vec_id"), n.alias("n"), deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at") + 1)
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding"), 256).alias("embedding"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").try_cast("long").alias("score"))
