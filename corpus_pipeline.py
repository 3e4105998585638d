"""From raw documents to packed training sequences, one written table per stage.

The stages drop toxic documents, then those that fail the quality rules, keep one
of each group of near-duplicates, mix the sources to their target weights and
pack what is left into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import mixing, packing, quality_rules, simhash, toxicity
from shelfcast.llm.jobs import word_tokenizer
from shelfcast.llm.text import small_batches, spaced_words
from shelfcast.session import run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity; the labels table teaches the model."""
    small_batches(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of close fingerprints: the first row with the smallest doc_id.

    Rows are told apart by a number, so copies go even if they share a doc_id or
    have none. A row without a doc_id stays only if its whole group has none.
    """
    numbered = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).checkpoint()
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    found = simhash.near_duplicates(numbered.select(key.alias("key"), "doc.text"), id_col="key", shingle=4, max_bits=4)
    first = found.where(F.col("key.row") == F.col("component.row")).select("key.row")
    return numbered.join(first, "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source's documents as often, and the last time as far, as its target weight asks for."""
    return mixing.mixed_documents(docs, F.size(spaced_words(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, word_tokenizer(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's table, after each stage has been written to the shared folder and read again."""
    table, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, table, sf_dir).write.parquet(f"{folder}/{i}")
        table = spark.read.parquet(f"{folder}/{i}")
    return table
