"""Jobs of (spark, folder of tables) that apply each operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pleito.llm import (
    bpe,
    decontaminate,
    html_text,
    jaccard_join,
    language_id,
    quality_rules,
    resampling,
    sharding,
    spelling_variants,
    toxic_spans,
    url_reputation,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    documents = _table(spark, folder, "documents").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = language_id.fit(documents.where("not held_out"))
    return language_id.predict(documents.select("doc_id", "held_out", "text"), model)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether it is good enough to keep."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(_table(spark, folder, "pages"), html_text.train())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate texts that each document belongs to."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by address rules or its host's reputation."""
    bad = url_reputation.junk_page(F.col("html"), F.col("url"))
    return url_reputation.judge_pages(_table(spark, folder, "pages"), bad)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which of its items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of what they decode to."""
    return bpe.token_digests(bpe.tokenize(_table(spark, folder, "documents"), bpe.read_vocabulary()))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards of near equal bytes."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    documents = _table(spark, folder, "documents").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = toxic_spans.fit(documents.where("not held_out"), _table(spark, folder, "labels"))
    return toxic_spans.predict(documents.select("doc_id", "held_out", "text"), model)


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents, each with the commoner word that it is a spelling variant of."""
    return spelling_variants.spelling_groups(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and rank in a draw of five in a hundred that resembles the benchmark."""
    found = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
