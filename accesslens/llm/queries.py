"""The corpus operators over the tables of a data folder, with the settings
used in production. Each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    decontaminate,
    embedding_links,
    filter_audit,
    fingerprints,
    language,
    licenses,
    manifest,
    mixing,
    secret_spans,
    sharding,
    simhash,
    token_counts,
    token_files,
)

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum of each."""
    return token_files.token_digest(spark, _table(spark, data_dir, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mixing.plan_mix(spark, _table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to an edit and a neighbour."""
    return fingerprints.compare_with_edits(spark, _table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed the context length."""
    return token_counts.count_tokens(spark, _table(spark, data_dir, "documents"), tokenizer_path())


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents quote benchmark items, and how much."""
    return decontaminate.contamination_report(
        spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(spark, _table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, by pattern and by their random look."""
    return secret_spans.find_secrets(spark, _table(spark, data_dir, "documents"))


def page_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every web page, its own or that of a directory above."""
    return licenses.page_licenses(spark, _table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 8, and among 9."""
    return sharding.assign_shards(spark, _table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    return language.predict_languages(spark, _table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding, and how many are linked with it."""
    return embedding_links.link_embeddings(spark, _table(spark, data_dir, "embeddings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy in which a
    seventh of the documents has another length."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    checked = manifest.check_records(
        spark, _table(spark, data_dir, "documents"),
        presented={"n_chars": F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    siblings = F.translate("proof", f"lr,{manifest.NO_SIBLING}", "")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          "folded_root", "verified")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from all documents, in each of their 120 orders."""
    return filter_audit.audit_filters(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
