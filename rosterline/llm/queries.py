"""Ready-made corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rosterline.llm import (
    archives, decontaminate, languages, lines, mixing, quality, repetition, shards, similar, token_store, vectors,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return vectors.nearest_vectors(_table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to compressed shards and read back."""
    return token_store.token_digests(_table(spark, folder, "documents"), tokenizer_file())


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of nearly equal bytes."""
    return shards.document_shards(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages archived as WARC records and read back through the capture index."""
    return archives.archived_pages(_table(spark, folder, "pages"))


def test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark's items."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.duplicate_groups(_table(spark, folder, "documents"))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by its text."""
    return languages.language_labels(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes, and where they come in it."""
    return mixing.document_mix(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that occurred before."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much to be kept, with the measures behind it."""
    return repetition.judged(_table(spark, folder, "documents"))
