"""Readers for the corpus tables in a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the 0/1 labels, which cover a subset of the documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages table: ``page_id, url, html``."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conversations table: ``conv_id, turn, role, text``."""
    return spark.read.parquet(f"{folder}/conversations.parquet")
