"""Queries that apply the corpus operators to the tables in a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.llm import neighbours, tables, tokenization
from zonemarts.llm.jaccard_join import near_duplicate_groups
from zonemarts.llm.line_dedup import dedup_lines
from zonemarts.llm.main_text import extract_main_text
from zonemarts.llm.mixing import mix_sources, tempered_weights
from zonemarts.llm.quality import score_quality, train_quality_model


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across all documents, keeping the first occurrence of each."""
    return dedup_lines(tables.documents(spark, folder).select("doc_id", "text"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the lowest id in its connected component of near-duplicates."""
    return near_duplicate_groups(tables.documents(spark, folder)).drop(
        "doc_key", "is_first"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the decoded text."""
    tokenizer = tokenization.load_tokenizer(spark)
    texts = tables.documents(spark, folder).select("doc_id", "text")
    encoded = tokenization.encode(texts, tokenizer)
    encoded = encoded.withColumn("ids_sha256", F.sha2("token_ids", 256))
    return tokenization.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each vector whose id is divisible by 20."""
    vectors = tables.embeddings(spark, folder)
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being neither junk nor toxic, with a ``keep`` flag."""
    documents = tables.documents(spark, folder)
    return score_documents(documents, tables.labels(spark, folder)).drop("doc_key")


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality using ``source`` as host and ``lang`` as path, since documents have no URL."""
    faults = labels.selectExpr("doc_id", "1 - quality AS junk", "toxic")
    return score_quality(
        documents, train_quality_model(documents, faults), "source", "lang"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents for training, weighting each source by the square root of its size."""
    # Text is only a tie-breaker for duplicate ids here, so shuffle its hash instead.
    documents = tables.documents(spark, folder).selectExpr(
        "doc_id", "source", "hash(text) AS text"
    )
    return mix_sources(documents, tempered_weights(documents)).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(
        tables.pages(spark, folder).select("page_id", "url", "html")
    )
