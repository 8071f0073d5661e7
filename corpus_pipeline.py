"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output, and the snapshot directory. All but
the last preserve the input columns. Every stage processes text without truncation, passes through
extra columns regardless of name, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.llm import tables, tokenization
from zonemarts.llm.jaccard_join import drop_near_duplicates
from zonemarts.llm.line_dedup import drop_repeated_lines
from zonemarts.llm.mixing import sort_by_mixture_position, tempered_weights
from zonemarts.llm.quality import drop_rejected
from zonemarts.llm.queries import score_documents
from zonemarts.session import build_session
from zonemarts.sources.scratch import LoopState, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and wordless documents, using ``labels`` as training data.

    Rows with null text are dropped; nulls in other columns are allowed. Duplicate rows are either
    all kept or all dropped.
    """
    return drop_rejected(docs, score_documents(docs, tables.labels(spark, sf_dir)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line of each near-duplicate group and drop documents with no lines left.

    Null ids sort last. Null and empty texts are unchanged. Duplicate rows get the same result.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Null ids sort
    last, and identical rows are deduplicated. Rows with null or blank text are always kept.
    """
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave all rows, weighting each source by the square root of its size.

    Null is treated as a separate source. Null ids, null texts and duplicates are mixed as usual.
    """
    return sort_by_mixture_position(docs, tempered_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``, treating null as empty."""
    return tokenization.encode(docs, tokenization.load_tokenizer(spark))


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_by_source),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result and releasing the previous one."""
    docs = tables.documents(spark, sf_dir)
    state = LoopState(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Make a tokenized training mixture.")
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("out", help="a new Parquet folder for the result")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()
