"""Synthetic text generators and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    row col doc_key set_key size count line lines removed
    term terms word place key0 chunk draw offset
    shift block slots planned host path score start tokens piece length shard is_first
""".split()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, with shorter words occurring more frequently."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    syllables = str.maketrans(
        dict(zip("0123456789", "ka lo mi nu pe ra si tu ve zo".split()))
    )
    return " ".join(str(word_id).translate(syllables) for word_id in word_ids)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Sequence, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    extra_cols = [
        name for name in (*INTERNAL_COLUMN_NAMES, "odd.name") if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_cols))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert {*INTERNAL_COLUMN_NAMES, "odd.name"} <= set(df.columns)


def is_similar(one: set, other: set, percent: int = 80) -> bool:
    return bool(one) and 100 * len(one & other) >= percent * len(one | other)


def brute_force_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Compare all pairs and label each item with the lowest index in its connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        low, high = sorted((labels[i], labels[j]))
        if low != high and has_edge(items[i], items[j]):
            labels = [low if label == high else label for label in labels]
    return labels
