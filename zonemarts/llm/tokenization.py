"""Encode a text column as BPE token ids and decode it again. Neither operation shuffles."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from zonemarts.llm.batches import replace_column
from zonemarts.llm.bpe import ID_BYTES, ByteBpe

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[ByteBpe]:
    """Load and broadcast a local vocabulary file, by default from ``$TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(
        ByteBpe.from_json(vocab_path.read_text(encoding="utf-8"))
    )


def encode(documents: DataFrame, tokenizer: Broadcast[ByteBpe]) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (little-endian 32-bit integers) and ``n_tokens``.

    Returns one row per input row, without truncation; null text is treated as empty. Other columns
    pass through unless they collide with an output column. Empty input stays empty.
    """

    def encode_batch(texts: pa.Array) -> list[list]:
        ids = [tokenizer.value.encode(text or "") for text in texts.to_pylist()]
        return [ids, [len(packed) // ID_BYTES for packed in ids]]

    return replace_column(
        documents, "text", encode_batch, "token_ids binary, n_tokens long"
    )


def decode(encoded: DataFrame, tokenizer: Broadcast[ByteBpe]) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, or an empty string if null.

    Rows and other columns are preserved as in ``encode``.
    """

    def decode_batch(ids: pa.Array) -> list[list]:
        return [[tokenizer.value.decode(packed or b"") for packed in ids.to_pylist()]]

    return replace_column(encoded, "token_ids", decode_batch, "text string")
