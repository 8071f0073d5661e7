"""Bloom filter to pre-filter a large table before a join, so only likely matches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.operators import joins
from zonemarts.sources.scratch import materialize

# A block is four 64-bit words. This many keys give a false positive rate of about 1 in 700.
_KEYS_PER_BLOCK = 16
_WORDS = [f"filter_word{i}" for i in range(4)]


class KeyBloomFilter:
    """A blocked Bloom filter over a single column of ``count`` integer keys, stored as a table.

    The number of blocks is capped at the broadcast limit. Beyond that capacity the false positive
    rate rises, but there are never false negatives.
    """

    def __init__(self, keys: DataFrame, count: int) -> None:
        self._n_blocks = min(count // _KEYS_PER_BLOCK + 1, joins.BROADCAST_ROWS)
        block_id = F.expr(f"{self._block('key')} AS filter_block")
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in _bit_mask_exprs("key").items()
        )
        self._blocks = materialize(keys.toDF("key").groupBy(block_id).agg(*word_aggs))

    def _block(self, key_col: str) -> str:
        return f"pmod(xxhash64(1, bigint({key_col})), {self._n_blocks})"

    def mark(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col``: false where ``key_col`` is null or definitely absent."""
        all_bits_set = " AND ".join(
            f"(~{word} & ({mask})) <=> 0"
            for word, mask in _bit_mask_exprs(key_col).items()
        )
        join_condition = F.expr(f"{self._block(key_col)} = filter_block")
        return (
            df.join(F.broadcast(self._blocks), join_condition, "left")
            .withColumn(output_col, F.expr(f"{key_col} IS NOT NULL AND {all_bits_set}"))
            .drop("filter_block", *_WORDS)
        )


def _bit_mask_exprs(key_col: str) -> dict[str, str]:
    """Return SQL expressions for the two bits that a key sets in each word of its block."""
    bit_positions = (
        f"int(shiftright(xxhash64(bigint({key_col})), {6 * n}) & 63)" for n in range(8)
    )
    bit_masks = [f"shiftleft(1L, {position})" for position in bit_positions]
    return {word: " | ".join(bit_masks[i::4]) for i, word in enumerate(_WORDS)}
