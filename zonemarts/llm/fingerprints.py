"""I-Match fingerprints with randomised lexicons, computed in the JVM.

The lexicon contains the terms that are neither very common nor very rare. A text's sorted distinct
lexicon terms are hashed once in full, and once per random subset of the lexicon. An edit changes
only the hashes of subsets that contain an added or removed term. Subsets vary in size, so that the
smaller ones still match after heavy edits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.columns import ColumnOrName
from zonemarts.llm.frames import evaluate_once, materialize_lookup

# The lexicon is hash-partitioned into LANES buckets, and each bucket is subsampled by every factor.
LANES = 16
SUBSAMPLING_FACTORS = (1, 4, 16, 64)

_WORDS = r"array_distinct(split(lower(coalesce(text, '')), '[^\\p{L}\\p{M}\\p{N}]+'))"


def build_lexicon(
    documents: DataFrame, min_idf: float = 0.2, max_idf: float = 0.8
) -> DataFrame:
    """Return the ``term`` hash of each word whose inverse document frequency (IDF) is in range.

    IDF is scaled from 0 (in every document) to 1 (in none). Words are lowercased sequences of
    letters and digits. Every row counts, including duplicates and rows without text.
    """
    scale = documents.count() + 1
    frequencies = documents.selectExpr(f"explode({_WORDS}) AS word").filter(
        "word <> ''"
    )
    frequencies = frequencies.groupBy(F.xxhash64("word").alias("term")).count()
    in_idf_range = F.col("count").between(
        scale ** (1 - max_idf), scale ** (1 - min_idf)
    )
    return materialize_lookup(frequencies.filter(in_idf_range).select("term"))


def fingerprint(
    documents: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of each full ``text``, as dash-separated hex hashes.

    The first hash is the classic I-Match signature. For a text without lexicon terms it falls back
    to a hash of the text, so only exact duplicates match. A null text is treated as empty, and a
    null key as a regular key. Rows are deduplicated on keys and text. Other columns are dropped,
    and empty input returns no rows.
    """
    key_aliases = [f"key{index}" for index in range(len(keys))]
    texts = documents.select(*keys, F.coalesce("text", F.lit(""))).toDF(
        *key_aliases, "text"
    )
    terms = (
        texts.select("*", evaluate_once(F.xxhash64("text")).alias("text_hash"))
        .selectExpr(*key_aliases, "text_hash", f"posexplode({_WORDS}) AS (place, word)")
        .join(lexicon, F.xxhash64("word") == F.col("term"), "left")
        .filter("term IS NOT NULL OR place = 0")
        .groupBy(*key_aliases, "text_hash")
        .agg(F.sort_array(F.array_distinct(F.collect_list("term"))).alias("terms"))
    )
    subsets = f"""flatten(transform(
        transform(sequence(0, {LANES - 1}), lane -> filter(terms, t -> t & {LANES - 1} = lane)),
        lane -> transform(array{SUBSAMPLING_FACTORS}, by -> filter(lane, t -> shiftright(t, 32) & by - 1 = 0))
    ))"""
    full_hash = "hex(IF(size(terms) = 0, text_hash, xxhash64(terms)))"
    short_hash = "hex(shiftrightunsigned(xxhash64(subset), 32))"
    subset_hashes = (
        f"transform({subsets}, subset -> IF(size(subset) = 0, '', {short_hash}))"
    )
    result = terms.selectExpr(
        *key_aliases, f"lower(concat_ws('-', {full_hash}, {subset_hashes}))"
    )
    return result.toDF(*keys, "fingerprint")


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching hashes, ignoring subsets empty in both fingerprints."""
    matches = F.array_compact(
        F.zip_with(
            F.split(left, "-"),
            F.split(right, "-"),
            lambda a, b: F.when((a != "") | (b != ""), (a == b).cast("int")),
        )
    )
    return F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) / F.size(matches)
