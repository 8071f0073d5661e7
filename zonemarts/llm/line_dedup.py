"""Remove exact and near-duplicate lines across a corpus.

Each line gets a MinHash signature over its character shingles. Lines that share an LSH band and are
similar enough on the rest of the signature become candidate pairs. Candidates are verified by exact
Jaccard similarity, and union-find merges the verified pairs into connected components. Everything
runs in the JVM.

Lines and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.llm.frames import (
    evaluate_once,
    document_key,
    materialize_lookup,
    pack,
    unpack,
)
from zonemarts.llm.union_find import find_roots, with_root
from zonemarts.operators.joins import (
    broadcast_if_small,
    hash_repartition,
    tiled_join,
    tiled_self_join,
)
from zonemarts.sources.scratch import (
    LoopState,
    materialize,
    scratch_scope,
    eager_shuffle_cleanup,
    disable_dictionary_encoding,
)

# A bucket is *hot* (``is_crowded``) if it has more lines than this, or if a typical line is similar
# to more than ``FEW_PARTNERS`` others. Hot buckets use prefix filtering on each line's rarest
# shingles instead of an all-pairs comparison.
LARGE_BUCKET = 2048
FEW_PARTNERS = 5

# Log2 of the number of shingles batched per exploded row, to amortize per-row aggregation cost.
_PLACE_BITS = 5
# A line's *sketch* packs three bits from each signature row, 21 rows per 64-bit word.
_SKETCH = ["sketch0", "sketch1", "sketch2"]
_ROW_STARTS = sum(1 << 3 * position for position in range(21))
# False negative rate of the sketch filter for a pair at the threshold, assuming independent rows.
_SKETCH_RISK = 1e-7
# Each shingle a line shares with any other line flips one bit of its 1,024-bit *parity* bitmap.
_PARITY = [f"parity{word_idx}" for word_idx in range(16)]


@dataclass(frozen=True)
class LineMatching:
    """Similarity threshold and MinHash LSH settings for line matching.

    Changing one character alters ``shingle_chars`` shingles, so with the defaults a line needs
    about 50 characters to match such a variant. Short shingles also occur in unrelated lines;
    more rows per band reduce these false positives.

    A pair with similarity ``s`` becomes a candidate with probability
    ``1 - (1 - s ** band_rows) ** bands``. With the defaults, that is 99.1% at the threshold and
    99.99% at 0.9. Signatures use shingles of UTF-8 bytes, which is much cheaper and is more lenient
    for scripts with multibyte characters. Verification uses code points.
    """

    shingle_chars: int = 5
    min_percent: int = 80
    bands: int = 12
    band_rows: int = 5

    def __post_init__(self) -> None:
        n_rows = self.bands * self.band_rows
        if min(vars(self).values()) < 1 or self.min_percent > 100 or n_rows > 63:
            raise ValueError(
                "settings must be positive, with at most 100 percent and 63 rows"
            )


def dedup_lines(
    documents: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their count as ``n_removed``.

    Keeps the first occurrence in each component of matching lines, ordered by ``doc_id`` (nulls
    last) and position; ties on id are broken by a text hash. Lines are split on line feeds and
    trimmed of spaces for comparison. Blank lines are always kept. A line shorter than a shingle
    matches only exact duplicates.

    Returns one row per input row, even if all its lines are removed, and null text stays null. Rows
    with the same id and text count as one document and get the same result. Other columns pass
    through unless their names collide with an output column. Empty input returns no rows.
    """
    return unpack(
        _remove_duplicate_lines(documents, matching),
        text=F.col("text"),
        n_removed=F.col("n_removed"),
    )


def drop_repeated_lines(
    documents: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Like ``dedup_lines``, but keep only the input columns and drop documents that it empties."""
    deduplicated = _remove_duplicate_lines(documents, matching).withColumn(
        "text", evaluate_once(F.col("text"))
    )
    return unpack(
        deduplicated.filter(r"n_removed = 0 OR text RLIKE '\\S'"), text=F.col("text")
    )


def _remove_duplicate_lines(documents: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the packed documents with their deduplicated ``text`` and ``n_removed``."""
    spark = documents.sparkSession
    state = LoopState(spark)
    with scratch_scope(spark), eager_shuffle_cleanup(
        spark
    ), disable_dictionary_encoding(spark):
        removals = state.advance(
            _find_lines_to_remove(
                _find_occurrences(_explode_lines(documents), matching)
            )
        )
    n_removed = removals.agg(F.sum(F.size("removed"))).first()[0] or 0
    docs_with_removals = (
        pack(documents, doc_key=document_key())
        .join(broadcast_if_small(removals, n_removed), "doc_key", "left")
        .selectExpr("*", "string(row.text) AS text")
        .selectExpr("*", r"IF(removed IS NULL, NULL, split(text, '\n')) AS lines")
    )
    retained_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return docs_with_removals.selectExpr(
        "row",
        rf"IF(removed IS NULL, text, concat_ws('\n', {retained_lines_expr})) AS text",
        "coalesce(array_size(removed), 0) AS n_removed",
    )


def _find_occurrences(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the occurrences of potential duplicate lines, each with its ``component``."""
    signatures = materialize(_minhash_signatures(lines, matching))
    pairs, hot_members = _find_candidate_pairs(_bucket_members(signatures), matching)
    candidate_keys = _paired_line_keys(pairs).union(hot_members.select("line_key"))
    occurrences = materialize(_candidate_occurrences(lines, signatures, candidate_keys))
    roots = _line_roots(pairs, hot_members, occurrences, matching)
    return with_root(occurrences.drop("line"), roots, "line_key", "component")


def _paired_line_keys(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one ``line_key`` row per side."""
    return pairs.selectExpr("explode(array(line_key, other_line_key)) AS line_key")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Explode documents into one ``doc_id, doc_key, line_no, line, line_key`` row per line."""
    keyed_docs = documents.select(
        "doc_id", "text", evaluate_once(document_key()).alias("doc_key")
    )
    return (
        keyed_docs.selectExpr(
            "*", r"posexplode(split(string(text), '\n')) AS (line_no, line)"
        )
        .selectExpr("doc_id", "doc_key", "line_no", "trim(line) AS line")
        .withColumn("line_key", F.xxhash64("line"))
    )


def _minhash_signatures(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return ``line_key, copies, buckets`` (one per band) and the sketch for each distinct line.

    Uses one-permutation MinHash. Each hash consists of a bin index and a 32-bit value. Each bin
    keeps its minimum, and empty bins are filled from other bins (densification). Each band uses a
    different fallback order; otherwise all bands of a short line would fail to match together.
    """
    n_bands = matching.bands
    n_bins = matching.bands * matching.band_rows

    def densify_band(band: int) -> Iterator[str]:
        fallback_bins = [
            f"bin{bin_idx}" for bin_idx in range(n_bins) if bin_idx % n_bands != band
        ]
        random.Random(band).shuffle(fallback_bins)
        for row_idx, bin_idx in enumerate(range(band, n_bins, n_bands)):
            source_bins = [
                f"bin{bin_idx}",
                *fallback_bins[row_idx :: matching.band_rows],
            ]
            yield f"coalesce({', '.join(source_bins)}) AS row{bin_idx}"

    band_cols = [
        [f"row{bin_idx}" for bin_idx in range(band, n_bins, n_bands)]
        for band in range(n_bands)
    ]

    def build_sketch_expr(word_idx: int) -> str:
        row_cols = [name for cols in band_cols for name in cols][
            word_idx :: len(_SKETCH)
        ]
        # Skip the lowest bits, which are biased by the multiplication that assigns the bin.
        bits = [f"shiftright(coalesce({name}, 0), 8) & 7" for name in row_cols]
        return (
            " | ".join(
                f"shiftleft({b}, {3 * position})" for position, b in enumerate(bits)
            )
            or "0L"
        )

    # The lambda keeps Spark from fusing the last steps into a method too long to compile.
    copies_expr = "transform(array(copies), n -> n)[0] AS copies"
    bin_exprs = (f"IF(bin{n} < {2**32}, bin{n}, NULL) AS bin{n}" for n in range(n_bins))
    band_hashes = (
        f"xxhash64({band}, xxhash64({', '.join(cols)}))"
        for band, cols in enumerate(band_cols)
    )
    buckets_expr = f"array({', '.join(band_hashes)}) AS buckets"
    sketch_exprs = [
        f"{build_sketch_expr(word_idx)} AS {name}"
        for word_idx, name in enumerate(_SKETCH)
    ]
    return (
        _min_hash_per_bin(lines, matching.shingle_chars, n_bins)
        .selectExpr("line_key", copies_expr, *bin_exprs)
        .selectExpr(
            "line_key",
            copies_expr,
            *(expr for band in range(n_bands) for expr in densify_band(band)),
        )
        .selectExpr("line_key", copies_expr, buckets_expr, *sketch_exprs)
        # Block predicate pushdown on buckets: pushing through the aliases above stalls planning.
        .withColumn("buckets", evaluate_once(F.col("buckets")))
    )


def _min_hash_per_bin(lines: DataFrame, shingle_bytes: int, n_bins: int) -> DataFrame:
    """Return ``line_key, copies`` and the minimum hash per bin as ``bin0, bin1, ...``.

    Empty bins hold a value wider than 32 bits. In a sorted batch of hashes, the index of a bin's
    minimum equals the number of hashes in lower bins. These offsets are computed for all bins at
    once, so each bin needs a single lookup instead of a search.
    """
    bit_indices = range(_PLACE_BITS)
    n_hashes = 1 << _PLACE_BITS
    hashes_sql = ", ".join(
        f"(xxhash64(substring(bytes, least(start + {i}, last), {shingle_bytes})) & {2**32 - 1}) * {n_bins}"
        for i in range(n_hashes)
    )

    def build_carries_expr(bit_idx: int) -> str:
        # The n-th hash increments each higher bin's count to n, carrying up to n's lowest set bit.
        hash_exprs = (
            f"coalesce(hashes[{n - 1}], 0L)"
            for n in range(1 << bit_idx, n_hashes, 2 << bit_idx)
        )
        return " ^ ".join(
            f"shiftleft(-2L, int(shiftright({expr}, 32)))" for expr in hash_exprs
        )

    def build_offsets_expr(first_bin: int) -> str:
        # Pack the offsets of ``first_bin`` and every eighth bin after it, one byte per bin.
        low_bits_mask = sum(1 << shift for shift in range(0, 64, 8))
        bit_planes = (
            " ^ ".join(f"carries{higher_bit}" for higher_bit in bit_indices[bit_idx:])
            for bit_idx in bit_indices
        )
        return " | ".join(
            f"shiftleft(shiftright({plane}, {first_bin}) & {low_bits_mask}L, {bit_idx})"
            for bit_idx, plane in enumerate(bit_planes)
        )

    def build_bin_min_expr(bin_idx: int) -> str:
        # A batch with no hash in this bin yields another bin's hash, which stays above 32 bits.
        first_bin = bin_idx % 8
        offset_expr = f"int(shiftright(places{first_bin}, {bin_idx - first_bin}) & {n_hashes - 1})"
        return f"min(hashes[{offset_expr}] ^ {bin_idx << 32}L) AS bin{bin_idx}"

    # Each ``evaluate_once`` ends a generated method; a single one would be too large to compile.
    return (
        lines.selectExpr("line_key", "binary(line) AS bytes")
        .selectExpr("*", f"greatest(length(bytes) - {shingle_bytes - 1}, 1) AS last")
        .selectExpr("*", f"explode(sequence(1, last, {n_hashes})) AS start")
        .withColumn("hashes", evaluate_once(F.expr(f"sort_array(array({hashes_sql}))")))
        .withColumn("is_first", evaluate_once(F.expr("start = 1")))
        .selectExpr(
            "*",
            *(
                f"{build_carries_expr(bit_idx)} AS carries{bit_idx}"
                for bit_idx in bit_indices
            ),
        )
        .withColumn("is_first", evaluate_once(F.col("is_first")))
        .selectExpr(
            "*",
            *(
                f"{build_offsets_expr(first_bin)} AS places{first_bin}"
                for first_bin in range(8)
            ),
        )
        .groupBy("line_key")
        .agg(
            *map(
                F.expr,
                [
                    "count_if(is_first) AS copies",
                    *map(build_bin_min_expr, range(n_bins)),
                ],
            )
        )
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``line_key, copies``, the sketch, ``bucket`` and its ``count``, for counts above 1."""
    bucket_entries = signatures.selectExpr("line_key", "explode(buckets) AS bucket")
    shared_buckets = materialize_lookup(
        bucket_entries.groupBy("bucket").count().filter("count > 1")
    )
    # The hint keeps the exploded side, whose size Spark can't estimate, from being broadcast.
    members = bucket_entries.join(shared_buckets, "bucket").hint("merge")
    return materialize(members.join(signatures.drop("buckets"), "line_key"))


def _sketches_match(matching: LineMatching) -> Column:
    """Check whether a sketch and its ``other_`` counterpart differ in few enough rows to match."""
    n_rows = matching.bands * matching.band_rows
    mismatch_prob = (1 - matching.min_percent / 100) * 7 / 8
    binomial_pmf = [
        math.comb(n_rows, n) * mismatch_prob**n * (1 - mismatch_prob) ** (n_rows - n)
        for n in range(n_rows + 1)
    ]
    max_mismatches = next(
        n for n in range(n_rows + 1) if sum(binomial_pmf[n + 1 :]) < _SKETCH_RISK
    )
    mismatch_exprs = (
        f"bit_count(({bits} | shiftright({bits}, 1) | shiftright({bits}, 2)) & {_ROW_STARTS})"
        for bits in (f"({name} ^ other_{name})" for name in _SKETCH)
    )
    return F.expr(" + ".join(mismatch_exprs)) <= max_mismatches


def _find_candidate_pairs(
    members: DataFrame, matching: LineMatching
) -> tuple[DataFrame, DataFrame]:
    """Return the line key pairs to verify first, and the non-representative members of hot buckets.

    Most lines that share a bucket are unrelated, and sketches filter them out before any text is
    shuffled. Hot buckets are never fully self-joined. Their lines are first compared only with the
    bucket's representative (its most frequent line), which connects a cluster of variants in linear
    time.
    """
    is_similar = _sketches_match(matching)
    bucket_window = Window.partitionBy("bucket").orderBy("line_key")
    # Keys are hashes, so the count of similar adjacent pairs estimates a typical line's neighbors.
    estimated_neighbors = F.count_if(is_similar).over(Window.partitionBy("bucket"))
    flagged_members = materialize(
        members.filter(F.col("count").between(FEW_PARTNERS + 2, LARGE_BUCKET))
        .withColumns(
            {f"other_{name}": F.lead(name).over(bucket_window) for name in _SKETCH}
        )
        .select(
            *members.columns, (estimated_neighbors > FEW_PARTNERS).alias("is_crowded")
        )
    )
    members = flagged_members.union(
        members.filter(
            ~F.col("count").between(FEW_PARTNERS + 2, LARGE_BUCKET)
        ).selectExpr("*", f"count > {LARGE_BUCKET}")
    )
    line_cols = ["line_key", *_SKETCH]
    hot_buckets = members.filter("is_crowded")
    representatives = hot_buckets.groupBy("bucket").agg(
        F.max(F.struct("copies", *line_cols)).alias("leader")
    )
    representatives = representatives.selectExpr(
        "bucket", *(f"leader.{name} AS other_{name}" for name in line_cols)
    )
    hot_members = hot_buckets.join(
        materialize_lookup(representatives), "bucket"
    ).filter("line_key <> other_line_key")
    regular_members = members.filter("NOT is_crowded").select("bucket", *line_cols)
    pairs, representative_pairs = (
        joined.filter(is_similar).select("line_key", "other_line_key")
        for joined in (
            tiled_self_join(regular_members, ["bucket"], "line_key"),
            hot_members,
        )
    )
    return materialize(
        pairs.union(representative_pairs).distinct()
    ), hot_members.select("bucket", *line_cols)


def _candidate_occurrences(
    lines: DataFrame, signatures: DataFrame, candidate_keys: DataFrame
) -> DataFrame:
    """Return occurrences of exact duplicates and candidates. Only candidates keep ``line``."""
    keys = (
        signatures.filter("copies > 1")
        .selectExpr("line_key", "false AS has_candidate")
        .union(candidate_keys.selectExpr("line_key", "true"))
        .groupBy("line_key")
        .agg(F.expr("bool_or(has_candidate) AS has_candidate"))
    )
    return lines.join(materialize_lookup(keys), "line_key").selectExpr(
        "* EXCEPT (line, has_candidate)",
        r"line NOT RLIKE '\\S' AS is_blank",
        "IF(has_candidate, line, NULL) AS line",
    )


def _line_roots(
    pairs: DataFrame,
    hot_members: DataFrame,
    occurrences: DataFrame,
    matching: LineMatching,
) -> DataFrame:
    """Verify the output of ``_find_candidate_pairs`` and return the lines' union-find roots.

    Verifies ``pairs`` first, then the pairs that could still change the result: members of the same
    hot bucket that belong to different components.
    """
    texts = occurrences.filter("line IS NOT NULL AND NOT is_blank").select(
        "line_key", "line"
    )
    texts = materialize(texts.distinct())
    roots = find_roots(materialize(_verified(pairs, texts, matching)))
    if hot_members.isEmpty():
        return roots
    hot_members = with_root(hot_members, roots, "line_key", "component")
    remaining_pairs = materialize(
        _pairs_across_components(hot_members, texts, matching)
    )
    texts = texts.join(
        materialize_lookup(_paired_line_keys(remaining_pairs).distinct()), "line_key"
    )
    new_edges = materialize(_verified(remaining_pairs, texts, matching))
    return roots if new_edges.isEmpty() else find_roots(roots.union(new_edges))


def _pairs_across_components(
    members: DataFrame, texts: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return a superset of the matching line pairs that share a bucket but not yet a component."""
    buckets = members.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS is_mixed")
    )
    members = members.join(materialize_lookup(buckets.filter("is_mixed")), "bucket")
    candidate_lines = materialize_lookup(
        members.select("line_key", "component", *_SKETCH).distinct()
    )
    profiles = materialize(
        _build_line_profiles(texts.join(candidate_lines, "line_key"), matching)
    )
    min_percent = matching.min_percent
    # Positional filter: if the rarest shingle a line shares with a match is its n-th most frequent,
    # their overlap is at most n. The match can therefore have at most ``reach`` shingles.
    max_size_expr = (
        f"{100 + min_percent}L * (n_shared - place) DIV {min_percent} - size AS reach"
    )
    prefix_entries = (
        profiles.join(candidate_lines, "line_key")
        .selectExpr("*", "posexplode(venues) AS (place, venue)")
        .selectExpr("venue", "line_key", "component", "size", max_size_expr, *_SKETCH)
    )
    # The smaller line of a pair must allow a match at least as large as itself.
    smaller_entries = prefix_entries.filter("reach >= size")
    other_entries = prefix_entries.toDF(
        "venue", *(f"other_{name}" for name in prefix_entries.columns[1:])
    )
    pairs = (
        tiled_join(
            smaller_entries,
            other_entries,
            ["venue"],
            owners=("component", "other_component"),
        )
        .filter("size < other_size OR size = other_size AND line_key < other_line_key")
        .filter("size <= other_reach AND other_size <= reach")
        .filter(_sketches_match(matching))
        .select("other_line_key", "line_key")
    )
    return _filter_by_parity_distance(pairs.distinct(), profiles, min_percent)


def _filter_by_parity_distance(
    pairs: DataFrame, profiles: DataFrame, min_percent: int
) -> DataFrame:
    """Drop pairs that provably differ in too many shingles, with no false negatives.

    Each differing parity bit implies a shingle that only one of the lines has. Shingles unique to a
    single line (``n_private``) appear in neither bitmap, so they are added to this lower bound.
    """
    parities = profiles.selectExpr(
        "line_key", "size", "size - n_shared AS n_private", *_PARITY
    )
    other_parities = parities.toDF(*(f"other_{name}" for name in parities.columns))
    hamming_exprs = (f"bit_count({name} ^ other_{name})" for name in _PARITY)
    min_difference_expr = " + ".join(["n_private", "other_n_private", *hamming_exprs])
    return (
        pairs.join(parities, "line_key")
        .join(other_parities, "other_line_key")
        .filter(
            f"{100 + min_percent}L * ({min_difference_expr}) <= {100 - min_percent}L * (size + other_size)"
        )
        .select(pairs.columns)
    )


def _build_line_profiles(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return ``size``, ``n_shared``, ``venues`` and the parity bitmap for lines that may match.

    ``venues`` holds the prefix filter tokens: the shingles that could be the rarest one shared with
    a match, rarest first. This excludes shingles common to a whole cluster. Each token packs the
    frequency above part of the hash, so sorting tokens orders the shingles by frequency.
    """
    # Shingles take eight times the space of their line, so recompute them instead of storing them.
    shingle_entries = (
        _hash_shingles(hash_repartition(lines, "line_key"), matching, "line")
        .withColumn("line", evaluate_once(F.array_distinct("line")))
        .withColumn("size", F.size("line"))
        .withColumn("shingle", F.explode("line"))
    )
    frequencies = materialize_lookup(
        shingle_entries.groupBy("shingle").count().filter("count > 1")
    )
    token_expr = (
        f"shiftleft(least(count, {2**22}), 40) | shiftrightunsigned(shingle, 24)"
    )
    prefix_length_expr = (
        f"int(size(shared) + 1 - ({matching.min_percent}L * size + 99) DIV 100)"
    )
    word_expr = f"shiftright(venue, 6) & {len(_PARITY) - 1}"
    bit_expr = "shiftleft(1L, int(venue & 63))"
    parity_exprs = (
        f"bit_xor(IF({word_expr} = {n}, {bit_expr}, 0L)) AS {name}"
        for n, name in enumerate(_PARITY)
    )
    # Aggregate prefix tokens and parity bitmaps together to avoid a second shingling pass and join.
    return (
        shingle_entries.join(frequencies, "shingle")
        .selectExpr("line_key", "size", f"{token_expr} AS venue")
        .groupBy("line_key")
        .agg(
            *map(
                F.expr,
                ["min(size) AS size", "collect_list(venue) AS shared", *parity_exprs],
            )
        )
        .filter(f"{prefix_length_expr} > 0")
        .withColumn(
            "venues", F.expr(f"slice(sort_array(shared), 1, {prefix_length_expr})")
        )
        .selectExpr("line_key", "size", "size(shared) AS n_shared", "venues", *_PARITY)
    )


def _hash_shingles(rows: DataFrame, matching: LineMatching, line_col: str) -> DataFrame:
    """Replace ``line_col`` with an array of its shingle hashes, including duplicates.

    The text is encoded as UTF-32, whose fixed width allows random access to characters.
    """
    shingle_bytes = 4 * matching.shingle_chars
    hashes_expr = f"""transform(array(encode({line_col}, 'UTF-32')), chars -> transform(
        sequence(1, greatest(length(chars) - {shingle_bytes - 1}, 1), 4),
        start -> xxhash64(substring(chars, start, {shingle_bytes}))
    ))"""
    return rows.withColumn(line_col, F.explode(F.expr(hashes_expr)))


def _verified(pairs: DataFrame, texts: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the distinct line key pairs whose exact Jaccard similarity meets the threshold."""
    pairs_with_text = (
        pairs.toDF("line_key", "other_key")
        .distinct()
        .join(texts, "line_key")
        .join(texts.toDF("other_key", "other"), "other_key")
    )
    min_percent = matching.min_percent
    line_set = "array_distinct(line)"
    other_set = "array_distinct(other)"
    # The first filter is implied by the second, but lets most pairs skip the distinct counts.
    return (
        _hash_shingles(
            _hash_shingles(pairs_with_text, matching, "line"), matching, "other"
        )
        .withColumn("unshared", evaluate_once(F.size(F.array_except("line", "other"))))
        .filter(f"100L * unshared <= {100 - min_percent}L * size(line)")
        .filter(
            f"100L * (size({line_set}) - unshared) >= {min_percent}L * (size({other_set}) + unshared)"
        )
        .select("line_key", "other_key")
    )


def _find_lines_to_remove(occurrences: DataFrame) -> DataFrame:
    """Return ``doc_key, removed``, listing the line numbers not first in their component."""
    positions = occurrences.filter("NOT is_blank").selectExpr(
        "component",
        "struct(doc_id IS NULL AS has_no_id, doc_id, doc_key, line_no) AS place",
    )
    first_occurrences = (
        positions.groupBy("component")
        .agg(F.expr("min(place) AS first"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    return (
        positions.join(materialize_lookup(first_occurrences), "component")
        .filter("place <> first")
        .groupBy("place.doc_key")
        .agg(F.collect_set("place.line_no").alias("removed"))
    )
