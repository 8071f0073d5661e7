"""Tests for fuzzy line deduplication, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq
import pytest

from tests.compare import NewFileTracker, assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    apply_random_edits,
    brute_force_components,
    is_similar,
    generate_text,
    table,
)
from zonemarts.llm import line_dedup
from zonemarts.llm.line_dedup import LineMatching, dedup_lines, drop_repeated_lines
from zonemarts.llm.union_find import find_roots
from zonemarts.sources import scratch


def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def test_one_line_of_each_component_stays(spark, everything_is_hot):
    rng, lines = random.Random(0), []
    for _ in range(25):
        variants = [generate_text(rng, rng.choice([3, 20, 40, 80])).replace("u", "ü")]
        for _ in range(rng.choice([0, 3, 25])):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.choice([0, 1, 1, 2]))
            )
        lines += variants
    rng.shuffle(lines)
    roots = brute_force_components(list(map(shingles, lines)), is_similar)
    assert len(set(roots)) < 0.7 * len(set(lines))
    rows, expected = [], []
    for start in range(0, len(lines), 4):
        doc_lines = lines[start : start + 4]
        retained_lines = [
            line for index, line in enumerate(doc_lines, start) if roots[index] == index
        ]
        rows.append((start, "\n".join(doc_lines)))
        expected.append(
            (start, "\n".join(retained_lines), len(doc_lines) - len(retained_lines))
        )
    result = dedup_lines(table(spark, rows), LineMatching(bands=12, band_rows=2))
    assert_rows(result.select("doc_id", "text", "n_removed"), expected)


@pytest.mark.parametrize("largest, partners", [(1, 5), (6, 0), (10_000, 5000)])
def test_large_and_regular_buckets_give_same_result(
    spark, everything_is_hot, monkeypatch, largest, partners
):
    monkeypatch.setattr(line_dedup, "LARGE_BUCKET", largest)
    monkeypatch.setattr(line_dedup, "FEW_PARTNERS", partners)
    test_one_line_of_each_component_stays(spark, everything_is_hot)


def test_skips_fetching_texts_of_dissimilar_lines_in_same_bucket(spark, monkeypatch):
    # Synthetic data: lines that share only their first third.
    rng = random.Random(6)
    fetched_counts = []
    original_verified = line_dedup._verified
    prefix, *suffixes = (
        "".join(rng.choices(string.ascii_lowercase, k=120)) for _ in range(1001)
    )
    documents = table(
        spark, [(key, prefix[:60] + suffix) for key, suffix in enumerate(suffixes)]
    )
    signatures = line_dedup._minhash_signatures(
        line_dedup._explode_lines(documents), LineMatching()
    )
    assert (
        line_dedup._bucket_members(signatures).select("line_key").distinct().count()
        > 30
    )

    def spy_verified(pairs, texts, matching):
        fetched_counts.append(texts.count())
        return original_verified(pairs, texts, matching)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    assert dedup_lines(documents).filter("n_removed > 0").isEmpty()
    assert max(fetched_counts) <= 10


def test_large_bucket_below_similarity_threshold_avoids_all_pairs_verification(
    spark, monkeypatch
):
    # Synthetic data: a shared prefix followed by eight slots, each with four possible values.
    rng = random.Random(8)
    pair_counts = []
    original_verified = line_dedup._verified
    words = ["".join(rng.choices(string.ascii_lowercase, k=15)) for _ in range(42)]
    slot_values = [words[start : start + 4] for start in range(10, 42, 4)]
    lines = ["".join([*words[:10], *map(rng.choice, slot_values)]) for _ in range(300)]
    roots = brute_force_components(list(map(shingles, lines)), is_similar)
    assert len(set(roots)) < len(set(lines))

    def spy_verified(pairs, texts, matching):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, texts, matching)

    monkeypatch.setattr(line_dedup, "LARGE_BUCKET", 1)
    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    result = dedup_lines(
        table(spark, list(enumerate(lines))), LineMatching(bands=12, band_rows=2)
    )
    expected = [(key, int(root != key)) for key, root in enumerate(roots)]
    assert_rows(result.select("doc_id", "n_removed"), expected)
    assert pair_counts[1] < len(lines)


def test_large_bucket_search_fetches_only_candidate_pair_texts(spark, monkeypatch):
    calls = []
    original_verified = line_dedup._verified

    def spy_verified(pairs, texts, matching):
        paired_keys = {key for pair in collect_rows(pairs) for key in pair}
        calls.append((paired_keys, {key for key, _ in collect_rows(texts)}))
        return original_verified(pairs, texts, matching)

    monkeypatch.setattr(line_dedup, "LARGE_BUCKET", 1)
    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    test_one_line_of_each_component_stays(spark, None)
    paired_keys, fetched_keys = calls[1]
    assert paired_keys and fetched_keys == paired_keys


@pytest.mark.parametrize("width, n_bins", [(5, 60), (3, 63), (10, 2)])
def test_computes_min_hash_per_bin(spark, width, n_bins):
    # Synthetic data: short lines of every length, one long line, and lines with few distinct shingles.
    rng = random.Random(12)
    texts = [
        "".join(rng.choices("abcdefgü語", k=length)) for length in [*range(140), 5000]
    ]
    rows = list(enumerate([*texts, "a" * 200, "ab" * 100]))
    lines = spark.createDataFrame(rows * 2, "line_key long, line string")
    shingle_expr = f"substring(binary(line), start, {width})"
    expected = (
        lines.selectExpr("*", f"greatest(octet_length(line) - {width - 1}, 1) AS last")
        .selectExpr("*", "explode(sequence(1, last)) AS start")
        .selectExpr(
            "line_key", f"pmod(xxhash64({shingle_expr}), {2**32}) * {n_bins} AS hash"
        )
        .selectExpr(
            "*", "2 AS copies", f"hash DIV {2**32} AS bin", f"hash % {2**32} AS low"
        )
        .groupBy("line_key", "copies", "bin")
        .min("low")
    )
    bins_expr = f"posexplode(array({', '.join(f'bin{n}' for n in range(n_bins))})) AS (bin, low)"
    result = line_dedup._min_hash_per_bin(lines, width, n_bins).selectExpr(
        "line_key", "copies", bins_expr
    )
    assert_rows(result.filter(f"low < {2**32}"), collect_rows(expected))


@pytest.mark.parametrize(
    "matching", [LineMatching(), LineMatching(bands=21, band_rows=3)]
)
def test_minhash_codegen_stays_below_jit_method_size_limit(spark, capsys, matching):
    signatures = line_dedup._minhash_signatures(
        line_dedup._explode_lines(table(spark, [(1, "a line")])), matching
    )
    signatures.collect()
    signatures.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(0 < int(size) < 8000 for size in method_sizes)


@pytest.mark.parametrize("setting", [None, "true"])
def test_intermediate_results_are_written_without_dictionary_encoding(
    spark, monkeypatch, setting
):
    session = spark.newSession()
    has_dictionary = []
    original_store = scratch._store
    if setting:
        session.conf.set("parquet.enable.dictionary", setting)

    def spy_store(df, path):
        stored = original_store(df, path)
        for file in stored.inputFiles():
            for row_group in pq.read_metadata(file).to_dict()["row_groups"]:
                has_dictionary.extend(
                    column["has_dictionary_page"] for column in row_group["columns"]
                )
        return stored

    monkeypatch.setattr(scratch, "_store", spy_store)
    dedup_lines(table(session, [(key, "again") for key in range(100)]))
    assert has_dictionary and not any(has_dictionary)
    assert session.conf.get("parquet.enable.dictionary", None) == setting


def test_large_bucket_search_keeps_pairs_at_exact_threshold(spark):
    # Synthetic data: pairs of lines with 9 to 4,500 shingles and a similarity of exactly 0.8.
    rng, rows = random.Random(9), []
    for key, shift in enumerate([1, 2, 5, 50, 500] * 10):
        text = "".join(map(chr, rng.sample(range(0x4E00, 0x9FFF), 10 * shift + 4)))
        assert is_similar(shingles(text[shift:]), shingles(text[:-shift]))
        rows.append((key, f"{text[shift:]}\n{text[:-shift]}"))
    lines = scratch.materialize(line_dedup._explode_lines(table(spark, rows)))
    sketch_exprs = (f"0L AS {name}" for name in line_dedup._SKETCH)
    members = lines.selectExpr(
        "0L AS bucket", "line_key", "line_key AS component", *sketch_exprs
    )
    texts = lines.select("line_key", "line")
    pairs = line_dedup._pairs_across_components(members, texts, LineMatching())
    assert_rows(
        pairs.join(lines, "line_key").select("doc_id"), [(key,) for key, _ in rows]
    )


def test_line_profiles_are_built_in_one_pass(spark, no_automatic_broadcasts, capsys):
    rng = random.Random(10)
    line = generate_text(rng, 60)
    variants = {apply_random_edits(rng, line, 1) for _ in range(30)}
    texts = spark.createDataFrame(
        list(enumerate(variants)), "line_key long, line string"
    )
    profiles = line_dedup._build_line_profiles(texts, LineMatching())
    profiles.explain()
    plan = capsys.readouterr().out
    assert plan.count("array_distinct") == 1 and "Sort" not in plan
    expected = [(key, len(shingles(variant))) for key, variant in enumerate(variants)]
    assert_rows(profiles.select("line_key", "size"), expected)


def test_parity_filter_does_not_double_count_differing_shingles(spark):
    # Synthetic data: pairs with a similarity of exactly 0.8. A third line repeats the prefix that
    # distinguishes one line of the pair, while the other line's suffix occurs nowhere else.
    rng, lines = random.Random(11), []
    for shift in [1, 2, 5, 50, 200] * 4:
        text = "".join(map(chr, rng.sample(range(0x4E00, 0x9FFF), 10 * shift + 4)))
        lines += [text[shift:], text[:-shift], text[: shift + 4]]
    texts = spark.createDataFrame(list(enumerate(lines)), "line_key long, line string")
    profiles = scratch.materialize(
        line_dedup._build_line_profiles(texts, LineMatching())
    )
    similar_pairs, dissimilar_pairs = (
        [(key, key + 1) for key in range(n, len(lines), 3)] for n in (0, 1)
    )
    pairs = spark.createDataFrame(
        similar_pairs + dissimilar_pairs, "line_key long, other_line_key long"
    )
    assert_rows(
        line_dedup._filter_by_parity_distance(pairs, profiles, 80), similar_pairs
    )


def test_sketch_filter_keeps_all_matching_lsh_candidates(spark):
    # Synthetic data: pairs of lines with 9 to 450 shingles and a similarity of exactly 0.8.
    rng, rows = random.Random(7), []
    for key, shift in enumerate([1, 2, 5, 50] * 2000):
        text = "".join(rng.choices(string.ascii_letters, k=10 * shift + 4))
        rows.append((key, f"{text[shift:]}\n{text[:-shift]}"))
    lines = line_dedup._explode_lines(table(spark, rows))
    signatures = scratch.materialize(
        line_dedup._minhash_signatures(lines, LineMatching())
    )
    members = line_dedup._bucket_members(signatures)
    pairs, _ = line_dedup._find_candidate_pairs(members, LineMatching())
    paired_keys = {key for pair in collect_rows(pairs) for key in pair}
    assert paired_keys == {key for (key,) in collect_rows(members.select("line_key"))}
    assert len(paired_keys) > 0.97 * 2 * len(rows)


def test_default_bands_have_high_recall_just_above_threshold(spark):
    rng, pairs = random.Random(1), []
    while len(pairs) < 1000:
        line_shingles = shingles(line := generate_text(rng, rng.choice([25, 50, 100])))
        variant_shingles = shingles(
            variant := apply_random_edits(rng, line, rng.randint(1, 4))
        )
        if is_similar(line_shingles, variant_shingles) and not is_similar(
            line_shingles, variant_shingles, 85
        ):
            pairs.append(f"{line}\n{variant}")
    lines = line_dedup._explode_lines(table(spark, list(enumerate(pairs))))
    members = line_dedup._bucket_members(
        line_dedup._minhash_signatures(lines, LineMatching())
    )
    assert members.select("line_key").distinct().count() >= 0.985 * 2 * len(pairs)


def test_short_lines_with_one_changed_digit_match(spark):
    # Synthetic data: pairs of lines of 50 to 90 characters that differ only in their middle digit.
    rng, rows = random.Random(4), []
    for length in range(50, 91):
        letters = "".join(rng.choices(string.ascii_lowercase, k=length - 1))
        prefix = letters[: length // 2]
        suffix = letters[length // 2 :]
        rows.append((length, f"{prefix}1{suffix}\n{prefix}2{suffix}"))
    result = dedup_lines(table(spark, rows)).select("doc_id", "text")
    assert_rows(result, [(key, text.split("\n")[0]) for key, text in rows])


def test_handles_edge_case_rows(spark, jvm_only):
    long_line = generate_text(random.Random(2), 40_000)
    cases = [
        (None, "a\nb", "b", 1),
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "a\n\n \n\t\n a \n\nc", "a\n\n \n\t\n\nc", 1),
        (4, "twice\nc", "twice", 1),
        (4, "twice\nc", "twice", 1),
        (5, long_line, long_line, 0),
        (6, f"{long_line} and more", "", 1),
        (7, "again\n" * 20_000, "again\n", 19_999),
    ]
    result = jvm_only(dedup_lines(table(spark, [case[:2] for case in cases])))
    corpus.assert_extra_columns_preserved(result)
    assert_rows(
        result.select("doc_id", "text", "n_removed"), [(c[0], *c[2:]) for c in cases]
    )


def test_cleans_up_intermediate_and_shuffle_files(spark, shared_dir, local_dir):
    rng = random.Random(5)
    documents = table(
        spark, [(key, f"{generate_text(rng, 40)}\nagain") for key in range(3000)]
    )
    scratch_files = NewFileTracker(shared_dir, ".parquet")
    shuffle_files = NewFileTracker(local_dir, ".data")
    original_setting = spark.conf.get(scratch._SHUFFLE_CLEANUP)
    result = drop_repeated_lines(documents)
    assert scratch_files.size() < 20 * 3000 and shuffle_files.size() < 100 * 3000
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP) == original_setting
    assert_rows(result.filter(r"endswith(text, '\nagain')").select("doc_id"), [(0,)])


def test_handles_empty_input(spark):
    assert dedup_lines(table(spark, [])).isEmpty()


def test_union_find_returns_min_node_for_chains_and_random_graphs(spark):
    rng = random.Random(3)
    edges = {(node, node + 1) for node in range(40)}
    edges |= {(rng.randrange(50, 200), rng.randrange(50, 200)) for _ in range(110)}
    roots = brute_force_components(
        range(200), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    result = find_roots(spark.createDataFrame(list(edges), "one long, other long"))
    assert sorted(collect_rows(result)) == [
        pair for pair in enumerate(roots) if pair[0] != pair[1]
    ]
