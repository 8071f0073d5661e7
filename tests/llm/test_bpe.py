"""Test streaming BPE encoding and decoding against ``tokenizers`` and a naive implementation."""

from __future__ import annotations

import hashlib
import random
from itertools import chain, repeat

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpus import assert_extra_columns_preserved, generate_text, table
from zonemarts.llm.bpe import ByteBpe, pack_ids, sufficient_lookahead, unpack_ids
from zonemarts.llm.pre_tokens import default_pre_tokenizer
from zonemarts.llm.queries import token_round_trip
from zonemarts.llm.tokenization import decode, encode

EDGE_CASE_FRAGMENTS = [
    *"' l s re 7 é 語 😀 . <| |> endoftext <|endoftext|>".split(),
    *" \n\t\xa0\x1c\x85 ",
]
# A letter and a digit above U+FFFF, plus one of each defined only in recent Unicode versions.
EDGE_CASE_FRAGMENTS += "\U00020000\U0001d7ce\ua7ce\U00011de0"
pieces = st.lists(
    st.tuples(
        st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 50])
    )
)
texts = st.text() | pieces.map(
    lambda runs: "".join(fragment * count for fragment, count in runs)
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=texts, chunk=st.integers(1, 40))
def test_streaming_matches_reference_for_any_chunk_size(
    tokenizer, library, text, chunk
):
    chunks = [text[start : start + chunk] for start in range(0, len(text), chunk)]
    ids = library.encode(text, add_special_tokens=False).ids
    assert b"".join(tokenizer.value.encode_stream(chunks)) == pack_ids(ids)
    assert (
        "".join(tokenizer.value.decode_stream([token_id] for token_id in ids)) == text
    )


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", "0", " ", "\n", "語", "thethereafter"]
)
def test_long_word_is_encoded_incrementally(tokenizer, library, unit):
    bpe, chunk = tokenizer.value, unit * 100
    *batches, last_batch = bpe.encode_stream(repeat(chunk, 60))
    assert len(bpe.decode(last_batch).encode()) < 2 * bpe.merges.lookahead + 200
    assert b"".join([*batches, last_batch]) == pack_ids(library.encode(chunk * 60).ids)


def test_pre_tokenizer_patterns_agree_on_all_bmp_characters():
    characters = (chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000)
    text = "".join(f"a{char} {char}1{char}'s!{char}" for char in characters)
    assert (
        default_pre_tokenizer().cut(text)
        == default_pre_tokenizer().cut(f"{text}\n😀")[:-2]
    )


def test_pre_tokenizer_matches_reference_on_unicode_planes_with_letters(library):
    for start in chain(range(0, 0xD800, 0x800), range(0xE000, 0x40000, 0x800)):
        text = "".join(
            f"a{chr(code)}1{chr(code)}!" for code in range(start, start + 0x800)
        )
        spans = (span for _, span in library.pre_tokenizer.pre_tokenize_str(text))
        assert default_pre_tokenizer().cut(text) == [
            text[begin:end] for begin, end in spans
        ]


def test_lookahead_accounts_for_chained_merges():
    assert sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    assert sufficient_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]) == 1
    with pytest.raises(ValueError, match="earlier merges"):
        sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize("seed", range(4))
def test_bounded_lookahead_matches_naive_bpe(seed):
    rng = random.Random(seed)
    for _ in range(100):
        tokens, merges = [b"a", b"b", b"c"], []
        for _ in range(rng.randint(1, 12)):
            if (left := rng.choice(tokens)) + (
                right := rng.choice(tokens)
            ) not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        vocabulary = [*(bytes([value]) for value in range(256)), *tokens[3:]]
        bpe = ByteBpe(
            {token: token_id for token_id, token in enumerate(vocabulary)}, merges, {}
        )
        word = b"".join(rng.choices(tokens, k=100))
        delimited = b"".join(b"<%c>" % value for value in word)
        for left, right in merges:
            delimited = delimited.replace(
                b"<%s><%s>" % (left, right), b"<%s>" % (left + right)
            )
        actual = [
            vocabulary[token_id] for token_id in unpack_ids(bpe.encode(word.decode()))
        ]
        assert actual == delimited[1:-1].split(b"><")


def test_decoding_invalid_sequences_matches_reference(tokenizer, library):
    rng = random.Random(0)
    for _ in range(300):
        ids = rng.choices([*range(90, 190), 50256, 60000], k=8)
        decoded = "".join(tokenizer.value.decode_stream([token_id] for token_id in ids))
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    long_text = generate_text(random.Random(0), 60_000) + "x" * 70_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a<|endoftext|> b"),
        *[(3, "twice")] * 2,
        (4, long_text),
    ]
    encoded_df = encode(
        table(spark, rows).selectExpr("*", "'stale' AS n_tokens"), tokenizer
    )
    decoded_df = decode(encoded_df, tokenizer)
    assert_extra_columns_preserved(decoded_df)
    expected = [
        (doc_id, text or "", len(library.encode(text or "").ids))
        for doc_id, text in rows
    ]
    assert_rows(decoded_df.select("doc_id", "text", "n_tokens"), expected)
    assert decode(encode(table(spark, []), tokenizer), tokenizer).isEmpty()
    assert (
        decode(table(spark, [(None,)], "token_ids binary"), tokenizer).first().text
        == ""
    )


def test_round_trip_query_digests_match_reference(spark, sample_dir, library):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(buf).hexdigest()
            for buf in (pack_ids(ids), row["text"].encode())
        )
        expected.append(tuple(chain((row["doc_id"], len(ids)), digests)))
    assert_rows(token_round_trip(spark, sample_dir), expected)
