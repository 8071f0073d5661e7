"""Streaming byte-level BPE encoder and decoder, each with constant-size state.

A merge at the end of the input can affect tokens only a bounded distance to its left. The encoder
computes this lookahead from the merge list and emits every token before it.

Token ids are packed as little-endian unsigned 32-bit integers, the format training loaders expect.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

from zonemarts.llm.pre_tokens import PATTERN_LOOKAHEAD, default_pre_tokenizer

ID_BYTES = 4
CHUNK_CHARS = 1 << 16
CACHED_WORDS = 1 << 19
_CACHED_WORD_CHARS = 32


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes of a word may be retokenized when more input arrives.

    A token is unstable if it can merge with an unstable token to its right. Propagating further
    left requires a later merge whose right operand is that token or a rightward extension of it.
    The result is the length in bytes of the longest such chain.
    """
    left_part: dict[bytes, bytes] = {}
    for left, right in merges:
        if left + right in left_part or any(
            p[1:] and p not in left_part for p in (left, right)
        ):
            raise ValueError(
                "each merge must make a new token of two that earlier merges made"
            )
        left_part[left + right] = left
    max_chain_bytes: dict[bytes, int] = {}
    for left, right in reversed(merges):
        chain_bytes = len(left) + max_chain_bytes.get(left, 0)
        prefix = right
        while prefix:
            max_chain_bytes[prefix] = max(max_chain_bytes.get(prefix, 0), chain_bytes)
            prefix = left_part.get(prefix)
    return max(max_chain_bytes.values(), default=0)


class MergeList:
    """Applies BPE merges to encode the bytes of one word as token ids."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        self.lookahead = sufficient_lookahead(merges)
        self.token_bytes = {token_id: token for token, token_id in vocabulary.items()}
        self._window = 2 * self.lookahead + max(map(len, vocabulary))
        self._byte_ids = [vocabulary[bytes([value])] for value in range(256)]
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(self.token_bytes) + 1)
        ]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
        self._merged_ids = [vocabulary[a + b] for a, b in merges]

    def advance(self, word: bytes, is_whole: bool) -> tuple[bytes, bytes]:
        """Encode a word or prefix with a sliding window. Return stable ids and pending bytes."""
        ids, start = [], 0
        while len(word) - start > self._window:
            stable_end = start + self._window - self.lookahead
            for token_id in self._merge(word[start : start + self._window]):
                if (end := start + len(self.token_bytes[token_id])) > stable_end:
                    break
                ids.append(token_id)
                start = end
        if is_whole:
            return pack_ids(ids + self._merge(word[start:])), b""
        return pack_ids(ids), word[start:]

    def _merge(self, window: bytes) -> list[int]:
        """Apply merges in rank order, breaking ties from left to right."""
        pair_ranks = self._ranks
        no_merge = len(self._merged_ids)
        ids = [self._byte_ids[value] for value in window]
        ranks = [pair_ranks[left].get(right, no_merge) for left, right in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != no_merge:
            index = ranks.index(min_rank)
            ids[index] = merged_id = self._merged_ids[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = pair_ranks[ids[index - 1]].get(merged_id, no_merge)
            if index < len(ranks):
                ranks[index] = pair_ranks[merged_id].get(ids[index + 1], no_merge)
        return ids


class ByteBpe:
    """Byte-level BPE tokenizer. Special tokens are matched anywhere in the text."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[str, int],
    ) -> None:
        self.merges = MergeList(vocabulary, merges)
        self.special_ids = dict(special_ids)
        self.cutter, self.word_ids = default_pre_tokenizer(), _WordCache(self.merges)
        longest_first = map(re.escape, sorted(special_ids, key=len, reverse=True))
        self.special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        special_bytes = {
            token_id: text.encode() for text, token_id in special_ids.items()
        }
        self._token_bytes = self.merges.token_bytes | special_bytes

    @classmethod
    def from_json(cls, content: str) -> ByteBpe:
        """Load a plain byte-level BPE model from the ``tokenizers`` library's JSON format."""
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if config["normalizer"] or not is_plain:
            raise ValueError(
                "expected byte-level BPE without a normalizer or a prefix space"
            )
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - printable), start=256)
        )

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                to_bytes(t): token_id
                for t, token_id in model["vocab"].items()
                if t not in special_ids
            },
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_ids,
        )

    def encode(self, text: str) -> bytes:
        if len(text) <= CHUNK_CHARS:
            return _Encoder(self).feed(text, is_last=True)
        chunks = (
            text[start : start + CHUNK_CHARS]
            for start in range(0, len(text), CHUNK_CHARS)
        )
        return b"".join(self.encode_stream(chunks))

    def decode(self, packed: bytes) -> str:
        step = ID_BYTES * CHUNK_CHARS
        chunks = (
            unpack_ids(packed[start : start + step])
            for start in range(0, len(packed), step)
        )
        return "".join(self.decode_stream(chunks))

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the newly stable ids after each chunk of one text, then flush the remainder."""
        encoder = _Encoder(self)
        yield from map(encoder.feed, chunks)
        yield encoder.feed("", is_last=True)

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the newly completed characters after each chunk of ids, then flush the remainder.

        At most one partial character is buffered. Invalid UTF-8 is replaced with U+FFFD, and
        out-of-vocabulary ids are skipped.
        """
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in chunks:
            yield decoder.decode(
                b"".join(filter(None, map(self._token_bytes.get, ids)))
            )
        yield decoder.decode(b"", final=True)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> tuple[int, ...]:
    return struct.unpack_from(f"<{len(packed) // ID_BYTES}I", packed)


class _WordCache(dict):
    """Bounded cache of packed ids for complete pre-tokens. Only short pre-tokens are stored."""

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges

    def __missing__(self, word: str) -> bytes:
        packed, _ = self._merges.advance(word.encode(), is_whole=True)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= _CACHED_WORD_CHARS:
            self[word] = packed
        return packed


class _Encoder:
    """Incremental encoder that buffers unsplit text and the pending bytes of a long word."""

    def __init__(self, bpe: ByteBpe) -> None:
        self._bpe = bpe
        self._held = ""
        self._open_word = b""

    def feed(self, chunk: str, is_last: bool = False) -> bytes:
        bpe, output = self._bpe, []
        *segments, tail = bpe.special_pattern.split(self._held + chunk)
        for text, special in zip(segments[::2], segments[1::2]):
            output += [
                self._finish(bpe.cutter.cut(text)),
                pack_ids([bpe.special_ids[special]]),
            ]
        output.append(
            self._finish(bpe.cutter.cut(tail)) if is_last else self._emit_stable(tail)
        )
        return b"".join(output)

    def _emit_stable(self, text: str) -> bytes:
        """Return stable ids, buffering partial special tokens and words that may be re-split."""
        bpe = self._bpe
        cutoff = max(len(text) - max(map(len, bpe.special_ids), default=0), 0)
        words = bpe.cutter.cut(text[:cutoff])
        if not words or len(words[-1]) <= _CACHED_WORD_CHARS:
            self._held = "".join(words[-PATTERN_LOOKAHEAD:]) + text[cutoff:]
            return self._finish(words[:-PATTERN_LOOKAHEAD])
        complete_ids = self._finish(words[:-1])
        long_word = words[-1]
        self._held = long_word[-PATTERN_LOOKAHEAD:] + text[cutoff:]
        word_prefix = self._open_word + long_word[:-PATTERN_LOOKAHEAD].encode()
        stable_ids, self._open_word = bpe.merges.advance(word_prefix, is_whole=False)
        return complete_ids + stable_ids

    def _finish(self, words: list[str]) -> bytes:
        """Encode complete words, prepending any buffered partial word to the first."""
        head_ids = b""
        if self._open_word and words:
            first_word = self._open_word + words.pop(0).encode()
            head_ids, self._open_word = self._bpe.merges.advance(
                first_word, is_whole=True
            )
        return head_ids + b"".join(map(self._bpe.word_ids.__getitem__, words))
