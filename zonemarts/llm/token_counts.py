"""Update token counts incrementally after edits, without re-encoding whole documents.

Documents are split into segments at pre-token boundaries that can be determined from the two
adjacent characters alone, so segments encode independently. A segment tree stores the character and
token counts of each subtree, so an edit only updates its segments and their paths to the root.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, zip_longest
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonemarts.llm import batches
from zonemarts.llm.bpe import ID_BYTES, ByteBpe
from zonemarts.llm.workers import prepare_workers

SEGMENT_CHARS = 512

_COUNTED = "text string, tree_chars array<int>, tree_tokens array<int>, n_tokens long"
_EDITED = f"doc_id long, {_COUNTED}, token_change long, encoded_chars long"


def count_tokens(documents: DataFrame, tokenizer: Broadcast[ByteBpe]) -> DataFrame:
    """Add ``n_tokens``, and the ``tree_chars`` and ``tree_tokens`` that ``apply_edits`` needs.

    Returns one row per input row, counted over its full text; null text becomes an empty string.
    Other columns pass through unless they collide with an output column. Empty input stays empty.
    """

    def count_batch(texts: pa.Array) -> Iterable[tuple]:
        segmenter = Segmenter(tokenizer.value)
        counted = (CountedText.of(text or "", segmenter) for text in texts.to_pylist())
        return zip(
            *((doc.text, doc.chars, doc.tokens, doc.n_tokens) for doc in counted)
        )

    return batches.replace_column(documents, "text", count_batch, _COUNTED)


def apply_edits(
    counted: DataFrame, edits: DataFrame, tokenizer: Broadcast[ByteBpe]
) -> DataFrame:
    """Apply ``edits`` to ``count_tokens`` output, adding ``token_change`` and ``encoded_chars``.

    Edits have ``doc_id, edit_no, start, length, replacement``. Offsets are zero-based code points in
    the text after all earlier edits. Ties in ``edit_no`` are broken by the other fields, nulls
    first, and edits are not deduplicated. Spans are clamped to the text, and a null length or
    replacement is treated as empty. Edits with a null start or an unknown id are ignored. Rows that
    share an id all receive its edits. Extra columns of both inputs are dropped.

    Edits are streamed in sorted order after their document, so they need not all fit in memory.
    """
    prepare_workers(counted.sparkSession)
    schema = StructType.fromDDL(_EDITED)

    def edit_partition(partition: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches.slice_batches(partition, "text")
            for row in batch.to_pylist()
        )
        return _to_record_batches(
            _iter_edited_rows(rows, Segmenter(tokenizer.value)), to_arrow_schema(schema)
        )

    texts = counted.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "tree_chars", "tree_tokens"
    )
    valid_edits = edits.where("doc_id IS NOT NULL AND start IS NOT NULL").selectExpr(
        "doc_id", "edit_no", "start", "length", "replacement AS text"
    )
    return (
        texts.unionByName(valid_edits, allowMissingColumns=True)
        .repartition(F.coalesce("doc_id", F.xxhash64("text")))
        .sortWithinPartitions("doc_id", "edit_no", "start", "length", "text")
        .mapInArrow(edit_partition, schema)
    )


def _iter_edited_rows(rows: Iterable[dict], segmenter: Segmenter) -> Iterator[dict]:
    """Yield edited documents. Each id's documents (null ``start``) must precede its edits."""
    for doc_id, id_rows in groupby(rows, itemgetter("doc_id")):
        for group in ([row] for row in id_rows) if doc_id is None else [id_rows]:
            documents: list[CountedText] = []
            for row in group:
                if row["start"] is None:
                    state = (row["text"], row["tree_chars"], row["tree_tokens"])
                    documents.append(CountedText(*state))
                    continue
                for document in documents:
                    document.edit(
                        row["start"], row["length"] or 0, row["text"] or "", segmenter
                    )
            yield from (document.as_row(doc_id) for document in documents)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row["text"]) + SEGMENT_CHARS
        if buffer_size >= batches.SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


class Segmenter:
    """Splits text where whitespace begins or an alphanumeric run ends, except in special tokens."""

    def __init__(self, bpe: ByteBpe) -> None:
        special_token_guard = "".join(
            f"(?!(?<={re.escape(before)}){re.escape(after)})"
            for special in bpe.special_ids
            for before, after in zip(special, special[1:])
        )
        space = bpe.cutter.space
        word = bpe.cutter.alphanumeric
        boundary = f"(?:(?<=[^{space}])(?=[{space}])|(?<=[{word}])(?=[^{word}])){special_token_guard}"
        self._bpe = bpe
        self._boundary = re.compile(boundary)

    def segments(self, text: str, min_chars: int) -> list[tuple[int, int]]:
        """Return the character and token counts of each segment.

        Every segment except the last has at least ``min_chars`` characters.
        """
        counts, start = [], 0
        while start < len(text):
            boundary = self._boundary.search(text, start + min_chars)
            end = boundary.start() if boundary else len(text)
            counts.append(
                (end - start, len(self._bpe.encode(text[start:end])) // ID_BYTES)
            )
            start = end
        return counts


@dataclass
class CountedText:
    """A text and its segment tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    text: str
    chars: list[int]
    tokens: list[int]
    token_change: int = 0
    encoded_chars: int = 0

    @classmethod
    def of(cls, text: str, segmenter: Segmenter) -> CountedText:
        counted = cls(text, [], [])
        counted._lay_out(segmenter.segments(text, SEGMENT_CHARS))
        return counted

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def as_row(self, doc_id: int | None) -> dict:
        tree_columns = {
            "tree_chars": self.chars,
            "tree_tokens": self.tokens,
            "n_tokens": self.n_tokens,
        }
        return {"doc_id": doc_id, **vars(self), **tree_columns}

    def edit(
        self, start: int, length: int, replacement: str, segmenter: Segmenter
    ) -> None:
        """Replace a span and re-encode the segments that contain it or an adjacent character."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_start = self._leaf_at(min(end, len(self.text) - 1))
        region_end = last_start + self.chars[last_leaf]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:start] + replacement + self.text[end:]
        # Segments may grow to twice SEGMENT_CHARS before the tree needs more leaves.
        leaves = range(first_leaf, last_leaf + 1)
        chars_per_leaf = len(region) // len(leaves) + 1
        min_chars = (
            chars_per_leaf if chars_per_leaf <= 2 * SEGMENT_CHARS else SEGMENT_CHARS
        )
        tokens_before = self.n_tokens
        self._replace(leaves, segmenter.segments(region, min_chars))
        self.token_change += self.n_tokens - tokens_before
        self.encoded_chars += len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (the first if negative) and its start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _replace(self, leaves: range, segments: list[tuple[int, int]]) -> None:
        if len(segments) > len(leaves):
            nodes = list(zip(self.chars, self.tokens))
            nodes[leaves.start : leaves.stop] = segments
            self._lay_out([leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]])
            return
        for node, (chars, tokens) in zip_longest(leaves, segments, fillvalue=(0, 0)):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2

    def _lay_out(self, segments: list[tuple[int, int]]) -> None:
        n_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        nodes = [(0, 0)] * n_leaves + segments + [(0, 0)] * (n_leaves - len(segments))
        self.chars, self.tokens = map(list, zip(*nodes))
        for sums in (self.chars, self.tokens):
            for node in reversed(range(1, n_leaves)):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
