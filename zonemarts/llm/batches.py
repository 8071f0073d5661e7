"""Working on texts inside tasks, a bounded slice of Arrow rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from zonemarts.llm.workers import prepare_workers

SLICE_BYTES = 2 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows that hold about ``SLICE_BYTES`` of the column."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(np.diff(sizes.cumsum(dtype=np.int64) // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, end - start)


def replace_column(
    rows: DataFrame,
    source: str,
    compute: Callable[[pa.Array], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Replace a text or binary column by the columns that ``compute`` makes of each slice of it.

    The other columns pass through, unless they are named like one in ``schema``.
    """
    prepare_workers(rows.sparkSession)
    results = StructType.fromDDL(schema)
    types = [to_arrow_type(field.dataType) for field in results]
    rows = rows.drop(*(name for name in results.names if name != source))
    # Columns go by their positions, since mapInArrow cannot take every name.
    names = rows.columns
    places = [f"column{place}" for place in range(len(rows.columns))]
    kept, source = (
        rows.drop(source).columns,
        places[[name.lower() for name in names].index(source)],
    )
    rows = rows.toDF(*places)
    output = StructType([*rows.drop(source).schema, *results])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches, source):
            made = map(pa.array, compute(part[source]), types)
            yield pa.record_batch(
                [*part.drop_columns(source).columns, *made], output.names
            )

    return rows.mapInArrow(run, output).toDF(*kept, *results.names)


class EncodedWords(NamedTuple):
    """The words of several texts in a row, as ``codes`` into their common ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split at ASCII white space. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        owners = pc.list_parent_indices(lists).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            codes[is_word],
            np.bincount(owners, minlength=len(texts)),
        )

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word is from."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Per text, the sorted distinct 64-bit hashes of its runs of ``width`` words.

        A shorter text is a single run, and one without words has none.
        """
        padded = np.zeros(len(self.codes) + width * (len(self.counts) + 1), np.uint64)
        places = np.arange(len(self.codes)) + width * self.owners
        padded[places] = hash_strings(self.vocabulary)[self.codes]
        runs = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            runs += padded[shift : shift + len(runs)]
            runs *= _ODD_MULTIPLIER
            runs ^= runs >> np.uint64(32)
        starts = np.cumsum(self.counts + width) - (self.counts + width)
        ends = starts + np.maximum(self.counts - width + 1, self.counts > 0)
        return [
            distinct(runs[start:end].view(np.int64)) for start, end in zip(starts, ends)
        ]


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which takes several times as long on whole numbers."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]
