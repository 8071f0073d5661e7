"""Tables backed by plain Parquet directories and updated incrementally in numbered batches.

Each batch is written to its own ``batch=N`` directory and becomes visible only once committed.
Writes are therefore atomic and idempotent: a partial or replayed batch leaves the table unchanged.

Large tables also define ``part``, a partition expression such as the week or a user hash bucket.
Each batch is partitioned by it, so a job reads only the partitions that its input affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonemarts.sources import files
from zonemarts.sources.literals import create_empty_dataframe

_PREFIX = "batch="

# A keyed table is compacted once its pending changes reach this fraction of its size.
REWRITE_SHARE = 0.2
# Default bucket count for ``hash_bucket``. It must not change once a table has been created.
BUCKETS = 16
# Partitioned append-only tables compact old batches in groups of this size, recursively.
FOLDED_BATCHES = 32


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Return a hash partition expression (``part``) for a table that is looked up by ``key``."""
    return F.pmod(F.xxhash64(key), num_buckets)


def get_partition_values(rows: DataFrame, part: Column) -> list:
    """Collect the distinct partition values of ``rows``."""
    return [value for (value,) in rows.select(part).distinct().collect()]


class _BatchFolders:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = part
        self._complete: set[int] = set()
        self._written: list[int] = []

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        if batch_id not in self._complete and files.is_complete(
            self.spark, self._folder(batch_id)
        ):
            self._complete.add(batch_id)
        return batch_id in self._complete

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch ids in ascending order, optionally only those below ``before``."""
        names = [
            name
            for name in files.list_directory(self.spark, self.path)
            if name.startswith(_PREFIX)
        ]
        batch_ids = sorted(int(name.removeprefix(_PREFIX)) for name in names)
        return [n for n in batch_ids if (before is None or n < before) and self.has(n)]

    def size_of(self, batch_ids: list[int]) -> int:
        return sum(
            files.size_of(self.spark, self._folder(batch_id)) for batch_id in batch_ids
        )

    def read_batches(
        self, batch_ids: list[int], parts: Sequence | None = None
    ) -> DataFrame:
        """Read the given batches, optionally pruned to ``parts``, without listing other files."""
        paths = [self._folder(batch_id) for batch_id in batch_ids]
        if parts is not None:
            batch_glob, part_glob = (
                ",".join(map(str, values)) for values in (batch_ids, parts)
            )
            pattern = f"{self.path}/{_PREFIX}{{{batch_glob}}}/part={{{part_glob}}}"
            paths = files.matching(self.spark, pattern)
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, batch_id: int) -> bool:
        if self.has(batch_id):
            return False
        rows = rows.to(StructType.fromDDL(self.schema))
        batch_path = self._folder(batch_id)
        if self.part is None:
            files.write_folder(rows, batch_path)
        else:
            rows = rows.withColumn("part", self.part).hint("rebalance", "part")
            files.write_folder(rows, batch_path, "part")
        self._written.append(batch_id)
        return True

    def _remove_own(self, batch_ids: list[int]) -> None:
        """Delete the given batches, skipping any that this instance did not write."""
        for batch_id in set(batch_ids).intersection(self._written):
            self._written.remove(batch_id)
            self._complete.discard(batch_id)
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._folder(batch_id)
            )
            fs.delete(hadoop_path, True)


class AppendOnlyTable(_BatchFolders):
    """An append-only table whose contents are the union of all batches.

    A partitioned table is read by every batch, so its old batches are compacted. The number of
    directories opened per read then grows only logarithmically with the number of batches.
    """

    @cached_property
    def _folds(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.path}/folded", self.schema, self.part
        )

    def read(
        self, before: int | None = None, parts: Sequence | None = None
    ) -> DataFrame:
        before_group_id = None if before is None else before // FOLDED_BATCHES
        last_group_id = self._folds._covered(before_group_id)
        uncompacted_ids = [
            n for n in self.batches(before) if n // FOLDED_BATCHES > last_group_id
        ]
        rows = self.read_batches(uncompacted_ids, parts)
        return (
            rows
            if last_group_id < 0
            else rows.union(self._folds.read(before_group_id, parts))
        )

    def _covered(self, before: int | None = None) -> int:
        return max(self.batches(before), default=-1)

    def read_beside(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the partitions that match the partition values of ``rows``."""
        return self.read(
            before,
            get_partition_values(rows, self.part) if self.batches(before) else [],
        )

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        if self._write(rows, batch_id) and self.part is not None:
            self._fold(self.batches(before=batch_id))
        return self.read_batches([batch_id])

    def _fold(self, previous_ids: list[int]) -> None:
        """Compact closed batch groups. The latest batch in ``previous_ids`` stays uncompacted."""
        groups = [
            list(group)
            for _, group in groupby(previous_ids, lambda n: n // FOLDED_BATCHES)
        ]
        for group in groups[:-1]:
            if (group_id := group[0] // FOLDED_BATCHES) > self._folds._covered():
                self._folds.append(self.read_batches(group), group_id)
                self._remove_own(group)


class VersionedTable(_BatchFolders):
    """A mutable table where each batch writes a full new version and the latest is current.

    An instance retains the last ``keep`` versions it wrote, for in-flight readers and for a replay
    of the latest batch. Versions from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column | None = None,
        keep: int = 3,
    ) -> None:
        super().__init__(spark, path, schema, part)
        self._keep = max(keep, 2)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one preceding batch ``before``."""
        return self.read_batches(self.batches(before)[-1:])

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as this batch's version unless committed already; return that version."""
        self._write(rows, batch_id)
        self._remove_own(self._written[: -self._keep])
        return self.read_batches([batch_id])


class KeyedTable:
    """A large merge-on-read table with one row per key, where a batch may change only a few rows.

    To avoid the cost of a full rewrite, each batch stores only its changes. They are compacted into
    a new version once they reach ``REWRITE_SHARE`` of the latest version's size. Until then,
    ``read`` merges them in. The ``merge`` callback reduces the base and changed rows to one row per
    key, or to none for a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
    ) -> None:
        self._versions = VersionedTable(spark, f"{path}/versions", schema, part)
        self._changes = AppendOnlyTable(spark, f"{path}/changes", schema, part)
        self._merge = merge

    def batches(self) -> list[int]:
        """Return the batch ids of the base version and pending changes, in ascending order."""
        base_ids, pending_ids = self._layers(None)
        return base_ids + pending_ids

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest version, if any, and of the changes after it."""
        base_ids = self._versions.batches(before)[-1:]
        return base_ids, [
            n for n in self._changes.batches(before) if n > max(base_ids, default=-1)
        ]

    def read(
        self, before: int | None = None, parts: Sequence | None = None
    ) -> DataFrame:
        """Read the table or the given partitions, optionally as of the start of batch ``before``."""
        base_ids, pending_ids = self._layers(before)
        base_rows = self._versions.read_batches(base_ids, parts)
        if not pending_ids:
            return base_rows
        changes = self._changes.read_batches(pending_ids, parts)
        return self._merge(base_rows.union(changes)).select(base_rows.columns)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changed rows unless the batch is already committed."""
        if not self._versions.batches(before=batch_id):
            self._versions.replace(self._merge(changes), batch_id)
            return
        self._changes.append(changes, batch_id)
        base_ids, pending_ids = self._layers(batch_id + 1)
        if self._changes.size_of(pending_ids) >= REWRITE_SHARE * self._versions.size_of(
            base_ids
        ):
            self._versions.replace(self.read(batch_id + 1), batch_id)
