"""Base classes for streaming jobs: a Parquet file source, checkpoints and late data handling.

On restart, Spark replays the uncommitted micro-batch with the same id and input files. Each job
writes batch N to directories numbered N and reads state only from earlier batches, so a replay
neither drops nor duplicates rows.
"""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonemarts.functions.times import day_of
from zonemarts.sources import files
from zonemarts.sources.schemas import LOG_SCHEMA
from zonemarts.sources.scratch import materialize, scratch_scope
from zonemarts.sources.tables import VersionedTable

ALLOWED_DELAY = dt.timedelta(days=2)


class StreamJob(ABC):
    """A streaming job that stores its checkpoints, state and output in its own directory, ``path``."""

    input_schema = LOG_SCHEMA

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to ``store``."""

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(rows, batch_id)

        return {"main": self.transform(stream).writeStream.foreachBatch(process_batch)}

    @contextmanager
    def running(
        self, input_path: str, every: str | None = None
    ) -> Iterator[list[StreamingQuery]]:
        """Start the queries from their checkpoints and stop them on exit.

        ``every`` is the trigger interval, such as ``5 minutes``. The default is ``availableNow``.
        """
        stream = self.spark.readStream.schema(self.input_schema).parquet(input_path)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries = []
        try:
            for name, writer in self.writers(stream).items():
                checkpoint = f"{self.path}/checkpoints/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            yield queries
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, input_path: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        with self.running(input_path) as queries:
            for query in queries:
                query.awaitTermination()


def is_on_time() -> Column:
    """Check that an event occurred on its partition date or up to ``ALLOWED_DELAY`` before it."""
    delay_days = F.datediff("date", day_of("event.datetime"))
    return delay_days.between(0, ALLOWED_DELAY.days).eqNullSafe(True)


class OnTimeJob(StreamJob):
    """A job over a log that arrives in partition date order.

    Rows that fail ``is_on_time`` are quarantined in ``set_aside``.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        quarantine = stream.filter(~is_on_time()).writeStream.option(
            "path", f"{self.path}/set_aside"
        )
        return {
            **super().writers(stream.filter(is_on_time())),
            "set_aside": quarantine.format("parquet"),
        }

    def set_aside(self) -> DataFrame:
        """Read the quarantined rows: those that are late, future-dated or missing a timestamp."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/set_aside")


class BufferedStreamJob(OnTimeJob):
    """An ``OnTimeJob`` that buffers rows in a state table until the watermark passes them.

    Spark's state store would send all of a user's rows to one task. Keeping state in a table lets
    these jobs reuse the batch jobs' skew-resistant operators. Both the state and the batches have a
    ``datetime`` column, and the state always retains the latest value, which drives the watermark.

    An out-of-order file may contain rows for days that are already finalized. Those rows are
    written to ``overdue`` so that they cannot contradict published results.
    """

    state_schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.state = VersionedTable(spark, f"{path}/state", self.state_schema)

    @abstractmethod
    def advance(
        self, state: DataFrame, rows: DataFrame, watermark: dt.date, batch_id: int
    ) -> None:
        """Publish finalized results and save the state. Days before ``watermark`` are final."""

    def store(self, rows: DataFrame, batch_id: int) -> None:
        state = self.state.read(before=batch_id)
        rows = materialize(rows)
        days = state.select(day_of().alias("old"), F.lit(None).alias("new")).union(
            rows.select(F.lit(None), day_of())
        )
        max_state_day, min_batch_day, max_batch_day = days.agg(
            F.max("old"), F.min("new"), F.max("new")
        ).first()
        if max_batch_day is None:
            return
        if max_state_day and min_batch_day < max_state_day - ALLOWED_DELAY:
            is_late = day_of() < max_state_day - ALLOWED_DELAY
            files.write_folder(
                rows.filter(is_late), f"{self.path}/overdue/batch={batch_id}"
            )
            rows = rows.filter(~is_late)
        watermark = max(max_batch_day, max_state_day or max_batch_day) - ALLOWED_DELAY
        self.advance(state, rows, watermark, batch_id)
