"""Replay historical rows through a streaming job to backfill its tables."""

from __future__ import annotations

import datetime as dt
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.times import day_of
from zonemarts.sources import files
from zonemarts.sources.scratch import new_scratch_path, scratch_scope
from zonemarts.streaming.jobs import StreamJob

# Small row groups let many tasks read a batch in parallel, even if it has only a few files.
_ROW_GROUP_BYTES = 4 << 20


def _split_by_date_range(
    df: DataFrame, date_col: str, num_chunks: int
) -> list[DataFrame]:
    day = day_of(date_col)
    min_date, max_date = df.agg(F.min(day), F.max(day)).first()
    if min_date is None:
        return [df]
    num_days = (max_date - min_date).days + 1
    boundaries = sorted(
        {
            min_date + dt.timedelta(days=num_days * i // num_chunks)
            for i in range(num_chunks + 1)
        }
    )
    return [
        df.filter((day >= start) & (day < end)) for start, end in pairwise(boundaries)
    ]


def replay(
    job: StreamJob, df: DataFrame, by: str = "date", num_batches: int = 3
) -> None:
    """Feed the rows to the job unchanged, as one micro-batch per date range of column ``by``.

    Each chunk is staged and then moved to the input path, so it arrives atomically. The job
    processes the first chunk and stops, then resumes from its checkpoints to process the rest.
    """
    spark = job.spark
    chunks = _split_by_date_range(df, by, num_batches)
    with scratch_scope(spark):
        replay_dir = new_scratch_path(spark, "replay")
        input_glob = f"{replay_dir}/arrived-*"

        def stage_chunk(index: int) -> None:
            writer = chunks[index].write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.parquet(f"{replay_dir}/waiting-{index}")

        def publish_chunk(index: int) -> None:
            files.rename(
                spark, f"{replay_dir}/waiting-{index}", f"{replay_dir}/arrived-{index}"
            )

        def process_first_chunk() -> None:
            stage_chunk(0)
            publish_chunk(0)
            job.catch_up(input_glob)

        remaining = range(1, len(chunks))
        run_in_parallel(
            spark,
            process_first_chunk,
            *(partial(stage_chunk, index) for index in remaining),
        )
        with job.running(input_glob, every="0 seconds") as queries:
            for index in remaining:
                publish_chunk(index)
                for query in queries:
                    query.processAllAvailable()
