"""Tests for streaming jobs: failure recovery and late or out-of-order events."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.build import (
    ALDER,
    BIRCH,
    CITIES,
    timestamp_at,
    day,
    message,
    subscription,
    write_table,
)
from tests.compare import assert_matches_sql, assert_rows, read_file_contents
from zonemarts import catalog
from zonemarts.sources import files, tables
from zonemarts.sources.snapshot import Snapshot
from zonemarts.streaming import queries_sql
from zonemarts.streaming.pairs import FriendRecommendations
from zonemarts.streaming.users import CityArrivals, HomeCity, UserSessions
from zonemarts.streaming.zones import SlidingLoad, ZoneStatistics


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes rows to one input file and runs the job on all pending input."""

    def write_and_process(job, *rows: dict) -> None:
        file_index = len(list(tmp_path.glob("inbox/*")))
        write_table(tmp_path / "inbox" / f"{file_index}.parquet", "geo_events", rows)
        job.catch_up(str(tmp_path / "inbox"))

    return write_and_process


@pytest.mark.parametrize("name", catalog.EVENT_STREAMS | catalog.CITY_STREAMS)
def test_job_processes_rows_exactly_once_after_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    data = Snapshot(spark, odd_dir)
    input_dir = f"{tmp_path}/inbox"
    source_df = data.landing if name == "landing_ingest" else data.log
    original_write_folder = files.write_folder

    def create_job():
        if name in catalog.CITY_STREAMS:
            return catalog.CITY_STREAMS[name](spark, f"{tmp_path}/job", data.cities)
        return catalog.EVENT_STREAMS[name](spark, f"{tmp_path}/job")

    def write_and_fail(*args) -> None:
        original_write_folder(*args)
        raise RuntimeError("stopped")

    source_df.filter(F.col("date") <= day(13)).write.parquet(input_dir)
    create_job().catch_up(input_dir)
    source_df.filter(F.col("date") > day(13)).write.parquet(input_dir, mode="append")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "write_folder", write_and_fail)
        create_job().catch_up(input_dir)
    job = create_job()
    job.catch_up(input_dir)
    if isinstance(job, CityArrivals):
        job.finish()
    assert_matches_sql(
        job.result(), getattr(queries_sql, f"STREAM_{name.upper()}"), odd_dir
    )


def test_late_event_merges_sessions_and_invalid_event_times_are_quarantined(
    spark, tmp_path, deliver
):
    job = UserSessions(spark, f"{tmp_path}/job")
    deliver(
        job, message(1, timestamp_at(1, "10:00")), message(1, timestamp_at(1, "11:00"))
    )
    invalid_events = [
        message(2, event_time, filed=day(3))
        for event_time in (timestamp_at(0), timestamp_at(4), None)
    ]
    deliver(job, message(1, timestamp_at(1, "10:30"), filed=day(3)), *invalid_events)
    assert_rows(
        job.result(), [(1, timestamp_at(1, "10:00"), timestamp_at(1, "11:00"), 3, 3)]
    )
    assert_rows(
        job.set_aside().select("event.datetime"),
        [(timestamp_at(0),), (timestamp_at(4),), (None,)],
    )


def test_city_arrival_is_emitted_only_after_watermark_passes(
    spark, snapshot, tmp_path, deliver
):
    job = CityArrivals(spark, f"{tmp_path}/job", snapshot().cities)
    deliver(job, message(1, timestamp_at(1), ALDER), message(1, timestamp_at(3), BIRCH))
    assert_rows(job.result(), [])
    deliver(
        job,
        message(1, timestamp_at(2), BIRCH, filed=day(4)),
        message(2, timestamp_at(9), ALDER),
    )
    deliver(job, message(1, timestamp_at(1, "13:00"), BIRCH))
    assert_rows(job.result(), [(1, timestamp_at(2), "Birch", timestamp_at(1), "Alder")])
    late_df = spark.read.parquet(f"{tmp_path}/job/overdue")
    assert_rows(late_df.select("datetime"), [(timestamp_at(1, "13:00"),)])


def test_late_messages_assign_and_retract_home_city(spark, snapshot, tmp_path, deliver):
    job = HomeCity(spark, f"{tmp_path}/job", snapshot().cities, home_days=3)
    deliver(job, message(1, timestamp_at(1), BIRCH), message(1, timestamp_at(3), BIRCH))
    deliver(job, message(1, timestamp_at(2), BIRCH, filed=day(30)))
    assert_rows(job.result(), [(1, "Birch", day(1), day(3))])
    deliver(job, message(1, timestamp_at(2), ALDER, filed=day(40)))
    assert_rows(job.result(), [])


def test_sliding_load_handles_long_city_list_and_out_of_order_files(
    spark, snapshot, tmp_path, deliver
):
    extra_cities = [
        (str(100 + n), f"Village {n}", "50", str(n - 100), "UTC") for n in range(195)
    ]
    job = SlidingLoad(
        spark, f"{tmp_path}/job", snapshot(cities=CITIES + extra_cities).cities
    )
    deliver(job, message(1, timestamp_at(20, "06:00"), (50.0, 94.0)))
    deliver(job, subscription(1, 5, timestamp_at(2, "05:59"), ALDER))
    late_window_starts = [
        timestamp_at(1, "06:00"),
        timestamp_at(1, "12:00"),
        timestamp_at(1, "18:00"),
        timestamp_at(2, "00:00"),
    ]
    on_time_window_starts = [
        timestamp_at(19, "12:00"),
        timestamp_at(19, "18:00"),
        timestamp_at(20, "00:00"),
        timestamp_at(20, "06:00"),
    ]
    expected = [("Alder", start, 1, 0) for start in late_window_starts]
    assert_rows(
        job.result(),
        expected + [("Village 194", start, 1, 1) for start in on_time_window_starts],
    )


@pytest.mark.parametrize("kind", [ZoneStatistics, HomeCity, FriendRecommendations])
def test_small_batch_reads_one_partition_of_each_state_table(
    spark, snapshot, tmp_path, deliver, monkeypatch, kind
):
    city_args = [] if kind is FriendRecommendations else [snapshot().cities]
    job = kind(spark, f"{tmp_path}/job", *city_args)
    original_read_batches = tables.AppendOnlyTable.read_batches
    events = [
        message(n, timestamp_at(n), (-20.0, float(n)), to=n + 100) for n in range(60)
    ]
    deliver(job, *events, *(subscription(n, n) for n in range(60)))
    state_paths = [
        table.path
        for table in vars(job).values()
        if isinstance(table, tables.AppendOnlyTable)
    ]
    files_before = list(map(read_file_contents, state_paths))
    files_read = set()

    def read_batches_spy(*args):
        df = original_read_batches(*args)
        files_read.update(df.inputFiles())
        return df

    monkeypatch.setattr(tables.AppendOnlyTable, "read_batches", read_batches_spy)
    deliver(
        job,
        message(7, timestamp_at(3), (-20.001, 7.0), to=1, filed=day(70)),
        subscription(7, 8),
    )
    for path, old_files in zip(state_paths, files_before):
        assert old_files.items() <= read_file_contents(path).items()
        stored_partitions, scanned_partitions = (
            {name.split("/")[-2] for name in names if f"{path}/batch=0/part=" in name}
            for names in (old_files, files_read)
        )
        assert len(stored_partitions) > 8 and len(scanned_partitions) == 1
