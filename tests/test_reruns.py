"""Idempotency tests for write jobs: a rerun, even after a failure, matches a single run."""

from __future__ import annotations

import dataclasses
from pathlib import Path

import pytest

from tests.build import (
    ALDER,
    BIRCH,
    timestamp_at,
    day,
    make_delivery,
    message,
    north_of,
)
from tests.compare import NewFileTracker, assert_rows, read_file_contents, collect_rows
from zonemarts.ingest.dedup import deduplicate_log
from zonemarts.ingest.landing import merge_deliveries
from zonemarts.plans import incremental
from zonemarts.plans.backfill import backfill_zone_statistics
from zonemarts.plans.publishing import ZONE_STATISTICS, Mart, MartRun, publish_marts
from zonemarts.plans.user_locations import user_locations
from zonemarts.sources.event_log import (
    DateWindow,
    read_log,
    overwrite_day_partitions,
    write_log,
)

COUNTS = [
    Mart(name, "count bigint", lambda events_df, _: events_df.groupBy().count())
    for name in "abc"
]


@pytest.fixture
def run(snapshot, tmp_path):
    data = snapshot(
        [message(1, timestamp_at(day_number), ALDER) for day_number in (0, 1, 31, 32)]
    )
    window = DateWindow(day(31), 31)
    return MartRun(window, data.restore_log(), data.restore_city_file(), str(tmp_path))


def test_run_stops_at_failed_mart_and_resumes_from_it(spark, run, tmp_path):
    def fail(*_):
        raise RuntimeError("stopped")

    mart_a, mart_b, mart_c = COUNTS
    failing_mart = dataclasses.replace(mart_b, build=fail)
    with pytest.raises(RuntimeError, match="stopped"):
        publish_marts(spark, run, [mart_a, failing_mart, mart_c], "nightly")
    assert not (tmp_path / "c").exists()
    # Simulate a partial write with a deliberately corrupt Parquet file.
    partial_dir = Path(mart_b.folder(run.out_path, day(31)))
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("PAR1")
    with pytest.raises(FileNotFoundError):
        mart_b.read(spark, run.out_path, day(31))

    published_files = read_file_contents(tmp_path / "a")
    assert publish_marts(spark, run, COUNTS, "nightly") == ["b", "c"]
    assert read_file_contents(tmp_path / "a") == published_files
    for mart in COUNTS:
        assert_rows(mart.read(spark, run.out_path, day(31)), [(2,)])


def test_changed_arguments_rebuild_only_their_run_date(spark, run, tmp_path):
    def publish(end_day: int, window_days: int) -> None:
        changed_run = dataclasses.replace(
            run, window=DateWindow(day(end_day), window_days)
        )
        assert publish_marts(spark, changed_run, COUNTS[:1], "nightly") == ["a"]

    publish(32, 1)
    other_partition_files = read_file_contents(tmp_path / "a" / f"date={day(32)}")
    publish(31, 31)
    publish(31, 32)
    assert_rows(COUNTS[0].read(spark, run.out_path, day(31)), [(3,)])
    assert (
        read_file_contents(tmp_path / "a" / f"date={day(32)}") == other_partition_files
    )


def test_backfill_overwrites_requested_dates_even_with_empty_results(
    spark, snapshot, tmp_path
):
    def backfill(*requests: tuple[int, int]) -> None:
        events = [
            message(1, timestamp_at(day_number), ALDER) for day_number in (1, 2, 3)
        ]
        data = snapshot(
            events,
            requests=[
                (str(day(end_day)), str(window_days))
                for end_day, window_days in requests
            ],
        )
        backfill_zone_statistics(
            data.run_requests, data.events, data.cities, str(tmp_path)
        )

    backfill((1, 9), (3, 9), (5, 9))
    other_partition_files = read_file_contents(
        ZONE_STATISTICS.folder(str(tmp_path), day(1))
    )
    backfill((3, 2), (5, 1))
    runs_df = ZONE_STATISTICS.read_runs(spark, str(tmp_path), [day(1), day(3), day(5)])
    assert_rows(runs_df.select("run_date", "week_message"), [(day(1), 1), (day(3), 2)])
    assert (
        read_file_contents(ZONE_STATISTICS.folder(str(tmp_path), day(1)))
        == other_partition_files
    )


def test_late_rows_update_weekly_counts_once(spark, snapshot, tmp_path):
    data = snapshot(
        [
            message(1, timestamp_at(1), ALDER),
            message(2, timestamp_at(1), ALDER, filed=day(20)),
        ]
    )
    log_path = data.restore_log()
    for end_day in (10, 20, 20, 10):
        counts = incremental.ZoneCountTable(spark, str(tmp_path))
        counts.merge(log_path, data.cities, day(end_day))
    assert_rows(counts.table.read(), [(day(1), day(0), "Alder", "message", 1, 2)])


def test_late_messages_split_and_replace_validity_periods(spark, snapshot, tmp_path):
    def merge(end_day: int):
        history = incremental.CityHistoryTable(spark, str(tmp_path))
        history.merge(log_path, data.cities, day(end_day))
        return history.read()

    events = [
        message(1, timestamp_at(1), ALDER),
        message(1, timestamp_at(5), ALDER),
        message(3, timestamp_at(1), ALDER),
    ]
    events += [
        message(2, timestamp_at(1), ALDER),
        message(2, timestamp_at(2), north_of(BIRCH, 1)),
    ]
    events += [
        message(1, timestamp_at(3), BIRCH, filed=day(20)),
        message(2, timestamp_at(2), ALDER, filed=day(20)),
    ]
    data = snapshot(events)
    log_path = data.restore_log()
    merge(10)
    merge(20)
    for marker in tmp_path.glob("periods/*/batch=2/_SUCCESS"):
        marker.unlink()
    split_periods = [
        (1, timestamp_at(1), timestamp_at(3), "Alder"),
        (1, timestamp_at(3), timestamp_at(5), "Birch"),
        (1, timestamp_at(5), None, "Alder"),
    ]
    assert_rows(
        merge(20),
        [
            *split_periods,
            (2, timestamp_at(1), None, "Alder"),
            (3, timestamp_at(1), None, "Alder"),
        ],
    )


def test_late_deliveries_merge_into_both_tables_after_failure(
    spark, snapshot, tmp_path, monkeypatch
):
    def open_tables():
        return (
            incremental.ZoneCountTable(spark, f"{tmp_path}/counts"),
            incremental.CityHistoryTable(spark, f"{tmp_path}/history"),
        )

    def ingest_late_message(user_id: int) -> None:
        late_data = snapshot(
            landing=[
                make_delivery(user_id, message(user_id, timestamp_at(user_id), ALDER))
            ]
        )
        merge_deliveries(late_data.landing, log_path, f"{tmp_path}/bad")

    def fail(*_):
        raise RuntimeError("stopped")

    data = snapshot([message(1, timestamp_at(2), ALDER)])
    log_path = data.restore_log()
    for table in open_tables():
        table.merge(log_path, data.cities, day(10))
    ingest_late_message(2)
    for table in open_tables():
        monkeypatch.setattr(table, "apply", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge(log_path, data.cities, day(10))
    ingest_late_message(3)
    counts, history = open_tables()
    for table in (counts, history):
        table.merge(log_path, data.cities, day(10))
    assert_rows(counts.table.read().select("events_after"), [(3,)])
    periods_df = history.read().select("user_id", "valid_from")
    assert_rows(
        periods_df, [(1, timestamp_at(2)), (2, timestamp_at(2)), (3, timestamp_at(3))]
    )

    overwrite_day_partitions(data.log, log_path)
    with pytest.raises(ValueError, match="2022-03-02 was rewritten"):
        counts.merge(log_path, data.cities, day(10))


def test_failed_rerun_preserves_published_mart(spark, run):
    def fail_while_writing(events_df, _):
        return events_df.selectExpr("bigint(raise_error('stopped')) AS count")

    mart = COUNTS[0]
    publish_marts(spark, run, [mart])
    with pytest.raises(Exception, match="stopped"):
        publish_marts(spark, run, [dataclasses.replace(mart, build=fail_while_writing)])
    assert_rows(mart.read(spark, run.out_path, day(31)), [(2,)])


def test_quarantine_accumulates_rejected_rows_without_duplicates(
    spark, snapshot, tmp_path
):
    log_path = snapshot([message(1)]).restore_log()
    for delivery_ids in ([1, 2], [2, 3], []):
        data = snapshot(
            landing=[
                make_delivery(delivery_id, message(1), user="?")
                for delivery_id in delivery_ids
            ]
        )
        merge_deliveries(data.landing, log_path, str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("delivery_id"), [(1,), (2,), (3,)]
    )


def test_user_location_table_matches_latest_merged_mart(spark, snapshot, tmp_path):
    def build_mart(*user_positions):
        data = snapshot(
            [
                message(user_id, timestamp_at(1), position)
                for user_id, position in user_positions
            ]
        )
        return user_locations(data.events, data.cities)

    old_df = build_mart((1, ALDER), (2, ALDER), (3, ALDER))
    new_df = build_mart((2, ALDER), (3, BIRCH), (4, ALDER))
    target = incremental.UserLocationTable(spark, str(tmp_path))
    target.merge(old_df, day(1))
    for _ in range(2):
        changes_df = target.merge(new_df, day(8)).select("user_id", "change")
        assert_rows(
            changes_df, enumerate(["delete", "same", "update", "insert"], start=1)
        )
    assert_rows(target.table.read(), collect_rows(new_df))
    with pytest.raises(ValueError, match="merged already"):
        target.merge(old_df, day(5))


@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_merging_many_deliveries_does_not_shuffle_log(
    snapshot, local_dir, tmp_path, everything_is_hot
):
    edge_cases = [message(1, place=(float("nan"), 0.0)), {**message(2), "event": None}]
    events = [
        *edge_cases,
        *(message(user_id, message=str(user_id)) for user_id in range(20_000)),
    ]
    incoming_rows = [
        *events[:4],
        message(5, message="other"),
        message(30_000),
        message(30_000),
    ]
    data = snapshot(
        events,
        landing=[
            make_delivery(delivery_id, row)
            for delivery_id, row in enumerate(incoming_rows)
        ],
    )
    log_path = data.restore_log()
    shuffle_files = NewFileTracker(local_dir, ".data")
    counts_df = merge_deliveries(data.landing, log_path, str(tmp_path))
    assert shuffle_files.size() < 4 * len(events)
    assert_rows(counts_df, [(day(1), len(events), 2, 5, 0, len(events) + 2)])


def test_merge_deliveries_is_idempotent(spark, snapshot, tmp_path):
    existing_event = message(1, timestamp_at(1))
    late_event = message(2, timestamp_at(2), message="late")
    landing = [
        make_delivery(1, existing_event),
        make_delivery(2, late_event),
        make_delivery(3, late_event),
    ]
    landing += [make_delivery(4, late_event, user="?")]
    data = snapshot([existing_event], landing=landing)
    log_path = f"{tmp_path}/log"
    quarantine_path = f"{tmp_path}/bad"
    write_log(data.log, log_path)
    existing_partition_files = read_file_contents(f"{log_path}/date={day(1)}")

    first_run_counts = [(day(1), 1, 0, 1, 0, 1), (day(2), 0, 1, 1, 1, 1)]
    assert_rows(
        merge_deliveries(data.landing, log_path, quarantine_path), first_run_counts
    )
    second_run_counts = [first_run_counts[0], (day(2), 1, 0, 2, 1, 1)]
    assert_rows(
        merge_deliveries(data.landing, log_path, quarantine_path), second_run_counts
    )
    assert read_file_contents(f"{log_path}/date={day(1)}") == existing_partition_files
    assert_rows(
        spark.read.parquet(quarantine_path).select("event.user", "status"),
        [("?", "bad_id")],
    )


def test_deduplicate_log_is_idempotent(spark, snapshot, tmp_path):
    events = [
        message(1, timestamp_at(1), filed=day(day_number), message="a")
        for day_number in (1, 1, 2, 2)
    ]
    events += [message(1, timestamp_at(1), filed=day(2), message="another body")]
    first_run_df = deduplicate_log(snapshot(events).log, f"{tmp_path}/once")
    assert_rows(first_run_df, [(day(1), 2, 0, 1, 1), (day(2), 3, 2, 0, 1)])
    second_run_df = deduplicate_log(
        read_log(spark, f"{tmp_path}/once"), f"{tmp_path}/twice"
    )
    assert_rows(second_run_df, [(day(1), 1, 0, 0, 1), (day(2), 1, 0, 0, 1)])
