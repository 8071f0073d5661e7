"""Tests for late-data refreshes, restatements and erasures, including reruns after a failure.

Expected values are computed by hand.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import random

import pytest

from tests.build import (
    ALDER,
    BIRCH,
    CITIES,
    timestamp_at,
    day,
    make_delivery,
    event,
    message,
    subscription,
)
from tests.compare import NewFileTracker, assert_rows, read_file_contents, collect_rows
from zonemarts import cli
from zonemarts.plans import erasure
from zonemarts.plans.incremental import CityHistoryTable
from zonemarts.plans.late_refresh import DerivedTables
from zonemarts.plans.publishing import USER_LOCATIONS, MartRun, publish_marts
from zonemarts.sources.event_log import DateWindow, read_log
from zonemarts.sources.scratch import materialize


@pytest.fixture
def published(spark, snapshot, tmp_path):
    def publish(events: list[dict]) -> MartRun:
        data = snapshot(events)
        window = DateWindow(day(31), 31)
        run = MartRun(
            window, data.restore_log(), data.restore_city_file(), f"{tmp_path}/marts"
        )
        publish_marts(spark, run)
        return run

    return publish


def command(spark, run: MartRun, cli_args: str) -> None:
    cli_args += f" --run-date {day(31)} --depth 31 --events {run.events_path}"
    cli_args += f" --cities {run.cities_path} --marts {run.out_path}"
    cli.run(spark, cli.parse_arguments(cli_args.split()))


def run_interrupted_command(
    spark, run: MartRun, cli_args: str, target: object, attr_name: str
) -> None:
    def raise_error(*_):
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(target, attr_name, raise_error)
        command(spark, run, cli_args)


def test_interrupted_ingestion_applies_batch_once(spark, snapshot, published, tmp_path):
    run = published(
        [message(1, timestamp_at(1), ALDER), message(1, timestamp_at(9), ALDER)]
    )
    history = CityHistoryTable(spark, f"{tmp_path}/user_city_history")
    late_event = message(1, timestamp_at(5), BIRCH)
    data = snapshot(
        landing=[
            make_delivery(1, late_event),
            make_delivery(2, late_event),
            make_delivery(3, late_event, user="n/a"),
        ]
    )
    history.merge(run.events_path, data.cities, dt.date.max)
    cli_args = (
        f"take-in --deliveries {data.folder}/landing_events.parquet --tables {tmp_path}"
    )
    cli_args += f" --report {tmp_path}/report"
    run_interrupted_command(spark, run, cli_args, CityHistoryTable, "apply")
    command(spark, run, cli_args)

    assert read_log(spark, run.events_path).count() == 3
    expected_history = [
        (1, timestamp_at(1), timestamp_at(5), "Alder"),
        (1, timestamp_at(5), timestamp_at(9), "Birch"),
        (1, timestamp_at(9), None, "Alder"),
    ]
    assert_rows(history.read(), expected_history)
    expected_rerun_report = [
        ("user_locations", 0, 0, 0, 1),
        ("zone_statistics", 0, 0, 0, 3),
        ("friend_recommendations", 0, 0, 0, 0),
        ("zone_counts", 0, 0, 0, 3),
        ("user_city_history", 2, 0, 1, 3),
        ("quarantine", 0, 0, 0, 1),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/report"), expected_rerun_report)


@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_large_batch_ingestion_does_not_shuffle_log(
    spark, snapshot, published, local_dir, tmp_path, monkeypatch
):
    reactions = [
        event("reaction", user=user, message=str(user)) for user in range(50_000)
    ]
    run = published([message(1, timestamp_at(1), ALDER), *reactions])
    rows = [*reactions[:3], message(2, timestamp_at(2), BIRCH)]
    batch = snapshot(
        landing=[make_delivery(i, row) for i, row in enumerate(rows)]
    ).landing
    monkeypatch.setattr(erasure.joins, "BROADCAST_ROWS", 3)
    tables = DerivedTables(spark, run, str(tmp_path))
    shuffle_files = NewFileTracker(local_dir, ".data")
    # Also measure before the refresh, as the merge's shuffle files may be garbage-collected in it.
    shuffle_sizes = []
    original_refresh = tables.refresh
    monkeypatch.setattr(
        tables,
        "refresh",
        lambda: (shuffle_sizes.append(shuffle_files.size()), original_refresh()),
    )
    report = tables.take_in(batch)

    assert max(*shuffle_sizes, shuffle_files.size()) < 4 * len(reactions)
    assert read_log(spark, run.events_path).count() == len(reactions) + 2
    assert_rows(
        report.filter("table_name = 'user_locations'"), [("user_locations", 1, 0, 0, 2)]
    )


def test_interrupted_restatement_preserves_existing_history(
    spark, snapshot, published, tmp_path
):
    run = published(
        [message(1, timestamp_at(1), ALDER), message(1, timestamp_at(2), BIRCH)]
    )
    CityHistoryTable(spark, f"{tmp_path}/h").merge(
        run.events_path, snapshot().cities, dt.date.max
    )
    revised = snapshot(
        cities=[CITIES[0], ("1", "Aspen", "-35", "138,5", "UTC"), *CITIES[3:]]
    )
    cli_args = f"restate --old-cities {run.cities_path} --table {tmp_path}/h --report {tmp_path}/report"
    run = dataclasses.replace(run, cities_path=revised.restore_city_file())

    def read_visited_cities() -> list[tuple]:
        return sorted(
            collect_rows(CityHistoryTable(spark, f"{tmp_path}/h").read().select("city"))
        )

    run_interrupted_command(spark, run, cli_args, CityHistoryTable, "apply")
    assert read_visited_cities() == [("Alder",), ("Birch",)]
    command(spark, run, cli_args)
    assert read_visited_cities() == [("Aspen",), ("Cedar",)]
    expected_mart = [
        (1, "Cedar", None, ["Aspen", "Cedar"], 2, timestamp_at(2, "22:00"))
    ]
    assert_rows(USER_LOCATIONS.read(spark, run.out_path, day(31)), expected_mart)
    expected_effect = [
        (1, "Aspen", "renamed", 0, 0, 0, 0, 1, 1, 0, 0, 1, 1),
        (4, "Dateline", "same", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (9, "Birch", "removed", 1, 0, 0, 0, 1, 0, 0, 0, 1, 0),
        (10, "Cedar", "same", 0, 1, 0, 0, 0, 1, 0, 0, 0, 1),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report/effect").filter("city_id <= 10"),
        expected_effect,
    )


def test_interrupted_erasure_removes_all_user_data_on_rerun(
    spark, snapshot, published, tmp_path, monkeypatch
):
    # The 31-day window starts on day 10. User 1 was last active on day 9; user 4 was never active.
    retained_events = [
        message(2, timestamp_at(10), ALDER, to=4),
        message(3, timestamp_at(40)),
        event("reaction", timestamp_at(2)),
    ]
    erased_events = [
        message(1, timestamp_at(9), ALDER),
        subscription(1, 7, timestamp_at(2), message_from=3),
    ]
    run = published(
        [*retained_events, *erased_events, message(2, timestamp_at(2), BIRCH, to=1)]
    )
    earlier_run = dataclasses.replace(run, window=DateWindow(day(10), 2))
    publish_marts(spark, earlier_run, [USER_LOCATIONS])
    monkeypatch.setattr(erasure.joins, "HOT_KEY_ROWS", 2)
    cli_args = f"erase-dormant --work {tmp_path}/work --report {tmp_path}/report"
    run_interrupted_command(spark, run, cli_args, erasure.publishing, "publish_marts")
    log_files = read_file_contents(run.events_path)
    command(spark, run, cli_args)

    assert read_file_contents(run.events_path) == log_files
    expected = snapshot([*retained_events, message(2, timestamp_at(2), BIRCH)])
    assert_rows(read_log(spark, run.events_path), collect_rows(expected.log))
    assert erasure.dormant_users(expected.log).isEmpty()
    runs = USER_LOCATIONS.read_runs(spark, run.out_path, [day(10), day(31)])
    assert_rows(runs.select("run_date", "user_id"), [(day(10), 2), (day(31), 2)])
    assert spark.read.parquet(f"{tmp_path}/work/users_to_erase").isEmpty()


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_erasure_shuffles_only_changed_rows(
    spark, snapshot, local_dir, monkeypatch, broadcast_rows
):
    # Generate 2 MB of synthetic, incompressible message bodies.
    rng = random.Random(0)
    retained_events = [
        message(2, timestamp_at(1), message=rng.randbytes(500).hex())
        for _ in range(2000)
    ]
    retained_events += [
        message(2, timestamp_at(40)),
        {**event("reaction"), "event": None},
    ]
    path = snapshot(
        [*retained_events, message(1), *[message(2, to=1)] * 2]
    ).restore_log()
    dormant_users = materialize(erasure.dormant_users(read_log(spark, path)))
    monkeypatch.setattr(erasure.joins, "BROADCAST_ROWS", broadcast_rows)
    shuffle_files = NewFileTracker(local_dir, ".data")
    masked_counts = erasure._erase_from_log(dormant_users, path)

    assert shuffle_files.size() < 100_000
    assert_rows(masked_counts, [(day(1), 2)])
    assert_rows(
        read_log(spark, path),
        collect_rows(snapshot([*retained_events, *[message(2)] * 2]).log),
    )
