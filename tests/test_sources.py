"""Tests for readers, writers, scratch space and stored tables."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.build import timestamp_at, day, make_delivery, message
from tests.compare import NewFileTracker, assert_rows, read_file_contents, collect_rows
from zonemarts.concurrency import run_in_parallel
from zonemarts.sources import scratch, tables
from zonemarts.sources.cities import read_cities
from zonemarts.sources.event_log import (
    DateWindow,
    append_to_day_partitions,
    is_clustered_by_day,
    read_log,
    read_log_window,
    overwrite_day_partitions,
    write_log,
)
from zonemarts.sources.snapshot import Snapshot
from zonemarts.sources.tables import KeyedTable, AppendOnlyTable, VersionedTable

HEADER = "id;city;lat;lng;timezone"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_cities_accepts_lf_and_crlf(spark, tmp_path, line_end):
    path = tmp_path / "cities.csv"
    path.write_bytes(
        line_end.join([HEADER, "7;Nørth  Cap's;-25,25;145;Etc/UTC", ""]).encode()
    )
    assert_rows(
        read_cities(spark, str(path)), [(7, "Nørth  Cap's", -25.25, 145.0, "Etc/UTC")]
    )


@pytest.mark.parametrize("lat", ["north", "", "91"])
def test_invalid_coordinate_error_includes_city_name(spark, tmp_path, lat):
    path = tmp_path / "cities.csv"
    path.write_text(f"{HEADER}\n1;Alder;{lat};2;Etc/UTC\n")
    with pytest.raises(PySparkException, match="lat of 'Alder' is not a number"):
        read_cities(spark, str(path)).collect()


@pytest.fixture
def log_path(snapshot, tmp_path):
    rows = [
        message(day_number, filed=day(day_number)) for day_number in (0, 1, 15, 31, 32)
    ]
    write_log(snapshot(rows).log, str(tmp_path / "log"))
    return str(tmp_path / "log")


def test_read_log_window_prunes_partitions_outside_window(spark, log_path):
    # Add a deliberately corrupt file so that reading its partition would fail.
    Path(log_path, f"date={day(32)}", "broken.parquet").write_text("not Parquet")
    march_df = read_log_window(spark, log_path, DateWindow(day(31), 31))
    assert_rows(
        march_df.select("event.message_from", "date"),
        [(n, day(n)) for n in (1, 15, 31)],
    )


def test_missing_partitions_read_as_empty_but_missing_log_raises(spark, log_path):
    assert_rows(read_log_window(spark, log_path, DateWindow(day(10), 3)), [])
    with pytest.raises(FileNotFoundError):
        read_log_window(spark, f"{log_path}-typo", DateWindow(day(10), 3))


def test_partition_overwrite_preserves_other_partitions(spark, snapshot, log_path):
    other_partition_files = read_file_contents(f"{log_path}/date={day(1)}")
    overwrite_day_partitions(snapshot([message(99, filed=day(15))]).log, log_path)
    senders_df = read_log(spark, log_path).select("event.message_from")
    assert_rows(senders_df, [(0,), (1,), (99,), (31,), (32,)])
    assert read_file_contents(f"{log_path}/date={day(1)}") == other_partition_files


def test_append_does_not_commit_stale_task_output(spark, snapshot, log_path):
    stale_task_dir = Path(
        log_path, "_temporary", "0", "task_202203010000_0001_m_000000"
    )
    shutil.copytree(f"{log_path}/date={day(1)}", stale_task_dir / f"date={day(2)}")
    append_to_day_partitions(snapshot([message(99, filed=day(2))]).log, log_path)
    appended_df = read_log_window(spark, log_path, DateWindow(day(2), 1))
    assert_rows(appended_df.select("event.message_from"), [(99,)])


def test_is_clustered_by_day_detects_interleaved_dates(spark):
    def make_dates(offset_expr: str):
        return spark.range(0, 800, 1, 8).selectExpr(
            f"DATE '2022-03-01' + int({offset_expr}) AS date"
        )

    assert is_clustered_by_day(make_dates("id DIV 20"))
    assert not is_clustered_by_day(make_dates("id % 40"))


def make_dated_events(spark, n_rows: int, n_partitions: int, offset_expr: str):
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "named_struct('message_from', xxhash64(id)) AS event",
        "'message' AS event_type",
        "0D AS lat",
        "0D AS lon",
        f"DATE '2022-03-01' + int({offset_expr}) AS date",
    )


def test_log_with_many_files_per_day_is_restored_without_shuffle(
    spark, tmp_path, local_dir
):
    n_files = max(240, 6 * spark.sparkContext.defaultParallelism)
    events_df = make_dated_events(spark, 200 * n_files, n_files, "id DIV 200 % 30")
    events_df.write.parquet(f"{tmp_path}/geo_events.parquet")
    data = Snapshot(spark, str(tmp_path))
    shuffle_files = NewFileTracker(local_dir, ".data")
    assert is_clustered_by_day(data.log)
    path = data.restore_log()
    assert shuffle_files.size() < 4 * events_df.count()
    assert_rows(read_log(spark, path), collect_rows(data.log))


@pytest.mark.parametrize("write", [write_log, overwrite_day_partitions])
def test_rows_clustered_by_day_are_written_without_sort(spark, tmp_path, write):
    events_df = make_dated_events(spark, 3000, 1, "2 - id DIV 1000")
    original_conf = spark.conf.getAll
    write(events_df, str(tmp_path), regroup=False)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.getAll == original_conf
    daily_counts_df = (
        read_log(spark, str(tmp_path)).groupBy(F.dayofmonth("date")).count()
    )
    assert_rows(daily_counts_df, [(1, 1000), (2, 1000), (3, 1000)])


def test_scratch_tables_are_removed_from_shared_dir_on_scope_exit(spark, shared_dir):
    def list_scratch_tables() -> set[Path]:
        return set(shared_dir.glob("zonemarts-*/*"))

    unscoped_df = scratch.materialize(spark.range(1))
    tables_before = list_scratch_tables()
    with scratch.scratch_scope(spark):
        scratch.materialize_all(spark.range(2), spark.range(3))
        assert len(list_scratch_tables() - tables_before) == 2
    assert list_scratch_tables() == tables_before
    assert_rows(unscoped_df, [(0,)])


def test_run_in_parallel_preserves_order_and_propagates_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "tests")
    assert run_in_parallel(spark, lambda: 1, lambda: sc.getLocalProperty("owner")) == [
        1,
        "tests",
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)


def test_lookup_across_many_batches_reads_only_matching_partition(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint", F.col("id") % 3)
    table.append(spark.range(3), 0)
    for batch_id in range(1, 30):
        shutil.copytree(tmp_path / "batch=0", tmp_path / f"batch={batch_id}")
    partition_df = table.read_beside(spark.range(7, 8))
    assert_rows(partition_df, [(1,)] * 30)
    assert all("/part=1/" in name for name in partition_df.inputFiles())
    assert_rows(table.read_beside(spark.range(0)), [])


def test_old_batches_are_compacted_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDED_BATCHES", 2)
    for batch_ids in ([0, 1, 2], [2, 3, 5, 6, 7, 8, 9]):
        table = AppendOnlyTable(spark, str(tmp_path), "id bigint", F.col("id") % 2)
        for batch_id in batch_ids:
            table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), zip([0, 1, 2, 3, 5, 6, 7, 8, 9]))
    assert_rows(table.read(before=9, parts=[1]), zip([1, 3, 5, 7]))
    # The first run's directories are no longer read, but a run only deletes those it wrote.
    assert table.batches() == [0, 1, 2, 8, 9]
    assert len(table.read(parts=[0]).inputFiles()) == 3


def test_read_log_window_parses_string_ids_and_timestamps(spark, snapshot, tmp_path):
    raw_records = [
        {"message_from": " 007", "datetime": "2022-03-01T10:11:12.5"},
        {"message_from": "9007199254740993", "datetime": "2022-02-30 10:00:00"},
        {"message_from": "n/a", "datetime": ""},
    ]
    data = snapshot(
        landing=[
            make_delivery(n, message(1), **fields)
            for n, fields in enumerate(raw_records)
        ]
    )
    write_log(data.landing, str(tmp_path))
    log_df = read_log_window(spark, str(tmp_path), DateWindow(day(1), 1), as_text=True)
    expected = [(7, timestamp_at(1, "10:11:12.5")), (2**53 + 1, None), (None, None)]
    assert_rows(log_df.select("event.message_from", "event.datetime"), expected)


def test_append_only_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    def open_table() -> AppendOnlyTable:
        return AppendOnlyTable(spark, str(tmp_path), "id bigint")

    open_table().append(spark.range(0, 1), 0)
    open_table().append(spark.range(5, 6), 0)
    open_table().append(spark.range(7, 8), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_rows(open_table().read(), [(0,)])
    open_table().append(spark.range(1, 2), 1)
    assert_rows(open_table().read(), [(0,), (1,)])


def test_versioned_table_deletes_only_versions_it_wrote(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), 0)
    table = VersionedTable(spark, str(tmp_path), "id bigint", keep=2)
    for batch_id in (1, 2, 3):
        table.replace(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.batches() == [0, 2, 3]
    assert_rows(table.read(before=3), [(2,)])


def test_keyed_table_is_rewritten_only_for_large_upserts(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    def upsert(n_rows: int, batch_id: int) -> list[str]:
        table.upsert(
            spark.range(0, n_rows, 1, 1).withColumn("value", F.lit(batch_id)), batch_id
        )
        return sorted(path.name for path in (tmp_path / "versions").iterdir())

    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", get_max_per_key)
    assert upsert(10_000, 0) == upsert(3, 1) == upsert(3, 1) == ["batch=0"]
    assert_rows(table.read().groupBy("value").count(), [(0, 9997), (1, 3)])
    assert upsert(5000, 2) == ["batch=0", "batch=2"]
    assert_rows(table.read().groupBy("value").count(), [(0, 5000), (2, 5000)])
    assert_rows(table.read(before=2).groupBy("value").count(), [(0, 9997), (1, 3)])


def test_read_log_window_handles_mixed_field_types_across_partitions(
    spark, snapshot, tmp_path
):
    data = snapshot(
        [
            message(2**53 + n, timestamp_at(n, "01:02:03.000004"), to=n)
            for n in range(1, 5)
        ]
    )
    id_fields = ["message_from", "message_to", "user", "subscription_channel"]
    for day_number, string_fields in enumerate(
        [[], id_fields, ["datetime"], [*id_fields, "datetime"]], start=1
    ):
        event_col = data.log.event
        for name in string_fields:
            event_col = event_col.withField(name, data.log.event[name].cast("string"))
        partition_df = data.log.filter(data.log.date == day(day_number)).withColumn(
            "event", event_col
        )
        partition_df.drop("date").write.parquet(f"{tmp_path}/date={day(day_number)}")
    (tmp_path / f"date={day(5)}").mkdir()
    log_df = read_log_window(spark, str(tmp_path), DateWindow(day(9), 9), as_text=True)
    assert_rows(log_df, collect_rows(data.log))
