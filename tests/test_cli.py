"""End-to-end CLI tests, from argument parsing to written output."""

from __future__ import annotations

import inspect
import shutil

import pytest

from tests.build import day
from tests.compare import assert_matches_sql
from zonemarts import catalog, cli
from zonemarts.analytics import queries_sql as analytics_sql
from zonemarts.ingest import queries_sql as ingest_sql
from zonemarts.plans import incremental
from zonemarts.plans import queries_sql as plans_sql
from zonemarts.sources.snapshot import Snapshot
from zonemarts.streaming import queries_sql as streaming_sql
from zonemarts.streaming.users import CityArrivals, UserSessions

FULL_LOG_ARGS = f"--run-date {day(100)} --depth 200"


@pytest.fixture(scope="module")
def inputs(spark, odd_dir, tmp_path_factory):
    events_path = tmp_path_factory.mktemp("cli") / "events"
    command_line = (
        f"write-days --rows {odd_dir}/geo_events.parquet --events {events_path}"
    )
    cli.run(spark, cli.parse_arguments(command_line.split()))
    return {
        "events": f"--events {events_path}",
        "cities": f"--cities {Snapshot(spark, odd_dir).restore_city_file()}",
        "requests": f"--requests {odd_dir}/run_requests.parquet",
    }


@pytest.fixture
def command(spark, inputs, odd_dir, tmp_path):
    def run_command(command_line: str) -> None:
        argv = command_line.format(**inputs, data=odd_dir, tmp=tmp_path).split()
        cli.run(spark, cli.parse_arguments(argv))

    return run_command


@pytest.fixture
def check(spark, odd_dir, tmp_path):
    def assert_output_matches_sql(output_dir: str, sql: str) -> None:
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{output_dir}"), sql, odd_dir)

    return assert_output_matches_sql


def test_refresh_publishes_marts_for_downstream_commands(
    spark, command, check, odd_dir, tmp_path
):
    command(
        "refresh --run-date 2022-03-31 --depth 31 {events} {cities} --out {tmp}/marts"
    )
    command(
        "overview --run-date 2022-03-31 --marts {tmp}/marts {cities} --out {tmp}/overview"
    )
    command("merge-users --run-date 2022-03-31 --marts {tmp}/marts --table {tmp}/users")
    check("marts/zone_statistics/date=2022-03-31", plans_sql.ZONE_STATISTICS_MART)
    check("overview", plans_sql.CITY_OVERVIEW_FROM_MARTS)
    table = incremental.UserLocationTable(spark, f"{tmp_path}/users").table
    assert_matches_sql(table.read(), plans_sql.USER_LOCATIONS_MART, odd_dir)


def test_audit_detects_duplicated_part_files(command, tmp_path):
    run_args = "--run-date 2022-03-31 --depth 31 {events}"
    command(f"refresh {run_args} " + "{cities} --out {tmp}")
    command(f"audit {run_args} " + "--marts {tmp}")
    for part_file in list(tmp_path.glob("*/*/*.parquet")):
        shutil.copy(part_file, part_file.with_name(f"copy-{part_file.name}"))
    with pytest.raises(SystemExit) as exc_info:
        command(f"audit {run_args} " + "--marts {tmp}")
    assert {line.split(" fails")[0] for line in str(exc_info.value).splitlines()} == {
        "user_locations: one_row_per_key",
        "zone_statistics: one_row_per_key",
        "zone_statistics: agrees_with_log",
        "friend_recommendations: one_row_per_key",
    }


def test_run_requests_are_validated_and_backfilled(command, check, tmp_path):
    command("check-requests {requests} {events} --out {tmp}/windows")
    command("backfill {requests} {events} {cities} --out {tmp}/marts")
    check("windows", plans_sql.RUN_REQUEST_WINDOWS)
    assert len(list(tmp_path.glob("marts/zone_statistics/date=*/_SUCCESS"))) == 4


def test_ingest_commands_deduplicate_merge_and_quarantine(
    spark, command, check, tmp_path
):
    command("dedup {events} --out {tmp}/clean --report {tmp}/lost")
    command("write-days --rows {data}/geo_events.parquet --events {tmp}/log")
    command(
        "merge-landing --deliveries {data}/landing_events.parquet --events {tmp}/log"
        " --quarantine {tmp}/bad-rows --report {tmp}/merged"
    )
    command(
        "import-places --lines {data}/place_lines.parquet --out {tmp}/ok --quarantine {tmp}/bad"
    )
    check("lost", ingest_sql.EVENT_LOG_DEDUP)
    check("merged", ingest_sql.LANDING_EVENTS_MERGE)
    rejection_reasons = {
        row.status for row in spark.read.parquet(f"{tmp_path}/bad").collect()
    }
    assert rejection_reasons == {"bad_fields", "bad_id", "bad_position", "repeat"}


def test_incremental_table_update_matches_sql(spark, command, odd_dir, tmp_path):
    for run_date in (day(31), day(100)):
        command(
            f"update zone_counts --run-date {run_date} "
            + "{events} {cities} --table {tmp}/t"
        )
    table = incremental.ZoneCountTable(spark, f"{tmp_path}/t").table
    assert_matches_sql(table.read(), plans_sql.ZONE_COUNTS_INCREMENTAL, odd_dir)


@pytest.mark.parametrize("name", ["messaged_pairs", "city_day_runs"])
def test_analysis_over_date_window_matches_sql(command, check, name):
    command(f"analyse {name} {FULL_LOG_ARGS} " + "{events} {cities} --out {tmp}/result")
    check("result", getattr(analytics_sql, name.upper()))


def test_single_streaming_run_matches_sql(spark, command, odd_dir, tmp_path):
    command("stream user_sessions --inbox {data}/geo_events.* --out {tmp}/job")
    sessions_df = UserSessions(spark, f"{tmp_path}/job").result()
    assert_matches_sql(sessions_df, streaming_sql.STREAM_USER_SESSIONS, odd_dir)


def test_stream_finish_flushes_pending_rows(spark, command, odd_dir, tmp_path):
    command(
        "stream city_arrivals --inbox {data}/geo_events.* {cities} --out {tmp}/job --finish"
    )
    arrivals_df = CityArrivals(
        spark, f"{tmp_path}/job", Snapshot(spark, odd_dir).cities
    ).result()
    assert_matches_sql(arrivals_df, streaming_sql.STREAM_CITY_ARRIVALS, odd_dir)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("refresh --run-date 2022-02-30 --depth 1 --cities c", "--run-date"),
        ("refresh --run-date 2022-03-31 --depth 0 --cities c", "no window of 0 days"),
        (f"analyse nearest_city {FULL_LOG_ARGS}", "needs --cities"),
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(capsys, line, complaint):
    with pytest.raises(SystemExit):
        cli.parse_arguments(f"{line} --events e --out o".split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    ("jobs", "arguments"),
    [
        (catalog.EVENT_ANALYSES, ["events"]),
        (catalog.CITY_ANALYSES, ["events", "cities"]),
        (catalog.EVENT_PREDICTIONS, ["events", "day"]),
        (catalog.CITY_PREDICTIONS, ["events", "cities", "day"]),
    ],
)
def test_catalog_job_signatures_accept_cli_arguments(jobs, arguments):
    for job in jobs.values():
        bound_args = inspect.signature(job).bind(*arguments).arguments
        assert bound_args["events"] == "events"
        assert ("cities" in bound_args) == ("cities" in arguments)
