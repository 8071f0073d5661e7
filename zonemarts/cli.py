"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from zonemarts import catalog
from zonemarts.ingest import dedup, landing, places
from zonemarts.operators.events import flatten
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.plans import (
    audit,
    backfill,
    erasure,
    incremental,
    publishing,
    restatement,
)
from zonemarts.plans.late_refresh import DerivedTables
from zonemarts.plans.place_footfall import publish_footfall
from zonemarts.session import build_session
from zonemarts.sources import files, schemas
from zonemarts.sources.cities import read_cities
from zonemarts.sources.event_log import (
    DateWindow,
    read_log,
    read_log_window,
    overwrite_day_partitions,
)
from zonemarts.sources.scratch import scratch_scope

Arguments = argparse.Namespace

_PATH_HELP = {
    "events": "the event log: Parquet folders date=YYYY-MM-DD",
    "cities": "the city file: id;city;lat;lng;timezone",
    "old-cities": "the city file that the stored tables were built with",
    "places": "the typed places, as import-places writes them",
    "rows": "Parquet rows in the log's schema, with their date",
    "requests": "Parquet rows of request_id, run_date, depth",
    "deliveries": "Parquet rows of delivered events, with ids and times as text",
    "lines": "Parquet rows of line_no, line",
    "marts": "the root under which the marts were published",
    "table": "the stored table to bring up to date",
    "tables": "the root of zone_counts, user_city_history and quarantine",
    "work": "a folder of the job's own, by which it resumes after a stop",
    "inbox": "the folder into which new Parquet files are delivered",
    "quarantine": "where to write the rejected rows",
    "report": "where to write the counts of what changed",
    "out": "where to write the result",
}
_DAILY_TABLES = {
    "zone_counts": incremental.ZoneCountTable,
    "city_history": incremental.CityHistoryTable,
}
_MARTS = {
    mart.name: mart for mart in (*publishing.MARTS, publishing.ZONE_STATISTICS_INSTANT)
}
_JOBS_REQUIRING_CITIES = {
    "analyse": catalog.CITY_ANALYSES | catalog.CITY_PREDICTIONS,
    "stream": catalog.CITY_STREAMS,
}


def _load_city_index(spark: SparkSession, args: Arguments) -> CityIndex:
    return CityIndex(read_cities(spark, args.cities))


def _load_events(spark: SparkSession, args: Arguments) -> DataFrame:
    return flatten(read_log_window(spark, args.events, args.window, args.as_text))


def _load_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.RUN_REQUESTS_SCHEMA).parquet(args.requests)


def _load_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.LANDING_SCHEMA).parquet(args.deliveries)


def _published_run(args: Arguments) -> publishing.MartRun:
    return publishing.MartRun(
        args.window, args.events, args.cities, args.marts, args.as_text
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Publish the three marts for one run date."""
    mart_run = publishing.MartRun(
        args.window, args.events, args.cities, args.out, args.as_text
    )
    marts = [mart for name, mart in _MARTS.items() if name in (args.mart or ())]
    publishing.publish_marts(spark, mart_run, marts or publishing.MARTS, args.run_id)


def _take_in(spark: SparkSession, args: Arguments) -> None:
    """Merge late deliveries, and update a published run, the zone counts and the city history."""
    tables = DerivedTables(spark, _published_run(args), args.tables)
    files.write_folder(tables.take_in(_load_deliveries(spark, args)), args.report)


def _restate(spark: SparkSession, args: Arguments) -> None:
    """Restate a published run and the stored city history using a revised city list."""
    history = incremental.CityHistoryTable(spark, args.table)
    restatement.restate(_published_run(args), args.old_cities, history, args.report)


def _erase_dormant(spark: SparkSession, args: Arguments) -> None:
    """Permanently delete dormant users from the log and the published marts."""
    counts = erasure.erase_dormant_users(
        spark, _published_run(args), args.work, args.silent_days
    )
    files.write_folder(counts, args.report)


def _footfall(spark: SparkSession, args: Arguments) -> None:
    """Publish the weekly visits to small places."""
    publish_footfall(
        _load_events(spark, args), spark.read.parquet(args.places), args.out
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Audit a published run against the log, and fail on any rule violation."""
    events = _load_events(spark, args)
    failed_rules = (
        audit.audit_marts(events, args.marts, args.run_date)
        .filter("violations > 0")
        .collect()
    )
    if failed_rules:
        lines = (
            f"{row.mart}: {row.rule} fails for {row.violations}" for row in failed_rules
        )
        raise SystemExit("\n".join(lines))


def _check_requests(spark: SparkSession, args: Arguments) -> None:
    """Validate requested runs, and report the size and gaps of their windows."""
    events = flatten(read_log(spark, args.events))
    files.write_folder(
        backfill.request_windows(_load_requests(spark, args), events), args.out
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish the zone mart for every valid request."""
    events = flatten(read_log(spark, args.events))
    cities = _load_city_index(spark, args)
    backfill.backfill_zone_statistics(
        _load_requests(spark, args), events, cities, args.out
    )


def _overview(spark: SparkSession, args: Arguments) -> None:
    """Combine the published marts into one row per city."""
    overview = publishing.city_overview(
        _load_city_index(spark, args), args.marts, args.run_date
    )
    files.write_folder(overview, args.out)


def _write_days(spark: SparkSession, args: Arguments) -> None:
    """Write rows to the log, overwriting their date partitions."""
    overwrite_day_partitions(read_log(spark, args.rows), args.events)


def _merge_landing(spark: SparkSession, args: Arguments) -> None:
    """Insert valid late deliveries that are not already in the log."""
    counts = landing.merge_deliveries(
        _load_deliveries(spark, args), args.events, args.quarantine
    )
    files.write_folder(counts, args.report)


def _dedup(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated copy of the log."""
    files.write_folder(
        dedup.deduplicate_log(read_log(spark, args.events), args.out), args.report
    )


def _import_places(spark: SparkSession, args: Arguments) -> None:
    """Parse the lines of a place list into a typed table."""
    lines = spark.read.schema(schemas.PLACE_LINES_SCHEMA).parquet(args.lines)
    places.import_places(lines, args.out, args.quarantine)


def _merge_users(spark: SparkSession, args: Arguments) -> None:
    """Merge a published run of the user mart into the stored table."""
    mart = publishing.USER_LOCATIONS.read(spark, args.marts, args.run_date)
    incremental.UserLocationTable(spark, args.table).merge(mart, args.run_date)


def _update(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the stored zone counts or city history from new log files."""
    table = _DAILY_TABLES[args.name](spark, args.table)
    table.merge(args.events, _load_city_index(spark, args), args.run_date)


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Run an analysis or a model over a window of the log."""
    events = _load_events(spark, args)
    end_date = args.run_date
    if args.name in catalog.EVENT_ANALYSES:
        result = catalog.EVENT_ANALYSES[args.name](events)
    elif args.name in catalog.CITY_ANALYSES:
        result = catalog.CITY_ANALYSES[args.name](events, _load_city_index(spark, args))
    elif args.name in catalog.EVENT_PREDICTIONS:
        result = catalog.EVENT_PREDICTIONS[args.name](events, end_date)
    else:
        result = catalog.CITY_PREDICTIONS[args.name](
            events, _load_city_index(spark, args), end_date
        )
    files.write_folder(result, args.out)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start a streaming job, or resume it from its checkpoints."""
    if args.name in catalog.CITY_STREAMS:
        job = catalog.CITY_STREAMS[args.name](
            spark, args.out, _load_city_index(spark, args)
        )
    else:
        job = catalog.EVENT_STREAMS[args.name](spark, args.out)
    if args.every:
        with job.running(args.inbox, args.every):
            spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.inbox)
    if args.finish:
        job.finish()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonemarts", description="City marts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *required: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        options = {
            "run-date": {
                "type": dt.date.fromisoformat,
                "help": "the last filing day, yyyy-MM-dd",
            },
            "depth": {
                "type": int,
                "help": "the number of filing days, ending with the run date",
            },
            **{
                option: {"metavar": "PATH", "help": text}
                for option, text in _PATH_HELP.items()
            },
        }
        for option in required:
            command.add_argument(f"--{option}", required=True, **options[option])
        if "depth" in required:
            command.add_argument(
                "--as-text", action="store_true", help="ids or times may be text"
            )
        return command

    refresh = add_command(
        "refresh", _refresh, "run-date", "depth", "events", "cities", "out"
    )
    refresh.add_argument(
        "--mart", action="append", choices=_MARTS, help="only these marts"
    )
    refresh.add_argument(
        "--run-id", help="skip the marts that this run has published already"
    )

    add_command("audit", _audit, "run-date", "depth", "events", "marts")
    add_command("check-requests", _check_requests, "requests", "events", "out")
    add_command("backfill", _backfill, "requests", "events", "cities", "out")
    add_command("overview", _overview, "run-date", "marts", "cities", "out")
    add_command("write-days", _write_days, "rows", "events")
    add_command(
        "merge-landing", _merge_landing, "deliveries", "events", "quarantine", "report"
    )
    add_command("dedup", _dedup, "events", "out", "report")
    add_command("import-places", _import_places, "lines", "out", "quarantine")
    add_command("merge-users", _merge_users, "run-date", "marts", "table")

    run_options = ("run-date", "depth", "events", "cities", "marts")
    add_command("take-in", _take_in, *run_options, "deliveries", "tables", "report")
    add_command("restate", _restate, *run_options, "old-cities", "table", "report")
    erase = add_command("erase-dormant", _erase_dormant, *run_options, "work", "report")
    erase.add_argument(
        "--silent-days", type=int, default=erasure.INACTIVE_DAYS, help="%(default)s"
    )
    add_command("footfall", _footfall, "run-date", "depth", "events", "places", "out")

    update = add_command("update", _update, "run-date", "events", "cities", "table")
    update.add_argument("name", choices=_DAILY_TABLES)

    analyse = add_command("analyse", _analyse, "run-date", "depth", "events", "out")
    stream = add_command("stream", _stream, "inbox", "out")
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--finish", action="store_true", help="city_arrivals: no more will come"
    )
    mode_group.add_argument(
        "--every", help="keep running, with a batch every so often: '5 minutes'"
    )
    for command, names in (
        (
            analyse,
            catalog.EVENT_ANALYSES
            | catalog.EVENT_PREDICTIONS
            | _JOBS_REQUIRING_CITIES["analyse"],
        ),
        (stream, catalog.EVENT_STREAMS | _JOBS_REQUIRING_CITIES["stream"]),
    ):
        command.add_argument(
            "name", choices=sorted(names), metavar="NAME", help="%(choices)s"
        )
        command.add_argument("--cities", metavar="PATH", help=_PATH_HELP["cities"])
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse and validate the arguments. Exit on invalid input before Spark is started."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        "name" in args
        and args.name in _JOBS_REQUIRING_CITIES.get(args.command, ())
        and not args.cities
    ):
        parser.error(f"{args.name} needs --cities")
    if "finish" in args and args.finish and args.name != "city_arrivals":
        parser.error("only city_arrivals holds rows back until --finish")
    if "depth" in args:
        try:
            args.window = DateWindow(args.run_date, args.depth)
        except ValueError as error:
            parser.error(str(error))
    return args


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command in the given session, then clean up its scratch tables."""
    with scratch_scope(spark):
        args.job(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("zonemarts").setLevel(logging.INFO)
    with build_session(f"zonemarts {args.command}") as spark:
        run(spark, args)
