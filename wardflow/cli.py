"""Emergency department event analytics on Spark: one command per job, for use with any scheduler."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.clock import as_utc, utc_now
from wardflow.ingest.archive import archive_files
from wardflow.ingest.convert import ConvertReport, convert_new_files
from wardflow.ingest.drain import convert_and_archive
from wardflow.ingest.export import write_event_lines
from wardflow.ingest.lake import Lake
from wardflow.ingest.load import (
    load_backlog,
    load_run_day,
    load_stranded,
    drop_loaded_files,
)
from wardflow.ingest.repair import repair_raw
from wardflow.ingest.reprocess import release_recoverable_lines
from wardflow.ingest.validate import clean_lines
from wardflow.plans.staging import stage
from wardflow.quality.checks import DECLARED_CHECKS, has_errors, run_checks
from wardflow.session import start_session
from wardflow.sources.files import LandingFolder, TabulatedFiles
from wardflow.storage.ledger import filter_recorded_files
from wardflow.streaming.attendances import (
    AttendanceMilestones,
    OpenAttendances,
    OverdueTriage,
)
from wardflow.streaming.events import EventCounts, LatestEvents
from wardflow.streaming.ingest import JsonIngest
from wardflow.warehouse.build import PASSED, Warehouse, build_models, build_with_gates
from wardflow.warehouse.incremental import IncrementalMarts
from wardflow.warehouse.merge import roll_back_loads
from wardflow.warehouse.run import run_once

# Exit code for a job that completed but failed an error-severity data quality check.
EXIT_TESTS_FAILED = 3
# Exit code for a run whose new files were non-empty but contained no valid lines.
EXIT_NO_VALID_DATA = 4

_QUERY_PACKAGES = (
    "ingest warehouse plans quality reports streaming linkage learning".split()
)
_LOAD_MODES = {
    "run-day": load_run_day,
    "backlog": load_backlog,
    "stranded": load_stranded,
}
_STREAMING_JOBS = {
    "events": LatestEvents,
    "volumes": EventCounts,
    "milestones": AttendanceMilestones,
    "triage": OverdueTriage,
    "board": OpenAttendances,
}


def run(spark: SparkSession, args: Namespace) -> int:
    """Run the full pipeline once, from landing files to marts: convert, load, build and check."""
    report = run_once(
        LandingFolder(spark, args.landing),
        Lake.at(spark, args.lake),
        Warehouse.at(spark, args.warehouse, args.prefix),
        args.at,
        whole_backlog=not args.run_day_only,
        retries=args.retries,
    )
    return _report_convert_status(report.convert) or (
        EXIT_TESTS_FAILED if report.tests_failed else 0
    )


def convert(spark: SparkSession, args: Namespace) -> int:
    """Convert new JSON Lines landing files to typed files and quarantine invalid lines."""
    landing = LandingFolder(spark, args.landing)
    lake = Lake.at(spark, args.lake)
    if not args.archive:
        return _report_convert_status(convert_new_files(landing, lake, args.at))
    report, archived_count = convert_and_archive(landing, lake, args.archive, args.at)
    print(archived_count, "files archived")
    return _report_convert_status(report)


def load(spark: SparkSession, args: Namespace) -> None:
    """Append pending converted files to the raw table, with lineage metadata."""
    lake = Lake.at(spark, args.lake)
    _LOAD_MODES[args.files](lake.converted_files(), lake, args.at)


def build(spark: SparkSession, args: Namespace) -> int:
    """Rebuild and publish staging, the intermediate views and the three marts."""
    warehouse = Warehouse.at(spark, args.warehouse, args.prefix)
    raw_table = Lake.at(spark, args.lake).raw
    warehouse.catalog.publish_raw(raw_table)
    if not args.gated:
        build_models(warehouse, raw_table.read())
        return 0
    statuses = build_with_gates(warehouse, raw_table.read(), DECLARED_CHECKS, args.at)
    print("\n".join(f"{status:8} {model}" for model, status in statuses.items()))
    return 0 if set(statuses.values()) == {PASSED} else EXIT_TESTS_FAILED


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the declared data quality checks on the raw table and the most recently built models."""
    models = Warehouse.at(spark, args.warehouse).tested_models(
        Lake.at(spark, args.lake).raw.read()
    )
    results_df = run_checks(models, DECLARED_CHECKS, args.at).cache()
    results_df.show(len(DECLARED_CHECKS), truncate=False)
    return EXIT_TESTS_FAILED if has_errors(results_df) else 0


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply newly loaded rows to the incremental marts without a full rebuild."""
    IncrementalMarts(spark, args.marts).refresh_from(Lake.at(spark, args.lake).raw)


def verify(spark: SparkSession, args: Namespace) -> int:
    """Compare the incremental marts with a full rebuild from the raw table (read-only)."""
    drift = IncrementalMarts(spark, args.marts).drift(
        Lake.at(spark, args.lake).raw.read()
    )
    print(
        "\n".join(
            f"{row_count} rows differ in {path}" for path, row_count in drift.items()
        )
    )
    return EXIT_TESTS_FAILED if any(drift.values()) else 0


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream landing files into the raw table, the quarantine table and the incremental marts."""
    lake = Lake.at(spark, args.lake)
    marts = IncrementalMarts(spark, args.marts)
    marts.refresh_from(lake.raw)
    lines_df = LandingFolder(spark, args.landing).stream(args.max_batch_bytes)
    JsonIngest(lake, marts).start(lines_df, args.every).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Stream landing files into one live table, such as triage alerts or the patient board."""
    events_df = clean_lines(
        LandingFolder(spark, args.landing).stream(args.max_batch_bytes)
    )
    _STREAMING_JOBS[args.table](spark, args.to).start(
        events_df, args.every
    ).awaitTermination()


def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Recover quarantined lines using more lenient rules and release them for the next load."""
    print(
        release_recoverable_lines(Lake.at(spark, args.lake), args.at), "lines released"
    )


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back a range of loads from the raw table and the incremental marts."""
    raw_table = Lake.at(spark, args.lake).raw
    marts = IncrementalMarts(spark, args.marts)
    marts.refresh_from(raw_table)
    roll_back_loads(raw_table, marts.store, args.start, args.end).groupBy(
        "action"
    ).count().show()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate loads from the raw table and backfill missing loads and landing lines."""
    lake = Lake.at(spark, args.lake)
    converted_files = TabulatedFiles.of(lake.converted_files())
    repair_raw(LandingFolder(spark, args.landing), converted_files, lake, args.at)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw table's small files into a few large files per date partition.

    Prints the superseded raw and converted folders so that a retention policy can expire them.
    """
    lake = Lake.at(spark, args.lake)
    lake.raw.compact()
    drop_loaded_files(lake)
    print(*lake.raw.superseded_folders(), *lake.clean.superseded_folders(), sep="\n")


def archive(spark: SparkSession, args: Namespace) -> None:
    """Copy already converted landing files to an archive and verify each copy."""
    landing = LandingFolder(spark, args.landing)
    files_df = filter_recorded_files(
        landing.listing(), Lake.at(spark, args.lake).convert_ledger.entries()
    )
    archive_files(landing.located(files_df), args.to, args.at).groupBy(
        "archived"
    ).count().show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the deduplicated events as JSON Lines in the source systems' format."""
    write_event_lines(stage(Lake.at(spark, args.lake).raw.read()), args.to)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Take a snapshot of the landing folder and the lake as input for the named queries."""
    Lake.at(spark, args.lake).take_snapshot(LandingFolder(spark, args.landing), args.to)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one named query on a snapshot and write its result as Parquet."""
    options = {
        option.name: getattr(args, option.name)
        for option in _get_option_parameters(args.function)
    }
    args.function(spark, args.snapshot, **options).write.parquet(args.to)


def snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public snapshot query functions in the ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"wardflow.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _report_convert_status(report: ConvertReport) -> int:
    """Print the conversion status and return an exit code; only ``no_valid_data`` is a failure."""
    print("convert:", report.status)
    return EXIT_NO_VALID_DATA if report.status == "no_valid_data" else 0


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text)) if text != "now" else utc_now()


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_OPTIONS = {
    "landing": {"required": True, "help": "folder in which JSON-lines files land"},
    "lake": {
        "required": True,
        "help": "folder of the converted files, quarantine and raw table",
    },
    "warehouse": {"required": True, "help": "folder of the fully rebuilt models"},
    "marts": {"required": True, "help": "folder of the incremental marts"},
    "snapshot": {
        "required": True,
        "help": "folder of a snapshot's seven Parquet tables",
    },
    "to": {"required": True, "help": "folder to write to"},
    "archive": {
        "help": "also copy the run's files to this folder, and verify the copies"
    },
    "start": {"required": True, "type": _moment, "help": "first load time to withdraw"},
    "end": {"required": True, "type": _moment, "help": "first later load time to keep"},
    "at": {
        "type": _moment,
        "default": "now",
        "help": "the run time, ISO 8601 (default: now)",
    },
    "prefix": {
        "default": "",
        "help": "put before the namespaces staging, intermediate and mart",
    },
    "retries": {"type": int, "default": 2, "help": "per failed stage (default: 2)"},
    "files": {
        "choices": _LOAD_MODES,
        "default": "backlog",
        "help": "which to load (default: backlog)",
    },
    "table": {
        "required": True,
        "choices": _STREAMING_JOBS,
        "help": "which live table to keep",
    },
    "run-day-only": {
        "action": "store_true",
        "help": "leave earlier days' files unloaded",
    },
    "gated": {
        "action": "store_true",
        "help": "skip everything downstream of a failing test",
    },
    "every": {
        "type": _minutes,
        "metavar": "MINUTES",
        "help": "keep running (default: run once)",
    },
    "max-batch-bytes": {
        "type": int,
        "help": "work a backlog off in batches of about this size",
    },
    "conf": {
        "type": _setting,
        "action": "append",
        "default": [],
        "help": "a Spark NAME=VALUE",
    },
}

# argparse settings for query-specific parameters, keyed by type annotation.
_OPTIONS_BY_TYPE = {
    datetime: {"type": _moment, "metavar": "TIME"},
    Sequence[datetime]: {"type": _moment, "metavar": "TIME", "nargs": "+"},
    timedelta: {"type": _minutes, "metavar": "MINUTES"},
    Sequence[str]: {"nargs": "*"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
}

_COMMANDS = {
    run: ("landing", "lake", "warehouse", "at", "prefix", "retries", "run-day-only"),
    convert: ("landing", "lake", "at", "archive"),
    load: ("lake", "at", "files"),
    build: ("lake", "warehouse", "at", "prefix", "gated"),
    check: ("lake", "warehouse", "at"),
    refresh: ("lake", "marts"),
    verify: ("lake", "marts"),
    stream: ("landing", "lake", "marts", "every", "max-batch-bytes"),
    watch: ("table", "landing", "to", "every", "max-batch-bytes"),
    reprocess: ("lake", "at"),
    roll_back: ("lake", "marts", "start", "end"),
    repair: ("landing", "lake", "at"),
    compact: ("lake",),
    archive: ("landing", "lake", "to", "at"),
    export: ("lake", "to"),
    snapshot: ("landing", "lake", "to"),
}


def _get_option_parameters(function: Callable) -> list[inspect.Parameter]:
    _, _, *extra_parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in extra_parameters
        if parameter.annotation in _OPTIONS_BY_TYPE
    ]


def _add_command(
    subparsers, name: str, job: Callable, options: Sequence[str]
) -> ArgumentParser:
    docstring = inspect.getdoc(job)
    command_parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    for option in (*options, "conf"):
        command_parser.add_argument(f"--{option}", **_OPTIONS[option])
    return command_parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        _add_command(
            subparsers, job.__name__.replace("_", "-"), job, options
        ).set_defaults(job=job)
    query_parser = subparsers.add_parser(
        "query", help=query.__doc__, description=query.__doc__
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in snapshot_queries().items():
        command_parser = _add_command(
            query_subparsers, name, function, ("snapshot", "to")
        )
        command_parser.set_defaults(job=query, function=function)
        for option in _get_option_parameters(function):
            flag = f"--{option.name.replace('_', '-')}"
            option_kwargs = _OPTIONS_BY_TYPE[option.annotation]
            command_parser.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **option_kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    return args.job(start_session(dict(args.conf)), args) or 0
