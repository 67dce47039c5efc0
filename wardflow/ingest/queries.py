"""Run the ingest jobs on a snapshot folder. They write to a scratch lake, never to the snapshot."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.functions.paths import (
    DAY_PARTITION_COLUMNS,
    day_partition_values,
    folder_date,
)
from wardflow.ingest import load, monitoring
from wardflow.ingest.archive import archive_files
from wardflow.ingest.drain import convert_and_archive
from wardflow.ingest.drills import (
    InjectedFailure,
    fail_before_recording,
    fail_during_write,
)
from wardflow.ingest.export import read_event_lines, write_event_lines
from wardflow.ingest.lake import Lake
from wardflow.ingest.repair import repair_raw
from wardflow.ingest.reprocess import release_recoverable_lines
from wardflow.ingest.validate import valid_lines_with_extras, is_valid, validate_lines
from wardflow.operators.tally import count_by_key, count_for_keys
from wardflow.plans.staging import stage
from wardflow.schema import EVENT_FIELDS
from wardflow.sources.files import LandingFolder
from wardflow.sources.restore import restore_day_folders, restore_files, restored_uri
from wardflow.sources.snapshot import SNAPSHOT_TS, Snapshot, raw_events
from wardflow.storage.ledger import filter_recorded_files, unrecorded
from wardflow.storage.scratch import create_scratch_folder

STORE_PREFIX = "store://lake/"
INTERRUPTED_RUN_TS = datetime(2026, 4, 30, 12)
DRAIN_RUNS = (
    datetime(2026, 4, 26, 21),
    datetime(2026, 4, 26, 22, 15),
    datetime(2026, 4, 26, 23, 15),
    datetime(2026, 4, 30, 12),
    datetime(2026, 4, 30, 18),
    datetime(2026, 4, 30, 18, 15),
)


def reprocess_quarantine(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Quarantine invalid landed lines, then release and return those passing the lenient rules."""
    lake = Lake.in_scratch(spark)
    invalid_lines = validate_lines(
        Snapshot(spark, data_dir).table("landing_lines")
    ).where(~is_valid())
    lake.quarantine.append(
        invalid_lines.withColumn("quarantined_ts", timestamp_ntz_lit(run_ts))
    )
    release_recoverable_lines(lake, run_ts)
    released_lines = lake.clean.read().withColumnRenamed("landed_file", "filepath")
    return released_lines.select("filepath", "line_no", *EVENT_FIELDS)


def replay_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill by re-reading the whole landing folder, passing through extra source fields."""
    folder = f"{create_scratch_folder(spark, 'replay').path}/landing"
    restore_day_folders(Snapshot(spark, data_dir).table("landing_lines"), folder)
    return valid_lines_with_extras(LandingFolder(spark, folder).lines()).select(
        *EVENT_FIELDS,
        "supersedes_event_id",
        "triage_category",
        folder_date(col("filepath")).alias("landed_date"),
    )


def archive_landed_files(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Restore the landing folder and move its converted files to the archive."""
    snapshot = Snapshot(spark, data_dir)
    landing = create_scratch_folder(spark, "landing")
    files = restore_files(
        snapshot.table("landing_files"), snapshot.table("landing_lines"), landing.path
    )
    converted = filter_recorded_files(files, snapshot.table("convert_ledger"))
    archive_root = create_scratch_folder(spark, "archive").path
    report = archive_files(converted, archive_root, run_ts, move_out_of=landing)
    return report.drop("archived")


def drain_landing_folder(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = DRAIN_RUNS
) -> DataFrame:
    """Replay file arrivals into a real folder, converting and archiving at each time in ``runs``.

    Returns each run's status, file and line counts, and number of files moved.
    """
    snapshot = Snapshot(spark, data_dir)
    folder = create_scratch_folder(spark, "landing")
    lake = Lake.in_scratch(spark)
    landing = LandingFolder(spark, folder.path)
    already_converted = snapshot.table("convert_ledger")
    lake.convert_ledger.add(
        already_converted.select(restored_uri(folder.path).alias("filepath"))
    )

    rows = []
    for previous_ts, run_ts in pairwise([datetime.min, *sorted(runs)]):
        landed_ts = col("landed_ts")
        in_interval = (landed_ts >= timestamp_ntz_lit(previous_ts)) & (
            landed_ts < timestamp_ntz_lit(run_ts)
        )
        files = snapshot.table("landing_files").where(in_interval)
        restore_files(files, snapshot.landing().read(files), folder.path)
        report, moved_count = convert_and_archive(
            landing, lake, lake.root, run_ts, move_out_of=folder
        )
        counts = (
            report.listed_files,
            report.files,
            report.clean_rows,
            report.invalid_rows,
        )
        rows.append((run_ts, report.status, *counts, moved_count))
    return spark.createDataFrame(
        rows,
        "run_ts timestamp_ntz, status string, listed_files long, new_files long,"
        " clean_lines long, invalid_lines long, moved_files long",
    )


def load_converted_files(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Load the run day's pending converted files and return the full raw table."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.continuing(snapshot)
    load.load_run_day(snapshot.converted(), lake, run_ts)
    return lake.raw.read()


def load_stranded_files(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Load converted files still pending from other days and return the appended rows."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.continuing(snapshot)
    start_version = lake.raw.version().number
    load.load_stranded(snapshot.converted(), lake, run_ts)
    return lake.raw.added_since(start_version)


def load_restart(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Test recovery: fail a load mid-append, fail it before the ledger update, then complete it.

    Returns total and new row counts per file in the raw table, and whether it is in the ledger.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.continuing(snapshot)
    start_version = lake.raw.version().number
    for failing_lake in (
        replace(lake, raw=fail_during_write(lake.raw)),
        replace(lake, load_ledger=fail_before_recording(lake.load_ledger)),
    ):
        with suppress(InjectedFailure):
            load.load_run_day(snapshot.converted(), failing_lake, run_ts)
    load.load_run_day(snapshot.converted(), Lake.at(spark, lake.root), run_ts)

    counts = count_by_key(
        "source_filename",
        row_count=lake.raw.read().select("source_filename"),
        new_rows=lake.raw.added_since(start_version).select("source_filename"),
        in_ledger=lake.load_ledger.entries(),
    )
    return counts.where(col("row_count") > 0).withColumn(
        "in_ledger", col("in_ledger") > 0
    )


def load_manifest(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Write the manifest of the run day's pending files and read back its entries."""
    snapshot = Snapshot(spark, data_dir)
    files = load.filter_to_run_day(snapshot.converted().listing(), run_ts)
    manifest = Lake.in_scratch(spark).manifest
    manifest.describe(unrecorded(files, snapshot.table("load_ledger")))
    return manifest.read()


def repair_raw_table(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Remove duplicate loads, backfill missing loads and lines, and return the raw table."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.continuing(snapshot)
    repair_raw(snapshot.landing(), snapshot.converted(), lake, run_ts)
    return lake.raw.read()


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table into a few large files per load day and summarize each partition."""
    raw_table = Lake.continuing(Snapshot(spark, data_dir)).raw
    raw_table.compact()
    return (
        raw_table.read()
        .groupBy("_metadata.file_path", "source_filename", "ingestion_ts")
        .agg(
            count("*").alias("rows"),
            F.min("recorded_ts").alias("first"),
            F.max("recorded_ts").alias("last"),
        )
        .withColumns(day_partition_values(folder_date(col("file_path"))))
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("source_filename").alias("source_files"),
            count_distinct("ingestion_ts").alias("loads"),
            F.min("first").alias("first_recorded_ts"),
            F.max("last").alias("last_recorded_ts"),
        )
    )


def export_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged events as JSON lines in the source format and read them back."""
    folder = f"{create_scratch_folder(spark, 'export').path}/events"
    write_event_lines(stage(raw_events(spark, data_dir)), folder)
    return read_event_lines(spark, folder)


def pending_files(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TS,
    store_prefix: str = STORE_PREFIX,
) -> DataFrame:
    """Return the files awaiting conversion or loading, and when each started waiting."""
    snapshot = Snapshot(spark, data_dir)
    to_convert = monitoring.find_pending_files(
        "convert",
        snapshot.landing().listing(),
        snapshot.table("convert_ledger"),
        now,
        store_prefix,
    )
    to_load = monitoring.find_pending_files(
        "load",
        snapshot.converted().listing(),
        snapshot.table("load_ledger"),
        now,
        store_prefix,
    )
    return to_convert.unionByName(to_load)


def ingest_run_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 15-minute convert run's file and row counts, and any guard that would stop it."""
    landing = Snapshot(spark, data_dir).landing()
    return monitoring.simulate_scheduled_runs(landing.files, landing.content)


def landing_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each source system's JSON fields and types, and which are declared."""
    return monitoring.profile_fields(Snapshot(spark, data_dir).table("landing_lines"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines by day, source system and reason, and how many are recoverable."""
    return monitoring.summarize_validation_errors(
        Snapshot(spark, data_dir).table("landing_lines")
    )
