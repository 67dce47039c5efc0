"""Load job: append each converted file to the raw table in full, exactly once, with lineage."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.functions.paths import in_day_partition
from wardflow.ingest.lake import Lake
from wardflow.schema import EVENT_FIELDS
from wardflow.sources.files import FileSource
from wardflow.storage.ledger import Batch, unrecorded

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. ``status`` is 'ok', 'no_new_files', or 'no_files' (no candidate files)."""

    status: str
    files: int = 0


def with_lineage(events: DataFrame, run_ts: datetime) -> DataFrame:
    """Project events to the raw table schema, taking lineage from ``filepath`` and ``run_ts``."""
    return events.select(
        *EVENT_FIELDS,
        col("filepath").alias("source_filename"),
        timestamp_ntz_lit(run_ts).alias("ingestion_ts"),
    )


def filter_to_run_day(files: DataFrame, run_ts: datetime) -> DataFrame:
    return files.where(in_day_partition(col("filepath"), run_ts))


def load_run_day(converted: FileSource, lake: Lake, run_ts: datetime) -> LoadReport:
    """Load files from the run day's partition that are not yet in the ledger."""
    return _load(
        converted, filter_to_run_day(converted.listing(), run_ts), lake, run_ts
    )


def load_backlog(converted: FileSource, lake: Lake, run_ts: datetime) -> LoadReport:
    """Load files from any partition that are not yet in the ledger."""
    return _load(converted, converted.listing(), lake, run_ts)


def load_stranded(converted: FileSource, lake: Lake, run_ts: datetime) -> LoadReport:
    """Load unrecorded files outside the run day's partition, which :func:`load_run_day` skips.

    Ledger entries for old files may have expired, so a file that already has rows in the raw table
    is recorded without being reloaded.
    """
    files = converted.listing().where(~in_day_partition(col("filepath"), run_ts))
    return _load(converted, files, lake, run_ts, trust_ledger=False)


def drop_loaded_files(lake: Lake) -> None:
    """Drop the converted files once all are loaded, so later loads don't have to list them."""
    if unrecorded(
        lake.converted_files().listing(), lake.load_ledger.entries()
    ).isEmpty():
        lake.clean.clear()


def _load(
    converted: FileSource,
    candidates: DataFrame,
    lake: Lake,
    run_ts: datetime,
    trust_ledger: bool = True,
) -> LoadReport:
    ledger = lake.load_ledger
    file_count = 0
    if interrupted_batch := ledger.unfinished():
        _load_batch(converted, lake, interrupted_batch)
        file_count += interrupted_batch.files.count()

    pending = unrecorded(candidates, ledger.entries())
    if pending_count := pending.count():
        if trust_ledger:
            pending = pending.withColumn("already_loaded", lit(False))
        else:
            pending = _flag_already_loaded(pending, lake.raw.read())
        _load_batch(converted, lake, ledger.claim(pending, run_ts))
        file_count += pending_count

    if file_count:
        log.info("load at %s: %d files", run_ts, file_count)
        return LoadReport("ok", file_count)
    report = LoadReport("no_files" if candidates.isEmpty() else "no_new_files")
    log.warning("load at %s: %s", run_ts, report.status)
    return report


def _flag_already_loaded(files: DataFrame, raw_df: DataFrame) -> DataFrame:
    loaded_files = raw_df.select("source_filename").distinct()
    joined = files.join(loaded_files, col("filepath") == col("source_filename"), "left")
    return joined.select(
        *files.columns, isnotnull("source_filename").alias("already_loaded")
    )


def _load_batch(converted: FileSource, lake: Lake, batch: Batch) -> None:
    files = batch.files.where(~col("already_loaded"))
    if not lake.raw.reached(batch.progress):
        lake.manifest.describe(files)
        lake.raw.append(
            with_lineage(converted.read(files), batch.run_ts), batch.progress
        )
    lake.load_ledger.record(batch)
