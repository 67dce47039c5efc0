"""Drain a landing folder: convert its new files, then archive only those files."""

from datetime import datetime

from wardflow.ingest.archive import archive_files
from wardflow.ingest.convert import ConvertReport, convert_new_files
from wardflow.ingest.lake import Lake
from wardflow.sources.files import LandingFolder
from wardflow.storage.filesystem import OwnFolder
from wardflow.storage.ledger import unrecorded
from wardflow.storage.scratch import materialize, scratch_scope


@scratch_scope()
def convert_and_archive(
    landing: LandingFolder,
    lake: Lake,
    archive: str,
    run_ts: datetime,
    move_out_of: OwnFolder | None = None,
) -> tuple[ConvertReport, int]:
    """Convert and archive new files; return the run's report and the number of files archived.

    With ``move_out_of``, only moved files are counted. A run stopped by a guard changes nothing,
    so its files are picked up by the next run.
    """
    previous_entries = lake.convert_ledger.entries()
    report = convert_new_files(landing, lake, run_ts)
    if report.status != "ok":
        return report, 0
    converted = materialize(unrecorded(lake.convert_ledger.entries(), previous_entries))
    archive_results = archive_files(
        landing.located(converted), archive, run_ts, move_out_of
    )
    return (
        report,
        archive_results.where("archived" if move_out_of is None else "moved").count(),
    )
