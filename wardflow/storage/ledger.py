"""Ledger that tracks which files a job has processed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.schema import LEDGER
from wardflow.storage.table import Progress, Table


@dataclass(frozen=True)
class Batch:
    """A fixed set of input files. Appends tagged with its ``progress`` are idempotent."""

    files: DataFrame
    run_ts: datetime
    progress: Progress
    counts: Mapping[str, int]


class Ledger:
    """Tracks a job's processed files and its in-progress batch.

    A job claims a batch before its first write and records it after its last. If it is interrupted
    in between, the next run finishes exactly the claimed files before picking up new ones, so no
    file is processed twice or left partially processed.
    """

    def __init__(self, spark: SparkSession, path: str, job: str):
        self._entries = Table(spark, f"{path}/entries", LEDGER)
        self._claim = Table(spark, f"{path}/claim")
        self._counter = f"{job}_batch"

    def adopt(self, *locations: str) -> None:
        """Register the entries of an existing Parquet ledger without copying them."""
        self._entries.adopt(*locations)

    def entries(self) -> DataFrame:
        return self._entries.read()

    def recorded_batches(self) -> int:
        return self._entries.version().progress.get(self._counter, 0)

    def unfinished(self) -> Batch | None:
        """Return the batch that an interrupted run claimed but didn't record, if any."""
        if not self._claim.exists():
            return None
        batch = self._claimed()
        return None if self._entries.reached(batch.progress) else batch

    def claim(
        self,
        files_df: DataFrame,
        run_ts: datetime,
        counts: Mapping[str, int] | None = None,
    ) -> Batch:
        """Persist the next batch's file list, along with any ``counts`` needed after a restart."""
        if self.unfinished():
            raise RuntimeError("finish the interrupted batch before claiming another")
        batch_id = self._claim.version().progress.get(self._counter, 0) + 1
        metadata = {
            **(counts or {}),
            self._counter: batch_id,
            "run_ts": run_ts.isoformat(),
        }
        self._claim.replace(files_df, metadata)
        return self._claimed()

    def record(self, batch: Batch) -> None:
        """Mark a batch's files as processed."""
        self._entries.append(batch.files, batch.progress)
        self._entries.merge_recent("filepath")

    def add(self, files_df: DataFrame) -> None:
        """Record files that were processed outside of a batch."""
        if not files_df.isEmpty():
            self._entries.append(files_df)

    def _claimed(self) -> Batch:
        metadata = dict(self._claim.version().progress)
        run_ts = datetime.fromisoformat(metadata.pop("run_ts"))
        progress = {self._counter: metadata.pop(self._counter)}
        return Batch(self._claim.read(), run_ts, progress, counts=metadata)


def unrecorded(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the rows whose ``filepath`` is not in the ledger."""
    return files_df.join(ledger_df, "filepath", "left_anti")


def filter_recorded_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the rows whose ``filepath`` is in the ledger."""
    return files_df.join(ledger_df, "filepath", "left_semi")
