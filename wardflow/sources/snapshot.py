"""A point-in-time snapshot of the pipeline, stored as seven Parquet tables in one folder."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow import schema
from wardflow.sources.files import TabulatedFiles
from wardflow.storage.filesystem import FileSystem
from wardflow.storage.ledger import unrecorded

# Default history start and as-of timestamp for a snapshot. Queries can override both.
HISTORY_START = datetime(2026, 3, 2)
SNAPSHOT_TS = datetime(2026, 4, 30, 18)

RAW_TABLE = "raw_ed_events"
RAW_FOLDER_LIST = f"{RAW_TABLE}.folders"

TABLES = {
    "landing_files": schema.LANDED_FILE,
    "landing_lines": schema.LANDED_LINE,
    "convert_ledger": schema.LEDGER,
    "converted_files": schema.CONVERTED_FILE,
    "converted_events": schema.CONVERTED_EVENT,
    "load_ledger": schema.LEDGER,
    RAW_TABLE: schema.RAW_EVENT,
}


@dataclass(frozen=True)
class Snapshot:
    """Reads ``folder/NAME.parquet`` (a file or a folder) using the schemas in ``TABLES``.

    A snapshot may contain a manifest of the raw table's folders instead of a copy of its data.
    """

    spark: SparkSession
    folder: str

    def locations(self, name: str) -> list[str]:
        if name == RAW_TABLE:
            fs = FileSystem(self.spark, self.folder)
            manifest_path = f"{self.folder}/{RAW_FOLDER_LIST}"
            if fs.exists(manifest_path):
                return fs.read_text(manifest_path).splitlines()
        return [f"{self.folder}/{name}.parquet"]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(*self.locations(name))

    def landing(self) -> TabulatedFiles:
        """Return the landed JSON-lines files as a file source."""
        files = self.table("landing_files").withColumnRenamed("landed_ts", "created_ts")
        return TabulatedFiles(files, self.table("landing_lines"))

    def converted(self) -> TabulatedFiles:
        """Return the converted files as a file source."""
        files = self.table("converted_files").withColumnsRenamed(
            {"content_length": "size_bytes", "written_ts": "created_ts"}
        )
        return TabulatedFiles(files, self.table("converted_events"))

    def unloaded_events(self) -> DataFrame:
        """Return converted events from files not yet recorded in the load ledger."""
        return unrecorded(self.table("converted_events"), self.table("load_ledger"))


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw events table from a snapshot."""
    return Snapshot(spark, folder).table(RAW_TABLE)
