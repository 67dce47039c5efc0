"""The tables that the ingest jobs maintain under one root folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardflow.ingest.manifest import Manifest
from wardflow.schema import CLEAN_EVENT, QUARANTINED_LINE, RAW_EVENT
from wardflow.sources.files import ConvertedFolders, FileSource
from wardflow.sources.snapshot import RAW_FOLDER_LIST, TABLES, Snapshot
from wardflow.storage.filesystem import FileSystem, OwnFolder
from wardflow.storage.ledger import Ledger
from wardflow.storage.scratch import create_scratch_folder, scratch_scope
from wardflow.storage.table import DailyTable


@dataclass(frozen=True)
class Lake:
    """Stateless handle to the ingest tables. Reopening a root resumes where the last run ended."""

    root: str
    clean: DailyTable
    quarantine: DailyTable
    convert_ledger: Ledger
    manifest: Manifest
    raw: DailyTable
    load_ledger: Ledger

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Lake":
        return cls(
            root=root,
            clean=DailyTable(spark, f"{root}/converted", CLEAN_EVENT, "converted_ts"),
            quarantine=DailyTable(
                spark, f"{root}/quarantine", QUARANTINED_LINE, "quarantined_ts"
            ),
            convert_ledger=Ledger(spark, f"{root}/convert_ledger", "convert"),
            manifest=Manifest(spark, f"{root}/manifest"),
            raw=DailyTable(spark, f"{root}/raw", RAW_EVENT, "ingestion_ts"),
            load_ledger=Ledger(spark, f"{root}/load_ledger", "load"),
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty scratch lake that lasts until the application ends."""
        return cls.at(spark, create_scratch_folder(spark, "lake").path)

    @classmethod
    def continuing(cls, snapshot: Snapshot) -> "Lake":
        """Create a scratch lake from a snapshot's raw table and ledgers without copying data."""
        lake = cls.in_scratch(snapshot.spark)
        lake.raw.adopt(*snapshot.locations("raw_ed_events"))
        lake.convert_ledger.adopt(*snapshot.locations("convert_ledger"))
        lake.load_ledger.adopt(*snapshot.locations("load_ledger"))
        return lake

    def own_folder(self) -> OwnFolder:
        """Create a staging folder beside the tables, so files can be moved into them by rename."""
        return FileSystem(self.raw.spark, self.root).make_own_folder(
            self.root, "incoming"
        )

    def converted_files(self) -> ConvertedFolders:
        """Return the clean files published so far as a source for the load job."""
        return ConvertedFolders(self.clean.spark, self.clean.version().folders)

    @scratch_scope()
    def take_snapshot(self, landing: FileSource, folder: str) -> None:
        """Write the current pipeline state to a new ``folder`` for the named queries to run on.

        The raw table isn't copied: its folders are immutable, so the snapshot only lists them.
        """
        converted = self.converted_files()
        landed_files = landing.listing()
        converted_files = converted.listing()
        tables = {
            "landing_files": landed_files.toDF(*TABLES["landing_files"].names),
            "landing_lines": landing.read(landed_files),
            "convert_ledger": self.convert_ledger.entries(),
            "converted_files": converted_files.toDF(*TABLES["converted_files"].names),
            "converted_events": converted.read(converted_files),
            "load_ledger": self.load_ledger.entries(),
        }
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        raw_folders = "\n".join(self.raw.version().folders)
        FileSystem(self.raw.spark, folder).create_text(
            f"{folder}/{RAW_FOLDER_LIST}", raw_folders
        )
