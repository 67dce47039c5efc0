"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and is committed by a numbered manifest in ``_versions`` that lists
the table's folders and the writer's progress (e.g. a batch number or load time). An interrupted
write therefore has no effect, a restarted job can tell what it has already committed, and readers
get snapshot isolation. Files are never overwritten or deleted.

Concurrent writers are not supported.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, split
from pyspark.sql.types import StructType

from wardflow.functions.paths import (
    DAY_PARTITION_COLUMNS,
    day_partition_path,
    day_partition_values,
    decode_path,
)
from wardflow.storage.filesystem import FileSystem

Progress = Mapping[str, int | str]

# Progress key: the number of leading folders in the table that don't need compaction.
MERGED_FOLDERS = "merged_folders"

_VERSIONS = "_versions"
# Compaction threshold. Each append adds a folder, so 15-minute runs reach it about once a day.
_RECENT_FOLDERS = 96


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 is the table before its first write."""

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)


class Table:
    """A versioned Parquet table with atomic append and replace.

    Writes are conformed to ``schema`` if one is declared; otherwise the DataFrame's schema is used.
    """

    compression = "snappy"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self.declared_schema = schema
        self._newest = self._load(0)

    def version(self) -> Version:
        """Return the latest committed version."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        number, step = self._newest.number, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._newest.number:
            self._newest = self._load(number)
        return self._newest

    def exists(self) -> bool:
        return self.version().number > 0

    def reached(self, progress: Progress) -> bool:
        """Return whether the work identified by ``progress`` has already been committed."""
        committed = self.version().progress
        return bool(progress) and all(
            key in committed and committed[key] >= value
            for key, value in progress.items()
        )

    def read(self) -> DataFrame:
        version = self.version()
        return self._scan(self._schema(version), version.folders)

    def added_since(self, version_number: int) -> DataFrame:
        """Return rows appended after the given version, raising if its data has been rewritten."""
        if not set(self._load(version_number).folders) <= set(self.version().folders):
            raise ValueError(
                f"{self.path} has been rewritten since version {version_number}"
            )
        return self.written_since(version_number)

    def written_since(self, version_number: int) -> DataFrame:
        """Return all rows appended or rewritten after the given version."""
        version = self.version()
        previous = set(self._load(version_number).folders)
        return self._scan(
            self._schema(version), (f for f in version.folders if f not in previous)
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Atomically append ``df``. No-op if ``progress`` has already been reached."""
        if not self.reached(progress or {}):
            version = self.version()
            folders = [*version.folders, *self.write_unpublished(df)]
            self._publish(version, df.schema, folders, progress)

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Replace the table's contents with ``df``, which may itself read from this table."""
        self._publish(self.version(), df.schema, self.write_unpublished(df), progress)

    def clear(self) -> None:
        """Truncate the table, preserving writer progress."""
        version = self.version()
        self._publish(version, self._schema(version), [])

    def adopt(self, *locations: str) -> None:
        """Register existing Parquet data of the declared schema without copying or modifying it."""
        version = self.version()
        folders = (
            FileSystem(self.spark, location).qualified(location)
            for location in locations
        )
        self._publish(version, self._schema(version), [*version.folders, *folders])

    def delete(self, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the folders that contain them."""
        if affected_folders := self.folders_holding(condition):
            self.rewrite(
                affected_folders, lambda df: df.where(~condition.eqNullSafe(True))
            )

    def rewrite(
        self,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Atomically replace the rows in ``folders`` with the result of applying ``transform``."""
        version = self.version()
        df = transform(self._scan(self._schema(version), folders))
        unchanged = [folder for folder in version.folders if folder not in folders]
        self._publish(
            version, df.schema, [*unchanged, *self.write_unpublished(df)], progress
        )

    def merge_recent(self, *sort_cols: str) -> None:
        """Compact only the recent appends into a few sorted files once enough have accumulated."""
        version = self.version()
        offset = version.progress.get(MERGED_FOLDERS, 0)
        if len(recent := version.folders[offset:]) >= _RECENT_FOLDERS:
            self.rewrite(
                recent, lambda df: df.orderBy(*sort_cols), {MERGED_FOLDERS: offset + 1}
            )

    def superseded_folders(self) -> list[str]:
        """Return the folders the current version doesn't reference, for retention cleanup.

        This includes folders of in-progress writes, so only expire those past a minimum age.
        """
        if not self._files.exists(self.path):
            return []
        version = self.version()
        referenced = {
            folder.removeprefix(f"{self.path}/").partition("/")[0]
            for folder in (*version.folders, _VERSIONS)
        }
        names = self._files.subfolders(self.path, depth=1)
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def write_unpublished(self, df: DataFrame) -> list[str]:
        """Write uncommitted data files, the first phase of every write, and return the folders."""
        folder = self._new_folder()
        self._conformed(df).write.parquet(folder, compression=self.compression)
        return [folder]

    def folders_holding(self, condition: Column) -> set[str]:
        """Return the folders that contain at least one row matching ``condition``."""
        version = self.version()
        matched_df = self._scan(self._schema(version), version.folders).where(condition)
        parts_df = matched_df.select(
            split("_metadata.file_path", "/").alias("steps")
        ).distinct()
        path_prefixes = F.transform(
            "steps", lambda _, depth: array_join(F.slice("steps", 1, depth + 1), "/")
        )
        encoded_df = parts_df.select(explode(path_prefixes).alias("folder"))
        decoded_df = encoded_df.select(decode_path("folder").alias("folder"))
        folders_df = decoded_df.where(col("folder").isin(*version.folders)).distinct()
        return {row.folder for row in folders_df.collect()}

    def _schema(self, version: Version) -> StructType:
        if version.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return StructType.fromJson(version.schema)

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(self.declared_schema) if self.declared_schema else df

    def _new_folder(self) -> str:
        return f"{self.path}/{uuid4().hex}"

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version(
                schema=self.declared_schema and self.declared_schema.jsonValue()
            )
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        return Version(
            number, manifest["schema"], manifest["folders"], manifest["progress"]
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/{_VERSIONS}/{number:012d}.json"

    def _publish(
        self,
        base_version: Version,
        schema: StructType,
        folders: Sequence[str],
        progress: Progress | None = None,
    ) -> None:
        version = Version(
            number=base_version.number + 1,
            schema=(self.declared_schema or schema).jsonValue(),
            folders=folders,
            progress={**base_version.progress, **(progress or {})},
        )
        self._files.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._newest = version


class DenseTable(Table):
    """A frequently rewritten table. Uses zstd, which, unlike Snappy, compresses hex IDs."""

    compression = "zstd"


class DailyTable(Table):
    """A table partitioned into ``year=/month=/day=`` folders by one of its time columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_col: str
    ):
        super().__init__(spark, path, schema)
        self.day_of = time_col

    def read_day(self, day: date) -> DataFrame:
        """Read one day's rows. Other partitions are pruned without being listed or opened."""
        return self.read_days(day, day)

    def read_days(self, start: date, end: date = date.max) -> DataFrame:
        """Like :meth:`read_day`, for the date range from ``start`` to ``end`` inclusive."""
        version = self.version()
        folders = [
            folder
            for folder in version.folders
            if (day := self._day_in(folder)) is None
            or day_partition_path(start) <= day <= day_partition_path(end)
        ]
        df = self._scan(self._schema(version), folders)
        return df.where(col(self.day_of).cast("date").between(str(start), str(end)))

    def append_folder(self, folder: str, day: date, progress: Progress) -> None:
        """Move in and commit one day's Parquet files, unless ``progress`` has been reached."""
        if not self.reached(progress):
            version = self.version()
            folders = [*version.folders, self.move_in_unpublished(folder, day)]
            self._publish(version, self.declared_schema, folders, progress)

    def move_in_unpublished(self, folder: str, day: date) -> str:
        target = f"{self._new_folder()}/{day_partition_path(day)}"
        self._files.make_folder(target.rpartition("/")[0])
        self._files.rename(folder, target)
        return target

    def compact(self) -> None:
        """Compact each fragmented day partition into a single folder of a few large files."""
        folders = self.version().folders
        # Adopted data may contain rows for any day, so it forces a full rewrite.
        has_adopted = None in map(self._day_in, folders)
        self._regroup(folders if has_adopted else self._scattered(date.max))

    def compact_through(self, end: date) -> None:
        """Like :meth:`compact`, but skip adopted data and partitions after ``end``."""
        self._regroup(self._scattered(end))

    def _scattered(self, end: date) -> list[str]:
        """Return the folders of partitions that span multiple folders, up to ``end`` inclusive."""
        days = {folder: self._day_in(folder) for folder in self.version().folders}
        folder_counts = Counter(
            day for day in days.values() if day and day <= day_partition_path(end)
        )
        return [folder for folder, day in days.items() if folder_counts[day] > 1]

    def _regroup(self, folders: Collection[str]) -> None:
        if folders:
            version = self.version()
            df = self._scan(self._schema(version), folders)
            unchanged = [folder for folder in version.folders if folder not in folders]
            compacted = self.write_unpublished(df, regroup=True)
            self._publish(version, df.schema, [*unchanged, *compacted])

    def _day_in(self, folder: str) -> str | None:
        """Return the folder's day partition path, or None for adopted data."""
        if not folder.startswith(f"{self.path}/"):
            return None
        return "/".join(folder.split("/")[-len(DAY_PARTITION_COLUMNS) :])

    def write_unpublished(self, df: DataFrame, regroup: bool = False) -> list[str]:
        folder = self._new_folder()
        output_df = self._conformed(df).withColumns(
            day_partition_values(col(self.day_of))
        )
        if regroup:
            # Rebalancing coalesces small partitions and splits large ones across tasks.
            output_df = output_df.hint("rebalance", *DAY_PARTITION_COLUMNS)
        output_df.write.parquet(
            folder,
            partitionBy=list(DAY_PARTITION_COLUMNS),
            compression=self.compression,
        )
        return [
            f"{folder}/{day}"
            for day in self._files.subfolders(folder, len(DAY_PARTITION_COLUMNS))
        ]
