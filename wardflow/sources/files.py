"""File sources that support listing files and reading a selected subset."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    substring_index,
    unix_micros,
    when,
)

from wardflow.functions.clock import MICROSECOND, since_unix_epoch
from wardflow.functions.paths import (
    DAY_PARTITION_COLUMNS,
    decode_path,
    file_name,
    strip_prefix,
)
from wardflow.operators.joins import semi_join
from wardflow.schema import EVENT, EVENT_FIELDS
from wardflow.sources import task_listing
from wardflow.storage.filesystem import FileSystem
from wardflow.storage.scratch import materialize
from wardflow.storage.task_files import as_uri

# Split lines on LF only, and disable partition discovery so day folders add no columns.
_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# Target bytes per task. Larger files are split into blocks unless they are compressed.
_BLOCK_BYTES = 128 << 20


class FileSource(Protocol):
    def listing(self) -> DataFrame:
        """Return one row per file: ``filepath``, ``size_bytes``, ``created_ts``."""

    def read(self, files: DataFrame) -> DataFrame:
        """Read a subset of the listed files, tagging each row with its ``filepath``."""


@dataclass(frozen=True)
class TabulatedFiles:
    """A file source backed by a listing table and a content table."""

    files: DataFrame
    content: DataFrame

    @classmethod
    def of(cls, source: FileSource) -> "TabulatedFiles":
        files = source.listing()
        return cls(files, source.read(files))

    def listing(self) -> DataFrame:
        return self.files

    def read(self, files: DataFrame) -> DataFrame:
        return semi_join(self.content, files.select("filepath"))


@dataclass(frozen=True)
class CombinedFiles:
    """A union of file sources whose paths don't overlap."""

    sources: Sequence[FileSource]

    def listing(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (source.listing() for source in self.sources)
        )

    def read(self, files: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (source.read(files) for source in self.sources)
        )


@dataclass(frozen=True)
class LandingFolder:
    """A folder tree of JSON-lines files, read as ``filepath``, ``line_no`` and ``payload``."""

    spark: SparkSession
    path: str

    def listing(self) -> DataFrame:
        """List all files, including empty and hidden ones. Executors list the day partitions."""
        qualified_uri, resolved_uri = self._uris()
        list_top_levels = partial(
            task_listing.list_top, resolved_uri, len(DAY_PARTITION_COLUMNS)
        )
        files = (
            self.spark.range(1, numPartitions=1)
            .mapInArrow(list_top_levels, task_listing.ENTRY_SCHEMA)
            .repartition(self.spark.sparkContext.defaultParallelism, "relative")
            .mapInArrow(
                partial(task_listing.list_below, resolved_uri),
                task_listing.ENTRY_SCHEMA,
            )
        )
        filepath = concat(lit(qualified_uri), "relative").alias("filepath")
        return files.select(filepath, "size_bytes", "created_ts")

    def located(self, files: DataFrame) -> DataFrame:
        """Add each file's base ``name`` and its ``location``, the resolved URI that tasks open."""
        qualified_uri, resolved_uri = self._uris()
        relative_path = strip_prefix(col("filepath"), qualified_uri)
        location = concat(lit(resolved_uri), relative_path)
        return files.withColumns(
            {"name": decode_path(file_name(relative_path)), "location": location}
        )

    def lines(self) -> DataFrame:
        """Read all lines from non-hidden files, without line numbers."""
        return self._text().select(_filepath_column(), col("value").alias("payload"))

    def read(self, files: DataFrame) -> DataFrame:
        """Read lines from the given files without relisting the folder or opening other files."""
        size, start = col("size_bytes"), col("start")
        total_bytes, max_file_bytes = (
            n or 0 for n in files.agg(F.sum(size), F.max(size)).first()
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, total_bytes // _BLOCK_BYTES
        )
        extension = substring_index("filepath", ".", -1)
        should_split = (size > _BLOCK_BYTES) & ~extension.isin(
            *task_listing.COMPRESSIONS
        )
        offsets = sequence(
            lit(0), when(should_split, size - 1).otherwise(0), lit(_BLOCK_BYTES)
        )
        blocks = (
            self.located(files.where(size > 0))
            .withColumn("start", explode(offsets))
            .withColumn("end", when(should_split, start + _BLOCK_BYTES))
            .select(
                "filepath", "location", "start", "end", lit(0).alias("lines_before")
            )
        )
        if max_file_bytes > _BLOCK_BYTES:
            blocks = _add_line_offsets(blocks, num_partitions)
        lines = blocks.repartition(num_partitions, "filepath", "start").mapInArrow(
            task_listing.read_lines, "filepath string, line_no long, payload binary"
        )
        return lines.withColumn("payload", col("payload").cast("string"))

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream lines as files land. Use :func:`number_lines` to number each micro-batch."""
        reader = self.spark.readStream
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return _select_lines_with_block(reader.text(self.path, **_TEXT_READ_OPTIONS))

    def _roots(self) -> list[str]:
        return (
            [self.path] if FileSystem(self.spark, self.path).exists(self.path) else []
        )

    def _uris(self) -> tuple[str, str]:
        """Return the folder's qualified URI, as recorded in the ledger, and its resolved URI."""
        fs = FileSystem(self.spark, self.path)
        qualified = fs.qualified(self.path)
        return as_uri(qualified), as_uri(
            fs.resolved(qualified) if fs.exists(qualified) else qualified
        )

    def _text(self) -> DataFrame:
        return self.spark.read.text(self._roots(), **_TEXT_READ_OPTIONS)


@dataclass(frozen=True)
class ConvertedFolders:
    """Folders of Parquet files containing the eight event fields."""

    spark: SparkSession
    paths: Sequence[str]

    def listing(self) -> DataFrame:
        return _list_files(self.spark, self.paths)

    def read(self, files: DataFrame) -> DataFrame:
        scan = self.spark.read.schema(EVENT).parquet(
            *self.paths, recursiveFileLookup=True
        )
        events = scan.where(_build_modified_time_filter(files)).select(
            _filepath_column(), *EVENT_FIELDS
        )
        return events.join(files, "filepath", "left_semi")


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``block`` with a per-file ``line_no``. The lines must still be in read order.

    Lines are numbered within each block and then offset, so no single task has to process the
    whole of a large file.
    """
    indexed = materialize(lines.withColumn("counter", monotonically_increasing_id()))
    blocks = indexed.groupBy("filepath", "block").agg(
        F.max("counter").alias("last_counter"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("filepath").orderBy("block"))
    offsets = blocks.withColumn("shift", last_line_no - col("last_counter"))
    line_no = (col("counter") + col("shift")).alias("line_no")
    return indexed.join(offsets, ["filepath", "block"]).select(
        "filepath", line_no, "payload"
    )


def _add_line_offsets(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Set ``lines_before`` for the blocks of split files so each can be numbered independently."""
    splits = blocks.dropna(subset="end").repartition(
        num_partitions, "filepath", "start"
    )
    line_counts = splits.mapInArrow(
        task_listing.count_lines, f"{splits.schema.toDDL()}, lines long"
    )
    offset = F.sum("lines").over(Window.partitionBy("filepath").orderBy("start")) - col(
        "lines"
    )
    with_offsets = line_counts.withColumn("lines_before", offset).drop("lines")
    return blocks.where(isnull("end")).unionByName(with_offsets)


def _filepath_column() -> Column:
    return col("_metadata.file_path").alias("filepath")


def _created_ts_column() -> Column:
    return since_unix_epoch(
        unix_micros("_metadata.file_modification_time"), MICROSECOND
    )


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List non-empty files without opening them."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return files.select(
        _filepath_column(),
        col("length").alias("size_bytes"),
        _created_ts_column().alias("created_ts"),
    )


def _build_modified_time_filter(files: DataFrame) -> Column:
    """Build a metadata filter that lets Spark prune files older than the oldest in ``files``."""
    min_created_ts = files.agg(F.min("created_ts").cast("string")).first()[0]
    return _created_ts_column() >= lit(min_created_ts).cast("timestamp_ntz")


def _select_lines_with_block(text_df: DataFrame) -> DataFrame:
    """Select each line with its file path and ``block``, the start offset of its input split."""
    block = col("_metadata.file_block_start").alias("block")
    return text_df.select(_filepath_column(), block, col("value").alias("payload"))
