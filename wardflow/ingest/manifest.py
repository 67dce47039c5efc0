"""The JSON manifest that lists each file in a load and its size in bytes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    ltrim,
    monotonically_increasing_id,
    stack,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardflow.storage.table import Table

_ENTRY_SCHEMA = StructType(
    [StructField("url", StringType()), StructField("content_length", LongType())]
)
_ENTRY_JSON_SCHEMA = "url string, meta struct<content_length: bigint>"
_OPENING, _CLOSING = '{"entries": [', "]}"


class Manifest(Table):
    """``{"entries": [{"url": ..., "meta": {"content_length": ...}}, ...]}``, replaced per load.

    Each entry is on its own line, so the manifest can be streamed to a single file and read back
    in parallel without holding the file list in memory.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _ENTRY_SCHEMA)

    def describe(self, files: DataFrame) -> None:
        """Overwrite the manifest with entries for the given file listing."""
        self.replace(
            files.withColumnsRenamed(
                {"filepath": "url", "size_bytes": "content_length"}
            )
        )

    def location(self) -> str:
        """Return the URI of the current manifest file."""
        return self.read().inputFiles()[0]

    def write_unpublished(self, df: DataFrame) -> list[str]:
        entry = to_json(struct("url", struct("content_length").alias("meta")))
        entries = df.select(lit(1).alias("section"), entry.alias("text"))
        header_and_footer = self.spark.range(1, numPartitions=1).select(
            stack(lit(2), lit(0), lit(_OPENING), lit(2), lit(_CLOSING))
        )
        lines = (
            entries.union(header_and_footer)
            .repartition(1)
            .sortWithinPartitions("section")
        )
        needs_comma = (monotonically_increasing_id() > 1) & (col("section") == 1)
        folder = self._new_folder()
        lines.select(concat_ws("", when(needs_comma, ","), "text")).write.text(folder)
        return [folder]

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        lines = self.spark.read.text(list(folders)).where(
            ~col("value").isin(_OPENING, _CLOSING)
        )
        entry = from_json(
            ltrim("value", lit(",")), _ENTRY_JSON_SCHEMA, {"mode": "FAILFAST"}
        )
        return lines.select(entry.alias("entry")).select(
            "entry.url", "entry.meta.content_length"
        )
