"""Restore JSON-lines files from a table of landed lines."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    concat_ws,
    left,
    length,
    lit,
    md5,
    nullif,
    when,
)

from wardflow.functions.paths import (
    DAY_PARTITION_COLUMNS,
    extract_day_partition,
    day_partition_values,
    file_name,
    folder_date,
    is_valid_file_name,
)
from wardflow.storage import task_files
from wardflow.storage.filesystem import FileSystem


def restore_day_folders(lines: DataFrame, folder: str) -> None:
    """Write lines unchanged to their original day partitions, compacted into a few large files."""
    with_partition_cols = lines.withColumns(
        day_partition_values(folder_date(col("filepath")))
    )
    with_partition_cols.select("payload", *DAY_PARTITION_COLUMNS).write.partitionBy(
        *DAY_PARTITION_COLUMNS
    ).text(folder, lineSep="\n")


def restore_files(files: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Write one file per row of ``files``, with its lines in order, into an existing ``folder``.

    Returns ``files`` with ``name`` and ``location`` columns added.
    """
    resolved_folder = FileSystem(files.sparkSession, folder).resolved(folder)
    target_files = files.withColumn("location", restored_uri(resolved_folder))
    # Each file's metadata row has a null line number, so it sorts before the file's lines.
    content = target_files.select("filepath", "location").unionByName(
        lines, allowMissingColumns=True
    )
    sorted_content = content.repartition("filepath").sortWithinPartitions(
        "filepath", "line_no"
    )
    written = sorted_content.mapInArrow(task_files.write_lines, "location string")
    written.write.save(format="noop", mode="append")
    return target_files.withColumn("name", file_name(col("filepath")))


def restored_uri(folder: str) -> Column:
    """Build the target URI in ``folder`` for a ``filepath``, keeping its day partition and name.

    Other parent folders are collapsed into one hash, and invalid file names are hashed too. This
    prevents path traversal outside ``folder``.
    """

    @arrow_udf("string")
    def as_uris(paths: pa.Array) -> pa.Array:
        return pa.array(map(task_files.as_uri, paths.to_pylist()), pa.string())

    path = col("filepath")
    name = file_name(path)
    parent_hash = md5(left(path, length(path) - length(name)))
    day_partition = nullif(btrim(extract_day_partition(path), lit("/")), lit(""))
    safe_name = when(is_valid_file_name(name), name).otherwise(md5(name))
    return as_uris(concat_ws("/", lit(folder), day_partition, parent_hash, safe_name))
