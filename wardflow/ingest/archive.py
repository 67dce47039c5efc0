"""Archive landed files after conversion. No other job archives them automatically."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, struct

from wardflow.functions.paths import day_partition_path, is_valid_file_name
from wardflow.storage import task_files
from wardflow.storage.filesystem import FileSystem, OwnFolder
from wardflow.storage.scratch import materialize

_COPY_SCHEMA = "filepath string, location string, target string, was_there boolean"


def archive_files(
    files: DataFrame, root: str, run_date: date, move_out_of: OwnFolder | None = None
) -> DataFrame:
    """Copy files (``filepath``, ``location`` URI, base ``name``) to ``root/processed/<run date>/``.

    Returns each ``filepath`` with its ``archive_path``, whether it is ``archived`` there under its
    original name, whether it was ``moved``, and the ``line_count`` of the verified copy. Nothing is
    overwritten: if several files share a name, only the first is archived. A file is skipped if its
    name is invalid or the archive already has different content under that name.

    Source files are left for the store's retention policy to expire, unless they are in
    ``move_out_of``, a folder created by this run. A source file is also kept if its name was
    already in use in the archive.
    """
    spark = files.sparkSession
    relative_path = f"processed/{day_partition_path(run_date)}/"
    filesystem = FileSystem(spark, root)
    filesystem.make_folder(f"{root}/{relative_path}")
    archive_folder = filesystem.resolved(f"{root}/{relative_path}")

    name = col("name")
    source_files = files.select("filepath", "location", name)
    first_file = F.min(struct("filepath", "location")).alias("first")
    deduplicated = (
        source_files.where(is_valid_file_name(name))
        .groupBy("name")
        .agg(first_file)
        .select("first.*", "name")
    )
    # Materialize targets before copying, so a retried task can't mistake its own copy for an
    # existing file. Materializing the copies ensures they all finish before any source is deleted.
    targets = materialize(
        _repartition_files(deduplicated).mapInArrow(
            partial(task_files.targets_in, archive_folder), _COPY_SCHEMA
        )
    )
    copy_results = _repartition_files(targets).mapInArrow(
        task_files.copy_files, f"{_COPY_SCHEMA}, line_count bigint"
    )
    archived = (
        materialize(copy_results)
        .dropna(subset="line_count")
        .withColumn("moved", lit(False))
    )
    if move_out_of is not None:
        path = move_out_of.path
        owned_folder_uri = task_files.as_uri(FileSystem(spark, path).resolved(path))
        in_owned_folder = col("location").startswith(f"{owned_folder_uri}/")
        archived = archived.withColumn("moved", in_owned_folder & ~col("was_there"))
        delete_sources = partial(task_files.delete_own_files, owned_folder_uri)
        deleted = archived.where("moved").mapInArrow(delete_sources, "location string")
        deleted.write.save(format="noop", mode="append")

    return source_files.join(archived, "filepath", "left").select(
        "filepath",
        concat(lit(relative_path), name).alias("archive_path"),
        isnotnull("line_count").alias("archived"),
        coalesce("moved", lit(False)).alias("moved"),
        "line_count",
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition across all cores, since each row is tiny but represents I/O on a whole file."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "filepath"
    )
