"""Working data in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there survives the loss of any executor, and goes when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardflow.storage.filesystem import FileSystem, OwnFolder
from wardflow.storage.sizes import is_small

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create an empty folder in the shared scratch space."""
    root = _get_scratch_root(spark)
    return FileSystem(spark, root).make_own_folder(root, f"wardflow-{label}")


def materialize(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, truncating their lineage.

    Unlike a checkpoint, the Parquet copy is compressed, supports column pruning, and gives Spark
    accurate size statistics for deciding whether it is safe to broadcast.
    """
    folder = create_scratch_folder(rows.sparkSession, "rows")
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return store(rows, folder, free_shuffles)


def store(rows: DataFrame, folder: OwnFolder, free_shuffles: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    With ``free_shuffles``, Spark deletes the query's shuffle files immediately instead of at the
    next garbage collection, so a job with several large steps only needs disk space for one.
    """
    spark = rows.sparkSession
    if (
        override_conf := free_shuffles
        and spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    ):
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(folder.path, mode="append")
    finally:
        if override_conf:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the input is so small that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit, to limit disk usage in long runs."""
    folders: list[OwnFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()
