"""Base class for streaming jobs, covering checkpointing, triggers and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardflow.storage.scratch import scratch_scope
from wardflow.storage.table import Progress

# State is never evicted and would outgrow executor memory, so use RocksDB to keep it on local disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``root`` and resumes from them."""

    output_mode = "append"

    def __init__(self, root: str):
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, progress: Progress) -> None:
        """Process one micro-batch. Spark may replay it, so every write must pass ``progress``."""

    def start(
        self, stream_df: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or if None, process available data and stop."""

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart at zero with a new checkpoint. Key progress by query ID so those
            # batches aren't mistaken for replays.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(batch_df, {f"batch_of_{query_id}": batch_id})

        writer = self.prepare(stream_df).writeStream.foreachBatch(process_batch)
        if interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{interval.total_seconds()} seconds"
            )
        with _use_default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=f"{self.root}/checkpoint",
            )


@contextmanager
def _use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session configs so a starting query can copy them."""
    missing = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
