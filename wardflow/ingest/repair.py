"""Repair issues found by reconciliation: duplicate loads, missing loads and missing landed lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.ingest.lake import Lake
from wardflow.ingest.load import with_lineage
from wardflow.ingest.validate import clean_lines
from wardflow.operators.joins import semi_join, anti_join
from wardflow.schema import EVENT_FIELDS, RAW_EVENT
from wardflow.sources.files import FileSource, TabulatedFiles
from wardflow.storage.ledger import filter_recorded_files, unrecorded
from wardflow.storage.scratch import materialize, scratch_scope

_DELIVERY_COLUMNS = [*EVENT_FIELDS, "source_filename"]
_MESSAGE_KEY = ["event_id", "recorded_ts"]
# Maximum number of copies of a row generated by exploding a single array.
_EXPLODE_CHUNK_SIZE = 4096


@scratch_scope()
def repair_raw(
    landing: FileSource, converted: TabulatedFiles, lake: Lake, run_ts: datetime
) -> None:
    """Repair the raw table so each row of a loaded file appears exactly as often as in that file.

    A converted file counts as loaded if the ledger or the raw table references it. Excess copies
    are removed, latest load first, and missing ones are appended at ``run_ts``. Clean lines are
    also appended if their landed file is recorded as converted but they reached neither a
    converted file nor the raw table.

    The raw table is updated atomically, before missing load ledger entries are added. The repair is
    idempotent. Loads that were removed on purpose look like missing loads and will be restored.
    """
    ledger, raw_df = lake.load_ledger, lake.raw.read()
    if ledger.unfinished():
        raise RuntimeError("finish the interrupted load before repairing the raw table")
    loaded_paths = ledger.entries().union(raw_df.select("source_filename").distinct())
    loaded_files = materialize(filter_recorded_files(converted.listing(), loaded_paths))

    expected_df = with_lineage(converted.read(loaded_files), run_ts)
    actual_df = semi_join(
        raw_df, loaded_files.select(col("filepath").alias("source_filename"))
    )
    corrections = materialize(_compute_corrections(expected_df, actual_df, run_ts))
    duplicates = corrections.where("replaces")
    missing_lines = _find_missing_lines(landing, lake, raw_df, converted.content)
    to_insert = materialize(
        _replicate_rows(corrections).unionByName(with_lineage(missing_lines, run_ts))
    )

    affected_folders = lake.raw.folders_holding(_in_load_days(duplicates))
    if affected_folders or not to_insert.isEmpty():
        to_delete = duplicates.select(RAW_EVENT.names)
        lake.raw.rewrite(
            affected_folders, lambda df: anti_join(df, to_delete).unionByName(to_insert)
        )
    ledger.add(unrecorded(loaded_files, ledger.entries()))


def _compute_corrections(
    expected_df: DataFrame, actual_df: DataFrame, run_ts: datetime
) -> DataFrame:
    """Return raw rows with the ``copies`` to write and whether each ``replaces`` stored copies."""
    counts = (
        actual_df.unionByName(
            expected_df.drop("ingestion_ts"), allowMissingColumns=True
        )
        .groupBy(RAW_EVENT.names)
        .count()
    )
    # Each (event, file) has one row per load, plus an expected-count row with null ingestion_ts.
    is_loaded = isnotnull("ingestion_ts")
    count = col("count")
    window = Window.partitionBy(_DELIVERY_COLUMNS)
    loaded_count = F.sum(when(is_loaded, count).otherwise(0))
    expected_count = F.max(when(~is_loaded, count)).over(window)
    remaining = (
        expected_count - loaded_count.over(window.orderBy("ingestion_ts")) + count
    )
    copies = greatest(
        when(is_loaded, remaining).otherwise(count - loaded_count.over(window)), lit(0)
    )
    needs_correction = when(is_loaded, col("copies") < count).otherwise(
        col("copies") > 0
    )
    return (
        counts.withColumns(
            {"copies": when(expected_count > 0, copies), "replaces": is_loaded}
        )
        .where(needs_correction)
        .withColumn("ingestion_ts", coalesce("ingestion_ts", timestamp_ntz_lit(run_ts)))
    )


def _find_missing_lines(
    landing: FileSource, lake: Lake, raw_df: DataFrame, converted: DataFrame
) -> DataFrame:
    lines = clean_lines(
        landing.read(
            filter_recorded_files(landing.listing(), lake.convert_ledger.entries())
        )
    )
    downstream_keys = (
        raw_df.select(_MESSAGE_KEY).union(converted.select(_MESSAGE_KEY)).distinct()
    )
    return anti_join(
        lines.select("filepath", *EVENT_FIELDS), materialize(downstream_keys)
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    chunk_start = col("first")
    copies = col("copies")
    return (
        df.where(copies > 0)
        .withColumn(
            "first", explode(sequence(lit(1), copies, lit(_EXPLODE_CHUNK_SIZE)))
        )
        .withColumn(
            "copy",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _EXPLODE_CHUNK_SIZE - 1, copies)
                )
            ),
        )
        .select(RAW_EVENT.names)
    )


def _in_load_days(df: DataFrame) -> Column:
    """Build a predicate matching raw rows whose ingestion date appears in ``df``."""
    ingestion_date = col("ingestion_ts").cast("date")
    return ingestion_date.isin(
        [value for (value,) in df.select(ingestion_date).distinct().collect()]
    )
