"""Row count reconciliation between ingestion stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardflow.ingest.validate import is_valid, validate_lines
from wardflow.operators.joins import materialized_lookup_join
from wardflow.operators.tally import count_for_keys
from wardflow.sources.files import FileSource
from wardflow.storage.ledger import filter_recorded_files


def reconcile_loads(
    files: DataFrame, ledger_entries: DataFrame, converted: DataFrame, raw: DataFrame
) -> DataFrame:
    """Compare each converted file's row count with the raw table and assign a load status."""
    counts = count_for_keys(
        files.select("filepath"),
        in_ledger=ledger_entries,
        file_rows=converted.select("filepath"),
        raw_rows=raw.select("source_filename"),
    ).withColumn("in_ledger", col("in_ledger") > 0)
    loaded = col("raw_rows")
    expected = col("file_rows")
    status = (
        when(~col("in_ledger"), when(loaded == 0, "pending").otherwise("unrecorded"))
        .when(loaded < expected, "short")
        .when(loaded > expected, "excess")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


def reconcile_landed_events(
    landing: FileSource, ledger_entries: DataFrame, converted: DataFrame, raw: DataFrame
) -> DataFrame:
    """Per file recorded as converted, its invalid, loaded, only converted and lost lines."""
    join_keys = ["event_id", "recorded_ts"]
    files = filter_recorded_files(landing.listing(), ledger_entries)
    lines = validate_lines(landing.read(files))
    grouped_lines = lines.groupBy("filepath", is_valid().alias("clean"), *join_keys)
    load_status = (
        raw.select(*join_keys, lit(True).alias("loaded"))
        .unionByName(converted.select(*join_keys, lit(False).alias("loaded")))
        .groupBy(*join_keys)
        .agg(F.max("loaded").alias("loaded"))
    )
    is_valid_line = col("clean")
    is_loaded = col("loaded")
    status_conditions = {
        "invalid_lines": ~is_valid_line,
        "loaded_lines": is_valid_line & is_loaded,
        "converted_lines": is_valid_line & ~is_loaded,
        "lost_lines": is_valid_line & is_loaded.isNull(),
    }
    counts = (
        materialized_lookup_join(grouped_lines.count(), load_status, join_keys)
        .groupBy("filepath")
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in status_conditions.items()
            )
        )
    )
    return files.select("filepath").join(counts, "filepath", "left").fillna(0)
