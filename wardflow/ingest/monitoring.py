"""Ingest monitoring: pending files, simulated runs, schema drift and validation errors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    upper,
    when,
)

from wardflow.functions.clock import QUARTER_HOUR, floor_time, timestamp_ntz_lit
from wardflow.functions.paths import file_name, folder_date, strip_prefix
from wardflow.functions.strict_json import explode_fields
from wardflow.ingest.validate import LENIENT, is_valid, validate_lines
from wardflow.operators.calendar import explode_periods
from wardflow.schema import ACCEPTED_LATENCY, EVENT_FIELDS
from wardflow.storage.ledger import unrecorded
from wardflow.storage.scratch import materialize


def find_pending_files(
    stage: str,
    listing: DataFrame,
    ledger_entries: DataFrame,
    now: datetime,
    store_prefix: str,
) -> DataFrame:
    """Return a stage's unprocessed files, flagging those that exceed the accepted latency."""
    path = col("filepath")
    return unrecorded(listing, ledger_entries).select(
        lit(stage).alias("stage"),
        "filepath",
        strip_prefix(path, store_prefix).alias("object_key"),
        file_name(path).alias("filename"),
        "size_bytes",
        col("created_ts").alias("waiting_since"),
        (col("created_ts") < timestamp_ntz_lit(now - ACCEPTED_LATENCY)).alias(
            "overdue"
        ),
    )


def simulate_scheduled_runs(
    listing: DataFrame, lines: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return the file, byte and row counts and expected status of each scheduled convert run."""
    metric_columns = ("files", "size_bytes", "clean_rows", "quarantined_rows")
    lines_per_file = (
        validate_lines(lines)
        .groupBy("filepath")
        .agg(
            count_if(is_valid()).alias("clean_rows"),
            count_if(~is_valid()).alias("quarantined_rows"),
        )
    )
    next_run_ts = floor_time("created_ts", interval) + lit(interval)
    run_metrics = materialize(
        listing.join(lines_per_file, "filepath", "left")
        .withColumn("files", lit(1))
        .groupBy(next_run_ts.alias("run_ts"))
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    bounds = run_metrics.agg(
        F.min("run_ts").alias("first"), F.max("run_ts").alias("last")
    )
    runs = explode_periods(
        bounds, col("first"), col("last"), interval, "run_ts"
    ).select("run_ts")
    status = (
        when(col("files") == 0, "no_new_files")
        .when(col("clean_rows") > 0, "ok")
        .when(col("quarantined_rows") > 0, "no_valid_data")
        .otherwise("no_data")
    )
    return (
        runs.join(run_metrics, "run_ts", "left")
        .fillna(0, metric_columns)
        .withColumn("status", status)
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile top-level JSON fields and value types per source system, flagging declared fields."""
    return (
        explode_fields(lines, "payload", "source_system")
        .groupBy(upper("source_system").alias("source_system"), "field", "json_type")
        .agg(
            col("field").isin(*EVENT_FIELDS).alias("declared"),
            count("*").alias("line_count"),
            count_distinct("filepath").alias("file_count"),
        )
    )


def summarize_validation_errors(lines: DataFrame) -> DataFrame:
    """Count invalid and ``recoverable`` lines per landing date, source system and ``reason``.

    A line with several errors counts under each. It is recoverable if it passes the lenient rules.
    """
    invalid_lines = validate_lines(lines).where(~is_valid())
    line_errors = invalid_lines.select(
        "filepath", "payload", col("reasons").alias("faults")
    )
    return (
        validate_lines(line_errors, LENIENT)
        .withColumn("reason", explode("faults"))
        .groupBy(
            folder_date(col("filepath")).alias("landed_date"),
            upper("source_system").alias("source_system"),
            "reason",
        )
        .agg(
            count("*").alias("line_count"),
            count_if(is_valid()).alias("recoverable"),
            F.min("filepath").alias("first_file"),
        )
    )
