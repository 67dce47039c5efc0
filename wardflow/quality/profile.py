"""Raw table profiling: completeness, redeliveries and hot keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    upper,
    when,
)

from wardflow.functions.keys import is_blank, is_null_placeholder
from wardflow.operators.joins import semi_join
from wardflow.plans.staging import STAGED_COLUMNS, standardise
from wardflow.schema import EVENT_FIELDS, TIME_FIELDS
from wardflow.storage.scratch import materialize

# Pre-merge sketches in this many groups, so no single task merges one from every partition.
_SKETCH_GROUPS = 256


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return row, null, empty and distinct counts and max byte length per sender and field."""
    null_string = lit(None).cast("string")
    null_timestamp = lit(None).cast("timestamp_ntz")
    field_structs = [
        struct(
            lit(name).alias("column_name"),
            (null_string if name in TIME_FIELDS else col(name)).alias("text"),
            (col(name) if name in TIME_FIELDS else null_timestamp).alias("time"),
        )
        for name in EVENT_FIELDS
    ]
    unpivoted = raw.select(
        upper("source_system").alias("source_system"), inline(array(field_structs))
    )
    text, row_count = col("text"), col("count")
    is_null = text.isNull() & isnull("time")
    is_empty = is_blank(text) | is_null_placeholder(text)
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("source_system", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count).otherwise(0)).alias("null_rows"),
            F.sum(when(is_empty, row_count).otherwise(0)).alias("empty_rows"),
            count_if(~is_null).alias("distinct_values"),
            F.max(octet_length(text)).cast("long").alias("max_bytes"),
        )
    )


def find_redeliveries(raw: DataFrame) -> DataFrame:
    """Return events loaded more than once, with their file and version counts.

    ``moved`` flags events whose attendance or patient was corrected. ``ambiguous`` flags events
    with multiple versions at their latest recording time.
    """
    deliveries = standardise(raw.dropna(subset="event_id"), "source_filename")
    delivery_counts = deliveries.groupBy("event_id").agg(
        count("*").alias("deliveries"), count_distinct("source_filename").alias("files")
    )
    # Most events are delivered once; only redelivered events need their versions compared.
    redelivered = materialize(delivery_counts.where(col("deliveries") > 1))
    redelivered_rows = semi_join(deliveries, redelivered.select("event_id"))
    versions = redelivered_rows.select(*STAGED_COLUMNS).distinct()
    parent_keys = struct("attendance_id", "patient_key")
    per_recorded_ts = versions.groupBy("event_id", "recorded_ts").agg(
        count("*").alias("versions"),
        F.min(parent_keys).alias("least"),
        F.max(parent_keys).alias("greatest"),
    )
    per_event = per_recorded_ts.groupBy("event_id").agg(
        F.sum("versions").alias("versions"),
        (F.min("least") != F.max("greatest")).alias("moved"),
        (F.max(struct("recorded_ts", "versions"))["versions"] > 1).alias("ambiguous"),
    )
    return redelivered.join(per_event, "event_id")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find string column values that occur in at least ``min_share`` of all rows, in one scan.

    Values below half that share are never returned. Each partition builds a frequent-items sketch
    with an error under a tenth of ``min_share``; only the sketches are shuffled.
    """
    top_k = ceil(2 / min_share)
    max_items_tracked = ceil(50 / min_share)

    def build_sketch_exprs(phase: str, size: int) -> list[Column]:
        function_name = f"approx_top_k_{phase}"
        return [
            call_function(function_name, col(name), lit(size)).alias(name)
            for name in columns
        ]

    top_values = (
        df.select(*columns, (spark_partition_id() % _SKETCH_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            count("*").alias("_rows"),
            *build_sketch_exprs("accumulate", max_items_tracked),
        )
        # Without a grouping key, Spark would fail on the sketch of an empty partition.
        .groupBy(lit("all"))
        .agg(
            F.sum("_rows").alias("_rows"),
            *build_sketch_exprs("combine", max_items_tracked),
        )
        .select("_rows", *build_sketch_exprs("estimate", top_k))
    )
    return (
        top_values.unpivot("_rows", list(columns), "column_name", "top")
        .select(
            "_rows", "column_name", inline("top").alias("key_value", "estimated_rows")
        )
        .dropna(subset="key_value")
        .where(col("estimated_rows") >= 0.75 * min_share * col("_rows"))
        .drop("_rows")
    )
