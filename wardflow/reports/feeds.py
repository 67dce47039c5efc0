"""Feed monitoring reports: recording lag, load latency, restatements, freshness and gaps."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    try_divide,
    upper,
    when,
)

from wardflow.functions.clock import minutes_between, period_number, timestamp_ntz_lit
from wardflow.operators.ordered import preceding_max, materialize_ordered_groups
from wardflow.operators.percentiles import build_histogram, percentile
from wardflow.schema import ACCEPTED_LATENCY, TARGET_LATENCY


def compute_recording_lags(staged: DataFrame) -> DataFrame:
    """Compute recording lag in minutes and out-of-order counts per source system and event type.

    An event is out of order if a later event of the same attendance was recorded before it.
    """
    group_cols = ["source_system", "event_type"]
    ts_cols = ["recorded_ts", "event_ts"]
    timestamped = staged.dropna(subset=ts_cols).select(
        *group_cols, "attendance_id", *ts_cols
    )
    ordered = materialize_ordered_groups(timestamped, ["attendance_id"], ts_cols).scan(
        latest_known_ts=preceding_max("event_ts")
    )
    events = ordered.rows().withColumn(
        "lag", minutes_between("event_ts", "recorded_ts")
    )
    is_out_of_order = isnotnull("attendance_id") & (
        col("latest_known_ts") > col("event_ts")
    )
    return (
        build_histogram(
            events, group_cols, "lag", count_if(is_out_of_order).alias("overtaken")
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("event_count"),
            F.sum("overtaken").alias("out_of_order"),
            percentile("lag", 50).alias("median_lag_mins"),
            percentile("lag", 95).alias("p95_lag_mins"),
            F.max("lag").alias("max_lag_mins"),
        )
    )


def compute_daily_load_latency(raw: DataFrame) -> DataFrame:
    """Count messages per load date, bucketed by latency from recording to first load."""
    key_cols = ["event_id", "recorded_ts"]
    loads = (
        raw.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.min("ingestion_ts").alias("load_ts"))
    )
    latency = col("load_ts") - col("recorded_ts")
    bucket = (
        when(latency < lit(timedelta(0)), "negative")
        .when(latency <= lit(TARGET_LATENCY), "within_15")
        .when(latency <= lit(ACCEPTED_LATENCY), "within_30")
        .otherwise("late")
    )
    buckets = ("negative", "within_15", "within_30", "late")
    counts = loads.groupBy(col("load_ts").cast("date").alias("load_date")).agg(
        count("*").alias("messages"),
        *(count_if(bucket == name).alias(name) for name in buckets)
    )
    on_time = col("within_15") + col("within_30")
    return counts.withColumn(
        "on_time_share", try_divide(on_time, on_time + col("late"))
    )


def compute_restatements(
    versions: DataFrame, grace_period: timedelta = ACCEPTED_LATENCY
) -> DataFrame:
    """Compare first-reported and current event counts per source system, date and event type.

    ``versions`` is the output of ``build_staged_history``. A day is first reported
    ``grace_period`` after it ends. After that, late-arriving events increase its count, and
    corrections move events between groups.
    """
    event_date = col("event_ts").cast("date")
    reported_at = event_date.cast("timestamp_ntz") + lit(
        timedelta(days=1) + grace_period
    )
    is_current = isnull("known_to")
    was_reported = (col("known_from") <= reported_at) & (
        is_current | (col("known_to") > reported_at)
    )
    return (
        versions.where(event_date.isNotNull() & (was_reported | is_current))
        .groupBy("source_system", event_date.alias("event_date"), "event_type")
        .agg(
            count_if(was_reported).alias("first_reported"),
            count_if(is_current).alias("known_now"),
        )
        .withColumn("restated_by", col("known_now") - col("first_reported"))
    )


def compute_freshness(raw: DataFrame, now: datetime) -> DataFrame:
    """Return each source system's latest recording time, load time and freshness as of ``now``.

    ``status`` is 'fresh' if the last load is within the target latency, 'slow' if it is within
    the accepted latency, and 'stale' otherwise.
    """
    now_ts = timestamp_ntz_lit(now)
    recorded_ts = col("recorded_ts")
    latest_by_source = (
        raw.where(col("ingestion_ts") <= now_ts)
        .groupBy(upper("source_system").alias("source_system"))
        .agg(
            F.max(when(recorded_ts <= now_ts, recorded_ts)).alias("last_recorded_ts"),
            F.max("ingestion_ts").alias("last_loaded_ts"),
        )
    )
    age = now_ts - col("last_loaded_ts")
    status = (
        when(age <= lit(TARGET_LATENCY), "fresh")
        .when(age <= lit(ACCEPTED_LATENCY), "slow")
        .otherwise("stale")
    )
    mins_since_load = minutes_between("last_loaded_ts", now_ts)
    return latest_by_source.withColumns(
        {"mins_since_load": mins_since_load, "status": status}
    )


def find_feed_gaps(
    raw: DataFrame, now: datetime, gap_threshold: timedelta
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between each source system's recording times."""
    events = raw.dropna(subset="source_system").where(
        col("recorded_ts") <= timestamp_ntz_lit(now)
    )
    # A qualifying gap can't fit inside a threshold-sized bucket, so only its min and max matter.
    buckets = events.groupBy(
        upper("source_system").alias("source_system"),
        period_number("recorded_ts", gap_threshold),
    ).agg(F.min("recorded_ts").alias("first"), F.max("recorded_ts").alias("last"))
    previous_ts = lag("last").over(Window.partitionBy("source_system").orderBy("first"))
    gaps = buckets.select(
        "source_system",
        previous_ts.alias("silent_from"),
        col("first").alias("silent_to"),
    )
    long_gaps = gaps.where(col("silent_to") - col("silent_from") > lit(gap_threshold))
    return long_gaps.withColumn(
        "silent_mins", minutes_between("silent_from", "silent_to")
    )
