"""Row-level diagnostics for investigating failed checks and logged errors."""

from collections.abc import Mapping
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    upper,
    when,
)

from wardflow.functions.clock import minutes_between
from wardflow.functions.keys import is_blank, is_null_placeholder
from wardflow.operators.joins import (
    semi_join,
    lookup_join,
    null_safe_join,
    materialized_lookup_join,
)
from wardflow.operators.skew import measure_grouping
from wardflow.operators.tally import count_by_key
from wardflow.plans.attendances import ATTENDANCE_KEY
from wardflow.plans.staging import stage
from wardflow.quality.checks import has_unknown_type, recorded_in_future
from wardflow.schema import ARRIVAL, DECLARED_WIDTHS
from wardflow.storage.scratch import materialize_if_needed


def missing_attendance_ids(raw: DataFrame) -> DataFrame:
    """Return raw rows whose attendance id is null, blank or a placeholder, with the ``reason``."""
    attendance_id = col("attendance_id")
    reason = (
        when(attendance_id.isNull(), "null")
        .when(is_blank(attendance_id), "blank")
        .when(is_null_placeholder(attendance_id), "stand_in")
    )
    return raw.withColumn("reason", reason).dropna(subset="reason")


def orphan_events(staged: DataFrame, unloaded: DataFrame) -> DataFrame:
    """Return events whose attendance has no arrival, flagging if one is pending in ``unloaded``."""
    events = staged.dropna(subset="attendance_id").drop("patient_name")
    arrival_counts = count_by_key(
        "attendance_id",
        arrived=events.where(col("event_type") == ARRIVAL).select("attendance_id"),
        pending=unloaded.where(upper("event_type") == ARRIVAL).select("attendance_id"),
    )
    return (
        lookup_join(events, arrival_counts, measure_grouping(events, ["attendance_id"]))
        .fillna(0, ["arrived", "pending"])
        .where(col("arrived") == 0)
        .select(*events.columns, (col("pending") > 0).alias("arrival_pending"))
    )


def find_future_events(raw: DataFrame, now: datetime) -> DataFrame:
    """Find staged events recorded after ``now`` and count the valid recording times superseded."""
    # A future-dated version always supersedes the rest, so only future-dated rows need staging.
    future_events = materialize_if_needed(stage(raw.where(recorded_in_future(now))))
    superseded_counts = (
        semi_join(raw.where(~recorded_in_future(now)), future_events.select("event_id"))
        .groupBy("event_id")
        .agg(count_distinct("recorded_ts").alias("outranked_versions"))
    )
    return null_safe_join(
        future_events, superseded_counts, ["event_id"], "left"
    ).fillna(0, "outranked_versions")


def find_missing_patient_versions(
    dimension: DataFrame, event_fact: DataFrame, attendance_fact: DataFrame
) -> DataFrame:
    """Return fact rows with no matching patient version, with the lookup time and ``reason``."""

    def select_unmatched(
        fact: DataFrame, model: str, event_id: Column, time_column: str
    ) -> DataFrame:
        return fact.where(isnull("patient_sk")).select(
            lit(model).alias("model"),
            event_id.cast("string").alias("event_id"),
            *ATTENDANCE_KEY,
            col(time_column).alias("lookup_ts"),
        )

    unmatched = select_unmatched(
        event_fact, "fact_events", col("event_id"), "event_ts"
    ).unionByName(
        select_unmatched(attendance_fact, "fact_attendances", lit(None), "arrival_ts")
    )
    first_version_times = dimension.groupBy("patient_key").agg(
        F.min("from_dttm").alias("first_version_ts")
    )
    reason = (
        when(isnull("patient_key"), "no_patient")
        .when(isnull("lookup_ts"), "no_time")
        .when(col("first_version_ts") <= col("lookup_ts"), "gap")
        .otherwise("before_first_version")
        .alias("reason")
    )
    return materialized_lookup_join(
        unmatched, first_version_times, ["patient_key"]
    ).select(*unmatched.columns, reason)


def find_out_of_order_steps(outcomes: DataFrame) -> DataFrame:
    """Return each attendance ``step`` timestamped earlier than a step it ``should_follow``."""
    step_pairs = [
        struct(
            lit(later).alias("step"),
            col(f"{later}_ts").alias("step_ts"),
            lit(earlier).alias("should_follow"),
            col(f"{earlier}_ts").alias("should_follow_ts"),
        )
        for earlier, later in combinations(
            ("arrival", "triage", "review", "departure"), 2
        )
    ]
    return (
        outcomes.select("attendance_id", "source_system", inline(array(step_pairs)))
        .where(col("step_ts") < col("should_follow_ts"))
        .withColumn("early_by_mins", minutes_between("step_ts", "should_follow_ts"))
    )


def find_unknown_event_types(staged: DataFrame) -> DataFrame:
    """Summarise event types outside the allowed set, by sender."""
    return (
        staged.where(has_unknown_type())
        .groupBy("source_system", "event_type")
        .agg(
            count("*").alias("event_count"),
            count_distinct("attendance_id").alias("attendances"),
            F.min("recorded_ts").alias("first_recorded_ts"),
            F.max("recorded_ts").alias("last_recorded_ts"),
        )
    )


def find_oversized_values(
    converted: DataFrame, widths: Mapping[str, int] = DECLARED_WIDTHS
) -> DataFrame:
    """Find columns in each converted file with values exceeding their width in UTF-8 bytes."""
    column_metrics = [
        struct(
            lit(name).alias("column_name"),
            count_if(octet_length(name) > width).alias("bad_rows"),
            F.max(octet_length(name)).cast("long").alias("max_bytes"),
        )
        for name, width in widths.items()
    ]
    return (
        converted.groupBy("filepath")
        .agg(array(column_metrics).alias("measures"), count("*").alias("file_rows"))
        .select("filepath", inline("measures"), "file_rows")
        .where(col("bad_rows") > 0)
    )


def find_attendance_key_conflicts(staged: DataFrame) -> DataFrame:
    """Find systems and patients that share an attendance id, causing its fact rows to fan out."""
    key_stats = materialize_if_needed(
        staged.dropna(subset="attendance_id")
        .groupBy(*ATTENDANCE_KEY)
        .agg(
            count("*").alias("event_count"),
            F.max("recorded_ts").alias("last_recorded_ts"),
        )
    )
    system_conflict = _has_multiple_values("source_system")
    patient_conflict = _has_multiple_values("patient_key")
    conflict_type = (
        when(system_conflict & patient_conflict, "both")
        .when(system_conflict, "system")
        .when(patient_conflict, "patient")
    )
    classified = key_stats.groupBy("attendance_id").agg(conflict_type.alias("conflict"))
    conflicts = materialize_if_needed(classified.dropna(subset="conflict"))
    return key_stats.join(conflicts, "attendance_id").select(
        *ATTENDANCE_KEY, "conflict", "event_count", "last_recorded_ts"
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value, counting null as a value."""
    return F.min(struct(column)) != F.max(struct(column))
