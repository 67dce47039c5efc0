"""Patient reports: reattendances, frequent attenders and distinct counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from wardflow.functions.clock import WEEK, week_start
from wardflow.operators.joins import semi_join
from wardflow.operators.ordered import preceding_max, lag, materialize_ordered_groups
from wardflow.plans import attendances
from wardflow.plans.patients import get_current_names
from wardflow.schema import UNIDENTIFIED_PATIENT
from wardflow.storage.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error under 1%.
_SKETCH_BITS = 14
_SKETCHED_IDS = {"patients": "patient_key", "attendances": "attendance_id"}


def link_attendances(outcomes: DataFrame, return_window: timedelta = WEEK) -> DataFrame:
    """Link each attendance to the patient's previous one and classify it in ``kind``."""
    visits = _filter_identified_patients(outcomes).select(
        "attendance_id", "patient_key", "arrival_ts", "departure_ts"
    )
    linked = materialize_ordered_groups(
        visits, ["patient_key"], ["arrival_ts", "attendance_id"]
    ).scan(
        previous_attendance_id=lag("attendance_id"),
        last_departure_ts=preceding_max("departure_ts"),
    )
    arrival_ts = col("arrival_ts")
    last_departure_ts = col("last_departure_ts")
    kind = (
        when(isnull("previous_attendance_id"), "first")
        .when(last_departure_ts.isNull(), "unknown")
        .when(arrival_ts < last_departure_ts, "overlap")
        .when(arrival_ts <= last_departure_ts + lit(return_window), "return")
        .otherwise("later")
    )
    return linked.rows().drop("departure_ts").withColumn("kind", kind)


def find_most_frequent_patients(staged: DataFrame, top_n: int) -> DataFrame:
    """Return each site's ``top_n`` patients by attendance count, with their current names."""
    visits = _filter_identified_patients(attendances.build_outcomes(staged)).dropna(
        subset="source_system"
    )
    counts = visits.groupBy("source_system", "patient_key").agg(
        count("*").alias("attendances"), F.max("arrival_ts").alias("last_arrival_ts")
    )
    # Spark applies this limit in every task before the shuffle, so no task ranks a whole site.
    rank_window = Window.partitionBy("source_system").orderBy(
        desc("attendances"), "patient_key"
    )
    ranked = counts.withColumn("place", row_number().over(rank_window))
    top_patients = materialize(ranked.where(col("place") <= top_n))
    names = get_current_names(semi_join(staged, top_patients.select("patient_key")))
    return top_patients.join(names, "patient_key", "left").select(
        "source_system",
        col("place").cast("long"),
        "patient_key",
        "patient_name",
        "attendances",
        "last_arrival_ts",
    )


def build_daily_id_sketches(staged: DataFrame) -> DataFrame:
    """Build event counts and HyperLogLog sketches of distinct IDs per site and day."""
    # Hash the IDs first because the sketch ignores empty strings, which are valid IDs.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS).alias(
            name
        )
        for name, column in _SKETCHED_IDS.items()
    ]
    return (
        staged.dropna(subset=["source_system", "event_ts"])
        .groupBy("source_system", col("event_ts").cast("date").alias("day"))
        .agg(count("*").alias("event_count"), *sketches)
    )


def estimate_distinct_ids_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each site's distinct IDs by day, week and overall."""
    period_starts = {"week": week_start("day"), "all": lit(None).cast("date")}
    summary_cols = ["source_system", "event_count", *_SKETCHED_IDS]
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(summary_cols, ["day", *period_starts], "period", "period_start")
        .groupBy("source_system", "period", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCHED_IDS
            ),
        )
    )


def _filter_identified_patients(df: DataFrame) -> DataFrame:
    """Drop rows whose ``patient_key`` is null or the unidentified-patient placeholder."""
    return df.where(col("patient_key") != UNIDENTIFIED_PATIENT)
