"""Site occupancy reports.

Both reports use a running total over arrivals and departures. Stays are never self-joined or
joined to the hours they cover, so busy sites and very long stays cause no row explosion.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from wardflow.functions.clock import HOUR, MICROSECOND, floor_time, timestamp_ntz_lit
from wardflow.operators.calendar import explode_periods
from wardflow.operators.ordered import running_sum, materialize_ordered_groups
from wardflow.storage.scratch import materialize

# Tie-break order for equal timestamps: apply departures, measure occupancy, then apply arrivals.
_LEAVES, _LOOKS, _ENTERS = range(3)


def compute_hourly_census(
    outcomes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute arrivals, departures and occupancy per site and hour in ``[start, end)``."""
    first_hour = floor_time(timestamp_ntz_lit(start), HOUR)
    hour = col("hour_start")
    movements = materialize(_aggregate_hourly_movements(outcomes))

    sites = movements.select("source_system").distinct()
    hour_spine = explode_periods(
        sites, first_hour, timestamp_ntz_lit(end - MICROSECOND), HOUR, "hour_start"
    )
    hourly_counts = (
        movements.where(hour < timestamp_ntz_lit(end))
        .join(hour_spine, ["source_system", "hour_start"], "full")
        .fillna(0)
    )
    # With one row per site and hour, each site is small enough for a single window partition.
    net_change = col("arrivals") - col("departures")
    opening_occupancy = (
        F.sum(net_change).over(Window.partitionBy("source_system").orderBy(hour))
        - net_change
    )
    return hourly_counts.select(
        "source_system",
        "hour_start",
        "arrivals",
        "departures",
        (opening_occupancy + col("rise_at_start")).alias("present_at_start"),
        (opening_occupancy + greatest("rise_at_start", "greatest_rise")).alias(
            "peak_present"
        ),
    ).where(hour >= first_hour)


def _aggregate_hourly_movements(outcomes: DataFrame) -> DataFrame:
    """Aggregate arrivals, departures and initial and peak occupancy change per site and hour.

    Hours with no arrivals or departures are omitted.
    """
    stays = outcomes.dropna(subset="source_system").where(
        col("departure_ts") > col("arrival_ts")
    )
    counts_by_ts = (
        stays.unpivot("source_system", ["arrival_ts", "departure_ts"], "movement", "at")
        .groupBy("source_system", "at")
        .agg(
            count_if(col("movement") == "arrival_ts").alias("arrivals"),
            count_if(col("movement") == "departure_ts").alias("departures"),
        )
        .withColumn("hour_start", floor_time("at", HOUR))
    )
    running_totals = materialize_ordered_groups(
        counts_by_ts, ["source_system", "hour_start"], ["at"]
    ).scan(rise=running_sum(col("arrivals") - col("departures")))
    return (
        running_totals.rows()
        .groupBy("source_system", "hour_start")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("departures").alias("departures"),
            F.max(when(col("at") == col("hour_start"), col("rise"))).alias(
                "rise_at_start"
            ),
            F.max("rise").alias("greatest_rise"),
        )
    )


def compute_crowding(outcomes: DataFrame) -> DataFrame:
    """Count the patients ``already_present`` and ``awaiting_review`` at each arrival."""
    arrival_ts = col("arrival_ts")
    departure_ts = col("departure_ts")
    wait_end_ts = least("review_ts", "departure_ts")
    has_stay = departure_ts > arrival_ts
    has_wait = has_stay & (wait_end_ts > arrival_ts)
    points = array(
        _build_timeline_point(arrival_ts, _LOOKS, present=0, waiting=0),
        when(
            has_stay,
            _build_timeline_point(
                arrival_ts, _ENTERS, present=1, waiting=has_wait.cast("int")
            ),
        ),
        when(
            has_wait, _build_timeline_point(wait_end_ts, _LEAVES, present=0, waiting=-1)
        ),
        when(
            has_stay,
            _build_timeline_point(departure_ts, _LEAVES, present=-1, waiting=0),
        ),
    )
    is_measurement = col("turn") == _LOOKS
    attendance_cols = ["attendance_id", "review_mins"]
    timeline = (
        outcomes.dropna(subset="source_system")
        .select("source_system", *attendance_cols, inline(points))
        .dropna(subset="turn")
        .withColumns(
            {name: when(is_measurement, col(name)) for name in attendance_cols}
        )
    )
    running_totals = materialize_ordered_groups(
        timeline, ["source_system"], ["at", "turn"]
    ).scan(
        already_present=running_sum(col("present")),
        awaiting_review=running_sum(col("waiting")),
    )
    measurements = (
        running_totals.where(is_measurement)
        .rows()
        .withColumnRenamed("at", "arrival_ts")
    )
    return measurements.select(
        "attendance_id",
        "source_system",
        "arrival_ts",
        "review_mins",
        "already_present",
        "awaiting_review",
    )


def _build_timeline_point(
    ts: Column, tie_breaker: int, present: int, waiting: int | Column
) -> Column:
    """Build a struct of a timestamp, its tie-breaker and the delta for each running total."""
    return struct(
        ts.alias("at"),
        lit(tie_breaker).alias("turn"),
        lit(present).alias("present"),
        lit(waiting).alias("waiting"),
    )
