"""Aggregate staged events to attendance level.

When several events have the same type, the most recently recorded one is used, even if another has
a later event time. This allows backdated amendments to take effect.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from wardflow.functions.clock import minutes_between
from wardflow.operators.latest import get_latest_by_key, pivot_latest
from wardflow.operators.ordered import (
    last_non_null,
    row_number,
    materialize_ordered_groups,
)
from wardflow.schema import ARRIVAL, DEPARTURES, MILESTONES, REVIEW, TRIAGE

Milestones = Mapping[str, Sequence[str]]

RECORDING_ORDER = ("recorded_ts", "event_ts", "event_id")
ATTENDANCE_KEY = ("attendance_id", "source_system", "patient_key")
MILESTONE_TIMES = tuple(f"{name}_ts" for name in MILESTONES)


def get_latest_per_type(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the most recently recorded event per attendance and type, including ``extra_cols``."""
    keys = ["attendance_id", "event_type"]
    events = staged.dropna(subset=keys).select(
        *keys, "event_id", "event_ts", "recorded_ts", *extra_cols
    )
    return get_latest_by_key(events, keys, RECORDING_ORDER)


def milestone_times(
    staged: DataFrame, milestones: Milestones = MILESTONES
) -> DataFrame:
    """Return one row per attendance, with ``_ts`` and ``_recorded_ts`` columns per milestone."""
    events = staged.dropna(subset="attendance_id")
    latest_df = pivot_latest(
        events, ["attendance_id"], "event_type", milestones, ["recorded_ts", "event_ts"]
    )
    return latest_df.select("attendance_id", *flatten_milestones(milestones))


def flatten_milestones(milestones: Milestones) -> list[Column]:
    """Flatten each milestone's struct of ``event_ts`` and ``recorded_ts`` into separate columns."""
    return [
        col(name)[field].alias(f"{name}_{suffix}")
        for name in milestones
        for field, suffix in (("event_ts", "ts"), ("recorded_ts", "recorded_ts"))
    ]


def is_milestone(milestones: Milestones = MILESTONES) -> Column:
    """Return a predicate for events whose type maps to one of the milestones."""
    return col("event_type").isin(
        [
            event_type
            for event_types in milestones.values()
            for event_type in event_types
        ]
    )


def build_outcomes(staged: DataFrame, of_triage: Sequence[str] = ()) -> DataFrame:
    """Build one row per attendance with an arrival. Any of the three departure types ends it.

    ``of_triage`` lists extra columns of ``staged`` to take from the triage event.
    """
    milestones = {
        "arrival": [ARRIVAL],
        "triage": [TRIAGE],
        "review": [REVIEW],
        "departure": DEPARTURES,
    }
    latest_df = pivot_latest(
        staged.dropna(subset="attendance_id"),
        ["attendance_id"],
        "event_type",
        milestones,
        order=["recorded_ts", "event_ts"],
        also={
            "arrival": ["event_id", "source_system", "patient_key"],
            "triage": ["event_id", *of_triage] if of_triage else [],
            "departure": ["event_id", "event_type"],
        },
    )
    return latest_df.where(col("arrival.event_ts").isNotNull()).select(
        "attendance_id",
        "arrival.source_system",
        "arrival.patient_key",
        *(
            col(milestone)["event_ts"].alias(f"{milestone}_ts")
            for milestone in milestones
        ),
        col("departure.event_type").alias("outcome"),
        minutes_between("arrival.event_ts", "triage.event_ts").alias("triage_mins"),
        minutes_between("arrival.event_ts", "review.event_ts").alias("review_mins"),
        minutes_between("arrival.event_ts", "departure.event_ts").alias("stay_mins"),
        *(f"triage.{name}" for name in of_triage),
    )


def build_state_history(
    staged: DataFrame, milestones: Milestones = MILESTONES
) -> DataFrame:
    """Replay each attendance in recording order, returning its milestone times after each event."""
    events = staged.where(
        is_milestone(milestones) & col("attendance_id").isNotNull()
    ).select("attendance_id", "event_type", *RECORDING_ORDER)
    # Wrap in a struct so that a null event_ts resets the milestone instead of being skipped.
    forward_fills = {
        name: last_non_null(
            when(col("event_type").isin(*event_types), struct("event_ts"))
        )
        for name, event_types in milestones.items()
    }
    history = materialize_ordered_groups(
        events, ["attendance_id"], RECORDING_ORDER
    ).scan(step_no=row_number(), **forward_fills)
    return history.rows().select(
        "attendance_id",
        "step_no",
        "event_id",
        "event_type",
        "recorded_ts",
        *(col(name)["event_ts"].alias(f"{name}_ts") for name in milestones),
    )
