"""Event and attendance fact tables. Inputs are read repeatedly, so must be cheap to re-read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from wardflow.functions.clock import minutes_between
from wardflow.operators.latest import distinct_with_max
from wardflow.operators.skew import Grouping, measure_grouping
from wardflow.plans.attendances import ATTENDANCE_KEY
from wardflow.plans.patients import (
    measure_patient_grouping,
    patient_dimension,
    with_patient_version,
)
from wardflow.plans.staging import stage
from wardflow.schema import MILESTONES
from wardflow.storage.scratch import materialize_if_needed

# Staged columns required by the attendance rollup.
ROLLUP_COLUMNS = (*ATTENDANCE_KEY, "event_type", "event_ts", "recorded_ts")

_AFTER_ARRIVAL = ("review", "triage", "discharge")


def event_fact(
    staged: DataFrame, dimension: DataFrame, patients: Grouping | None = None
) -> DataFrame:
    """Return staged events with the surrogate key of the patient version valid at event time."""
    events = staged.drop("patient_name")
    return with_patient_version(events, dimension, "event_ts", patients=patients)


def attendance_rollup(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Roll staged events up into attendance fact rows, without the patient version.

    An attendance with multiple systems or patients gets a row for each, with the same milestones.
    """
    timestamps = when(isnotnull("attendance_id"), struct("recorded_ts", "event_ts"))
    event_type = col("event_type")
    latest = distinct_with_max(
        staged,
        measure_grouping(staged, [*within, "attendance_id"]),
        ["source_system", "patient_key"],
        {
            name: when(event_type.isin(*types), timestamps)
            for name, types in MILESTONES.items()
        },
    )
    return latest.select(
        *within,
        "attendance_id",
        "source_system",
        *(
            col(name)["event_ts"].alias(f"{name}_ts")
            for name in ("arrival", *_AFTER_ARRIVAL)
        ),
        *(
            minutes_between("arrival.event_ts", f"{name}.event_ts").alias(
                f"arrival_to_{name}_mins"
            )
            for name in _AFTER_ARRIVAL
        ),
        "patient_key",
    )


def attendance_fact(
    staged: DataFrame,
    dimension: DataFrame,
    within: Sequence[str] = (),
    patients: Grouping | None = None,
) -> DataFrame:
    """Build the attendance fact: milestones, minutes from arrival and patient version at arrival.

    The fact is built separately for each group of the ``within`` columns, required in both inputs.
    """
    rollup = attendance_rollup(staged, within)
    # The rollup is only read a second time to detect or split skewed patient keys.
    if patients is None or patients.heavy_hashes:
        rollup = materialize_if_needed(rollup)
    return with_patient_version(
        rollup, dimension, "arrival_ts", within=within, patients=patients
    )


def build_attendance_fact_from_raw(raw: DataFrame) -> DataFrame:
    """Build the attendance fact from raw events without publishing intermediate models."""
    staged = materialize_if_needed(stage(raw))
    patient_grouping = measure_patient_grouping(staged)
    dimension = materialize_if_needed(
        patient_dimension(staged, patients=patient_grouping)
    )
    return attendance_fact(staged, dimension, patients=patient_grouping)
