"""Lineage-based audits: point-in-time state, change feeds and the provenance of values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from wardflow.functions.clock import minutes_between, timestamp_ntz_lit
from wardflow.operators.diff import change_feed
from wardflow.operators.joins import semi_join
from wardflow.operators.ordered import (
    lead,
    preceding_max,
    row_number,
    materialize_ordered_groups,
)
from wardflow.plans.attendances import ATTENDANCE_KEY, is_milestone, get_latest_per_type
from wardflow.plans.facts import attendance_fact
from wardflow.plans.patients import patient_dimension
from wardflow.plans.staging import (
    STAGED_COLUMNS,
    VERSION_ORDER,
    get_latest_versions,
    standardise,
)
from wardflow.storage.scratch import materialize, materialize_if_needed


def get_attendances_as_of(raw: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Rebuild the attendance fact as of each timestamp, using only the rows loaded by then."""
    if not as_of_times:
        raise ValueError("give at least one moment")
    cutoffs = [timestamp_ntz_lit(ts) for ts in dict.fromkeys(as_of_times)]
    latest_per_state = materialize_if_needed(
        _select_latest_per_state(
            raw, [col("ingestion_ts") <= cutoff for cutoff in cutoffs]
        )
    )
    staged = _unpivot_staged_versions(latest_per_state)
    facts = _build_facts_by_state(staged, staged)
    return facts.select(array(*cutoffs)[col("state")].alias("known_at"), "*").drop(
        "state"
    )


def get_attendance_changes(raw: DataFrame, since: datetime) -> DataFrame:
    """Return the attendance rows inserted, updated or deleted by loads at or after ``since``.

    Only attendances of patients with a changed event are rolled up and compared.
    """
    loaded_before = col("ingestion_ts") < timestamp_ntz_lit(since)
    latest_per_state = materialize(
        _select_latest_per_state(raw, [loaded_before, lit(True)])
    )
    staged = _unpivot_staged_versions(latest_per_state)
    changed_events = _unpivot_staged_versions(
        latest_per_state.where(~get("winners", 0).eqNullSafe(get("winners", 1)))
    )
    affected_attendances = semi_join(
        staged, changed_events.select("patient_key")
    ).select("attendance_id")
    attendance_events = materialize(semi_join(staged, affected_attendances))
    patient_events = materialize_if_needed(
        semi_join(staged, attendance_events.select("patient_key"))
    )
    facts = materialize(_build_facts_by_state(attendance_events, patient_events))
    before, after = (
        facts.where(col("state") == state).drop("state") for state in (0, 1)
    )
    return change_feed(before, after, ATTENDANCE_KEY)


def _select_latest_per_state(
    raw: DataFrame, state_filters: Sequence[Column]
) -> DataFrame:
    """Select each event's latest version per state filter in one pass (null if no row matches)."""
    version = struct(*VERSION_ORDER)
    latest_versions = array(
        *(F.max(when(is_in_state, version)) for is_in_state in state_filters)
    )
    return (
        standardise(raw, "ingestion_ts")
        .groupBy("event_id")
        .agg(latest_versions.alias("winners"))
    )


def _unpivot_staged_versions(latest_per_state: DataFrame) -> DataFrame:
    versions = latest_per_state.select(
        "event_id", posexplode("winners").alias("state", "version")
    )
    return versions.dropna(subset="version").select("state", "event_id", "version.*")


def _build_facts_by_state(
    attendance_events: DataFrame, patient_events: DataFrame
) -> DataFrame:
    return attendance_fact(
        attendance_events,
        materialize_if_needed(patient_dimension(patient_events, ["state"])),
        ["state"],
    )


def build_staged_history(raw: DataFrame) -> DataFrame:
    """Return every event version that was ever staged, with its validity interval in load time.

    Filter on ``known_from <= ts < known_to`` to get the staged events as of ``ts``; a null
    ``known_to`` is open-ended. Versions that were already superseded when loaded are excluded.
    """
    latest_per_load = (
        standardise(raw, "ingestion_ts")
        .groupBy("event_id", col("ingestion_ts").alias("known_from"))
        .agg(F.max(struct(*VERSION_ORDER)).alias("version"))
    )
    history = (
        materialize_ordered_groups(latest_per_load, ["event_id"], ["known_from"])
        .scan(best_so_far=preceding_max("version"))
        .where(isnull("best_so_far") | (col("version") > col("best_so_far")))
        .scan(version_no=row_number(), known_to=lead("known_from"))
    )
    versions = history.rows().select("*", "version.*")
    return versions.select(*STAGED_COLUMNS, "version_no", "known_from", "known_to")


def trace_milestone_lineage(raw: DataFrame) -> DataFrame:
    """Return each milestone's event version with its delivery count and first file and load."""
    lineage_columns = ("ingestion_ts", "source_filename")
    versions = (
        standardise(raw, *lineage_columns)
        .groupBy(*STAGED_COLUMNS)
        .agg(
            F.min(struct(*lineage_columns)).alias("first"),
            count("*").alias("deliveries"),
        )
    )
    milestones = get_latest_versions(versions).where(is_milestone())
    return get_latest_per_type(
        milestones, "first.source_filename", "first.ingestion_ts", "deliveries"
    )


def find_amended_milestones(staged: DataFrame) -> DataFrame:
    """Find event types repeated within an attendance, with the time shift from first to final."""
    keys = ["attendance_id", "event_type"]
    timestamps = struct("recorded_ts", "event_ts")
    return (
        staged.dropna(subset=[*keys, "event_ts", "recorded_ts"])
        .groupBy(*keys)
        .agg(
            count("*").alias("event_count"),
            F.min(timestamps).alias("first"),
            F.max(timestamps).alias("final"),
        )
        .where(col("event_count") > 1)
        .select(
            *keys,
            "event_count",
            col("first.event_ts").alias("first_event_ts"),
            col("first.recorded_ts").alias("first_recorded_ts"),
            col("final.event_ts").alias("final_event_ts"),
            col("final.recorded_ts").alias("final_recorded_ts"),
            minutes_between("first.event_ts", "final.event_ts").alias("shift_mins"),
        )
    )
