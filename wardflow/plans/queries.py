"""Model and audit queries over a snapshot directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import attendances, audit, patients
from wardflow.plans.attendances import Milestones
from wardflow.plans.staging import stage, stage_without_names, exclude_senders
from wardflow.schema import MILESTONES, TEST_SENDERS
from wardflow.sources.snapshot import raw_events
from wardflow.storage.scratch import materialize_if_needed

AUDITED_MOMENTS = (datetime(2026, 4, 1), datetime(2026, 4, 15))
CHANGES_SINCE = datetime(2026, 4, 20)


def stage_without_test_data(
    spark: SparkSession, data_dir: str, test_senders: Sequence[str] = TEST_SENDERS
) -> DataFrame:
    """Stage events, filtering out test traffic first so it never supersedes a real version."""
    return stage(exclude_senders(raw_events(spark, data_dir), test_senders))


def latest_event_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently recorded event for each attendance and event type."""
    staged = stage_without_names(raw_events(spark, data_dir))
    return attendances.get_latest_per_type(staged, "source_system", "patient_key")


def attendance_milestones(
    spark: SparkSession, data_dir: str, milestones: Milestones = MILESTONES
) -> DataFrame:
    """Return exactly one row per attendance, with each milestone and its modification time."""
    return attendances.milestone_times(
        stage_without_names(raw_events(spark, data_dir)), milestones
    )


def attendance_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reporting row per attendance, with wait times, outcome and length of stay."""
    return attendances.build_outcomes(stage_without_names(raw_events(spark, data_dir)))


def attendance_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attendance's milestone state after every event, in recording order."""
    return attendances.build_state_history(
        stage_without_names(raw_events(spark, data_dir))
    )


def patient_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's names as contiguous validity intervals, flagging the current one."""
    return patients.build_name_history(_stage_patient_names(spark, data_dir))


def events_with_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the patient's name at event time and their current name."""
    return patients.enrich_events_with_names(_stage_patient_names(spark, data_dir))


def attendances_as_known_at(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = AUDITED_MOMENTS,
) -> DataFrame:
    """Rebuild the attendance fact as of past timestamps to audit previously reported figures."""
    return audit.get_attendances_as_of(raw_events(spark, data_dir), as_of_times)


def attendance_change_feed(
    spark: SparkSession, data_dir: str, since: datetime = CHANGES_SINCE
) -> DataFrame:
    """Return the attendance rows inserted, updated or deleted by loads at or after ``since``."""
    return audit.get_attendance_changes(raw_events(spark, data_dir), since)


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event version that was ever staged, with its validity interval in load time."""
    return audit.build_staged_history(raw_events(spark, data_dir))


def milestone_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every milestone back to its source event, file and load."""
    return audit.trace_milestone_lineage(raw_events(spark, data_dir))


def milestone_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestones amended by later events, with the resulting time shift."""
    return audit.find_amended_milestones(
        stage_without_names(raw_events(spark, data_dir))
    )


def _stage_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_if_needed(
        stage(raw_events(spark, data_dir)).select(*patients.NAME_COLUMNS)
    )
