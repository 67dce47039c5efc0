"""Data quality, error logging, profiling and reconciliation queries over a snapshot directory."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.attendances import build_outcomes
from wardflow.plans.facts import (
    attendance_fact,
    build_attendance_fact_from_raw,
    event_fact,
)
from wardflow.plans.patients import measure_patient_grouping, patient_dimension
from wardflow.plans.staging import stage, stage_without_names
from wardflow.quality import findings, profile, reconciliation
from wardflow.quality.checks import (
    DECLARED_CHECKS,
    Check,
    discharged_before_arrival,
    has_errors,
    run_checks,
    find_uniqueness_failures,
)
from wardflow.quality.error_log import ErrorLog
from wardflow.sources.snapshot import SNAPSHOT_TS, Snapshot, raw_events
from wardflow.storage.scratch import (
    materialize,
    materialize_if_needed,
    create_scratch_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)


def data_test_suite(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TS,
    checks: Sequence[Check] = DECLARED_CHECKS,
) -> DataFrame:
    """Run the data quality checks and return the results. Use ``has_errors`` to detect errors."""
    results = materialize(
        run_checks(_build_models_under_test(raw_events(spark, data_dir)), checks, now)
    )
    if has_errors(results):
        log.warning("data tests of error severity failed on %s", data_dir)
    return results


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the uniqueness checks."""
    return find_uniqueness_failures(
        _build_models_under_test(raw_events(spark, data_dir)), DECLARED_CHECKS
    )


def dq_missing_patient_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with no matching patient version, with the reason."""
    models = _build_models_under_test(raw_events(spark, data_dir))
    return findings.find_missing_patient_versions(
        models["dim_patient"], models["fact_events"], models["fact_attendances"]
    )


@scratch_scope()
def dq_discharge_before_arrival(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Log the attendances whose discharge is earlier than their arrival; return the log."""
    invalid_attendances = build_attendance_fact_from_raw(
        raw_events(spark, data_dir)
    ).where(discharged_before_arrival())
    return _open_error_log(spark, log_dir).record(
        "discharge_before_arrival", invalid_attendances
    )


@scratch_scope()
def dq_orphan_events(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Log the events of attendances that have no arrival; return the log."""
    snapshot = Snapshot(spark, data_dir)
    staged = materialize_if_needed(stage_without_names(snapshot.table("raw_ed_events")))
    orphans = findings.orphan_events(staged, snapshot.unloaded_events())
    return _open_error_log(spark, log_dir).record("orphan_events", orphans)


def dq_missing_attendance_ids(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Log raw rows without a usable attendance id, with their source files; return the log."""
    missing = findings.missing_attendance_ids(raw_events(spark, data_dir))
    return _open_error_log(spark, log_dir).record("missing_attendance_ids", missing)


def dq_future_events(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Return staged events with a future recording time and how many versions they supersede."""
    return findings.find_future_events(raw_events(spark, data_dir), now)


def dq_steps_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care steps with out-of-order timestamps, such as review before triage."""
    return findings.find_out_of_order_steps(
        build_outcomes(stage_without_names(raw_events(spark, data_dir)))
    )


def dq_unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise event types outside the allowed set, by sender."""
    return findings.find_unknown_event_types(
        stage_without_names(raw_events(spark, data_dir))
    )


def dq_overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converted files with values that exceed the raw table's declared column widths."""
    return findings.find_oversized_values(
        Snapshot(spark, data_dir).table("converted_events")
    )


def dq_attendance_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicting systems and patients that share an attendance id."""
    return findings.find_attendance_key_conflicts(
        stage_without_names(raw_events(spark, data_dir))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of every event field in the raw table, by sender."""
    return profile.profile_columns(raw_events(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events loaded more than once, distinguishing duplicates from corrections."""
    return profile.find_redeliveries(raw_events(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate which event, attendance and patient ids are hot keys in the raw table."""
    id_columns = ("event_id", "attendance_id", "patient_id")
    return profile.find_frequent_values(
        raw_events(spark, data_dir), id_columns, min_share
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check converted files against the ledger and raw table for lost, duplicate or unrecorded loads."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_loads(
        snapshot.table("converted_files"),
        snapshot.table("load_ledger"),
        snapshot.table("converted_events"),
        snapshot.table("raw_ed_events"),
    )


def landed_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by ingestion status for each file recorded as converted."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_landed_events(
        snapshot.landing(),
        snapshot.table("convert_ledger"),
        snapshot.table("converted_events"),
        snapshot.table("raw_ed_events"),
    )


def _build_models_under_test(raw: DataFrame) -> dict[str, DataFrame]:
    """Build the models without publishing them, keyed by the model names used in checks."""
    staged = materialize(stage(raw))
    patient_grouping = measure_patient_grouping(staged)
    dimension = materialize(patient_dimension(staged, patients=patient_grouping))
    return {
        "raw": raw,
        "stage_events": staged,
        "dim_patient": dimension,
        "fact_events": event_fact(staged, dimension, patient_grouping),
        "fact_attendances": attendance_fact(
            staged, dimension, patients=patient_grouping
        ),
    }


def _open_error_log(spark: SparkSession, log_dir: str | None) -> ErrorLog:
    return ErrorLog(spark, log_dir or create_scratch_folder(spark, "errors").path)
