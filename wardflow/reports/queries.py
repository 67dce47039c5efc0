"""Report queries that run against a snapshot folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardflow.ingest.validate import valid_lines_with_extras
from wardflow.plans.audit import build_staged_history
from wardflow.plans.queries import attendance_outcomes
from wardflow.plans.staging import stage, stage_without_names
from wardflow.reports import feeds, occupancy, patients, waits
from wardflow.sources.snapshot import HISTORY_START, SNAPSHOT_TS, Snapshot, raw_events
from wardflow.storage.scratch import materialize_if_needed, create_scratch_folder
from wardflow.storage.table import Table


def daily_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time to triage, review and departure for each site and day."""
    return waits.compute_daily_waits(attendance_outcomes(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait and length-of-stay percentiles over the full history, per site and overall."""
    return waits.estimate_wait_percentiles(attendance_outcomes(spark, data_dir))


def outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discharge methods and stays within four hours by site and week, with totals."""
    return waits.compute_outcome_totals(attendance_outcomes(spark, data_dir))


def care_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the event sequences observed across attendances."""
    return waits.summarise_pathways(stage_without_names(raw_events(spark, data_dir)))


def waits_by_triage_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report waits and ward transfers by triage category, a field found only in the landed JSON."""
    lines = Snapshot(spark, data_dir).table("landing_lines")
    return waits.compute_waits_by_category(valid_lines_with_extras(lines))


def hourly_occupancy(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = SNAPSHOT_TS,
) -> DataFrame:
    """Report hourly arrivals, departures and occupancy for each site."""
    return occupancy.compute_hourly_census(
        attendance_outcomes(spark, data_dir), start, end
    )


def crowding_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients already on site and those awaiting review at each arrival."""
    return occupancy.compute_crowding(attendance_outcomes(spark, data_dir))


def reattendances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each attendance to the patient's previous one, flagging returns and overlaps."""
    return patients.link_attendances(attendance_outcomes(spark, data_dir))


def frequent_attenders(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each site's ``top_n`` patients by attendance count, with their current names."""
    return patients.find_most_frequent_patients(
        materialize_if_needed(stage(raw_events(spark, data_dir))), top_n
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct IDs by day, week and overall."""
    sketch_table = Table(
        spark, sketch_dir or create_scratch_folder(spark, "sketches").path
    )
    sketch_table.replace(
        patients.build_daily_id_sketches(
            stage_without_names(raw_events(spark, data_dir))
        )
    )
    return patients.estimate_distinct_ids_by_period(sketch_table.read())


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recording lag and out-of-order counts per source system and event type."""
    return feeds.compute_recording_lags(
        stage_without_names(raw_events(spark, data_dir))
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day that reached the raw table within the accepted 15 to 30 minutes."""
    return feeds.compute_daily_load_latency(raw_events(spark, data_dir))


def restated_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late events and corrections have changed daily counts since first reported."""
    return feeds.compute_restatements(build_staged_history(raw_events(spark, data_dir)))


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TS
) -> DataFrame:
    """Compare the time since each source system's last raw load with the accepted latency."""
    return feeds.compute_freshness(raw_events(spark, data_dir), now)


def feed_silences(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TS,
    gap_threshold: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find periods in which a source system recorded no events, which may indicate an outage."""
    return feeds.find_feed_gaps(raw_events(spark, data_dir), now, gap_threshold)
