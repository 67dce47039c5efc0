"""Tests for streaming job state across micro-batches, including replay after a crash."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    at,
    row_multiset,
    delivery,
    get_file_mtimes,
    make_raw_df,
)
from wardflow.plans.patients import patient_dimension
from wardflow.plans.staging import stage
from wardflow.schema import ARRIVAL, HOME, RAW_EVENT, TRIAGE
from wardflow.streaming.attendances import (
    AttendanceMilestones,
    OpenAttendances,
    OverdueTriage,
)
from wardflow.streaming.events import EventCounts, LatestEvents, PatientLookup


def run_with_crash(job, stream_df) -> None:
    """Crash the job after its writes but before Spark commits the batch, then restart it."""
    original_process = job.process

    def process_and_crash(batch_df, progress):
        original_process(batch_df, progress)
        raise RuntimeError("power cut")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.start(stream_df).awaitTermination()
    job.process = original_process
    job.start(stream_df).awaitTermination()


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a function that sends a job one micro-batch and forces it to be replayed."""
    source_dir = tmp_path_factory.mktemp("inbox")
    stream_df = spark.readStream.schema(RAW_EVENT).parquet(str(source_dir))

    def deliver_batch(job, *deliveries):
        pq.write_table(
            make_arrow_table(RAW_EVENT, deliveries),
            source_dir / f"{len(get_file_mtimes(source_dir))}",
        )
        run_with_crash(job, stream_df)

    return deliver_batch


def test_upsert_keeps_latest_recorded_event_regardless_of_lateness(
    spark, root, deliver
):
    job = LatestEvents(spark, root)
    deliver(
        job,
        delivery("a", recorded_ts=at(5)),
        delivery("b"),
        delivery("z", HOME, at(days=999)),
    )
    deliver(
        job,
        delivery("a", TRIAGE, at(), at(4)),
        delivery("b", TRIAGE, at(days=-999), at(1)),
    )
    latest_events = row_multiset(job.events.read(), "event_id", "event_type")
    assert latest_events == {("a", ARRIVAL): 1, ("b", TRIAGE): 1, ("z", HOME): 1}


def test_message_count_deduplicates_across_batches(spark, root, deliver):
    job = EventCounts(spark, root)
    deliver(job, delivery("a"), delivery("a"), delivery("z", recorded_ts=at(days=999)))
    deliver(job, delivery("a", source_system="north"), delivery("b"), delivery(None))
    assert row_multiset(job.counts.read()) == {
        (at(), "NORTH", 5, 2): 1,
        (at(days=999), "NORTH", 1, 1): 1,
    }


def test_event_counts_read_only_affected_date_partitions(spark, root, deliver):
    job = EventCounts(spark, root)
    deliver(job, delivery("a"), delivery("b", recorded_ts=at(days=1)))
    # Corrupt the other day's partition so that any attempt to read it fails.
    for path in Path(root).rglob("day=2026-04-02/*.parquet"):
        path.write_text("unreadable")
    deliver(job, delivery("a"), delivery("c"))
    assert row_multiset(job.counts.read_days({"2026-04-01"})) == {
        (at(), "NORTH", 3, 2): 1
    }


def test_each_incoming_event_is_tagged_once(spark, root, deliver):
    job = PatientLookup(
        spark, root, patient_dimension(stage(make_raw_df(spark, [delivery("e")])))
    )
    deliver(
        job,
        delivery("same_name", patient_name="ADA TEST"),
        delivery("other_name", patient_name="Bo Test"),
        delivery("no_version", event_ts=at(-1)),
        delivery("new_patient", patient_id="P2"),
    )
    statuses = ("same_name", "other_name", "no_version", "new_patient")
    assert row_multiset(job.tagged.read(), "event_id", "status") == {
        (status, status): 1 for status in statuses
    }


def test_milestone_falls_back_when_its_event_is_reassigned(spark, root, deliver):
    job = AttendanceMilestones(spark, root)
    amendment = delivery("b", ARRIVAL, at(9), at(1))
    deliver(job, delivery("a"), amendment, delivery("c", attendance_id="X"))
    assert set(row_multiset(job.attendances.read(), "arrival_ts")) == {at(9), at()}
    deliver(
        job, delivery("b", TRIAGE, at(9), at(2)), delivery("c", HOME, at(30), at(2))
    )
    rows = row_multiset(
        job.attendances.read(),
        "attendance_id",
        "arrival_ts",
        "triage_ts",
        "discharge_ts",
    )
    assert rows == {("A1", at(), at(9), at(30)): 1}


def test_triage_alert_is_raised_updated_and_cleared(spark, root, deliver):
    job = OverdueTriage(spark, root)
    deliver(job, delivery("arrival"))
    assert job.alerts(at(15)).isEmpty()
    assert row_multiset(job.alerts(at(16)), "reason") == {"missing": 1}
    deliver(job, delivery("triage", TRIAGE, at(20), at(20)))
    assert row_multiset(job.alerts(at(30)), "reason") == {"late": 1}
    deliver(job, delivery("triage", TRIAGE, at(15), at(days=20)))
    assert job.alerts(at(days=21)).isEmpty()


def test_board_drops_groups_that_become_empty(spark, root, deliver):
    job = OpenAttendances(spark, root)
    deliver(job, delivery("a"), delivery("left", HOME, attendance_id="A2"))
    assert row_multiset(job.board.read()) == {("NORTH", "awaiting_triage", 1, at()): 1}
    deliver(job, delivery("b", TRIAGE), delivery("came", attendance_id="A2"))
    assert row_multiset(job.board.read()) == {("NORTH", "awaiting_review", 1, at()): 1}
