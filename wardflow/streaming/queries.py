"""Run the streaming jobs on a snapshot directory in batches, restarting after each batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.ingest.lake import Lake
from wardflow.plans.patients import NAME_COLUMNS, patient_dimension
from wardflow.plans.staging import stage
from wardflow.sources.snapshot import SNAPSHOT_TS, Snapshot, raw_events
from wardflow.storage.ledger import unrecorded
from wardflow.storage.scratch import (
    materialize,
    materialize_if_needed,
    create_scratch_folder,
    scratch_scope,
)
from wardflow.streaming.attendances import (
    AttendanceMilestones,
    OpenAttendances,
    OverdueTriage,
)
from wardflow.streaming.events import EventCounts, LatestEvents, PatientLookup
from wardflow.streaming.job import StreamJob


def _create_stream_root(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").path
