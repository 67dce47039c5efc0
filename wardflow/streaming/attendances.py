"""Streaming jobs that maintain attendance-level tables.

A correction can change an event's attendance or type, in which case the old milestone must fall
back to the next best event. Streaming aggregations don't support retractions, so these jobs persist
the staged events and recompute the attendances affected by each micro-batch.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from wardflow.functions.clock import QUARTER_HOUR, utc_now, timestamp_ntz_lit
from wardflow.operators.joins import semi_join
from wardflow.plans.attendances import MILESTONE_TIMES, milestone_times, build_outcomes
from wardflow.storage.scratch import materialize_if_needed
from wardflow.storage.table import Progress, Table
from wardflow.streaming.job import StreamJob
from wardflow.warehouse.event_store import Derived, EventStore
from wardflow.warehouse.refreshed import RefreshedTable


class AttendanceStreamJob(StreamJob):
    """Applies ``plan`` to staged events to maintain ``attendances``, organized by ``time_cols``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        plan: Callable[[DataFrame], DataFrame],
        time_cols: Sequence[str] = ("arrival_ts",),
    ):
        super().__init__(root)
        self.attendances = RefreshedTable(
            spark, f"{root}/attendances", ["attendance_id"], time_cols
        )
        self._plan = plan
        derived = Derived(self.attendances, plan, self._revise)
        self._store = EventStore(spark, root, [derived], found_by=["attendance_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Attendance rows don't depend on patient names, so avoid storing them.
        return stream_df.withColumn("patient_name", lit(None).cast("string"))

    def process(self, batch_df: DataFrame, progress: Progress) -> None:
        self._store.apply(batch_df, progress)

    def _revise(self, changes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the existing and recomputed rows of the affected attendances.

        Events are aggregated to attendances before the exact join, so it shuffles far less data.
        """
        ids_df = materialize_if_needed(changes_df.select("attendance_id").distinct())
        recomputed_df = self._plan(self._store.staged.possibly_having(ids_df))
        return self.attendances.having(ids_df), semi_join(recomputed_df, ids_df)


class AttendanceMilestones(AttendanceStreamJob):
    """Maintains one row of current milestones per attendance."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, milestone_times, MILESTONE_TIMES)


class OverdueTriage(AttendanceStreamJob):
    """Maintains alerts for arrivals that weren't triaged within ``max_wait``.

    An untriaged arrival is stored immediately with its deadline. Its alert becomes active once the
    deadline passes, even if no further events arrive.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_wait: timedelta = QUARTER_HOUR
    ):
        super().__init__(spark, root, self._raise_alerts)
        self.allowed = max_wait

    def alerts(self, now: datetime | None = None) -> DataFrame:
        """Return the alerts that are active as of ``now``."""
        is_due = col("deadline") < timestamp_ntz_lit(now or utc_now())
        return (
            self.attendances.read()
            .where((col("reason") == "late") | is_due)
            .drop("deadline")
        )

    def _raise_alerts(self, staged: DataFrame) -> DataFrame:
        deadline = col("arrival_ts") + lit(self.allowed)
        triage_ts = col("triage_ts")
        reason = when(triage_ts > deadline, "late").when(triage_ts.isNull(), "missing")
        return (
            build_outcomes(staged)
            .select("attendance_id", "source_system", "arrival_ts", "triage_ts")
            .withColumns({"reason": reason, "deadline": deadline})
            .dropna(subset="reason")
        )


class OpenAttendances(AttendanceStreamJob):
    """Maintains ``board``, a summary of open attendances by site and phase of care."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _get_open_attendances)
        self.board = Table(spark, f"{root}/board")

    def process(self, batch_df: DataFrame, progress: Progress) -> None:
        super().process(batch_df, progress)
        grouped = self.attendances.read().groupBy("source_system", "phase")
        board_df = grouped.agg(
            count("*").alias("attendances"),
            F.min("arrival_ts").alias("oldest_arrival_ts"),
        )
        self.board.replace(board_df, progress)


def _get_open_attendances(staged: DataFrame) -> DataFrame:
    phase = (
        when(isnotnull("review_ts"), "in_treatment")
        .when(isnotnull("triage_ts"), "awaiting_review")
        .otherwise("awaiting_triage")
    )
    open_df = build_outcomes(staged).where(isnull("outcome"))
    return open_df.select(
        "attendance_id", "source_system", "arrival_ts", phase.alias("phase")
    )
