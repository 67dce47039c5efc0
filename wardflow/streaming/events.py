"""Event-level streaming jobs: latest event versions, event counts and patient dimension lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from wardflow.functions.clock import QUARTER_HOUR, floor_time
from wardflow.operators.joins import semi_join, anti_join
from wardflow.plans.patients import with_patient_version
from wardflow.plans.staging import STAGED_COLUMNS, VERSION_ORDER, standardise
from wardflow.storage.days import DayFolders, distinct_days
from wardflow.storage.scratch import materialize, materialize_if_needed
from wardflow.storage.table import Progress, Table
from wardflow.streaming.job import StreamJob

_WINDOW_KEY = ("window_start", "source_system")
_MESSAGE_KEY = ("event_id", "recorded_ts", "source_system")


class LatestEvents(StreamJob):
    """Maintains the latest recorded version of each event.

    Staging runs as a streaming aggregation. Its state also tracks the dates of each event's
    versions, so a micro-batch can find the partitions to rewrite without scanning any others.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.events = DayFolders(spark, f"{root}/events", "event_ts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_version = F.max(struct(*VERSION_ORDER))
        days = collect_set(self.events.day)
        by_event = standardise(stream_df).groupBy("event_id")
        staged_df = by_event.agg(latest_version.alias("winner"), days.alias("days"))
        return staged_df.select("*", "winner.*").select(*STAGED_COLUMNS, "days")

    def process(self, batch_df: DataFrame, progress: Progress) -> None:
        # Spark only commits state if the batch is consumed, so materialize it even on a replay.
        updates_df = materialize(batch_df)
        days = distinct_days(updates_df, explode("days"))
        events_df = updates_df.drop("days")
        if self.events.exists():
            self.events.replace_keys(
                days, events_df.select("event_id"), events_df, progress
            )
        else:
            self.events.replace_days(days, events_df, progress)


class EventCounts(StreamJob):
    """Counts deliveries and distinct messages per source and 15-minute ``recorded_ts`` window.

    ``recorded_ts`` is part of the message key, so a batch only reads partitions for its own dates.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.counts = DayFolders(spark, f"{root}/counts", "window_start")
        self.seen = DayFolders(spark, f"{root}/seen_messages", "recorded_ts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return standardise(stream_df).select(*_MESSAGE_KEY).dropna(subset="recorded_ts")

    def process(self, batch_df: DataFrame, progress: Progress) -> None:
        deliveries_df = materialize(
            batch_df.groupBy(*_MESSAGE_KEY).agg(count("*").alias("deliveries"))
        )
        days = distinct_days(deliveries_df, self.seen.day)
        messages_df = deliveries_df.select(*_MESSAGE_KEY).dropna(subset="event_id")
        seen_df = (
            self.seen.read_days(days) if self.seen.exists() else messages_df.limit(0)
        )
        new_df = materialize_if_needed(
            anti_join(messages_df, semi_join(seen_df, messages_df))
        )

        counts_df = deliveries_df.unionByName(
            new_df.withColumn("messages", lit(1)), allowMissingColumns=True
        ).withColumn("window_start", floor_time("recorded_ts", QUARTER_HOUR))
        if self.counts.exists():
            counts_df = counts_df.unionByName(
                self.counts.read_days(days), allowMissingColumns=True
            )
        totals_df = counts_df.groupBy(*_WINDOW_KEY).agg(
            F.sum("deliveries").alias("deliveries"), F.sum("messages").alias("messages")
        )
        # Write counts first, so that if the job fails between the two writes, the replay still
        # treats these messages as new.
        self.counts.replace_days(days, totals_df.fillna(0, "messages"), progress)
        self.seen.replace_days(days, seen_df.unionByName(new_df), progress)


class PatientLookup(StreamJob):
    """Enriches incoming events with a point-in-time lookup in a static, stored patient dimension.

    ``status`` shows whether the patient is new, has no version at event time, or has another name.
    """

    def __init__(self, spark: SparkSession, root: str, dimension_df: DataFrame):
        super().__init__(root)
        self.dimension = dimension_df
        self.tagged = Table(spark, f"{root}/tagged_events")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return standardise(stream_df).select(
            "event_id", "patient_key", "event_ts", "recorded_ts", "patient_name"
        )

    def process(self, batch_df: DataFrame, progress: Progress) -> None:
        versions_df = materialize_if_needed(
            semi_join(self.dimension, batch_df.select("patient_key"))
        )
        lookup_df = versions_df.withColumnRenamed("patient_name", "known_name")
        known_df = versions_df.select(
            "patient_key", lit(True).alias("is_known")
        ).distinct()
        joined_df = with_patient_version(
            batch_df, lookup_df, "event_ts", "known_name", timeless=known_df
        )
        status = (
            when(isnull("is_known"), "new_patient")
            .when(isnull("patient_sk"), "no_version")
            .when(col("patient_name") == col("known_name"), "same_name")
            .otherwise("other_name")
        )
        enriched_df = joined_df.withColumn("status", status).drop(
            "patient_name", "is_known"
        )
        self.tagged.append(enriched_df, progress)
