"""Merge batches into warehouse tables and roll back loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.operators.diff import SIGN
from wardflow.operators.joins import null_safe_join
from wardflow.operators.screen import split_by_keys
from wardflow.plans.attendances import Milestones, flatten_milestones, milestone_times
from wardflow.plans.staging import stage_without_names
from wardflow.schema import MILESTONES
from wardflow.storage.scratch import materialize, scratch_scope
from wardflow.storage.table import Table
from wardflow.warehouse.event_store import EventStore
from wardflow.warehouse.refreshed import RefreshedTable


def merge_events(store: EventStore, deliveries: DataFrame) -> DataFrame:
    """Upsert ``deliveries`` and return all staged events, each with its merge ``action``."""
    store.apply(deliveries)
    return _with_last_action(store.staged.read(), store, changed="updated")


@scratch_scope()
def merge_milestones(
    target: RefreshedTable, deliveries: DataFrame, milestones: Milestones = MILESTONES
) -> None:
    """Upsert ``deliveries`` into the milestone table field by field, without using event history.

    A milestone is only overwritten by a more recently recorded one, and is never deleted.
    """
    source_df = milestone_times(stage_without_names(deliveries), milestones)
    target.finish()
    existing_df = target.having(deliveries.select("attendance_id"))
    latest_exprs = [
        F.max(
            struct(
                col(f"{name}_recorded_ts").alias("recorded_ts"),
                col(f"{name}_ts").alias("event_ts"),
            )
        ).alias(name)
        for name in milestones
    ]
    merged_df = (
        existing_df.unionByName(source_df).groupBy("attendance_id").agg(*latest_exprs)
    )
    target.update(
        existing_df, merged_df.select("attendance_id", *flatten_milestones(milestones))
    )


def roll_back_loads(
    raw: Table, store: EventStore, start: datetime, end: datetime
) -> DataFrame:
    """Delete rows ingested in ``[start, end)`` and restage the affected events.

    Returns each affected event with its ``action`` and resulting staged row. The raw table is
    modified last so that a retry after an interruption finds the same events.
    """
    ingestion_ts = col("ingestion_ts")
    in_range = (ingestion_ts >= timestamp_ntz_lit(start)) & (
        ingestion_ts < timestamp_ntz_lit(end)
    )
    raw_df = raw.read()
    event_ids_df = materialize(raw_df.where(in_range).select("event_id").distinct())
    store.restage(event_ids_df, raw_df.where(~in_range))
    raw.delete(in_range)

    actions_df = _with_last_action(event_ids_df, store, changed="reverted")
    restaged_df = store.staged.having(event_ids_df)
    return null_safe_join(actions_df, restaged_df, ["event_id"], "left")


def _with_last_action(
    events_df: DataFrame, store: EventStore, changed: str
) -> DataFrame:
    """Add an ``action`` column from the latest change set, using ``changed`` to label updates."""
    changes_df = store.staged.last_change()
    if changes_df is None:
        return events_df.withColumn("action", lit("inserted"))
    has_delete = F.min(SIGN) < 0
    has_insert = F.max(SIGN) > 0
    action = (
        when(has_delete & has_insert, changed)
        .when(has_delete, "removed")
        .otherwise("inserted")
    )
    actions_df = changes_df.groupBy("event_id").agg(action.alias("action"))
    matched_df, unmatched_df = split_by_keys(events_df, changes_df.select("event_id"))
    labeled_df = null_safe_join(matched_df, actions_df, ["event_id"], "left")
    return labeled_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
        "unchanged", "action"
    )
