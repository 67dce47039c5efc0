"""Staging: standardise events and deduplicate redeliveries and corrections to one row per event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, upper

from wardflow.operators.latest import get_latest_by_key
from wardflow.operators.screen import split_duplicate_candidates
from wardflow.storage.sizes import is_small

STAGED_COLUMNS = (
    "event_id",
    "attendance_id",
    "patient_key",
    "event_type",
    "event_ts",
    "recorded_ts",
    "source_system",
    "patient_name",
)

# Deduplication keeps the most recently recorded version; the other columns are only tie-breakers.
VERSION_ORDER = (
    "recorded_ts",
    "event_ts",
    "attendance_id",
    "patient_key",
    "event_type",
    "source_system",
    "patient_name",
)


def standardise(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Map raw events to the staged schema and normalise case, also keeping ``extra_columns``."""
    return events.withColumns(
        {
            "patient_key": col("patient_id"),
            "event_type": upper("event_type"),
            "source_system": upper("source_system"),
            "patient_name": lower("patient_name"),
        }
    ).select(*STAGED_COLUMNS, *extra_columns)


def get_latest_versions(standardised: DataFrame) -> DataFrame:
    """Return the latest version of each event. All null ids are treated as one event."""
    order_by = [name for name in VERSION_ORDER if name in standardised.columns]
    return get_latest_by_key(standardised, ["event_id"], order_by)


def stage(events: DataFrame) -> DataFrame:
    """Standardise and deduplicate raw events."""
    return get_latest_versions(standardise(events))


def stage_stored(events: DataFrame) -> DataFrame:
    """Like :func:`stage`, but optimised for inputs that are cheap to re-read.

    Most events are delivered once; for those, only a hash of the id is shuffled.
    """
    if is_small(events):
        return stage(events)
    duplicate_candidates, unique_events = split_duplicate_candidates(
        events, ["event_id"]
    )
    return stage(duplicate_candidates).unionByName(standardise(unique_events))


def stage_without_names(events: DataFrame) -> DataFrame:
    """Like :func:`stage`, but prune ``patient_name`` so it is neither read nor shuffled.

    The name is only the final tie-breaker, so the other columns are unaffected.
    """
    return get_latest_versions(standardise(events).drop("patient_name"))


def exclude_senders(events: DataFrame, senders: Sequence[str]) -> DataFrame:
    """Filter out events from ``senders`` (case-insensitive), keeping those with a null sender."""
    is_excluded = upper("source_system").isin([sender.upper() for sender in senders])
    return events.where(~is_excluded.eqNullSafe(True))
