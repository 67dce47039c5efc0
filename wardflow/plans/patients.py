"""Patient name history, derived from staged events in event time.

Deriving history from events, rather than comparing consecutive loads, keeps it correct for late or
out-of-order events. These functions read their inputs repeatedly, so inputs must be cheap to
re-read. Those that take ``within`` keep a separate history for each group of those columns.

No model has more rows per patient than the staged events, so :func:`measure_patient_grouping` can
be run on those once and reused as ``patients``. Otherwise, each function samples its own input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from wardflow.functions.clock import MILLISECOND
from wardflow.functions.keys import surrogate_key
from wardflow.operators.history import (
    as_of_join,
    point_in_time_join,
    build_scd2_versions,
)
from wardflow.operators.latest import get_latest_by_key
from wardflow.operators.ordered import lead, materialize_ordered_groups
from wardflow.operators.skew import Grouping, measure_grouping
from wardflow.storage.scratch import materialize_if_needed

# Staged columns required to derive patient names.
NAME_COLUMNS = ("patient_key", "event_ts", "recorded_ts", "event_id", "patient_name")


def measure_patient_grouping(df: DataFrame, within: Sequence[str] = ()) -> Grouping:
    return measure_grouping(df, [*within, "patient_key"])


def patient_dimension(
    staged: DataFrame, within: Sequence[str] = (), patients: Grouping | None = None
) -> DataFrame:
    """Build the SCD Type 2 dimension. Each version ends one millisecond before the next starts."""
    return build_patient_versions(staged, within, patients).drop("opened_by")


def build_patient_versions(
    staged: DataFrame, within: Sequence[str] = (), patients: Grouping | None = None
) -> DataFrame:
    """Build the dimension plus ``opened_by``, the event id that breaks ties on start time.

    ``opened_by`` is null where the start time alone identifies the version.
    """
    patients = patients or measure_patient_grouping(staged, within)
    return build_scd2_versions(
        staged, patients, "patient_name", "event_ts", ["event_id"]
    ).select(
        *within,
        surrogate_key("patient_key", "valid_from").alias("patient_sk"),
        "patient_key",
        "patient_name",
        col("valid_from").alias("from_dttm"),
        (col("valid_to") - lit(MILLISECOND)).alias("to_dttm"),
        col("event_id").alias("opened_by"),
    )


def recompute_end_times(versions: DataFrame) -> DataFrame:
    """End each :func:`build_patient_versions` row one millisecond before the next one starts."""
    sort_key = struct(
        isnull("from_dttm"), "from_dttm", isnull("opened_by"), "opened_by"
    )
    ordered = materialize_ordered_groups(
        versions.withColumn("_order", sort_key), ["patient_key"], ["_order"]
    )
    with_next_start = ordered.scan(_next=lead("from_dttm")).rows()
    return with_next_start.withColumn(
        "to_dttm", col("_next") - lit(MILLISECOND)
    ).select(versions.columns)


def with_patient_version(
    df: DataFrame,
    dimension: DataFrame,
    time_column: str,
    *value_columns: str,
    timeless: DataFrame | None = None,
    within: Sequence[str] = (),
    patients: Grouping | None = None,
) -> DataFrame:
    """Add ``patient_sk`` and ``value_columns`` from the version valid at ``time_column``."""
    keys = [*within, "patient_key"]
    versions = dimension.select(
        *keys, "from_dttm", "to_dttm", "patient_sk", *value_columns
    )
    # A patient key can be skewed on either side of the join, so measure both.
    patients = patients or measure_patient_grouping(
        df.select(keys).union(versions.select(keys)), within
    )
    return point_in_time_join(
        df, versions, patients, time_column, "from_dttm", "to_dttm", timeless
    )


def build_name_history(staged: DataFrame) -> DataFrame:
    """Build each patient's name history as contiguous, non-overlapping validity intervals.

    Unlike the dimension, this ignores events without a name and keeps only the most recently
    recorded name when several share an event time.
    """
    deduplicated = get_latest_by_key(
        _filter_named_events(staged),
        ["patient_key", "event_ts"],
        ["recorded_ts", "event_id"],
    )
    versions = build_scd2_versions(
        deduplicated, measure_patient_grouping(staged), "patient_name", "event_ts"
    )
    return versions.withColumn("is_current", isnull("valid_to"))


def get_current_names(staged: DataFrame) -> DataFrame:
    """Return current names, matching :func:`build_name_history` without building the history."""
    latest = get_latest_by_key(
        _filter_named_events(staged),
        ["patient_key"],
        ["event_ts", "recorded_ts", "event_id"],
    )
    return latest.select("patient_key", "patient_name")


def enrich_events_with_names(staged: DataFrame) -> DataFrame:
    """Return events with the patient's name at event time (``name_then``) and now (``name_now``)."""
    history = materialize_if_needed(build_name_history(staged))
    name = col("patient_name")
    historical_names = history.select(
        "patient_key", "valid_from", "version_no", name.alias("name_then")
    )
    current_names = history.where("is_current").select(
        "patient_key", name.alias("name_now")
    )
    events = staged.select("event_id", "patient_key", "event_ts")
    return as_of_join(
        events,
        historical_names,
        measure_patient_grouping(staged),
        "event_ts",
        "valid_from",
        timeless=current_names,
    )


def _filter_named_events(staged: DataFrame) -> DataFrame:
    return staged.select(*NAME_COLUMNS).dropna(
        subset=["patient_key", "patient_name", "event_ts"]
    )
