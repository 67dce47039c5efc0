"""SCD Type 2 history built from observations, and point-in-time joins against it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.operators.ordered import (
    lead,
    order_groups,
    last_non_null,
    lag,
    row_number,
)
from wardflow.operators.screen import nullify_unused_tiebreakers
from wardflow.operators.skew import Grouping

# Sentinel used as the inclusive end of an open-ended validity period.
END_OF_TIME = datetime(9999, 1, 1)


def build_scd2_versions(
    df: DataFrame,
    grouping: Grouping,
    tracked_col: str,
    time_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Build one row per period during which a key's ``tracked_col`` value was unchanged.

    Observations are ordered by ``time_col`` and then ``tiebreakers``, nulls last. An observation
    starts a new version if the immediately preceding value is null or absent, or if the value has
    changed. A null following a non-null value does not start a version.

    Returns the keys, ``version_no``, ``tracked_col``, ``valid_from``, the exclusive ``valid_to``,
    and the ``tiebreakers`` of the version's first observation. The tiebreakers are null if its
    timestamp is unique within the key, as they are then unused and can be left out of the shuffle.
    """
    null_flags = {f"_no_{name}": isnull(name) for name in (time_col, *tiebreakers)}
    order = [
        column for name in (time_col, *tiebreakers) for column in (f"_no_{name}", name)
    ]
    key_time_cols = [*grouping.keys, time_col]
    # Observations of the same key are similar, so sorting them improves shuffle compression.
    observations = (
        nullify_unused_tiebreakers(
            df.select(*key_time_cols, tracked_col, *tiebreakers),
            key_time_cols,
            tiebreakers,
        )
        .sortWithinPartitions(*key_time_cols)
        .withColumns(null_flags)
    )
    versions = (
        order_groups(observations, grouping, order)
        .scan(_known=lag(tracked_col), _before=lag(time_col), _after=lead(time_col))
        .where(isnull("_known") | (col("_known") != col(tracked_col)))
        .scan(version_no=row_number(), valid_to=lead(time_col))
    )
    validity_cols = (col(time_col).alias("valid_from"), "valid_to")
    is_tied = isnull(time_col) | col(time_col).isin(col("_before"), col("_after"))
    tiebreaker_exprs = (when(is_tied, col(name)).alias(name) for name in tiebreakers)
    return versions.rows().select(
        *grouping.keys, "version_no", tracked_col, *validity_cols, *tiebreaker_exprs
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    grouping: Grouping,
    time_col: str,
    valid_from: str,
    timeless: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to its key's latest version starting at or before ``time_col``.

    The version columns are null if there is no match; null keys and timestamps never match. An
    equi-join would pair every fact with every version of its key. Instead, both inputs are unioned
    into one sorted timeline and each version is forward-filled onto the facts that follow it.

    ``timeless`` holds time-invariant attributes, one row per key. They are added in the same pass,
    regardless of the fact's timestamp.
    """
    value_cols = [
        name for name in versions.columns if name not in (*grouping.keys, valid_from)
    ]
    version_starts = versions.dropna(subset=[*grouping.keys, valid_from]).select(
        *grouping.keys,
        col(valid_from).alias("_at"),
        lit(False).alias("_is_fact"),
        struct(*value_cols).alias("_starting"),
    )
    tagged_facts = facts.withColumns({"_at": col(time_col), "_is_fact": lit(True)})
    timeline = tagged_facts.unionByName(version_starts, allowMissingColumns=True)
    forward_fills = {"_version": last_non_null(col("_starting"))}
    if timeless is not None:
        # Both sort columns are null for these rows, so they sort first.
        static_struct = struct(*timeless.drop(*grouping.keys).columns).alias("_always")
        static_df = timeless.dropna(subset=list(grouping.keys)).select(
            *grouping.keys, static_struct
        )
        timeline = timeline.unionByName(static_df, allowMissingColumns=True)
        forward_fills["_timeless"] = last_non_null(col("_always"))
    filled_df = (
        order_groups(timeline, grouping, ["_at", "_is_fact"])
        .scan(**forward_fills)
        .rows()
    )
    return filled_df.where("_is_fact").select(
        *facts.columns, *(f"{name}.*" for name in forward_fills)
    )


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    grouping: Grouping,
    time_col: str,
    valid_from: str,
    valid_through: str,
    timeless: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`as_of_join`, but for versions with an inclusive end and possible gaps.

    A key's validity periods must not overlap. Periods that end before they start never match.
    """
    period_end = coalesce(valid_through, timestamp_ntz_lit(END_OF_TIME))
    valid_versions = versions.withColumn(valid_through, period_end).where(
        col(valid_from) <= col(valid_through)
    )
    joined_df = as_of_join(
        facts, valid_versions, grouping, time_col, valid_from, timeless
    )
    value_cols = versions.drop(*grouping.keys, valid_from, valid_through).columns
    is_in_period = col(time_col) <= col(valid_through)
    return joined_df.withColumns(
        {c: when(is_in_period, col(c)) for c in value_cols}
    ).drop(valid_through)
