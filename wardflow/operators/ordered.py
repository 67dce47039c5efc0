"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in a single task. Here, only non-skewed groups are handled that
way. Skewed groups are range-partitioned into consecutive slices. The window is evaluated per slice,
then combined with one-row summaries of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wardflow.operators.joins import null_safe_join
from wardflow.operators.skew import Grouping, measure_grouping
from wardflow.storage.scratch import materialize, materialize_if_needed

_SLICE = "_slice"
# Leading sort key for non-skewed groups: ids often share a prefix, so hashes compare faster.
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so it can be evaluated across slices."""

    within: Callable[[WindowSpec], Column]  # computes the local value within a slice
    summary: Callable[[Column], Column]  # aggregates a slice, given each row's sort key
    carried: Callable[
        [Column, WindowSpec], Column
    ]  # computes the carry from the slice summaries
    combine: Callable[[Column, Column], Column]  # merges the local value and the carry


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _build_offset_scan(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped_value = struct(value.alias("value"))
    return Scan(
        within=lambda window: offset_fn(wrapped_value).over(window),
        summary=lambda sort_key: boundary_agg(wrapped_value, sort_key),
        carried=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def lag(column: str) -> Scan:
    """Return a scan for the previous row's value."""
    return _build_offset_scan(col(column), F.lag, max_by)


def lead(column: str) -> Scan:
    """Return a scan for the next row's value."""
    return _build_offset_scan(col(column), F.lead, min_by)


def last_non_null(value: Column) -> Scan:
    """Return a scan for the last non-null value up to and including the current row."""
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carried=lambda summary, window: last(summary, ignorenulls=True).over(
            _before(window)
        ),
        combine=coalesce,
    )


def preceding_max(column: str) -> Scan:
    """Return a scan for the maximum non-null value in the preceding rows."""
    return Scan(
        within=lambda window: F.max(column).over(_before(window)),
        summary=lambda _: F.max(column),
        carried=lambda summary, window: F.max(summary).over(_before(window)),
        combine=greatest,
    )


def running_sum(value: Column) -> Scan:
    """Return a scan for the sum of a non-null value up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda _: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(_before(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> Scan:
    """Return a scan for the number of rows in the group."""
    return Scan(
        within=lambda window: count("*").over(_unbounded_frame(window)),
        summary=lambda _: count("*"),
        carried=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ascending by ``order`` with nulls first. Created by :func:`order_groups`."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per window function."""
        window = Window.partitionBy(_KEY_HASH, *self.keys).orderBy(*self.order)
        non_skewed_df = self.whole.withColumns(
            {
                name: scan.combine(scan.within(window), lit(None))
                for name, scan in scans.items()
            }
        )
        sliced_df = None if self.sliced is None else self._scan_slices(scans)
        return replace(self, whole=non_skewed_df, sliced=sliced_df)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows. Later scans see only the remaining rows and reuse the same partitioning."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        non_skewed_df = self.whole.drop(_KEY_HASH)
        return (
            non_skewed_df
            if self.sliced is None
            else non_skewed_df.unionByName(self.sliced.drop(_SLICE))
        )

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = {name: f"_carried_{name}" for name in scans}

        summaries = self.sliced.groupBy(*slice_keys).agg(
            *(
                scan.summary(sort_key).alias(carry_cols[name])
                for name, scan in scans.items()
            )
        )
        carry_df = summaries.withColumns(
            {
                carry_cols[name]: scan.carried(col(carry_cols[name]), summary_window)
                for name, scan in scans.items()
            }
        )
        combined_exprs = {
            name: scan.combine(scan.within(slice_window), col(carry_cols[name]))
            for name, scan in scans.items()
        }
        # Always safe to broadcast: at most one row per skewed key plus one per shuffle partition.
        joined_df = null_safe_join(
            self.sliced, broadcast(carry_df), slice_keys, "inner"
        )
        return joined_df.withColumns(combined_exprs).drop(*carry_cols.values())


def order_groups(
    df: DataFrame, grouping: Grouping, order: Sequence[str]
) -> OrderedGroups:
    """Partition ``df`` for per-group window functions. It is rescanned if any keys are skewed."""
    non_skewed_df = df.where(~grouping.is_heavy()) if grouping.heavy_hashes else df
    # Hashes don't compress, so add the column after the shuffle.
    hashed_df = non_skewed_df.repartition(*grouping.keys).withColumn(
        _KEY_HASH, xxhash64(*grouping.keys)
    )
    if not grouping.heavy_hashes:
        return OrderedGroups(grouping.keys, order, hashed_df, None)
    # Use the input partition id as the last range key so tied rows can be split across slices.
    skewed_df = df.where(grouping.is_heavy()).withColumn(_SLICE, spark_partition_id())
    partitioned_df = skewed_df.repartitionByRange(*grouping.keys, *order, _SLICE)
    # Range boundaries are resampled on each evaluation, so materialize to keep the slices stable.
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
    return OrderedGroups(grouping.keys, order, hashed_df, sliced_df)


def materialize_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Materialize an expensive input, measure its key skew, then apply :func:`order_groups`."""
    materialized_df = materialize_if_needed(df)
    return order_groups(materialized_df, measure_grouping(materialized_df, keys), order)
