"""Exact percentiles of integer measures, such as durations in minutes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``frequency``, cumulative ``at_or_below`` and ``group_size`` per group and value.

    Rows are aggregated first, so the window processes one row per distinct value regardless of
    group size. ``extra_aggs`` are additional aggregates to compute per value.
    """
    counts = df.groupBy(*keys, value_col).agg(
        count("*").alias("frequency"), *extra_aggs
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "at_or_below": F.sum("frequency").over(cumulative_window),
            "group_size": F.sum("frequency").over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over :func:`build_histogram` output.

    This is the smallest value with at least ``percent`` percent of the rows at or below it.
    """
    meets_threshold = col("at_or_below") * 100 >= col("group_size") * percent
    return F.min(when(meets_threshold, col(value_col)))
