"""Select the latest record per key using aggregation.

Partial aggregation reduces each task's rows to one per key before the shuffle, so a heavily
duplicated key costs no more than any other. Structs compare field by field, with nulls first and
strings by code point, so the result does not depend on input order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when, xxhash64

from wardflow.operators.joins import null_safe_join
from wardflow.operators.skew import Grouping

# Spark sorts by the grouping keys. Ids often share a prefix, so a leading hash speeds up the sort.
_KEY_HASH = "_key_hash"


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, breaking ties on the remaining columns."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = _group_by_hashed_keys(df, keys).agg(
        F.max(struct(*order, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def pivot_latest(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    pivot_groups: Mapping[str, Sequence[str]],
    order: Sequence[str],
    also: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Pivot to one row per key with the latest record of each pivot group, in a single shuffle.

    ``pivot_groups`` maps each output column to the ``pivot_col`` values it covers. The column is a
    struct of the latest record's ``order`` columns, or null if the key has no matching rows.
    ``also`` lists extra columns to include in each struct, which break any remaining ties.
    """
    also = also or {}
    agg_exprs = [
        F.max(
            when(col(pivot_col).isin(*values), struct(*order, *also.get(name, ())))
        ).alias(name)
        for name, values in pivot_groups.items()
    ]
    return _group_by_hashed_keys(df, keys).agg(*agg_exprs).select(*keys, *pivot_groups)


def distinct_with_max(
    df: DataFrame,
    grouping: Grouping,
    detail_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate on the keys and ``detail_cols``, adding the per-key max of each of ``values``.

    Non-skewed keys need one shuffle and one sort for both steps. Skewed keys are pre-aggregated
    map-side, and the resulting row per key is joined back by broadcast.
    """
    keys = grouping.keys
    max_exprs = [F.max(value).alias(name) for name, value in values.items()]
    key_window = Window.partitionBy(_KEY_HASH, *keys)
    non_skewed_df = (
        df.where(~grouping.is_heavy())
        .repartition(*keys)
        .groupBy(xxhash64(*keys).alias(_KEY_HASH), *keys, *detail_cols)
        .agg(*max_exprs)
        .select(
            *keys,
            *detail_cols,
            *(F.max(name).over(key_window).alias(name) for name in values)
        )
    )
    if not grouping.heavy_hashes:
        return non_skewed_df
    skewed_df = df.where(grouping.is_heavy())
    skewed_max_df = broadcast(skewed_df.groupBy(*keys).agg(*max_exprs))
    distinct_df = skewed_df.select(*keys, *detail_cols).distinct()
    return non_skewed_df.unionByName(
        null_safe_join(distinct_df, skewed_max_df, keys, "inner")
    )


def _group_by_hashed_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.groupBy(xxhash64(*keys).alias(_KEY_HASH), *keys)
