"""Null-safe joins, and a lookup join that salts skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from wardflow.operators.skew import Grouping, measure_grouping
from wardflow.storage.scratch import materialize_if_needed


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality.

    No downstream step can reuse this join's partitioning, so adaptive query execution (AQE) is
    always free to split skewed partitions.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys_df`` on all of its columns."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df`` on all of its columns."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def lookup_join(df: DataFrame, lookup_df: DataFrame, grouping: Grouping) -> DataFrame:
    """Left join to ``lookup_df``, which must have at most one row per key. Null keys never match.

    AQE can't split a skewed join whose other side is an aggregate on the same keys, so skewed keys
    are salted here: their rows are spread across all partitions and their lookup row is replicated
    for each salt value.
    """
    keys = list(grouping.keys)
    if not grouping.heavy_hashes:
        return df.join(lookup_df, keys, "left")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(grouping.is_heavy(), num_partitions).otherwise(1)
    # Include the input partition id in the salt so that exact duplicates are also spread out.
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def materialized_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize an expensive input, measure its key skew, then apply :func:`lookup_join`."""
    materialized_df = materialize_if_needed(df)
    return lookup_join(
        materialized_df, lookup_df, measure_grouping(materialized_df, keys)
    )
