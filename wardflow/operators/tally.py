"""Count key occurrences across multiple tables in a single aggregation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def count_by_key(key: str, **tables: DataFrame) -> DataFrame:
    """Return one row per key found in the single-column ``tables``, with its count in each table.

    This needs one shuffle of pre-aggregated counts, whereas outer joins would need one per table.
    """
    tagged_dfs = (
        df.toDF(key).withColumn("_table", lit(name)) for name, df in tables.items()
    )
    count_exprs = (count_if(col("_table") == name).alias(name) for name in tables)
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(key).agg(*count_exprs)


def count_for_keys(keys_df: DataFrame, **tables: DataFrame) -> DataFrame:
    """Like :func:`count_by_key`, but for exactly the keys in the single-column ``keys_df``."""
    counts = count_by_key(keys_df.columns[0], _wanted=keys_df, **tables)
    return counts.where(col("_wanted") > 0).drop("_wanted")
