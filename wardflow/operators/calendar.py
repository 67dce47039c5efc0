"""Expand time ranges into one row per period, so reports can include periods with no data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from wardflow.functions.clock import period_number, period_start

# Maximum number of periods per exploded array. Longer ranges are expanded in blocks.
_BLOCK_SIZE = 4096


def explode_periods(
    df: DataFrame, start: Column, end: Column, period: timedelta, output_col: str
) -> DataFrame:
    """Explode each row into one row per period, from ``start``'s period to ``end``'s, inclusive.

    ``output_col`` holds the period start. Rows with a null or reversed range are dropped.
    """
    first_period = col("_low")
    last_period = col("_high")
    block_start = col("_block")
    return (
        df.withColumn("_low", period_number(start, period))
        .withColumn("_high", period_number(end, period))
        .where(first_period <= last_period)
        .withColumn(
            "_block", explode(sequence(first_period, last_period, lit(_BLOCK_SIZE)))
        )
        .withColumn(
            "_number",
            explode(
                sequence(block_start, least(block_start + _BLOCK_SIZE - 1, last_period))
            ),
        )
        .select(*df.columns, period_start(col("_number"), period).alias(output_col))
    )
