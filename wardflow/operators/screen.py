"""Bitmap prefilters that avoid shuffling rows a join or aggregation would not affect.

The relevant keys are hashed into size-bounded bitmaps, which are broadcast. As with a Bloom filter,
there are no false negatives, and possible matches go on to the exact join or aggregation. Saturated
bitmaps therefore affect performance but not results. Inputs are scanned more than once, so they
should be materialized or otherwise reusable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    greatest,
    isnull,
    lit,
    shiftright,
    substring,
    when,
    xxhash64,
)

from wardflow.operators.joins import semi_join
from wardflow.storage.sizes import estimate_input_bytes, is_small

# Each Spark bitmap has 2**15 bits, so at most 16 MB is broadcast.
_POSITION_BITS = 15
_MAX_BITMAPS = 4096
# Allocates 10 to 20 bits per stored event.
_INPUT_BYTES_PER_BITMAP = 128 << 10
# Duplicates are detected on the low bits of the hash, which include its bitmap number and position.
# With a billion keys, the false positive rate is about 0.1%.
_COMPARED_BITS = 40


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, fan_out: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may have a null-safe match in ``keys_df`` and rows that cannot.

    ``fan_out`` is the number of rows in ``df`` per stored row, if the input has been exploded.
    """
    # Equal values of different types have different hashes.
    if is_small(df, fan_out) or df.select(keys_df.columns).dtypes != keys_df.dtypes:
        return df, df.limit(0)
    hashes = keys_df.select(xxhash64(*keys_df.columns).alias("_hash"))
    return _split_by_hashes(df, keys_df.columns, hashes, fan_out)


def candidates(df: DataFrame, keys_df: DataFrame, fan_out: int = 1) -> DataFrame:
    """Return all rows with a match in ``keys_df``, possibly with false positives."""
    return split_by_keys(df, keys_df, fan_out)[0]


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like :func:`candidates`, for steps that tolerate extra keys and need no exact join after.

    Rows with the same key are either all kept or all dropped.
    """
    return semi_join(df, keys_df) if is_small(df) else candidates(df, keys_df)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``keys`` and rows known to be unique."""
    if is_small(df):
        return df, df.limit(0)
    return _split_by_hashes(df, keys, _find_duplicate_hashes(df, keys))


def nullify_unused_tiebreakers(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Set ``tiebreakers`` to null in most rows whose ``keys`` are unique and non-null."""
    if not tiebreakers or is_small(df):
        return df
    joined_df, is_bit_unset = _build_bitmap_filter(
        df, keys, _find_duplicate_hashes(df, keys)
    )
    may_tie = greatest(~is_bit_unset, *map(isnull, keys))
    tiebreaker_exprs = {name: when(may_tie, col(name)) for name in tiebreakers}
    return joined_df.withColumns(tiebreaker_exprs).select(df.columns)


def _find_duplicate_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    low_bits = xxhash64(*keys).bitwiseAND((1 << _COMPARED_BITS) - 1)
    counts = df.groupBy(low_bits.alias("_hash")).count()
    return counts.where(col("count") > 1)


def _split_by_hashes(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, fan_out: int = 1
) -> tuple[DataFrame, DataFrame]:
    joined_df, is_bit_unset = _build_bitmap_filter(df, keys, hashes, fan_out)
    return joined_df.where(~is_bit_unset).select(df.columns), joined_df.where(
        is_bit_unset
    ).select(df.columns)


def _build_bitmap_filter(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, fan_out: int = 1
) -> tuple[DataFrame, Column]:
    """Return ``df`` joined to bitmaps of ``hashes``, and a predicate for rows whose bit is unset."""
    estimated_bitmaps = estimate_input_bytes(df) * fan_out // _INPUT_BYTES_PER_BITMAP
    num_bitmaps = min(1 << estimated_bitmaps.bit_length(), _MAX_BITMAPS)
    index_exprs = {
        "_bitmap_no": shiftright("_hash", _POSITION_BITS).bitwiseAND(num_bitmaps - 1),
        "_position": col("_hash").bitwiseAND((1 << _POSITION_BITS) - 1),
    }
    # Ensure every bitmap exists so the candidate filter need not reject nulls. If it did, Spark
    # would convert the left join to an inner join and push a later semi or anti join below it.
    bitmap_placeholders = df.sparkSession.range(num_bitmaps, numPartitions=1).select(
        "id", lit(0)
    )
    bitmaps = (
        hashes.withColumns(index_exprs)
        .select(*index_exprs)
        .union(bitmap_placeholders)
        .repartition("_bitmap_no")
        .groupBy("_bitmap_no")
        .agg(bitmap_construct_agg("_position").alias("_bitmap"))
    )
    indexed_df = df.withColumn("_hash", xxhash64(*keys)).withColumns(index_exprs)
    joined_df = indexed_df.join(broadcast(bitmaps), "_bitmap_no", "left")
    position = col("_position").cast("int")
    byte = conv(F.hex(substring("_bitmap", shiftright(position, 3) + 1, 1)), 16, 10)
    return joined_df, getbit(byte.cast("int"), position % 8).eqNullSafe(0)
