"""Detect skewed (heavy) keys too large for one task, such as the id of all unidentified patients."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, xxhash64

from wardflow.storage.sizes import is_small

# Session config: split every key with more rows than this, regardless of cluster size.
HEAVY_KEY_ROWS = "spark.wardflow.heavyKeyRows"

# Splitting a small key costs more than it saves, while an unsplit huge key would spill.
_NEVER_SPLIT_ROWS = 250_000
_ALWAYS_SPLIT_ROWS = 5_000_000
# Expected sample size for the smallest skewed key; enough to estimate its size within about 10%.
_SAMPLED_ROWS = 400
# Caps the number of skewed keys. Any key beyond the cap holds less than 1/10,000 of all rows.
_MAX_HEAVY_KEYS = 10_000


@dataclass(frozen=True)
class Grouping:
    """Key columns and the hashes of the skewed key values that need splitting.

    The hashes only affect how work is distributed, never an operator's result. A grouping measured
    on a stored table can therefore be reused for any DataFrame derived from that table.
    """

    keys: tuple[str, ...]
    heavy_hashes: tuple[int, ...] = ()

    def is_heavy(self) -> Column:
        return xxhash64(*self.keys).isin(*self.heavy_hashes)


def measure_grouping(rows: DataFrame, keys: Sequence[str]) -> Grouping:
    """Detect keys with more than one core's share of the rows, which would cause straggler tasks.

    This scans the key columns, so ``rows`` should be materialized or otherwise reusable.
    """
    spark = rows.sparkSession
    if configured_threshold := spark.conf.get(HEAVY_KEY_ROWS, None):
        min_threshold = max_threshold = int(configured_threshold)
    elif is_small(rows):
        return Grouping(tuple(keys))
    else:
        min_threshold = _NEVER_SPLIT_ROWS
        max_threshold = _ALWAYS_SPLIT_ROWS

    fraction = min(1.0, _SAMPLED_ROWS / min_threshold)
    sample_df = rows.select(xxhash64(*keys).alias("key_hash")).sample(
        fraction=fraction, seed=0
    )
    # The rollup adds a grand total row, which sorts first.
    key_sizes = sample_df.rollup("key_hash").agg((count("*") / fraction).alias("size"))
    large_keys_df = key_sizes.where(col("size") > min_threshold).orderBy(
        desc("size"), "key_hash"
    )
    top_rows = large_keys_df.limit(_MAX_HEAVY_KEYS + 1).collect()
    if not top_rows:
        return Grouping(tuple(keys))
    threshold = min(
        top_rows[0].size / spark.sparkContext.defaultParallelism, max_threshold
    )
    return Grouping(
        tuple(keys), tuple(row.key_hash for row in top_rows[1:] if row.size > threshold)
    )
