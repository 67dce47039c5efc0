"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned using bounds computed from a sample. Spark sorts each range,
spilling to disk if needed, and each text is compared in full with the previous one to find runs of
duplicates. Equality is never decided by a hash.

A heavily duplicated text is sampled often, so range bounds fall among its copies and spread the
skew across several ranges. These split runs are then merged by comparing their first rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    first,
    lag,
    last,
    length,
    lit,
    ntile,
    replace,
    row_number,
    rpad,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from wardflow.llm.corpus import WHITESPACE, select_id_and_text, partitions_for
from wardflow.storage.scratch import materialize

# Range bounds compare this many leading bytes; a digest orders texts that share the prefix.
_PREFIX_BYTES = 16
_SAMPLES_PER_RANGE = 20
_ROWS_PER_RANGE = 10_000
# Caps the sample size and the range bounds sent to every task. Past the cap, ranges grow instead.
_MAX_RANGES = 250_000


def find_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITESPACE
) -> DataFrame:
    """Group texts that are identical after removing ``ignored_chars``.

    Each group keeps the row whose original text has the most code points, breaking ties by smallest
    id, nulls last. Returns one row per input row: ``doc_id``, ``keep_id`` (the retained row's id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Null and blank texts form
    one group. Fully duplicated rows are each counted, and only one can be marked ``kept``.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    num_rows = docs.count()
    num_ranges = min(
        partitions_for(docs.sparkSession, num_rows, _ROWS_PER_RANGE), _MAX_RANGES
    )
    sample = docs.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_rows, 1)), seed=0
    )
    range_bounds = _compute_range_bounds(
        _normalise_texts(sample, ignored_chars), num_ranges
    )
    runs = _number_runs(
        _assign_ranges(_normalise_texts(docs, ignored_chars), range_bounds)
    )
    return _merge_split_runs(materialize(runs, free_shuffles=True))


def _normalise_texts(docs: DataFrame, ignored_chars: str) -> DataFrame:
    content = col("text")
    for character in ignored_chars:
        content = replace(content, lit(character), lit(""))
    normalised = select_id_and_text(docs).select(
        "doc_id",
        length("text").alias("length"),
        content.cast("binary").alias("content"),
    )
    return normalised.withColumn("text_sha256", sha2("content", 256))


def _content_key() -> Column:
    prefix = rpad(F.hex(substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")
    return concat(prefix, substring("text_sha256", 1, 16))


def _sort_key() -> Column:
    """Return the content key salted with a ``doc_id`` hash, so duplicates can span ranges."""
    return concat(_content_key(), F.hex(xxhash64("doc_id")))


def _compute_range_bounds(sample: DataFrame, num_ranges: int) -> list[str]:
    """Return at most ``num_ranges - 1`` ascending sort keys that partition the sample evenly."""
    keys = sample.select(_sort_key().alias("key"))
    bucketed_keys = keys.withColumn(
        "range", ntile(num_ranges).over(Window.orderBy("key"))
    )
    lower_bounds = (
        bucketed_keys.where(col("range") > 1).groupBy("range").agg(F.min("key"))
    )
    return sorted({key for _, key in lower_bounds.collect()})


def _assign_ranges(texts: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Partition rows by ``range``, setting ``split`` if a bound falls among a text's duplicates."""
    num_steps = len(range_bounds).bit_length()
    # Sentinels "!" and "~" sort before and after every key, so binary search needs no bounds check.
    padding = ["~"] * (2**num_steps - len(range_bounds))
    padded_bounds = split(lit(",".join(["!", *range_bounds, *padding])), ",")
    range_id = aggregate(
        lit([2**step for step in reversed(range(num_steps))]).cast("array<int>"),
        lit(0),
        lambda low, step: when(
            padded_bounds[low + step] <= col("key"), low + step
        ).otherwise(low),
    )
    lower = padded_bounds[col("range")]
    upper = padded_bounds[col("range") + 1]
    return (
        texts.withColumn("key", _sort_key())
        .withColumn("range", range_id)
        .withColumn(
            "split", lower.startswith(_content_key()) | upper.startswith(_content_key())
        )
        .repartitionById(len(range_bounds) + 1, "range")
        .drop("key")
    )


def _number_runs(texts: DataFrame) -> DataFrame:
    """Number the runs of duplicates in each range. Only a split run's first row keeps content."""
    range_window = Window.partitionBy("range").orderBy(
        "content", desc("length"), asc_nulls_last("doc_id")
    )
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = col("head")
    return (
        texts.withColumn(
            "head", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .withColumns(
            {
                "run": count_if(is_run_start).over(cumulative_window),
                "keep_id": last(when(is_run_start, struct("doc_id")), True).over(
                    cumulative_window
                )["doc_id"],
            }
        )
        .withColumn("content", when(is_run_start & col("split"), col("content")))
        .withColumn("group_size", count("*").over(Window.partitionBy("range", "run")))
    )


def _merge_split_runs(runs: DataFrame) -> DataFrame:
    content_window = Window.partitionBy("content")
    rank_window = content_window.orderBy(
        desc("length"), asc_nulls_last("doc_id"), "range"
    )
    merged_group = struct(
        first("doc_id").over(rank_window).alias("keep_id"),
        F.sum("group_size").over(content_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("leads"),
    )
    # Safe to broadcast: at most one split run per range end, so ``_MAX_RANGES`` bounds the size.
    merged_runs = runs.where(col("head") & col("split")).select(
        "range", "run", merged_group.alias("group")
    )
    group = coalesce("group", struct("keep_id", "group_size", lit(True).alias("leads")))
    return runs.join(broadcast(merged_runs), ["range", "run"], "left").select(
        "doc_id",
        group["keep_id"].alias("keep_id"),
        group["group_size"].alias("group_size"),
        (col("head") & group["leads"]).alias("kept"),
        "text_sha256",
    )
