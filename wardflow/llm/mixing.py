"""Mixing sources to target weights, where a document may belong to several sources.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow
allocates each pattern's words to the source quotas, so that a shared document counts once and
nothing is repeated while unused text is available. Each pattern's documents are then sampled in a
seeded order, over multiple epochs if needed, until every source has received its allocation.

Only the cutoff ranks are computed. A document's copy count then follows from its own rank, which
avoids sorting a whole source in one task. Text is not shuffled either, except when a cutoff falls
within a group of duplicate rows.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.corpus import sanitized_text, word_count
from wardflow.llm.flow import (
    Pattern,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from wardflow.storage.scratch import materialize

_CUTOFF_SCHEMA = pa.schema(
    {
        "pattern": pa.list_(pa.string()),
        "turn": pa.int32(),
        "source": pa.string(),
        "epochs": pa.int32(),
        "rest": pa.int64(),
    }
)


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


@dataclass(frozen=True)
class MixPlan:
    """Target size per source, allocations from patterns to sources, and sampling cutoffs.

    A source gets less than its target only if it shares too many documents with other sources.
    """

    targets: dict[Source, float]
    flows: dict[Pattern, dict[Source, int]]
    stops: DataFrame


class Mixer:
    """Plans and samples any number of mixes from ``docs``, computing document sizes only once.

    ``sources`` is an array column that defaults to ``array(source)``. Null is a valid source.
    ``size`` defaults to the word count. Documents with no size or no source are never sampled.
    Rows with the same id and text are adjacent in the sampling order and are sampled individually.
    Other columns may have any name, and empty input produces an empty mix.

    The flow is solved on the driver, so exceeding ``max_patterns`` distinct patterns raises
    ``ValueError``.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column | None = None,
        size: Column | None = None,
        seed: int = 0,
        max_patterns: int = 200_000,
    ):
        sources = array("source") if sources is None else sources
        source_names = coalesce(sources.cast("array<string>"), array())
        hash_cols = [sanitized_text()] if "text" in docs.columns else []
        if size is None:
            size = word_count()
        else:
            size = greatest(size.cast("long"), lit(0))
            hash_cols.append(size)
        self._docs = docs
        self._measures = [
            sort_array(array_distinct(source_names)).alias("pattern"),
            xxhash64(lit(seed), col("doc_id").cast("long"), *hash_cols).alias("rank"),
            size.alias("size"),
        ]
        self._measured = materialize(docs.select("doc_id", *self._measures))

        patterns_df = self._measured.groupBy("pattern").agg(
            F.sum("size"), count("*").alias("rows")
        )
        totals = patterns_df.limit(max_patterns + 1).collect()
        if len(totals) > max_patterns:
            raise ValueError(
                f"over {max_patterns} membership patterns; group the sources first"
            )
        totals.sort(key=lambda row: [source_order(source) for source in row.pattern])
        self.pattern_sizes: dict[Pattern, int] = {
            tuple(row[0]): row[1] for row in totals
        }
        self.source_sizes: Counter[Source] = Counter()
        for pattern, pattern_size in self.pattern_sizes.items():
            self.source_sizes.update(dict.fromkeys(pattern, pattern_size))

        # The rank's leading bits split n documents into about sqrt(n) buckets of sqrt(n) each. Only
        # the bucket totals and the documents in buckets that contain a cutoff need sorting.
        bucket_bits = max((row.rows for row in totals), default=0).bit_length() // 2
        self._slice = shiftright("rank", 64 - max(bucket_bits, 1))

    @property
    def total_size(self) -> int:
        return sum(self.pattern_sizes.values())

    def plan(
        self, weights: Mapping[Source, float], total: float, max_epochs: int = 2
    ) -> MixPlan:
        """Allocate ``total`` by ``weights``, sampling each document at most ``max_epochs`` times.

        Each target is capped at ``max_epochs`` times the source's size, and the excess is
        redistributed to the other sources by weight. Documents are never split, so each cutoff is
        within half a document of its allocation. Sources without a weight are not sampled.
        """
        caps = {source: max_epochs * size for source, size in self.source_sizes.items()}
        targets = allocate_capped_shares(total, weights, caps)
        quotas = {source: round(target) for source, target in targets.items()}
        flows = solve_min_cost_flow(self.pattern_sizes, quotas, max_epochs)
        return MixPlan(targets, flows, materialize(self._stops(self._cuts(flows))))

    def decisions(self, plan: MixPlan) -> DataFrame:
        """Return ``doc_id``, ``pattern``, ``size`` and ``draws`` (each copy's source) per row."""
        return self._with_draws(self._measured, plan).select(
            "doc_id", "pattern", "size", "draws"
        )

    def draw(self, plan: MixPlan) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, unchanged, once per sampled copy."""
        draws_df = self._with_draws(
            self._docs.select(struct("*").alias("row"), *self._measures), plan
        )
        return draws_df.select(inline(array_repeat("row", F.size("draws"))))

    def _cuts(self, flows: dict[Pattern, dict[Source, int]]) -> DataFrame:
        """Split each pattern's cumulative flows into full ``epochs`` and a remainder (``rest``)."""
        cutoffs = [
            dict(
                zip(
                    _CUTOFF_SCHEMA.names,
                    (pattern, source_idx, source, *divmod(cumulative_flow, size)),
                )
            )
            for pattern, flow in flows.items()
            if (size := self.pattern_sizes[pattern])
            for source_idx, (source, cumulative_flow) in enumerate(
                zip(flow, accumulate(flow.values()))
            )
        ]
        return self._docs.sparkSession.createDataFrame(
            pa.Table.from_pylist(cutoffs, _CUTOFF_SCHEMA)
        )

    def _stops(self, cutoffs_df: DataFrame) -> DataFrame:
        """Resolve each cutoff's remainder to the ``last`` rank with a row midpoint before it.

        ``last`` also holds that rank's row count (``rows``) and how many are sampled (``taken``).
        """
        bucketed_df = self._measured.where(col("size") > 0).withColumn(
            "slice", self._slice
        )
        bucket_sizes_df = bucketed_df.groupBy("pattern", "slice").agg(
            F.sum("size").alias("size")
        )
        offset = F.sum("size").over(
            Window.partitionBy("pattern").orderBy("slice")
        ) - col("size")
        # Safe to broadcast: one bucket per cutoff, and ``max_patterns`` bounds the cutoff count.
        cutoff_buckets_df = (
            bucket_sizes_df.withColumn("before", offset)
            .join(broadcast(cutoffs_df), "pattern")
            .withColumn("rest", col("rest") - col("before"))
            .where((col("rest") >= 0) & (col("rest") < col("size")))
            .drop("size", "before")
        )
        cutoff_keys = ["pattern", "turn", "source", "epochs", "slice", "rest"]
        rank_totals_df = (
            bucketed_df.join(broadcast(cutoff_buckets_df), ["pattern", "slice"])
            .groupBy(*cutoff_keys, "rank")
            .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        )
        offset = F.sum("size").over(
            Window.partitionBy(*cutoff_keys).orderBy("rank")
        ) - col("size")
        max_rows = ceil((col("rest") - offset) / (col("size") / col("rows")) - 0.5)
        boundary = F.max(when(col("taken") > 0, struct("rank", "rows", "taken"))).alias(
            "last"
        )
        cutoff = struct("turn", "source", "epochs", "slice", "last")
        return (
            rank_totals_df.withColumn("taken", least(max_rows, "rows"))
            .groupBy(*cutoff_keys)
            .agg(boundary)
            .groupBy("pattern")
            .agg(sort_array(collect_list(cutoff)).alias("stops"))
        )

    def _with_draws(self, df: DataFrame, plan: MixPlan) -> DataFrame:
        def append_draws(acc: Column, cutoff: Column) -> Column:
            rank, boundary = col("rank"), cutoff["last"]
            sampled_at_boundary = (rank == boundary["rank"]) & (
                col("repeat") <= boundary["taken"]
            )
            in_partial_epoch = (
                (self._slice < cutoff["slice"])
                | (rank < boundary["rank"])
                | sampled_at_boundary
            )
            num_copies = (
                cutoff["epochs"] + when(in_partial_epoch, 1).otherwise(0) - F.size(acc)
            )
            return concat(acc, array_repeat(cutoff["source"], num_copies))

        empty_array = array().cast("array<string>")
        draws = when(col("size") > 0, aggregate("stops", empty_array, append_draws))
        joined_df = _number_boundary_rows(df, plan.stops).join(
            broadcast(plan.stops), "pattern", "left"
        )
        return joined_df.withColumn("draws", coalesce(draws, empty_array))


def _number_boundary_rows(df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add ``repeat``: the row number within a rank that is split by a cutoff, otherwise 1."""
    rank_keys = ["pattern", "rank"]
    boundaries_df = cutoffs_df.select("pattern", inline("stops.last"))
    split_ranks_df = broadcast(
        boundaries_df.where(col("taken") < col("rows")).select(rank_keys)
    )
    if split_ranks_df.isEmpty():
        return df.withColumn("repeat", lit(1))

    # Number duplicates within each input partition; only the partition counts are combined.
    position_cols = {
        "task": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    duplicates_df = materialize(
        df.join(split_ranks_df, rank_keys, "left_semi").withColumns(position_cols)
    )
    partition_keys = [*rank_keys, "task"]
    offset = F.sum("count").over(Window.partitionBy(rank_keys).orderBy("task")) - col(
        "count"
    )
    offsets_df = (
        duplicates_df.groupBy(partition_keys)
        .count()
        .select(*partition_keys, offset.alias("earlier"))
    )
    row_number = col("earlier") + F.row_number().over(
        Window.partitionBy(partition_keys).orderBy("serial")
    )
    numbered_df = duplicates_df.join(offsets_df, partition_keys).select(
        *df.columns, row_number.alias("repeat")
    )
    unsplit_df = df.join(split_ranks_df, rank_keys, "left_anti")
    return numbered_df.unionByName(unsplit_df.withColumn("repeat", lit(1)))
