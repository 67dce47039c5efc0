"""Count tokens across a corpus and sum per-token values for each document.

The table of distinct tokens grows with the corpus, so it can't be broadcast in full. Joining every
occurrence to it would shuffle more data than the corpus itself, with frequent tokens as hot keys.
Instead, a bounded set of the most frequent tokens is looked up map-side, and only the remaining
rare tokens go through a join. The sums don't depend on the frequency threshold.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from wardflow.llm.arrays import Batches, to_list_array, partial_sum_by_key, segment_sums
from wardflow.llm.text import Tokens, iter_text_chunks
from wardflow.storage.scratch import materialize

Tokenize = Callable[[pa.Array], Tokens]


def count_tokens(texts: DataFrame, tokenize: Tokenize, token_type: str) -> DataFrame:
    """Count each ``token`` in ``text`` overall (``seen``) and in ``training`` rows (``trained``)."""
    schema = f"token {token_type}, seen long, trained long"
    return (
        texts.select("text", "training")
        .mapInArrow(partial(_count_partition_tokens, tokenize), schema)
        .groupBy("token")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


@dataclass(frozen=True)
class TokenValues:
    """A materialized :func:`count_tokens` result and the names of its double columns to sum."""

    tokenize: Tokenize
    table: DataFrame
    values: list[str]
    max_broadcast_tokens: int


def sum_by_document(texts: DataFrame, tables: Mapping[str, TokenValues]) -> DataFrame:
    """Replace ``text`` with each table's value columns, summed over the row's tokens."""
    frequent, rare = {}, {}
    fields = [texts.drop("text").schema.toDDL()]
    for name, spec in tables.items():
        is_frequent = col("seen") >= _find_frequency_threshold(
            spec.table, spec.max_broadcast_tokens
        )
        columns = ["token", *spec.values]
        frequent[name] = (
            spec.tokenize,
            spec.table.where(is_frequent).select(columns).toArrow(),
        )
        rare[name] = spec.table.where(~is_frequent).select(columns)
        token_type = spec.table.schema["token"].dataType.simpleString()
        fields += [
            *(f"{value} double" for value in spec.values),
            f"{name} array<{token_type}>",
        ]

    # Materialize the generated row IDs so they stay stable across task retries.
    partial_sums = texts.mapInArrow(
        partial(_sum_frequent_token_values, frequent), ", ".join(fields)
    )
    indexed = materialize(partial_sums.withColumn("row", monotonically_increasing_id()))
    totals = indexed.drop(*tables)
    for name, spec in tables.items():
        occurrences = indexed.select("row", explode(name).alias("token")).join(
            rare[name], "token"
        )
        rare_sums = occurrences.groupBy("row").agg(
            struct(*(F.sum(value).alias(value) for value in spec.values)).alias("rest")
        )
        total_cols = {
            v: col(v) + coalesce(col("rest")[v], lit(0.0)) for v in spec.values
        }
        totals = (
            totals.join(rare_sums, "row", "left").withColumns(total_cols).drop("rest")
        )
    return totals.drop("row")


def _find_frequency_threshold(table: DataFrame, budget: int) -> int:
    """Return the smallest power-of-two frequency reached by at most ``budget`` tokens."""
    bit_length = length(F.bin("seen"))
    for n_bits, n_tokens in sorted(
        table.groupBy(bit_length).count().collect(), reverse=True
    ):
        budget -= n_tokens
        if budget < 0:
            return 1 << n_bits
    return 1


def _count_partition_tokens(tokenize: Tokenize, batches: Batches) -> Batches:
    def count_chunk_tokens(chunk: pa.RecordBatch) -> pa.Table:
        tokens = tokenize(chunk["text"])
        is_training = np.repeat(
            chunk["training"].to_numpy(zero_copy_only=False), tokens.lengths
        )
        counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
        held_out = np.bincount(tokens.codes[~is_training], minlength=len(counts))
        return pa.table(
            {"token": tokens.vocabulary, "seen": counts, "trained": counts - held_out}
        )

    return partial_sum_by_key(
        map(count_chunk_tokens, iter_text_chunks(batches)), ["token"]
    )


def _sum_frequent_token_values(
    frequent: Mapping[str, tuple[Tokenize, pa.Table]], batches: Batches
) -> Batches:
    indexes = {
        name: pd.Index(table["token"].to_numpy())
        for name, (_, table) in frequent.items()
    }
    values = {
        # The trailing zero is the default for tokens missing from the index (position -1).
        name: {
            value: np.append(table[value].to_numpy(), 0.0)
            for value in table.column_names[1:]
        }
        for name, (_, table) in frequent.items()
    }
    for chunk in iter_text_chunks(batches):
        result = chunk.drop_columns("text")
        for name, (tokenize, _) in frequent.items():
            tokens = tokenize(chunk["text"])
            lookup_idx = indexes[name].get_indexer(
                tokens.vocabulary.to_numpy(zero_copy_only=False)
            )
            for value, column in values[name].items():
                sums = segment_sums(
                    column[lookup_idx].take(tokens.codes), tokens.offsets
                )
                result = result.append_column(value, sums)
            rare_idx = np.flatnonzero((lookup_idx < 0).take(tokens.codes))
            rare_tokens = tokens.vocabulary.take(tokens.codes[rare_idx])
            result = result.append_column(
                name, to_list_array(rare_tokens, rare_idx.searchsorted(tokens.offsets))
            )
        yield result
