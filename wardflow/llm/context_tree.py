"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from n-gram counts.

Each byte is decomposed into eight binary decisions, each identified by the preceding bits. Every
decision has a tree of contexts: the last byte, the last two, and so on. A node computes a
Krichevsky-Trofimov (KT) estimate from its counts of zeros and ones, and its weighted probability is
half that estimate plus half the product of its children's weighted probabilities. A prediction
mixes the estimates along a context's path, weighting each node by how well it fits the training
data relative to its children.

The KT estimate is independent of bit order, so training only needs counts of n-grams (a byte plus
its context). Subtrees keyed by the last two bytes are independent and are processed in separate
tasks. Only the level above them, at most 256 nodes per decision, is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright

from wardflow.llm.corpus import partitions_for
from wardflow.llm.text import Tokens, get_utf8_buffers

# A subtree holds up to 256 ** (depth - 1) n-grams and must fit in a single task.
DEPTHS = range(2, 5)

# Never occurs in valid UTF-8. Used as the end-of-text marker and to pad the initial context.
_BOUNDARY = 0xFF
_GRAMS_PER_TASK = 200_000


def byte_grams(depth: int, texts: pa.Array) -> Tokens:
    """Pack each byte and end-of-text marker into an integer with its ``depth`` preceding bytes.

    The predicted byte is the most significant, and the oldest context byte the least.
    """
    data, offsets = get_utf8_buffers(texts)
    pad_positions = np.concatenate(
        [np.repeat(offsets[:-1], depth), np.full(8, len(data))]
    )
    padded = np.insert(data, pad_positions, _BOUNDARY)
    starts = offsets + depth * np.arange(len(offsets))
    ngrams = np.ndarray(starts[-1] - depth + 1, "<i8", padded, strides=(1,))
    # The first padding byte after a text is its end marker; the other padding is not predicted.
    skipped_positions = (starts[1:-1, None] - np.arange(1, depth)).ravel()
    ngrams = np.delete(ngrams & (256 ** (depth + 1) - 1), skipped_positions)
    return Tokens.of(pa.array(ngrams), offsets + np.arange(len(offsets)))


def with_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``bits``, each byte's code length in context, to n-gram counts (``token``, ``trained``).

    N-grams unseen in training are scored too, using the contexts that were seen.
    """
    last_two_bytes = shiftright("token", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    num_partitions = partitions_for(
        ngrams.sparkSession, ngrams.count(), _GRAMS_PER_TASK
    )
    subtrees = (
        ngrams.withColumn("lot", pmod(F.hash(last_two_bytes), num_partitions))
        .repartitionById(num_partitions, "lot")
        .groupBy("lot")
    )
    sum_cols = ["ones", "total", "log_children"]
    node_schema = "node long, ones double, total double, log_children double"
    upper_nodes = (
        subtrees.applyInArrow(
            lambda group: _compute_upper_nodes(depth, group), node_schema
        )
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
        .sort_by("node")
    )
    top_mixture = _compute_top_level_mixture(
        _Level(*(upper_nodes[name].to_numpy() for name in ["node", *sum_cols]))
    )
    schema = ngrams.withColumn("bits", lit(None).cast("double")).schema
    return subtrees.applyInArrow(
        lambda group: _compute_code_lengths(depth, top_mixture, group), schema
    )


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree depth, sorted by id. An id packs the decision, then the context."""

    nodes: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    log_children: np.ndarray | None = None

    def estimate(self) -> np.ndarray:
        """Return each node's KT estimate of the probability that the next bit is 1."""
        return (self.ones + 0.5) / (self.total + 1)

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log weighted probability and the mixture weight of its KT estimate."""
        log_kt = (
            _log_gamma(self.ones + 0.5)
            + _log_gamma(self.total - self.ones + 0.5)
            - _log_gamma(self.total + 1)
            - 2 * math.lgamma(0.5)
        )
        if self.log_children is None:
            return log_kt, np.ones(len(self.nodes))
        log_sum = np.logaddexp(log_kt, self.log_children)
        return log_sum - math.log(2), np.exp(log_kt - log_sum)

    def parents(self, log_weighted: np.ndarray) -> tuple["_Level", np.ndarray]:
        """Return the parent level (oldest context byte dropped) and each node's parent index."""
        nodes, parent_idx = np.unique(self.nodes >> 8, return_inverse=True)
        sums = (
            np.bincount(parent_idx, values)
            for values in (self.ones, self.total, log_weighted)
        )
        return _Level(nodes, *sums), parent_idx


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, distinct = pd.factorize(values)
    return np.fromiter(map(math.lgamma, distinct), np.float64, len(distinct))[codes]


def _iter_bit_predictions(
    depth: int, ngrams: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, _Level, np.ndarray]]:
    """Evaluate complete subtrees bottom-up for each of the eight bit positions.

    Yields each n-gram's bit, its mixture probability of a 1 over depths 2 and deeper, the subtrees'
    contribution to the depth-1 nodes, and each n-gram's index into those nodes.
    """
    tokens = ngrams["token"].to_numpy()
    counts = ngrams["trained"].to_numpy()
    byte, context = np.divmod(tokens, 256**depth)
    for position in reversed(range(8)):
        bit = byte >> position & 1
        decision = (byte | 256) >> (position + 1)
        nodes, node_idx = np.unique(
            decision * 256**depth + context, return_inverse=True
        )
        level = _Level(
            nodes, np.bincount(node_idx, counts * bit), np.bincount(node_idx, counts)
        )
        mixture = np.zeros(len(tokens))
        for _ in range(depth - 1):
            log_weighted, kt_weight = level.weigh()
            mixture += kt_weight[node_idx] * (level.estimate()[node_idx] - mixture)
            level, parent_idx = level.parents(log_weighted)
            node_idx = parent_idx[node_idx]
        yield bit, mixture, level, node_idx


def _compute_upper_nodes(depth: int, ngrams: pa.Table) -> pa.Table:
    return pa.concat_tables(
        pa.table(
            [level.nodes, level.ones, level.total, level.log_children],
            ["node", "ones", "total", "log_children"],
        )
        for _, _, level, _ in _iter_bit_predictions(depth, ngrams)
    )


def _compute_top_level_mixture(level: _Level) -> tuple[np.ndarray, np.ndarray]:
    """Return, per depth-1 node, the mixture term for it and its root, and the residual weight."""
    log_weighted, kt_weight = level.weigh()
    roots, root_idx = level.parents(log_weighted)
    root_weight = roots.weigh()[1][root_idx]
    contribution, residual_weight = np.zeros((2, 256 * 256))
    contribution[level.nodes] = (
        root_weight * roots.estimate()[root_idx]
        + (1 - root_weight) * kt_weight * level.estimate()
    )
    residual_weight[level.nodes] = (1 - root_weight) * (1 - kt_weight)
    return contribution, residual_weight


def _compute_code_lengths(
    depth: int, top_mixture: tuple[np.ndarray, np.ndarray], ngrams: pa.Table
) -> pa.Table:
    contribution, residual_weight = top_mixture
    code_lengths = np.zeros(len(ngrams))
    for bit, mixture, level, node_idx in _iter_bit_predictions(depth, ngrams):
        node = level.nodes[node_idx]
        prob_one = contribution[node] + residual_weight[node] * mixture
        code_lengths -= np.log2(np.where(bit, prob_one, 1 - prob_one))
    return ngrams.drop_columns("lot").append_column("bits", pa.array(code_lengths))
