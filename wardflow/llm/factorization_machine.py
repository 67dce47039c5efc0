"""A second-order factorisation machine (Rendle, 2010) for binary classification of sparse rows.

The interaction weight of features ``i`` and ``j`` is the dot product ``<v_i, v_j>`` of their latent
vectors. The sum over all pairs equals ``(|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2``, so scoring a row
is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

from wardflow.llm.arrays import lengths_to_offsets, ranges, segment_ids, segment_sums

_BATCH_ROWS = 32
_INIT_SCALE = 0.02
# AdaGrad's initial accumulator value. Prevents a few small gradients from causing large updates.
_DAMPING = 0.5


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in CSR format: feature ``indices`` and ``values``, delimited by ``offsets``."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entries = ranges(self.offsets[row_idx], lengths)
        return SparseRows(
            self.indices[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Row ``i`` of ``parameters`` holds feature ``i``'s linear weight, then its latent vector."""

    bias: float
    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the summed log loss gradient for their parameters."""
        probabilities, terms, sums = self._forward(rows)
        row_idx = segment_ids(np.diff(rows.offsets))
        grads = sums.take(row_idx, axis=0) - terms
        grads[:, 0] = 1
        grads *= ((probabilities - labels)[row_idx] * rows.values).astype(grads.dtype)[
            :, None
        ]
        features, inverse = np.unique(rows.indices, return_inverse=True)
        return features, np.column_stack(
            [np.bincount(inverse, column) for column in grads.T]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.indices, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.offsets)
        sum_squares = segment_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        logits = (
            self.bias
            + sums[:, 0]
            + (np.square(sums[:, 1:]).sum(axis=1) - sum_squares) / 2
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    features: int,
    rank: int = 8,
    epochs: int = 3,
    min_steps: int = 200,
    learning_rate: float = 0.1,
    weight_decay: float = 0.02,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise L2-regularised log loss with AdaGrad. With no rows, the model predicts 0.5."""
    parameters = np.zeros((features, 1 + rank), np.float32)
    num_positives = int(labels.sum())
    bias = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    model = FactorizationMachine(bias, parameters)
    if not len(labels):
        return model

    rng = np.random.default_rng(seed)
    seen_features = np.flatnonzero(np.bincount(rows.indices))
    parameters[seen_features, 1:] = rng.normal(
        0, _INIT_SCALE, (len(seen_features), rank)
    )
    accumulator = np.full_like(parameters, _DAMPING)
    num_batches = ceil(len(labels) / _BATCH_ROWS)
    for _ in range(max(epochs, ceil(min_steps / num_batches))):
        for batch in np.array_split(rng.permutation(len(labels)), num_batches):
            feature_idx, gradient = model.gradient(rows.take(batch), labels[batch])
            gradient += weight_decay * parameters[feature_idx]
            accumulator[feature_idx] += np.square(gradient)
            parameters[feature_idx] -= (
                learning_rate * gradient / np.sqrt(accumulator[feature_idx])
            )
    return model
