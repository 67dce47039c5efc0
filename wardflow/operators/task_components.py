"""The task-local step of graph contraction, run in Python workers on bounded chunks of edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task holds in memory at once.
_EDGES_PER_CHUNK = 500_000


def first_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with ``first``, the lowest-ranked node reachable within its edge chunk.

    The edge endpoints ``a`` and ``b``, and ``first``, are structs of ``rank`` and ``node``.
    """
    for chunk in _pieces(batches):
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("a", "b") for batch in chunk]
        )
        sort_indices = np.argsort(endpoints.field("rank").to_numpy())
        sorted_endpoints = endpoints.take(sort_indices)
        # Dictionary encoding assigns indices by first occurrence, so they follow rank order.
        node_indices = (
            sorted_endpoints.field("node").dictionary_encode().indices.to_numpy()
        )
        nodes = sorted_endpoints.take(np.unique(node_indices, return_index=True)[1])
        src, dst = node_indices[np.argsort(sort_indices)].reshape(2, -1)
        roots = nodes.take(find_component_roots(src, dst, len(nodes)))
        yield pa.record_batch({"node": nodes.field("node"), "first": roots})


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _EDGES_PER_CHUNK:
            yield chunk
            chunk, num_edges = [], 0
    if num_edges:
        yield chunk


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
