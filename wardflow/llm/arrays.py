"""NumPy and Arrow helpers for tasks. ``offsets`` split a flat array into consecutive segments."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Number of partial-sum rows a task buffers before merging them.
_PENDING_ROWS = 700_000
_BATCH_ROWS = 50_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size``, true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 1
) -> np.ndarray:
    """Return a polynomial hash of ``width`` values from each start, at a width-independent cost."""
    base = int(mix64(np.array([seed], np.uint64))[0]) | 1
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists have length zero."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def collect_lists_by_group(
    group_col: str, groups: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Return one row per group, collecting each of ``columns`` into a list in input order."""
    order = np.argsort(groups, kind="stable")
    unique_groups, sizes = np.unique(groups, return_counts=True)
    offsets = lengths_to_offsets(sizes)
    lists = {
        column: to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.record_batch({group_col: unique_groups, **lists})


def partial_sum_by_key(tables: Iterable[pa.Table], keys: list[str]) -> Batches:
    """Yield partial sums of the non-key columns by ``keys`` in bounded memory; keys may repeat."""
    pending: list[pa.Table] = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending)) >= _PENDING_ROWS:
            pending = [_sum_by_key(pending, keys)]
            if len(pending[0]) >= _PENDING_ROWS * 3 // 4:
                yield from pending.pop().to_batches(_BATCH_ROWS)
    if pending:
        yield from _sum_by_key(pending, keys).to_batches(_BATCH_ROWS)


def _sum_by_key(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    value_cols = [name for name in tables[0].column_names if name not in keys]
    grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
    sums = grouped.aggregate([(name, "sum") for name in value_cols])
    # Arrow's pool would retain the hash table's memory, so NumPy couldn't use it for the next chunk.
    pa.default_memory_pool().release_unused()
    return sums.rename_columns({f"{name}_sum": name for name in value_cols}).select(
        [*keys, *value_cols]
    )
