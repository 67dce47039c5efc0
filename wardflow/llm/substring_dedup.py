"""Remove substrings that occur earlier in the corpus, using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half the window size. Every window contains a full
block, so any duplicate of that window has a rolling hash that matches the block at the same offset.

1. **Probe.** Build a sharded index of block fingerprints and probe it with every block-sized
   rolling window. Short fingerprints are sufficient because false positives only add work.
2. **Extend.** Extend matching probes and blocks in both directions to their enclosing windows.
   Pairwise extension would be quadratic for passages shared by many documents, so all matches are
   extended at once: windows are grouped by a fingerprint of over 96 bits, and all but the earliest
   in each group are marked as duplicates.
3. **Remove.** Merge overlapping duplicates into maximal spans and remove them from the text.

Before each of the two shuffles, tasks resolve duplicates within each chunk and emit one
representative entry, so frequent passages do not cause shard skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, xxhash64

from wardflow.llm.arrays import (
    Batches,
    to_list_array,
    interval_mask,
    from_list_array,
    collect_lists_by_group,
    lengths_to_offsets,
    mix64,
    segment_ids,
    segment_sums,
    rolling_hashes,
)
from wardflow.llm.corpus import (
    WHITESPACE,
    select_id_and_text,
    partitions_for,
    total_text_bytes,
)
from wardflow.llm.text import Tokens, from_bytes, iter_text_chunks, get_utf8_buffers
from wardflow.storage.scratch import materialize

Entries = dict[str, np.ndarray]

# Roles that determine how a shard handles an entry, in processing order.
_PASS_ON, _INDEX, _LOOK_UP = range(3)

# Target shard sizes: bytes of text to index, and number of windows to compare.
_SHARD_TEXT_BYTES = 32 << 20
_SHARD_WINDOWS = 1_500_000

_LOCATION_FIELDS = "row array<long>, start array<int>"
_ANCHOR_SCHEMA = f"shard int, {_LOCATION_FIELDS}, key array<int>, role tinyint"
_WINDOW_SCHEMA = f"shard int, {_LOCATION_FIELDS}, key array<int>, digest array<long>, doc_id array<long>, role tinyint"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " spans array<struct<start: long, end: long>>"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document ID, then by position. Duplicates are detected in the
    original input, before any removal. Returns one row per input row: ``doc_id``, the remaining
    ``text`` with its whitespace preserved, ``n_words``, ``n_removed`` and the removed ``spans`` as
    half-open ranges of word positions.

    Texts shorter than the window are unchanged, and null texts become empty. Rows with a null ID
    are unchanged and excluded from matching. Rows with the same ID and text count as one document
    and get the same result. Different texts sharing an ID each have only their own duplicate spans
    removed; if two contain the same sequence at the same position, a hash breaks the tie.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    block = (window + 1) // 2
    spark = docs.sparkSession
    texts = _add_row_key(select_id_and_text(docs))
    texts_with_id = texts.where(col("doc_id").isNotNull())

    shards = partitions_for(spark, total_text_bytes(texts_with_id), _SHARD_TEXT_BYTES)
    anchors = _map_distinct_rows(
        texts_with_id, partial(_emit_anchors, block, shards), _ANCHOR_SCHEMA
    )
    matches = _query_shards(anchors, shards, _probe_anchors)

    match_count = matches.agg(F.sum(F.size("start"))).first()[0] or 0
    shards = partitions_for(spark, match_count * block, _SHARD_WINDOWS)
    extend = partial(_extend_matches, block, window, shards)
    windows = _map_distinct_rows(
        texts_with_id.join(matches, "row"), extend, _WINDOW_SCHEMA
    )
    duplicates = _query_shards(windows, shards, _find_duplicate_windows)

    return texts.join(duplicates, "row", "left").mapInArrow(
        partial(_remove_spans, window), _RESULT_SCHEMA
    )


def _add_row_key(texts: DataFrame) -> DataFrame:
    """Add a ``row`` key shared only by identical rows. Reuse unique IDs, which compress better."""
    duplicate_ids = materialize(texts.groupBy("doc_id").count().where(col("count") > 1))
    row_key = when(isnull("count"), col("doc_id")).otherwise(xxhash64("doc_id", "text"))
    return texts.join(duplicate_ids, "doc_id", "left").select(
        "doc_id", "text", row_key.alias("row")
    )


def _map_distinct_rows(
    texts: DataFrame, map_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    # Sort so that a retried task builds the same chunks and resolves the same entries locally.
    sorted_texts = texts.sortWithinPartitions("row")
    return sorted_texts.mapInArrow(
        lambda batches: map_fn(_drop_consecutive_duplicates(batches)), schema
    )


def _drop_consecutive_duplicates(batches: Batches) -> Batches:
    """Keep the first of each run of identical rows so that a task processes each row only once."""
    prev_key = None
    for batch in filter(len, batches):
        row_keys = batch["row"].to_numpy()
        is_first = np.append(row_keys[0] != prev_key, row_keys[1:] != row_keys[:-1])
        prev_key = row_keys[-1]
        yield batch if is_first.all() else batch.filter(is_first)


def _query_shards(
    entries: DataFrame, shards: int, query_fn: Callable[[Batches], Iterator[Entries]]
) -> DataFrame:
    """Run ``query_fn`` on each shard and group the resulting ``start`` positions by ``row``."""

    def query_and_reshard(batches: Batches) -> Batches:
        return (
            _shard_by_document(locations, shards) for locations in query_fn(batches)
        )

    starts = (
        entries.repartitionById(shards, "shard")
        .sortWithinPartitions("role")
        .mapInArrow(query_and_reshard, f"shard int, {_LOCATION_FIELDS}")
        .repartitionById(shards, "shard")
        .mapInArrow(_group_starts_by_document, "row long, start array<int>")
    )
    return materialize(starts, free_shuffles=True)


def _emit_anchors(block: int, shards: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = Tokens.words(chunk["text"])
        positions = words.window_starts(block)
        hashes = rolling_hashes(words.hashes(), positions, block)
        locations = _to_doc_locations(chunk, words, positions)
        is_block = locations["start"] % block == 0

        codes, uniques = pd.factorize(hashes)
        yield _shard_resolved_locations(
            _filter_entries(locations, np.bincount(codes)[codes] > 1),
            shards,
            key=pa.int32(),
        )

        # Pick one representative entry per hash, preferring an aligned block.
        rep_indices = np.empty(len(uniques), np.int64)
        rep_indices[codes] = np.arange(len(codes))
        rep_indices[codes[is_block]] = np.flatnonzero(is_block)
        for role, mask in (
            (_INDEX, is_block[rep_indices]),
            (_LOOK_UP, ~is_block[rep_indices]),
        ):
            yield _shard_by_hash(
                role,
                _filter_entries(locations, rep_indices[mask]),
                uniques[mask],
                shards,
            )


def _probe_anchors(batches: Batches) -> Iterator[Entries]:
    """Index one block per key, stream the shard's probes, and yield both sides of each match."""
    blocks: Entries = {}
    for role, entry_batches in _group_by_role(batches):
        if role == _PASS_ON:
            yield from entry_batches
        elif role == _INDEX:
            for entries in entry_batches:
                blocks = _concat_entries([blocks, entries])
                keys = pd.Series(blocks["key"])
                yield _filter_entries(blocks, keys.duplicated(keep=False).to_numpy())
                blocks = _filter_entries(blocks, ~keys.duplicated().to_numpy())
        elif blocks:
            index = pd.Index(blocks["key"])
            is_matched = np.zeros(len(blocks["key"]), bool)
            for probes in entry_batches:
                block_idx = index.get_indexer(probes["key"])
                is_matched[block_idx[block_idx >= 0]] = True
                yield _filter_entries(probes, block_idx >= 0)
            yield _filter_entries(blocks, is_matched)


def _extend_matches(block: int, window: int, shards: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        words = Tokens.words(chunk["text"])
        matches = _to_batch_positions(chunk["start"], words.offsets, block)
        # A window's first full block starts fewer than ``block`` words after the window start.
        is_candidate = interval_mask(
            np.maximum(matches - block + 1, 0), matches + 1, len(words.codes)
        )
        positions = words.window_starts(window)
        positions = positions[is_candidate[positions]]

        word_hashes = words.hashes()
        hashes = rolling_hashes(word_hashes, positions, window)
        digests = rolling_hashes(mix64(word_hashes), positions, window, seed=2).view(
            np.int64
        )
        locations = _to_doc_locations(chunk, words, positions)
        doc_ids = chunk["doc_id"].to_numpy()[words.text_numbers()[positions]]
        extra_cols = {"digest": digests, "doc_id": doc_ids}
        is_dup = _has_earlier_duplicate(
            {**locations, **extra_cols, "key": hashes.astype(np.int32)}
        )
        null_cols = {"key": pa.int32(), **dict.fromkeys(extra_cols, pa.int64())}
        yield _shard_resolved_locations(
            _filter_entries(locations, is_dup), shards, **null_cols
        )
        locations = _filter_entries(locations, ~is_dup)
        extra_cols = _filter_entries(extra_cols, ~is_dup)
        yield _shard_by_hash(_INDEX, locations, hashes[~is_dup], shards, **extra_cols)


def _find_duplicate_windows(batches: Batches) -> Iterator[Entries]:
    """Yield a shard's duplicate windows, retaining only the earliest occurrences in memory."""
    windows: Entries = {}
    for role, entry_batches in _group_by_role(batches):
        if role == _PASS_ON:
            yield from entry_batches
            continue
        for entries in entry_batches:
            windows = _concat_entries([windows, entries])
            is_dup = _has_earlier_duplicate(windows)
            yield _filter_entries(windows, is_dup)
            windows = _filter_entries(windows, ~is_dup)


def _has_earlier_duplicate(windows: Entries) -> np.ndarray:
    digest_codes, _ = pd.factorize(windows["digest"])
    group_ids, uniques = pd.factorize(
        digest_codes << 32 | windows["key"].view(np.uint32)
    )
    is_earliest = np.ones(len(group_ids), bool)
    for sort_key in (windows["doc_id"], windows["start"], windows["row"]):
        group_min = np.full(len(uniques), np.iinfo(sort_key.dtype).max, sort_key.dtype)
        np.minimum.at(group_min, group_ids[is_earliest], sort_key[is_earliest])
        is_earliest &= sort_key == group_min[group_ids]
    return ~is_earliest


def _remove_spans(window: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        data, byte_offsets = get_utf8_buffers(chunk["text"])
        word_starts = _find_word_starts(data, byte_offsets)
        offsets = np.searchsorted(word_starts, byte_offsets)
        duplicate_starts = _to_batch_positions(chunk["start"], offsets, window)
        text_idx, starts, ends = _merge_overlapping_windows(
            duplicate_starts, window, offsets
        )

        # Each removed span includes its trailing whitespace.
        byte_starts = word_starts[starts]
        byte_ends = np.minimum(
            np.append(word_starts, len(data))[ends], byte_offsets[text_idx + 1]
        )
        bounds = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))

        span_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(chunk)))
        output_offsets = (
            byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": from_bytes(data[keep_mask], output_offsets, pa.string()),
                "n_words": np.diff(offsets),
                "n_removed": segment_sums(ends - starts, span_offsets),
                "spans": to_list_array(spans, span_offsets),
            }
        )


def _find_word_starts(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    is_whitespace = np.logical_or.reduce([data == byte for byte in WHITESPACE.encode()])
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[byte_offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)


def _merge_overlapping_windows(
    starts: np.ndarray, window: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows and return each span's text index, start and end."""
    starts = np.sort(starts)
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (np.diff(starts) > window) | (np.diff(text_idx) > 0)
    return (
        text_idx[is_new_span],
        starts[is_new_span],
        starts[np.roll(is_new_span, -1)] + window,
    )


def _to_doc_locations(
    chunk: pa.RecordBatch, words: Tokens, positions: np.ndarray
) -> Entries:
    """Convert chunk-level word positions to row keys and document-relative positions."""
    text_idx = words.text_numbers()[positions]
    starts = (positions - words.offsets[text_idx]).astype(np.int32)
    return {"row": chunk["row"].to_numpy()[text_idx], "start": starts}


def _to_batch_positions(
    starts: pa.ListArray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Invert :func:`_to_doc_locations`, keeping starts where ``width`` words fit in the text."""
    flat_starts, counts = from_list_array(starts)
    text_idx = segment_ids(counts)
    positions = offsets[text_idx] + flat_starts
    return positions[positions + width <= offsets[text_idx + 1]]


def _filter_entries(entries: Entries, indexer: np.ndarray) -> Entries:
    return {name: values[indexer] for name, values in entries.items()}


def _concat_entries(parts: Iterable[Entries]) -> Entries:
    parts = [part for part in parts if part]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _shard_by_hash(
    role: int,
    locations: Entries,
    hashes: np.ndarray,
    shards: int,
    **extra_cols: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per shard, using the high 32 hash bits to shard and the low 32 as the key."""
    shard = ((hashes >> 32) * shards >> 32).astype(np.int32)
    batch = collect_lists_by_group(
        "shard", shard, {**locations, "key": hashes.astype(np.int32), **extra_cols}
    )
    return batch.append_column("role", np.full(len(batch), role, np.int8))


def _shard_by_document(entries: Entries, shards: int) -> pa.RecordBatch:
    """Build one row per shard, assigning all of a document's locations to the same shard."""
    shard = (mix64(entries["row"].view(np.uint64)) % shards).astype(np.int32)
    return collect_lists_by_group(
        "shard", shard, {name: entries[name] for name in ("row", "start")}
    )


def _shard_resolved_locations(
    locations: Entries, shards: int, **null_cols: pa.DataType
) -> pa.RecordBatch:
    """Distribute already resolved locations evenly across shards as pass-through entries."""
    batch = _shard_by_document(locations, shards)
    for name, dtype in null_cols.items():
        batch = batch.append_column(name, pa.nulls(len(batch), pa.list_(dtype)))
    return batch.append_column("role", np.full(len(batch), _PASS_ON, np.int8))


def _group_by_role(batches: Batches) -> Iterator[tuple[int, Iterator[Entries]]]:
    """Yield each role with its entries in size-bounded batches. Input must be sorted by role."""

    def split_by_role() -> Iterator[tuple[int, Entries]]:
        for batch in batches:
            runs = np.unique(
                batch["role"].to_numpy(), return_index=True, return_counts=True
            )
            for role, start, count in zip(*runs):
                yield role, _flatten_entries(
                    batch.slice(start, count).drop_columns("role")
                )

    for role, group in groupby(split_by_role(), itemgetter(0)):
        yield role, _rebatch_entries(map(itemgetter(1), group))


def _rebatch_entries(parts: Iterator[Entries]) -> Iterator[Entries]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part["start"])
        if size >= _SHARD_WINDOWS:
            yield _concat_entries(buffer)
            buffer, size = [], 0
    if buffer:
        yield _concat_entries(buffer)


def _flatten_entries(batch: pa.RecordBatch) -> Entries:
    return {
        name: batch[name].flatten().to_numpy()
        for name in batch.column_names
        if name != "shard"
    }


def _group_starts_by_document(batches: Batches) -> Batches:
    if parts := [_flatten_entries(batch) for batch in batches]:
        locations = _concat_entries(parts)
        yield collect_lists_by_group(
            "row", locations["row"], {"start": locations["start"]}
        )
