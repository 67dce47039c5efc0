"""SimHash near-duplicate detection with exact, tiled Hamming distance comparison.

A tile holds distinct fingerprints with the same popcount. The popcount difference is a lower bound
on Hamming distance, so only tiles whose popcounts are within the radius are paired. Tasks compare
each tile pair exhaustively using XOR and popcount.

Popcount pruning alone leaves a third of all pairs. To keep the work linear, tiles are built within
hash buckets (the ``cell`` column). Fingerprints are split into ``radius + 1`` bands, and any two
within the radius match in at least one band, so each is assigned to one bucket per band based on
that band's value. The bucket count grows with the corpus, and skewed buckets are split into more
tiles, whose pairs are distributed across all tasks. No matches are missed.
"""

from functools import partial
from itertools import pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardflow.llm.arrays import Batches, ranges, segment_ids
from wardflow.llm.corpus import select_id_and_text, row_key
from wardflow.llm.text import iter_text_chunks, split_words, get_utf8_buffers
from wardflow.operators.graph import connected_components
from wardflow.operators.task_components import find_component_roots
from wardflow.storage.scratch import materialize

_HASH_SEED = 42
# Number of tile rows compared at once, sized to keep the XOR results in the CPU cache.
_STRIP_ROWS = 64
# The most common popcount covers a tenth of all fingerprints and should fit in one tile.
_TILES_PER_CELL = 8


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Return the ``doc_id``, 64-bit SimHash ``fingerprint`` and ``component_id`` of each row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ASCII-lowercased shingles. Texts shorter than ``shingle_words`` form a single shingle, and null
    or blank texts have fingerprint zero. Fingerprints within Hamming distance ``radius`` are
    connected; ``component_id`` is the minimum ID in the connected component. Rows with null or
    duplicate IDs are grouped by text as usual. Groups with only null IDs get a null ``component_id``.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, radius, tile_size)
    min_ids = materialize(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return grouped.join(min_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group, preserving all columns.

    The row with the smallest ID is kept, with nulls ordered last.
    """
    sort_key = struct(col("doc_id").isNull(), "row_key")
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, radius, tile_size)
        .groupBy("group")
        .agg(F.min(sort_key)["row_key"].alias("row_key"))
    )
    # Deduplicate before the join so each task drops its duplicate rows ahead of the shuffle.
    dedup_window = Window.partitionBy("row_key").orderBy("row_key")
    return (
        docs.select(row_key(), struct("*").alias("row"))
        .withColumn("copy", row_number().over(dedup_window))
        .where(col("copy") == 1)
        .join(canonical_keys, "row_key")
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = 2048
) -> DataFrame:
    """Return edges with the same connectivity as all ``fingerprint`` pairs within ``radius``."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    tiles = materialize(
        _build_tiles(materialize(fingerprints.distinct()), radius, tile_size)
    )
    left_tiles = tiles.select(
        "cell",
        struct("ones", "part").alias("left_tile"),
        col("members").alias("left"),
        explode(sequence("ones", col("ones") + radius)).alias("ones"),
    )
    tile_pairs = left_tiles.join(tiles, ["cell", "ones"]).where(
        col("left_tile") <= struct("ones", "part")
    )
    return (
        tile_pairs.repartition("cell", "left_tile", "ones", "part")
        .select("left", col("members").alias("right"))
        .mapInArrow(partial(_compare_tiles, radius), "a long, b long")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's ID, key, fingerprint and ``group`` (its component's minimum fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = select_id_and_text(docs, row_key())
    schema = texts.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema
    hashed = materialize(
        texts.mapInArrow(partial(_add_fingerprints, shingle_words), schema)
    )
    components = connected_components(
        find_hamming_edges(hashed.select("fingerprint"), radius, tile_size)
    )
    groups = materialize(
        components.select(col("node").alias("fingerprint"), "component")
    )
    grouped = hashed.join(groups, "fingerprint", "left")
    return materialize(
        grouped.withColumn("group", coalesce("component", "fingerprint")).drop(
            "component"
        )
    )


def _build_tiles(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    n_buckets = max(1, ceil(fingerprints.count() / (_TILES_PER_CELL * tile_size)))
    bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        shiftrightunsigned(shiftleft("fingerprint", low), 64 - (high - low))
        for low, high in pairwise(bounds)
    ]
    buckets = [
        pmod(xxhash64(value), n_buckets) + n_buckets * i
        for i, value in enumerate(bands)
    ]
    bucketed = fingerprints.select(
        explode(array(*buckets)).alias("cell"),
        bit_count("fingerprint").alias("ones"),
        "fingerprint",
    )
    skewed = materialize(
        bucketed.groupBy("cell", "ones").count().where(col("count") > tile_size)
    )
    n_tiles = coalesce(F.ceil(col("count") / tile_size), lit(1))
    return (
        bucketed.join(skewed, ["cell", "ones"], "left")
        .withColumn("part", pmod(F.hash("fingerprint"), n_tiles))
        .repartition("cell", "ones", "part")
        .groupBy("cell", "ones", "part")
        .agg(collect_list("fingerprint").alias("members"))
    )


def _compare_tiles(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            edges = _find_tile_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if edges.size:
                # One edge from each fingerprint to its component root preserves connectivity.
                nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
                roots = nodes[
                    find_component_roots(*endpoints.reshape(2, -1), len(nodes))
                ]
                yield pa.record_batch(
                    {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
                )


def _find_tile_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a (2, n) array of edges within ``radius`` between two tiles, excluding self-loops."""
    matches = []
    for start in range(0, len(left), _STRIP_ROWS):
        strip = left[start : start + _STRIP_ROWS]
        distances = np.bitwise_count((strip[:, None] ^ right).view(np.uint64))
        row, column = np.divmod(np.flatnonzero(distances <= radius), len(right))
        matches.append([strip[row], right[column]])
    edges = np.concatenate(matches, axis=1)
    return edges[:, edges[0] != edges[1]]


def _add_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    for chunk in iter_text_chunks(batches):
        hashes, counts = _hash_shingles(chunk["text"], shingle_words)
        offsets = segment_ids(counts) * 256
        bit_counts = [
            np.bincount(offsets + byte, minlength=len(chunk) * 256).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = 2 * np.hstack(bit_counts) > counts[:, None]
        fingerprints = np.packbits(majority, bitorder="little").view("<i8")
        yield chunk.drop_columns("text").append_column("fingerprint", fingerprints)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count for each text."""
    words, offsets = split_words(texts)
    word_bytes, word_offsets = get_utf8_buffers(words)
    # Append a space to each word so that every shingle is a slice of a single buffer.
    buffer = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes().lower()
    word_starts = word_offsets + np.arange(len(word_offsets))

    lengths = np.diff(offsets)
    widths = np.minimum(lengths, shingle_words)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    positions = ranges(offsets[:-1], counts)
    starts = word_starts[positions]
    ends = word_starts[positions + np.repeat(widths, counts)] - 1
    shingles = (
        buffer[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    return np.fromiter(hashes, "<u8", len(positions)), counts
