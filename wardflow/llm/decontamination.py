"""Benchmark contamination detection using SimHash over item-sized sliding windows.

Benchmark items are bucketed into size classes 25% apart. For each class, every window of that many
terms in every document gets a 64-bit SimHash; prefix sums make the cost independent of window size.
Multi-index hashing returns every item fingerprint within a Hamming radius. Each candidate is
aligned with its item and verified by the weighted Jaccard similarity of their shingles.

A few edits can move a fingerprint beyond any useful radius, so an inverted index of item shingles
adds every span with enough weighted overlap to reach both the similarity threshold and the best
SimHash match. The result is equivalent to verifying every item at every position.

A *term* is a lowercased run of letters and digits, so matching ignores case, punctuation and
spacing. Terms are weighted by inverse document frequency (IDF) over the items. Documents are
scanned once per benchmark shard and are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wardflow.llm.arrays import (
    Batches,
    lengths_to_offsets,
    ranges,
    mix64,
    segment_ids,
    segment_sums,
    rolling_hashes,
)
from wardflow.llm.corpus import select_id_and_text, row_key, sanitized_text
from wardflow.llm.hamming import HammingIndex, WindowSimHash
from wardflow.llm.text import Tokens, iter_text_chunks
from wardflow.storage.scratch import materialize, materialize_if_needed

_MAX_WEIGHT = 4
# An item longer than its size class is indexed by this many evenly spaced windows.
_WINDOWS_PER_ITEM = 4
# Batch sizes: window start positions to fingerprint, and shingles to compare.
_STRETCH_TERMS = 8192
_SHINGLES_PER_BATCH = 1 << 19

_MATCH_SCHEMA = "item_id long, start long, end long, distance long, similarity double"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A match is an item-length span, possibly clipped at a text boundary, that reaches
    ``min_similarity``. Matches within the Hamming ``radius`` are found first and prune the search.

    Items with fewer than ``min_terms`` terms, including null and empty ones, are too short to
    identify a text and never match. The benchmark is indexed in shards of about ``part_bytes`` of
    text, which bounds the data collected and broadcast without affecting results.
    """

    radius: int = 7
    shingle_terms: int = 2
    min_similarity: float = 0.6
    min_terms: int = 5
    part_bytes: int = 4 << 20


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the best match, if any, of each benchmark item (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``row_key``, ``item_id``, the half-open term positions ``start`` and
    ``end``, the Hamming ``distance`` and the ``similarity``. Ties go to the earliest match. Rows in
    both inputs are matched on their own text, even if their ids are null or duplicated.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs, row_key())
    schema = f"{texts.drop('text').schema.toDDL()}, {_MATCH_SCHEMA}"
    sanitized_items = benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    )
    items = materialize_if_needed(sanitized_items.distinct())
    num_items, total_bytes = items.agg(
        F.count("*"), F.sum(octet_length("text") + 8)
    ).first()
    num_shards = ceil((total_bytes or 1) / config.part_bytes)
    weights = _TermWeights(items, num_items)

    def match_shard(shard_id: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), num_shards) == shard_id
        )
        index = _ItemIndex(shard_items.toArrow(), weights, config)
        # Materialize so that this shard's index is released before the next one is built.
        return materialize(texts.mapInArrow(partial(_scan, index), schema))

    return reduce(DataFrame.union, map(match_shard, range(num_shards)))


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched items and highest similarity."""
    match_summary = matches.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return (
        select_id_and_text(docs, row_key())
        .join(match_summary, "row_key", "left")
        .select(
            "doc_id",
            col("similarity").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("similarity", lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows with no benchmark match, preserving all columns."""
    # Materialize so that Spark sees how small this side is and can avoid shuffling the documents.
    contaminated_keys = materialize(matches.select("row_key").distinct())
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select("row.*")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term hashes of ``texts`` and each text's offset into them."""
    words = Tokens.words(texts)
    normalised = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    # For scripts written without spaces, treat each character as a term.
    split_pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\p{L}\p{M}\p{N}]+"
    terms = Tokens.words(pc.replace_substring_regex(normalised, split_pattern, r" \1 "))
    return words.expanded(terms.hashes(), terms.offsets)


def _count_document_frequencies(batches: Batches) -> Batches:
    """For each chunk, yield every distinct ``term`` and the number of ``texts`` containing it."""
    for chunk in iter_text_chunks(batches):
        terms, offsets = _hash_terms(chunk["text"])
        occurrences = pd.DataFrame(
            {"text": segment_ids(np.diff(offsets)), "term": terms}
        )
        distinct, counts = np.unique(
            occurrences.drop_duplicates()["term"], return_counts=True
        )
        yield pa.record_batch({"term": distinct.view(np.int64), "texts": counts})


class _TermWeights:
    """IDF term weights over all ``count`` items, in whole bits from 1 to ``_MAX_WEIGHT``."""

    def __init__(self, items: DataFrame, count: int):
        count = max(count, 2**_MAX_WEIGHT)
        # Safe to collect for any item count: at most 16 times the mean terms per item qualify.
        common_terms = (
            items.mapInArrow(_count_document_frequencies, "term long, texts long")
            .groupBy("term")
            .agg(F.sum("texts").alias("texts"))
            .where(col("texts") * 2**_MAX_WEIGHT > count)
            .toArrow()
        )
        idf = np.log2(count / common_terms["texts"].to_numpy()).clip(min=1)
        self._common = pd.Index(common_terms["term"].to_numpy().view(np.uint64))
        self._weights = np.append(idf, _MAX_WEIGHT).astype(np.uint8)

    def of(self, terms: np.ndarray) -> np.ndarray:
        return self._weights[self._common.get_indexer(terms)]


class _Shingles:
    """The overlapping shingles of a term sequence, each weighted by the sum of its term weights."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, width: int):
        starts = np.arange(len(terms) - width + 1)
        cum_weights = lengths_to_offsets(weights)
        self._width = width
        self.hashes = rolling_hashes(terms, starts, width)
        self._weights = cum_weights[starts + width] - cum_weights[starts]

    def within(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the span index, hash and weight of every shingle in each span."""
        counts = np.maximum(ends - starts - self._width + 1, 0)
        positions = ranges(starts, counts)
        return segment_ids(counts), self.hashes[positions], self._weights[positions]


class _ShingleIndex:
    """Index of each item's distinct shingles, stored as ``codes`` into a ``vocabulary`` of hashes.

    A match shares at least ``min_similarity`` of an item's ``total`` weight. The item's most common
    shingles are pruned, up to half of that threshold (``unlisted`` holds their weight), so the
    indexed shingles always account for at least the other half.
    """

    def __init__(self, shingles: _Shingles, offsets: np.ndarray, config: MatchConfig):
        starts, ends = offsets[:-1], offsets[1:]
        ends = np.where(ends - starts >= config.min_terms, ends, starts)
        item_idx, hashes, weights = shingles.within(starts, ends)
        bounds = item_idx.searchsorted(np.arange(len(offsets)))
        self.total = segment_sums(weights, bounds)

        _, inverse, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        order = np.lexsort((hashes, -frequencies[inverse], item_idx))
        hashes, weights = hashes[order], weights[order]
        cum_weights = np.cumsum(weights) - lengths_to_offsets(self.total)[item_idx]
        is_common = cum_weights <= self.total[item_idx] * config.min_similarity / 2
        self.unlisted = segment_sums(weights * is_common, bounds)

        entries = pd.DataFrame({"item": item_idx, "hash": hashes, "weight": weights})
        postings = entries[~is_common].drop_duplicates()
        self.codes, self.vocabulary = postings["hash"].factorize()
        self.items = postings["item"].to_numpy()
        self.weights = postings["weight"].to_numpy()
        self.offsets = self.items.searchsorted(np.arange(len(offsets)))

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sorted batches of (item, position, weight) for ``hashes`` found in the index."""
        codes = self.vocabulary.get_indexer(hashes)
        hit_positions = np.flatnonzero(codes >= 0)
        positions_by_code = hit_positions[np.argsort(codes[hit_positions])]
        frequencies = np.bincount(codes[hit_positions], minlength=len(self.vocabulary))
        starts = lengths_to_offsets(frequencies)[self.codes]
        counts = frequencies[self.codes]
        for batch in _batch_slices(segment_sums(counts, self.offsets)):
            entries = np.arange(self.offsets[batch.start], self.offsets[batch.stop])
            position = positions_by_code[ranges(starts[entries], counts[entries])]
            entry_idx = np.repeat(entries, counts[entries])
            order = np.argsort(self.items[entry_idx] * len(hashes) + position)
            yield self.items[entry_idx[order]], position[order], self.weights[
                entry_idx[order]
            ]


class _ItemIndex:
    """Index of one benchmark shard: shingles, shingle index and a Hamming index per size class."""

    def __init__(
        self, items: pa.Table, term_weights: _TermWeights, config: MatchConfig
    ):
        self.search = config
        self.term_weights = term_weights
        self.item_ids = items["item_id"].combine_chunks()
        terms, self.offsets = _hash_terms(items["text"].combine_chunks())
        self.lengths = np.diff(self.offsets)

        weights = term_weights.of(terms)
        self.shingles = _Shingles(terms, weights, config.shingle_terms)
        self.by_shingle = _ShingleIndex(self.shingles, self.offsets, config)

        # Maps each window size to its Hamming index and the item and offset of each fingerprint.
        self.classes: dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]] = {}
        max_length = self.lengths.max(initial=0)
        simhash = WindowSimHash(terms, weights, _MAX_WEIGHT * max_length)
        self.fingerprints = simhash.of(self.offsets[:-1], self.offsets[1:])
        size = max(config.min_terms, config.shingle_terms)
        while size <= max_length:
            next_size = ceil(size * 1.25)
            members = np.flatnonzero(
                (size <= self.lengths) & (self.lengths < next_size)
            )
            if len(members):
                self.classes[size] = self._size_class(size, members, simhash)
            size = next_size

    def _size_class(
        self, size: int, members: np.ndarray, simhash: WindowSimHash
    ) -> tuple:
        shifts = (
            np.linspace(0, self.lengths[members] - size, _WINDOWS_PER_ITEM)
            .round()
            .astype(int)
        )
        item_idx, shift = np.unique(
            [np.tile(members, _WINDOWS_PER_ITEM), shifts.ravel()], axis=1
        )
        starts = self.offsets[item_idx] + shift
        return (
            HammingIndex(simhash.of(starts, starts + size), self.search.radius),
            item_idx,
            shift,
        )


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Slice ``sizes`` into batches of about ``_SHINGLES_PER_BATCH``, never splitting an entry."""
    _, starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // _SHINGLES_PER_BATCH, return_index=True
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def _scan(index: _ItemIndex, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        terms, offsets = _hash_terms(chunk["text"])
        if not (index.classes and len(terms)):
            continue
        weights = index.term_weights.of(terms)
        shingles = _Shingles(terms, weights, index.search.shingle_terms)
        hamming_matches = _verify_candidates(
            index, shingles, _find_hamming_candidates(index, terms, weights, offsets)
        )
        shingle_candidates = _find_shingle_candidates(
            index, shingles, offsets, hamming_matches
        )
        best_matches = _select_best_matches(
            pd.concat(
                [
                    hamming_matches,
                    *(
                        _verify_candidates(index, shingles, batch)
                        for batch in shingle_candidates
                    ),
                ]
            )
        )
        if best_matches.empty:
            continue
        text_idx = best_matches["text"].to_numpy()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(text_idx),
                "row_key": chunk["row_key"].take(text_idx),
                "item_id": index.item_ids.take(best_matches["item"].to_numpy()),
                "start": best_matches["start"].to_numpy() - offsets[text_idx],
                "end": best_matches["end"].to_numpy() - offsets[text_idx],
                "distance": _hamming_distances(index, terms, weights, best_matches),
                "similarity": best_matches["similarity"].to_numpy(),
            }
        )


def _find_hamming_candidates(
    index: _ItemIndex, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> pd.DataFrame:
    """Return a candidate span for each text window within the Hamming radius of an item window."""
    term_to_text = segment_ids(np.diff(offsets))
    max_window_size = max(index.classes)
    candidates = []
    for batch_start in range(0, len(terms), _STRETCH_TERMS):
        batch = slice(batch_start, batch_start + _STRETCH_TERMS + max_window_size)
        simhash = WindowSimHash(
            terms[batch], weights[batch], _MAX_WEIGHT * max_window_size
        )
        text_idx = term_to_text[batch_start : batch_start + _STRETCH_TERMS]
        positions = batch_start + np.arange(len(text_idx))
        is_text_start = offsets[text_idx] == positions
        remaining = offsets[text_idx + 1] - positions
        for size, (hamming_index, items, shifts) in index.classes.items():
            # Treat a text shorter than the window size as a single window.
            starts = np.flatnonzero(is_text_start | (remaining >= size))
            ends = starts + np.minimum(remaining[starts], size)
            window_idx, entry_idx, _ = hamming_index.within_radius(
                simhash.of(starts, ends)
            )
            hit_starts = starts[window_idx]
            candidates.append(
                [
                    text_idx[hit_starts],
                    items[entry_idx],
                    positions[hit_starts] - shifts[entry_idx],
                ]
            )
    return _build_spans(index, offsets, *np.concatenate(candidates, axis=1))


def _find_shingle_candidates(
    index: _ItemIndex,
    shingles: _Shingles,
    offsets: np.ndarray,
    known_matches: pd.DataFrame,
) -> Iterator[pd.DataFrame]:
    """Yield batches of all spans that could match an item at least as well as ``known_matches``.

    The fraction of an item's weight contained in a span is an upper bound on their similarity.
    """
    shingle_index = index.by_shingle
    width = index.search.shingle_terms
    term_to_text = segment_ids(np.diff(offsets))
    known_pairs = pd.Index(known_matches["item"] * len(offsets) + known_matches["text"])
    thresholds = np.append(known_matches["similarity"], index.search.min_similarity)
    for hits in shingle_index.hits(shingles.hashes):
        in_one_text = term_to_text[hits[1]] == term_to_text[hits[1] + width - 1]
        item_idx, position, weight = (values[in_one_text] for values in hits)
        pair_key = item_idx * len(offsets) + term_to_text[position]
        min_overlap = (
            thresholds[known_pairs.get_indexer(pair_key)]
            * shingle_index.total[item_idx]
        ).astype(np.int64)
        required_weight = np.maximum(min_overlap - shingle_index.unlisted[item_idx], 1)

        # From its first hit, a span must extend to the hit that reaches the required weight.
        cum_weights = lengths_to_offsets(weight)
        last_hit = cum_weights.searchsorted(cum_weights[:-1] + required_weight) - 1
        first_hit = np.flatnonzero(np.append(pair_key, -1)[last_hit] == pair_key)
        min_start = (
            position[last_hit[first_hit]] + width - index.lengths[item_idx[first_hit]]
        )
        has_prev_hit = (first_hit > 0) & (
            pair_key[first_hit - 1] == pair_key[first_hit]
        )
        min_start = np.where(
            has_prev_hit, np.maximum(min_start, position[first_hit - 1] + 1), min_start
        )
        counts = np.maximum(position[first_hit] - min_start + 1, 0)
        hit_idx = np.repeat(first_hit, counts)
        yield _build_spans(
            index,
            offsets,
            term_to_text[position[hit_idx]],
            item_idx[hit_idx],
            ranges(min_start, counts),
        )


def _build_spans(
    index: _ItemIndex,
    offsets: np.ndarray,
    text_idx: np.ndarray,
    item_idx: np.ndarray,
    start: np.ndarray,
) -> pd.DataFrame:
    """Build distinct item-length spans beginning at ``start``, clipped to their text boundaries."""
    end = np.minimum(start + index.lengths[item_idx], offsets[text_idx + 1])
    spans = {
        "text": text_idx,
        "item": item_idx,
        "start": np.maximum(start, offsets[text_idx]),
        "end": end,
    }
    return pd.DataFrame(spans).drop_duplicates()


def _verify_candidates(
    index: _ItemIndex, shingles: _Shingles, spans: pd.DataFrame
) -> pd.DataFrame:
    """Score ``spans`` and return the best match per text and item, with its ``similarity``."""
    similarity = np.zeros(len(spans))
    for batch in _batch_slices(index.lengths[spans["item"]]):
        similarity[batch] = _jaccard_similarities(index, shingles, spans.iloc[batch])
    return _select_best_matches(
        spans.assign(similarity=similarity)[similarity >= index.search.min_similarity]
    )


def _select_best_matches(matches: pd.DataFrame) -> pd.DataFrame:
    ranked = matches.sort_values(
        ["similarity", "start", "end"], ascending=[False, True, True]
    )
    return ranked.drop_duplicates(["text", "item"])


def _hamming_distances(
    index: _ItemIndex, terms: np.ndarray, weights: np.ndarray, matches: pd.DataFrame
) -> np.ndarray:
    """Return the Hamming distance between the fingerprints of each span and its full item."""
    item_idx, start, end = (
        matches[name].to_numpy() for name in ("item", "start", "end")
    )
    lengths = end - start
    fingerprints = np.zeros(len(matches), np.uint64)
    for batch in _batch_slices(lengths):
        positions = ranges(start[batch], lengths[batch])
        bounds = lengths_to_offsets(lengths[batch])
        simhash = WindowSimHash(
            terms[positions], weights[positions], _MAX_WEIGHT * lengths.max()
        )
        fingerprints[batch] = simhash.of(bounds[:-1], bounds[1:])
    return np.bitwise_count(fingerprints ^ index.fingerprints[item_idx]).astype(
        np.int64
    )


def _jaccard_similarities(
    index: _ItemIndex, shingles: _Shingles, spans: pd.DataFrame
) -> np.ndarray:
    """Compute weighted Jaccard similarity of shingle multisets from total weight and difference."""
    item_idx = spans["item"].to_numpy()
    span_shingles = shingles.within(spans["start"].to_numpy(), spans["end"].to_numpy())
    item_shingles = index.shingles.within(
        index.offsets[item_idx], index.offsets[item_idx + 1]
    )
    pair_idx, hashes, weights = map(np.concatenate, zip(span_shingles, item_shingles))
    signed_weights = np.concatenate([span_shingles[2], -item_shingles[2]])
    _, first_idx, inverse = np.unique(
        hashes ^ mix64(pair_idx.view(np.uint64)), return_index=True, return_inverse=True
    )
    total = np.bincount(pair_idx, weights)
    difference = np.bincount(
        pair_idx[first_idx], np.abs(np.bincount(inverse, signed_weights))
    )
    return (total - difference) / (total + difference)
