"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.arrays import lengths_to_offsets, mix64, segment_sums, rolling_hashes
from wardflow.llm.factorization_machine import SparseRows
from wardflow.llm.text import Tokens, flatten_non_empty, get_utf8_buffers

# Feature index layout: hashed words, then hashed metadata, then the knots of each statistic.
_WORD_FEATURES = 1 << 16
_METADATA_FEATURES = 1 << 12
_STATISTICS = 16
_KNOTS = 12
FEATURES = _WORD_FEATURES + _METADATA_FEATURES + _STATISTICS * _KNOTS

# ASCII character classes. The fraction of a text in each class is one statistic.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)


def features(texts: pa.Array, metadata: Sequence[np.ndarray]) -> SparseRows:
    """Build one sparse feature row per text. ``metadata`` has one array of 64-bit hashes per field.

    A word bucket's value is the square root of its relative term frequency, so the word features
    have unit L2 norm regardless of text length. Each statistic is interpolated between the two
    nearest evenly spaced knots, which lets the model learn any piecewise linear effect.
    """
    words = Tokens.words(texts)
    hashes = words.hashes()
    text_ids = words.text_numbers()
    packed_keys = text_ids * _WORD_FEATURES + (hashes % _WORD_FEATURES).astype(np.int64)
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    row_ids, bucket_ids = np.divmod(packed_keys, _WORD_FEATURES)
    term_freqs = counts / words.lengths[row_ids]
    max_term_freq = np.zeros(len(texts))
    np.maximum.at(max_term_freq, row_ids, term_freqs)

    statistics = [
        max_term_freq,
        *_word_statistics(words, hashes, text_ids),
        *_line_statistics(texts),
    ]
    statistics += _character_shares(texts)
    position = np.sqrt(np.column_stack(statistics).clip(0, 1)) * (_KNOTS - 1)
    lower_knot = np.minimum(position.astype(np.int64), _KNOTS - 2)
    knot_indices = (
        _WORD_FEATURES
        + _METADATA_FEATURES
        + np.arange(_STATISTICS) * _KNOTS
        + lower_knot
    )
    metadata_indices = [
        _WORD_FEATURES + field % _METADATA_FEATURES for field in metadata
    ]
    fixed_indices = np.column_stack([knot_indices, knot_indices + 1, *metadata_indices])
    fixed_values = np.ones(fixed_indices.shape)
    fixed_values[:, : 2 * _STATISTICS] = np.hstack(
        [1 - (position - lower_knot), position - lower_knot]
    )

    bucket_counts = np.bincount(row_ids, minlength=len(texts))
    insert_positions = np.repeat(
        lengths_to_offsets(bucket_counts)[:-1], fixed_indices.shape[1]
    )
    return SparseRows(
        np.insert(bucket_ids, insert_positions, fixed_indices.ravel()).astype(np.int32),
        np.insert(np.sqrt(term_freqs), insert_positions, fixed_values.ravel()).astype(
            np.float32
        ),
        lengths_to_offsets(bucket_counts + fixed_indices.shape[1]),
    )


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _log_scale(values: np.ndarray, max_value: int) -> np.ndarray:
    """Log-scale relative to ``max_value``, squared to cancel the square root in ``features``."""
    return np.square(np.log1p(values) / np.log1p(max_value))


def _is_repeat_in_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    return pd.Series(hashes ^ mix64(text_ids.view(np.uint64))).duplicated().to_numpy()


def _word_statistics(
    words: Tokens, hashes: np.ndarray, text_ids: np.ndarray
) -> list[np.ndarray]:
    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        return _segment_means(
            vocab_values.to_numpy(zero_copy_only=False).take(words.codes), words.offsets
        )

    starts = words.window_starts(4)
    is_duplicate_ngram = np.zeros(len(hashes), bool)
    is_duplicate_ngram[starts] = _is_repeat_in_text(
        rolling_hashes(hashes, starts, 4), text_ids[starts]
    )
    return [
        _log_scale(words.lengths, 50_000),
        _log_scale(mean_per_text(pc.utf8_length(words.vocabulary)), 30),
        mean_per_text(pc.utf8_is_upper(words.vocabulary)),
        mean_per_text(pc.invert(pc.utf8_is_alpha(words.vocabulary))),
        _segment_means(_is_repeat_in_text(hashes, text_ids), words.offsets),
        _segment_means(is_duplicate_ngram, words.offsets),
    ]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    lines = Tokens.of(*flatten_non_empty(pc.split_pattern(texts, "\n")))
    text_ids = lines.text_numbers()
    data, offsets = get_utf8_buffers(lines.vocabulary)
    line_lengths = np.diff(offsets)[lines.codes]
    max_line_length = np.zeros(len(texts), np.int64)
    np.maximum.at(max_line_length, text_ids, line_lengths)
    lacks_terminal_punct = ~np.isin(data[offsets[1:] - 1], list(b".!?\"'"))
    return [
        _log_scale(_segment_means(line_lengths, lines.offsets), 20_000),
        _log_scale(max_line_length, 200_000),
        _segment_means(lacks_terminal_punct[lines.codes], lines.offsets),
        _segment_means(
            _is_repeat_in_text(lines.codes.astype(np.uint64), text_ids), lines.offsets
        ),
    ]


def _character_shares(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = get_utf8_buffers(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, start=1):
        class_lookup[list(chars)] = class_id
    byte_classes = class_lookup.take(data)
    positions = np.flatnonzero(byte_classes > 0)
    return [
        np.diff(
            np.searchsorted(positions[byte_classes[positions] == class_id], offsets)
        )
        / np.maximum(np.diff(offsets), 1)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]
