"""Splitting batches of texts inside tasks, without making a Python object for every word."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardflow.llm.arrays import Batches, lengths_to_offsets, ranges, segment_ids

# The text that a task works on at once. Its working arrays take up to some 40 times as much.
PIECE_BYTES = 2 << 20


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive runs of whole texts: about ``PIECE_BYTES`` each, or one longer text."""
    # Empty texts cost memory too.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 128
    _, firsts = np.unique(
        lengths_to_offsets(sizes)[:-1] // PIECE_BYTES, return_index=True
    )
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(texts)])
    )


def iter_text_chunks(batches: Batches) -> Batches:
    """The rows of ``batches``, cut by the size of their ``text``."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, not copied, and the offsets of each text in them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A string or binary array over ``data``, whose offsets count bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def flatten_non_empty(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All strings of ``parts`` but the empty ones, and the offsets of each list among them."""
    strings = parts.flatten()
    filled = pc.binary_length(strings).to_numpy() > 0
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    return strings.filter(filled), offsets - np.flatnonzero(~filled).searchsorted(
        offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` in order, and the offsets of each text among them."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


@dataclass(frozen=True)
class Tokens:
    """The tokens of several texts as ``codes`` into a ``vocabulary`` of the distinct ones.

    Whatever depends only on the token can then be worked out once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Tokens":
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        return cls.of(*split_words(texts))

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """For each token, the number of its text."""
        return segment_ids(self.lengths)

    def hashes(self) -> np.ndarray:
        """For each token, a 64-bit hash of its characters."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64).take(
            self.codes
        )

    def window_starts(self, width: int) -> np.ndarray:
        """The positions from which ``width`` tokens follow within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def expanded(
        self, parts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each token by its entry's segment of ``parts``; also the texts' new offsets."""
        lengths = np.diff(offsets).take(self.codes)
        replaced = parts.take(ranges(offsets.take(self.codes), lengths))
        return replaced, lengths_to_offsets(lengths)[self.offsets]
