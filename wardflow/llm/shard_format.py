"""Compressed, plane-transposed file format for token IDs with random access.

Token IDs are split into fixed-size chunks. Each chunk is transposed into byte or bit planes, where
a plane holds the same byte or bit of every ID. Frequent tokens have small IDs, so the high-order
planes compress much better than the raw IDs. All numbers are little-endian. File layout, in order:

- **planes**: one checksummed zstandard frame per plane, ordered by chunk, lowest plane first;
- **chunk index**: the int64 offset of each frame, followed by the end offset of the last frame;
- **document index**: for each document, its int64 ID, int64 token count, and a validity byte that
  is 0 if the ID is null;
- **trailer**: int64 values for plane width in bits, planes per chunk, tokens per chunk, token count
  and document count, followed by the eight magic bytes ``TOKPLN01``.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from os import SEEK_END
from typing import BinaryIO

import numpy as np
import zstandard

from wardflow.llm.arrays import lengths_to_offsets

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])

_MAGIC = b"TOKPLN01"
_TRAILER_FORMAT = "<5q8s"
_COMPRESSION_LEVEL = 1


@dataclass(frozen=True)
class Layout:
    """Chunk layout: ``chunk_ids`` IDs stored as ``planes`` planes of ``plane_bits`` (1 or 8) bits."""

    plane_bits: int
    planes: int
    chunk_ids: int

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "planes are 1 or 8 bits wide, and a chunk holds at least one id"
            )

    def split(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        for plane in range(self.planes):
            low_byte = (ids >> (plane * self.plane_bits)).astype(np.uint8)
            yield low_byte if self.plane_bits == 8 else np.packbits(low_byte & 1)

    def join(self, planes: Iterable[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, "<u4")
        for plane, data in enumerate(planes):
            values = np.frombuffer(data, np.uint8)
            values = (
                values if self.plane_bits == 8 else np.unpackbits(values, count=count)
            )
            ids |= values.astype("<u4") << (plane * self.plane_bits)
        return ids


class ShardEncoder:
    """Streaming encoder for one shard file. Buffers less than one chunk of token IDs."""

    def __init__(self, layout: Layout):
        self.n_tokens = self.n_documents = 0
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, write_checksum=True
        )
        self._waiting = np.empty(0, np.uint32)
        self._frame_sizes: list[int] = []
        self._documents: list[bytes] = []

    def add(self, documents: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """Append ``DOCUMENT_DTYPE`` records and their token IDs; return frames for full chunks."""
        self.n_tokens += len(ids)
        self.n_documents += len(documents)
        self._documents.append(documents.tobytes())
        ids = np.concatenate([self._waiting, ids])
        chunk_size = self._layout.chunk_ids
        *chunks, self._waiting = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        return [frame for chunk in chunks for frame in self._frames(chunk)]

    def finish(self) -> list[bytes]:
        """Return the frames of any final partial chunk, both indexes and the trailer."""
        frames = self._frames(self._waiting) if len(self._waiting) else []
        index = (
            lengths_to_offsets(np.array(self._frame_sizes, np.int64))
            .astype("<i8")
            .tobytes()
        )
        layout = (self._layout.plane_bits, self._layout.planes, self._layout.chunk_ids)
        trailer = struct.pack(
            _TRAILER_FORMAT, *layout, self.n_tokens, self.n_documents, _MAGIC
        )
        return [*frames, index, *self._documents, trailer]

    def _frames(self, chunk: np.ndarray) -> list[bytes]:
        frames = [
            self._compressor.compress(plane) for plane in self._layout.split(chunk)
        ]
        self._frame_sizes += map(len, frames)
        return frames


class ShardReader:
    """Random-access reader for an open shard file, usable in Spark tasks and training loops."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = file.seek(0, SEEK_END) - struct.calcsize(_TRAILER_FORMAT)
        trailer = self._read(max(trailer_offset, 0), struct.calcsize(_TRAILER_FORMAT))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        *layout, self.n_tokens, n_documents, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self._layout = Layout(*layout)

        index_size = 8 * (
            ceil(self.n_tokens / self._layout.chunk_ids) * self._layout.planes + 1
        )
        total_index_size = index_size + n_documents * DOCUMENT_DTYPE.itemsize
        indexes = self._read(trailer_offset - total_index_size, total_index_size)
        self._frame_offsets = np.frombuffer(indexes[:index_size], "<i8")
        self.documents = np.frombuffer(indexes[index_size:], DOCUMENT_DTYPE)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, reading only the chunks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start}:{stop} is not within the shard's {self.n_tokens} ids"
            )
        chunk_size = self._layout.chunk_ids
        chunks = map(self._chunk, range(start // chunk_size, ceil(stop / chunk_size)))
        return np.concatenate([np.empty(0, "<u4"), *chunks])[start % chunk_size :][
            : stop - start
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        layout = self._layout
        offsets = self._frame_offsets[chunk_idx * layout.planes :][: layout.planes + 1]
        data = self._read(offsets[0], offsets[-1] - offsets[0])
        frames = (data[start:end] for start, end in pairwise(offsets - offsets[0]))
        count = min(layout.chunk_ids, self.n_tokens - chunk_idx * layout.chunk_ids)
        return layout.join(map(self._decompressor.decompress, frames), count)

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(size))
