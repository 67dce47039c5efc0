"""Directory listing and line-based file reading inside Python tasks.

Spark's built-in readers list files in a single process, skip empty files and reject names starting
with an underscore or a dot, so they don't suit jobs that must account for every landed file.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

from wardflow.storage.task_files import Batches, as_uri, resolve_uri

# Pickle this module by value so executors only need PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = (
    "relative string, is_folder boolean, size_bytes long, created_ts timestamp_ntz"
)

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "relative": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "created_ts": pa.timestamp("us"),
    }
)
_BATCH_ENTRIES = 10_000
_CHUNK_BYTES = 4 << 20
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# File extension -> (compression codec, magic bytes).
COMPRESSIONS = {
    "gz": ("gzip", b"\x1f\x8b"),
    "bz2": ("bz2", b"BZh"),
    "zst": ("zstd", b"\x28\xb5\x2f\xfd"),
}


def list_top(root: str, depth: int, _: Batches) -> Batches:
    """List the folders ``depth`` levels below the URI ``root`` and all files down to that depth."""

    def walk(relative_path: str, remaining_depth: int) -> Iterator[tuple]:
        for entry in _entries(root, relative_path, recursive=False):
            child, is_folder, *_ = entry
            yield from (
                walk(child, remaining_depth - 1)
                if is_folder and remaining_depth > 1
                else [entry]
            )

    return _batch_entries(walk("", depth))


def list_below(root: str, batches: Batches) -> Batches:
    """Recursively expand each folder entry into its files, passing file entries through."""
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(_ENTRY_ARROW_SCHEMA)
        for folder in batch["relative"].filter(batch["is_folder"]).to_pylist():
            entries = _entries(root, folder, recursive=True)
            yield from _batch_entries(entry for entry in entries if not entry[1])


def count_lines(batches: Batches) -> Batches:
    """Add ``lines``, the number of lines starting in bytes ``[start, end)`` of ``location``."""
    for batch in batches:
        counts = [
            sum(map(len, _read_block_lines(block))) for block in batch.to_pylist()
        ]
        yield batch.append_column("lines", pa.array(counts, pa.int64()))


def read_lines(batches: Batches) -> Batches:
    """Read each block's lines as bytes with ``filepath``, numbered from ``lines_before + 1``."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        line_offset = block["lines_before"]
        for lines in _read_block_lines(block):
            line_numbers = line_offset + 1 + np.arange(len(lines))
            paths = pa.repeat(block["filepath"], len(lines))
            yield pa.record_batch(
                {"filepath": paths, "line_no": line_numbers, "payload": lines}
            )
            line_offset += len(lines)


def _entries(root: str, relative_path: str, recursive: bool) -> Iterator[tuple]:
    filesystem, path = resolve_uri(root + relative_path)
    for info in filesystem.get_file_info(fs.FileSelector(path, True, recursive)):
        name = relative_path + as_uri(info.path.removeprefix(path.rstrip("/")))
        yield name, info.type == fs.FileType.Directory, info.size, (
            info.mtime_ns or 0
        ) // 1000


def _batch_entries(entries: Iterator[tuple]) -> Batches:
    while rows := list(islice(entries, _BATCH_ENTRIES)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_ENTRY_ARROW_SCHEMA
        )


def _read_block_lines(block: dict) -> Iterator[pa.Array]:
    """Split a block on LF only. A null ``end`` means the whole file, which may be compressed."""
    for offset, chunk in _read_line_chunks(block["location"], block["start"]):
        remaining_bytes = len(chunk) if block["end"] is None else block["end"] - offset
        if remaining_bytes <= 0:
            return
        chunk = chunk[: chunk.find(b"\n", min(remaining_bytes, len(chunk)) - 1)]
        chunk = chunk if offset else chunk.removeprefix(_BYTE_ORDER_MARK)
        yield pc.split_pattern(pa.array([chunk]), "\n").flatten()


def _read_line_chunks(location: str, start: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, chunk)`` pairs of complete lines that begin at or after byte ``start``."""
    filesystem, path = resolve_uri(location)
    with filesystem.open_input_file(path) as file:
        stream = _open_decompressed(file, path)
        offset, pending = start, b""
        if start:
            # Skip to the next line feed; any partial line belongs to the previous block.
            offset = stream.seek(start - 1)
            while chunk := stream.read(_CHUNK_BYTES):
                skipped, line_feed, pending = chunk.partition(b"\n")
                offset += len(skipped) + len(line_feed)
                if line_feed:
                    break
        while chunk := stream.read(_CHUNK_BYTES):
            lines, line_feed, pending = (pending + chunk).rpartition(b"\n")
            if line_feed:
                yield offset, lines + line_feed
                offset += len(lines) + 1
        if pending:
            yield offset, pending.removesuffix(b"\n") + b"\n"


def _open_decompressed(file: pa.NativeFile, path: str) -> pa.NativeFile:
    """Decompress only if the magic bytes match the extension, so misnamed files don't fail runs."""
    compression, magic = COMPRESSIONS.get(path.rpartition(".")[2], (None, b""))
    is_compressed = compression and file.read(len(magic)) == magic
    file.seek(0)
    return pa.CompressedInputStream(file, compression) if is_compressed else file
