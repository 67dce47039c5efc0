"""File operations that run inside Python tasks, where the JVM's file systems are unavailable.

Every operation is idempotent, since Spark may retry a task after losing its executor.
"""

import hashlib
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors only need PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 1 << 20
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Characters that Java, and therefore Spark, percent-encodes in URI paths.
_ENCODED = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def as_uri(path: str) -> str:
    """Percent-encode a full or partial path to match the file paths that Spark reports."""
    return _ENCODED.sub(lambda match: quote(match[0]), path)


def write_lines(batches: Batches) -> Batches:
    """Stream each ``payload`` to its file. Rows must be sorted by ``filepath``.

    A file's first row supplies its ``location``; files without one are skipped. A retried task
    overwrites its files in place, leaving no temporary files for a listing to pick up.
    """
    for _, file_chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        _, location, first_chunk = next(file_chunks)
        if location is not None:
            filesystem, path = resolve_uri(location)
            filesystem.create_dir(path.rpartition("/")[0])
            _write(
                filesystem, path, chain([first_chunk], map(itemgetter(2), file_chunks))
            )
    yield from ()


def targets_in(folder: str, batches: Batches) -> Batches:
    """Replace ``name`` with a ``target`` URI in ``folder`` and a ``was_there`` existence flag."""
    for batch in batches:
        targets = [as_uri(f"{folder}/{name}") for name in batch["name"].to_pylist()]
        result = batch.drop_columns("name").append_column(
            "target", pa.array(targets, pa.string())
        )
        yield result.append_column(
            "was_there", pa.array(map(_exists, targets), pa.bool_())
        )


def copy_files(batches: Batches) -> Batches:
    """Copy each ``location`` to its ``target`` unless the target exists, then verify the copy.

    Adds the copy's ``line_count``, which is null if the two files differ.
    """
    for batch in batches:
        counts = map(
            _copy_and_verify, batch["location"].to_pylist(), batch["target"].to_pylist()
        )
        yield batch.append_column("line_count", pa.array(counts, pa.int64()))


def delete_own_files(own_folder: str, batches: Batches) -> Batches:
    """Delete each ``location`` under the URI ``own_folder``, ignoring any outside it."""
    for batch in batches:
        for location in batch["location"].to_pylist():
            filesystem, path = resolve_uri(location)
            is_owned = location.startswith(f"{own_folder}/") and ".." not in path.split(
                "/"
            )
            if is_owned and _exists(location):
                filesystem.delete_file(path)
    yield from ()


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, str | None, pa.Buffer]]:
    """Yield (path, first location, joined lines) for each file's consecutive rows in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["filepath"])
        offsets = [0, *runs.run_ends.to_pylist()]
        lines = pc.binary_join_element_wise(batch["payload"], "\n", "").fill_null("")
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "")
        locations = batch["location"].take(offsets[:-1]).to_pylist()
        yield from zip(
            runs.values.to_pylist(), locations, (chunk.as_buffer() for chunk in chunks)
        )


def _copy_and_verify(source: str, target: str) -> int | None:
    if not _exists(target):
        write_atomically(target, _read(source))
    digest, line_count = _fingerprint_file(target)
    return line_count if (digest, line_count) == _fingerprint_file(source) else None


def _fingerprint_file(uri: str) -> tuple[bytes, int]:
    digest = hashlib.sha256()
    newline_count = 0
    last_byte = b"\n"
    for chunk in _read(uri):
        digest.update(chunk)
        newline_count += chunk.count(b"\n")
        last_byte = chunk[-1:]
    return digest.digest(), newline_count + (last_byte != b"\n")


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``uri`` and the file's path within it."""
    parts = urlsplit(uri)
    base_uri = f"{_ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _connections[base_uri]
    return filesystem, root.rstrip("/") + unquote(parts.path)


def _exists(uri: str) -> bool:
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def _read(uri: str) -> Iterator[bytes]:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def write_atomically(uri: str, chunks: Iterable[bytes]) -> None:
    """Write to a temp file and rename it, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    _write(filesystem, temp_path, chunks)
    filesystem.move(temp_path, path)


def _write(filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
