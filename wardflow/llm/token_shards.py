"""Read and write a corpus as binary shards of token IDs.

Each task tokenizes one range partition of document IDs and streams it to files in
:mod:`~wardflow.llm.shard_format`. A Parquet manifest, written last, lists the files in order with
their starting token offsets. Each task attempt uses unique file names and readers rely only on the
manifest, so orphaned files from a lost executor are never read.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from math import ceil
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    substring,
    xxhash64,
)

from wardflow.llm.arrays import Batches, lengths_to_offsets
from wardflow.llm.corpus import select_id_and_text, total_text_bytes
from wardflow.llm.shard_format import DOCUMENT_DTYPE, Layout, ShardEncoder, ShardReader
from wardflow.llm.text import from_bytes, iter_text_chunks
from wardflow.llm.tokenization import Encoder
from wardflow.storage.filesystem import FileSystem
from wardflow.storage.task_files import as_uri, resolve_uri, write_atomically

# One pair of ``DOCUMENT_DTYPE`` records and their token IDs per text chunk.
EncodedBatches = Iterator[tuple[np.ndarray, np.ndarray]]

_MANIFEST = "manifest"
# Bytes of text per range partition. Larger partitions get more reuse of already encoded words.
_RANGE_TEXT_BYTES = 32 << 20
# Length of the text prefix that breaks ties between equal IDs. Keeps the range bounds small.
_ORDERING_CHARACTERS = 32
# Token IDs decoded per read batch, unless a single document has more.
_BATCH_IDS = 2 << 20


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    shard_ids: int = 1 << 27,
) -> None:
    """Tokenize each text, append ``end_id``, and write to ``folder`` in ascending ``doc_id`` order.

    See :class:`~wardflow.llm.tokenization.Encoder` for ``by_word``. Files roll over at a document
    boundary soon after ``shard_ids`` tokens. Null or empty texts produce only ``end_id``. All rows
    are written, including duplicates. Ties on ID are broken by text prefix and then by hash, and
    null IDs sort last. The write fails if the folder already contains a manifest.
    Long texts are not truncated, other columns are ignored, and empty input produces no shards.
    """
    filesystem = FileSystem(docs.sparkSession, folder)
    filesystem.make_folder(folder)
    new_encoder = partial(
        Encoder, Path(tokenizer_file).read_text("utf-8"), end_id, by_word
    )
    n_planes = ceil(new_encoder().largest_id().bit_length() / plane_bits)
    layout = Layout(plane_bits, n_planes, chunk_ids)
    write = partial(
        _write_partition,
        as_uri(filesystem.resolved(folder)),
        new_encoder,
        layout,
        shard_ids,
    )

    texts = select_id_and_text(docs)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, ceil(total_text_bytes(texts) / _RANGE_TEXT_BYTES))
    sort_cols = [asc_nulls_last("doc_id"), "beginning", "hash"]
    tiebreakers = {
        "beginning": substring("text", 1, _ORDERING_CHARACTERS),
        "hash": xxhash64("text"),
        # Allows identical rows to be split across range partitions.
        "origin": spark_partition_id(),
    }
    manifest = (
        texts.withColumns(tiebreakers)
        .repartitionByRange(n_partitions, *sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .drop(*tiebreakers)
        .mapInArrow(write, "file string, n_documents long, n_tokens long")
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{folder}/{_MANIFEST}")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit token IDs.
    """
    location = as_uri(FileSystem(spark, folder).resolved(folder))
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read, location), "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_partition(
    location: str,
    new_encoder: Callable[[], Encoder],
    layout: Layout,
    shard_ids: int,
    batches: Batches,
) -> Batches:
    encoded = _encode_batches(new_encoder(), batches)
    for shard_idx, first_batch in enumerate(encoded):
        shard = ShardEncoder(layout)
        # File names sort in document ID order.
        name = f"{TaskContext.get().partitionId():08d}-{shard_idx:06d}-{uuid4().hex}.tokens"
        write_atomically(
            f"{location}/{name}",
            _serialize_shard(shard, chain([first_batch], encoded), shard_ids),
        )
        yield pa.record_batch(
            {
                "file": [name],
                "n_documents": [shard.n_documents],
                "n_tokens": [shard.n_tokens],
            }
        )


def _encode_batches(encoder: Encoder, batches: Batches) -> EncodedBatches:
    for chunk in iter_text_chunks(batches):
        documents = np.empty(len(chunk), DOCUMENT_DTYPE)
        documents["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        token_ids, documents["n_tokens"] = encoder.encode(chunk["text"])
        yield documents, token_ids


def _serialize_shard(
    shard: ShardEncoder, encoded: EncodedBatches, shard_ids: int
) -> Iterator[bytes]:
    for documents, token_ids in encoded:
        yield from shard.add(documents, token_ids)
        if shard.n_tokens >= shard_ids:
            break
    yield from shard.finish()


def _read(location: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = resolve_uri(f"{location}/{entry['file']}")
        with filesystem.open_input_file(path) as file:
            yield from _read_shard_documents(ShardReader(file), entry["start"])


def _read_shard_documents(shard: ShardReader, shard_start: int) -> Batches:
    offsets = lengths_to_offsets(shard.documents["n_tokens"])
    _, batch_starts = np.unique(offsets[:-1] // _BATCH_IDS, return_index=True)
    for start, end in pairwise([*batch_starts, len(shard.documents)]):
        documents = shard.documents[start:end]
        bounds = offsets[start : end + 1]
        token_ids = shard.ids(bounds[0], bounds[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": shard_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": from_bytes(
                    token_ids, token_ids.itemsize * (bounds - bounds[0]), pa.binary()
                ),
            }
        )
