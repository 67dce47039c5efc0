"""Test that token shards round-trip the exact tokenizer output for each full text."""

from io import BytesIO
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from wardflow.llm import queries
from wardflow.llm.shard_format import DOCUMENT_DTYPE, Layout, ShardEncoder, ShardReader
from wardflow.llm.token_shards import read_token_shards, write_token_shards
from wardflow.llm.tokenization import Encoder


def expected_rows(tokenizer_file, rows, end_id) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1] or ""))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], offset, len(token_ids), token_ids.tobytes())
        for row, offset, token_ids in zip(rows, offsets, token_arrays)
    ]


def encode_shard(token_ids, layout) -> bytes:
    encoder = ShardEncoder(layout)
    encoded_batches = [
        encoder.add(np.array([(7, len(batch), True)], DOCUMENT_DTYPE), batch)
        for batch in np.array_split(token_ids, 3)
    ]
    return b"".join(
        frame for frames in (*encoded_batches, encoder.finish()) for frame in frames
    )


@pytest.mark.parametrize(
    "layout", [Layout(1, 32, 13), Layout(8, 4, 20), Layout(8, 4, 1000)]
)
@pytest.mark.parametrize("count", [0, 1, 40])
def test_every_token_range_round_trips(layout, count):
    token_ids = np.random.default_rng(0).integers(0, 2**32, count, np.uint32)
    shard = ShardReader(BytesIO(encode_shard(token_ids, layout)))
    assert shard.documents["n_tokens"].sum() == shard.n_tokens == count
    for start in range(count + 1):
        for stop in range(start, count + 1):
            assert shard.ids(start, stop).tolist() == token_ids[start:stop].tolist()
    with pytest.raises(IndexError):
        shard.ids(0, count + 1)


def test_corruption_is_detected_and_isolated_to_one_chunk():
    token_ids = np.arange(100, dtype=np.uint32)
    # The shard is corrupted on purpose.
    data = bytearray(encode_shard(token_ids, Layout(8, 2, 50)))
    data[20] ^= 1
    with pytest.raises(zstandard.ZstdError):
        ShardReader(BytesIO(data)).ids(0, 1)
    assert ShardReader(BytesIO(data)).ids(50, 100).tolist() == token_ids[50:].tolist()
    with pytest.raises(ValueError, match="complete"):
        ShardReader(BytesIO(data[:-1]))


def test_per_word_encoding_matches_full_text_encoding(tokenizers, monkeypatch):
    monkeypatch.setattr("wardflow.llm.tokenization._REMEMBERED_WORDS", 30)
    tokenizer_json = (tokenizers / "word_bpe_49k.json").read_text("utf-8")
    word_encoder = Encoder(tokenizer_json, 2, True)
    text_encoder = Encoder(tokenizer_json, 2, False)
    edge_cases = st.sampled_from(
        [" ", "\n", "\x0b", "\x85", "́", "Σ", "'s", "<|endoftext|>", "a"]
    )
    alphabets = [
        st.characters(codec="utf-8", max_codepoint=limit)
        for limit in (127, 0x36F, None)
    ]
    short_texts = [st.text(alphabet, max_size=3) for alphabet in alphabets]

    @settings(database=None, deadline=None, derandomize=True, max_examples=300)
    @given(
        st.lists(st.lists(st.one_of(edge_cases, *short_texts)).map("".join), min_size=1)
    )
    def assert_encodings_match(texts):
        for actual, expected in zip(
            word_encoder.encode(pa.array(texts)), text_encoder.encode(pa.array(texts))
        ):
            assert actual.tolist() == expected.tolist()

    assert_encodings_match()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizers):
    with pytest.raises(ValueError, match="white space"):
        Encoder((tokenizers / "byte_bpe_50k.json").read_text("utf-8"), 2, by_word=True)


@pytest.mark.parametrize(
    ("name", "end_id", "options"),
    [
        ("word_bpe_49k.json", 2, {"by_word": True}),
        (
            "byte_bpe_50k.json",
            70_000,
            {"plane_bits": 1, "chunk_ids": 999, "shard_ids": 50},
        ),
    ],
)
def test_edge_case_rows_round_trip(
    spark, tmp_path, tokenizers, small_pieces, name, end_id, options
):
    output_dir = str(tmp_path / "100% new + shards")
    write_token_shards(
        documents(spark, EDGE_CASE_ROWS),
        output_dir,
        tokenizers / name,
        end_id,
        **options,
    )
    actual = read_token_shards(spark, output_dir).toArrow().sort_by("start").to_pylist()
    expected = expected_rows(tokenizers / name, EDGE_CASE_ROWS, end_id)
    assert [tuple(row.values()) for row in actual] == expected


@pytest.mark.parametrize("text", ["text {}", "the same row"])
def test_skewed_doc_id_is_split_across_tasks(
    spark, tmp_path, tokenizers, monkeypatch, text
):
    monkeypatch.setattr("wardflow.llm.token_shards._RANGE_TEXT_BYTES", 2000)
    rows = [(7, text.format(n)) for n in range(900)]
    tokenizer_file = tokenizers / "word_bpe_49k.json"
    write_token_shards(
        documents(spark, rows).repartition(6), str(tmp_path), tokenizer_file, 2
    )
    assert (
        max(pq.read_table(tmp_path / "manifest")["n_documents"].to_pylist())
        < len(rows) / 2
    )
    actual = (
        read_token_shards(spark, str(tmp_path)).toArrow().sort_by("start").to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == expected_rows(
        tokenizer_file, rows, 2
    )


def test_ignores_failed_attempt_files_and_rejects_overwrite(
    spark, tmp_path, tokenizers
):
    def write_shards():
        docs = documents(spark, [(1, "some words")])
        write_token_shards(docs, str(tmp_path), tokenizers / "word_bpe_49k.json", 2)

    write_shards()
    (shard,) = tmp_path.glob("*.tokens")
    shard.with_stem("00000000-000000-lost").write_bytes(shard.read_bytes())
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards()
    assert read_token_shards(spark, str(tmp_path)).count() == 1


def test_sample_is_exported_in_doc_id_order(spark, samples, tokenizers, as_if_large):
    docs = pq.read_table(samples / "sf0.001/documents.parquet").to_pydict()
    expected = expected_rows(
        tokenizers / "word_bpe_49k.json", zip(docs["doc_id"], docs["text"]), 2
    )
    actual = queries.token_export(spark, str(samples / "sf0.001")).collect()
    assert sorted(actual) == [
        (*row, crc32(token_bytes)) for *row, token_bytes in expected
    ]
