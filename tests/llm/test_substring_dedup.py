"""Test anchor-based substring deduplication against a brute-force comparison of all windows."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import settings
from wardflow.llm import substring_dedup
from wardflow.llm.substring_dedup import remove_duplicate_substrings


def dedup_by_brute_force(rows, window) -> Counter:
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    ngrams = sorted(
        (
            doc_id,
            start,
            words[start : start + window],
            tokenized_docs.index((doc_id, words)),
        )
        for doc_id, words in tokenized_docs
        for start in range(len(words) - window + 1)
        if doc_id is not None
    )
    first_seen, removed_positions = {}, set()
    for doc_id, start, ngram, row_index in ngrams:
        if first_seen.setdefault(ngram, (doc_id, start)) < (doc_id, start):
            removed_positions.update(
                (row_index, position) for position in range(start, start + window)
            )
    results = Counter()
    for doc_id, words in tokenized_docs:
        row_index = tokenized_docs.index((doc_id, words))
        remaining_words = tuple(
            word
            for n, word in enumerate(words)
            if (row_index, n) not in removed_positions
        )
        results[
            doc_id, len(words), len(words) - len(remaining_words), remaining_words
        ] += 1
    return results


def dedup_by_anchors(spark, rows, window) -> Counter:
    cleaned = remove_duplicate_substrings(documents(spark, rows), window).collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in cleaned
    )


@pytest.mark.parametrize("window", [1, 7, 20])
def test_small_vocabulary_texts_match_brute_force(
    spark, small_pieces, as_if_large, monkeypatch, window
):
    # Give each shard many times more entries than it is allowed to hold at once.
    monkeypatch.setattr(substring_dedup, "partitions_for", lambda *_: 3)
    monkeypatch.setattr(substring_dedup, "_SHARD_WINDOWS", 50)
    rng = Random(window)
    source_words = rng.choices(["a", "b", "B", "é"], k=1500)

    def make_spliced_text() -> str:
        starts = rng.sample(range(len(source_words)), rng.randrange(5))
        words = [
            word
            for start in starts
            for word in source_words[start : start + rng.randrange(45)]
        ]
        return "".join(word + rng.choice([" ", "\n", "\t "]) for word in words)

    rows = [
        (doc_id, make_spliced_text()) for doc_id in rng.sample(range(-100, 100), 120)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert dedup_by_anchors(spark, rows, window) == dedup_by_brute_force(
            rows, window
        )


def test_detects_single_window_duplicate_at_every_alignment(spark, small_pieces):
    rows = [
        (
            copy_index * 1000 + length * 20 + offset,
            f"{generate_text((copy_index, length, offset), offset + 3 * copy_index)} <{copy_index} "
            f"{generate_text((length, offset), length)} {copy_index}>",
        )
        for copy_index in (0, 1)
        for length in (19, 20)
        for offset in range(11)
    ]
    removed_counts = {
        doc_id: n for doc_id, _, n, _ in dedup_by_anchors(spark, rows, 20) if n
    }
    assert removed_counts == dict.fromkeys(range(1400, 1411), 20)


def test_match_extends_along_any_earlier_block_and_preserves_surrounding_whitespace(
    spark,
):
    anchor = generate_text("anchor", 10)
    passage = generate_text("passage", 12)
    rows = [
        (1, f"{anchor} elsewhere {generate_text(1, 20)}"),
        (2, f"{anchor} {passage}"),
        (3, f"Title\n\n{anchor}\n{passage} last\tline\n"),
        (4, "la " * 50),
    ]
    cleaned = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert [cleaned[n].text for n in (1, 2)] == [text for _, text in rows[:2]]
    assert (cleaned[3].text, cleaned[3].spans) == ("Title\n\nlast\tline\n", [(1, 23)])
    assert (cleaned[4].text, cleaned[4].spans) == ("la ", [(1, 50)])


def test_edge_case_rows_match_brute_force(spark):
    assert dedup_by_anchors(spark, EDGE_CASE_ROWS, 20) == dedup_by_brute_force(
        EDGE_CASE_ROWS, 20
    )


def test_preserves_original_text_sharing_doc_id_with_duplicate(spark, at_either_size):
    duplicate_text = generate_text("copied", 30)
    original_text = generate_text("own", 40)
    rows = [
        (1, duplicate_text),
        (2, duplicate_text),
        (2, original_text),
        (2, original_text),
        (2, f"Intro {original_text}"),
        (3, original_text),
    ]
    actual = dedup_by_anchors(spark, rows, 20)
    assert actual == dedup_by_brute_force(rows, 20)
    assert actual[2, 40, 0, tuple(original_text.split())] == 2


def test_keeps_shared_prefix_once_for_rows_with_same_doc_id(spark):
    rows = [
        (5, f"{generate_text('beginning', 25)} {suffix}")
        for suffix in ("left", "right")
    ]
    assert sorted(
        n_removed for _, _, n_removed, _ in dedup_by_anchors(spark, rows, 20)
    ) == [0, 25]


def test_drops_consecutive_duplicates_across_batches():
    batches = [
        pa.record_batch({"row": rows}) for rows in ([0, 1, 1], [1, 1], [1, 2], [3])
    ]
    deduplicated = pa.Table.from_batches(
        substring_dedup._drop_consecutive_duplicates(iter(batches))
    )
    assert deduplicated["row"].to_pylist() == [0, 1, 2, 3]


def test_hot_anchor_is_emitted_once_and_rows_are_evenly_partitioned():
    batch = pa.record_batch(
        {"row": range(2000), "text": [generate_text("hot", 10)] * 2000}
    )
    emitted = pa.Table.from_batches(
        substring_dedup._emit_anchors(10, 8, iter([batch]))
    ).to_pylist()
    assert sum(len(row["key"] or ()) for row in emitted) == 1
    assert max(len(row["row"]) for row in emitted) < 1.3 * 2000 / 8
