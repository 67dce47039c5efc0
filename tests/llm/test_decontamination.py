"""Tests for the precision and recall of benchmark matching and Hamming index lookups."""

from collections import Counter
from itertools import pairwise
from math import log2
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset, make_df
from wardflow.llm import queries
from wardflow.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from wardflow.llm.hamming import HammingIndex, WindowSimHash


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize("width", [1, 60, 700])
def test_window_fingerprints_match_weighted_majority_vote(width):
    rng = np.random.default_rng(width)
    hashes = rng.integers(0, 2**64, 900, np.uint64)
    weights = rng.integers(1, 5, 900, np.uint8)
    starts = np.arange(0, 900 - width, 37)

    def compute_simhash(window: slice) -> int:
        votes = [
            weights[window][hashes[window] >> bit & 1 == 1].sum() for bit in range(64)
        ]
        return sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > weights[window].sum()
        )

    fingerprints = WindowSimHash(hashes, weights, 4 * width).of(starts, starts + width)
    assert fingerprints.tolist() == [
        compute_simhash(slice(start, start + width)) for start in starts
    ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = np.tile(rng.integers(0, 2**64, 100, np.uint64), 2)
    bit_flips = np.packbits(rng.random((4000, 64)) < (radius + 1) / 64).view(np.uint64)
    query_hashes = rng.choice(indexed_hashes, 4000) ^ bit_flips
    query_indices, entry_indices, _ = HammingIndex(
        indexed_hashes, radius
    ).within_radius(query_hashes)
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert set(zip(query_indices, entry_indices)) == set(zip(*expected)) != set()


@pytest.mark.parametrize(
    "search", [MatchConfig(), MatchConfig(part_bytes=9000)], ids=["whole", "in_parts"]
)
def test_matches_items_regardless_of_length_and_formatting(spark, monkeypatch, search):
    monkeypatch.setattr("wardflow.llm.decontamination._STRETCH_TERMS", 300)
    items = {
        length: generate_text(("item", length), length)
        for length in (*range(5, 70), 900)
    }
    rows = [
        (
            length,
            f"{generate_text(length, length % 9)}\n({item.upper().replace(' ', ',  ')}) and so on",
        )
        for length, item in items.items()
    ]
    rows += [(-n, generate_text(("clean", n), 200)) for n in range(1, 30)]
    matches = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, items.items()), search
    )
    assert row_multiset(
        matches, "doc_id", "item_id", "start", "end", "similarity"
    ) == Counter(
        (length, length, length % 9, length % 9 + length, 1.0) for length in items
    )


def test_matches_edited_items_with_exact_similarity_and_ignores_reordered_items(spark):
    items = {n: [f"w{n}x{position}" for position in range(40)] for n in range(100)}
    edited = {
        n: [*words[: n % 40], "changed", *words[n % 40 + 1 :]]
        for n, words in items.items()
    }
    rows = [(n, " ".join(words)) for n, words in edited.items()]
    rows += [(-1, " ".join(reversed(items[0]))), (-2, " ".join(items[1][:10]))]
    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    matches = find_benchmark_matches(documents(spark, rows), benchmark_df).collect()

    assert len(matches) >= 95
    for match in matches:
        assert match.doc_id == match.item_id
        span_shingles = set(pairwise(edited[match.doc_id][match.start : match.end]))
        item_shingles = set(pairwise(items[match.item_id]))
        assert match.similarity == pytest.approx(
            len(span_shingles & item_shingles) / len(span_shingles | item_shingles)
        )


def make_perturbed_copies(words: list[str], rng: Random) -> list[list[str]]:
    """Return copies that are truncated or have one to three words replaced, inserted or deleted."""
    truncated_length = len(words) * 4 // 5
    copies = [
        words[:truncated_length],
        words[-truncated_length:],
        words[: len(words) * 2 // 3],
    ]
    for num_removed, inserted_words in ((1, ["changed"]), (0, ["added"]), (1, [])):
        copy = words
        for _ in range(3):
            position = rng.randrange(len(copy))
            copy = [*copy[:position], *inserted_words, *copy[position + num_removed :]]
            copies.append(copy)
    return copies


def best_span_by_brute_force(
    doc_words: list[str], item_words: list[str], weights: dict[str, int]
) -> tuple:
    def sum_weights(shingles: Counter) -> int:
        return sum(
            weights.get(term, 4) for shingle in shingles.elements() for term in shingle
        )

    item_shingles = Counter(pairwise(item_words))
    spans = []
    for offset in range(1 - len(item_words), len(doc_words)):
        start = max(offset, 0)
        end = min(offset + len(item_words), len(doc_words))
        span_shingles = Counter(pairwise(doc_words[start:end]))
        spans.append(
            (
                start,
                end,
                sum_weights(span_shingles & item_shingles)
                / sum_weights(span_shingles | item_shingles),
            )
        )
    return max(spans, key=lambda span: span[2])


@pytest.mark.parametrize(
    "search",
    [
        MatchConfig(),
        MatchConfig(part_bytes=4000),
        MatchConfig(radius=0, min_similarity=0.4),
    ],
    ids=["whole", "in_parts", "lenient"],
)
def test_finds_best_span_for_every_perturbed_item_meeting_similarity_threshold(
    spark, search
):
    rng = Random(0)
    items = {
        length: generate_text(("item", length), length).split()
        for length in range(15, 60)
    }
    items[60] = generate_text("refrain", 6).split() * 5
    doc_frequencies = Counter(term for words in items.values() for term in set(words))
    weights = {
        term: int(min(max(log2(len(items) / n), 1), 4))
        for term, n in doc_frequencies.items()
    }

    rows, expected = [], Counter()
    for item_id, words in items.items():
        for copy in make_perturbed_copies(words, rng):
            prefix, suffix = (
                generate_text(rng.random(), rng.choice([0, 2, 30])) for _ in range(2)
            )
            doc_words = [*prefix.split(), *copy, *suffix.split()]
            start, end, similarity = best_span_by_brute_force(doc_words, words, weights)
            if similarity >= search.min_similarity:
                expected[len(rows), item_id, start, end, similarity] += 1
            rows.append((len(rows), " ".join(doc_words)))
    short_excerpt = items[59][:10]
    rows.append((-1, " ".join(short_excerpt)))

    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    matches = find_benchmark_matches(documents(spark, rows), benchmark_df, search)
    actual = matches.select("doc_id", "item_id", "start", "end", "similarity").collect()
    assert len(actual) == len(expected) < len(rows)
    assert Counter(map(tuple, actual)) == expected


@pytest.mark.parametrize(
    "part_bytes", [MatchConfig.part_bytes, 2000], ids=["whole", "in_parts"]
)
def test_downweights_terms_shared_by_all_items(spark, part_bytes):
    instruction = generate_text("instruction", 40)
    items = [(n, f"{instruction} q{n} r{n} s{n}") for n in range(32)]
    docs = documents(spark, [(1, f"{instruction} q0 r0")])
    search = MatchConfig(radius=15, min_similarity=0, part_bytes=part_bytes)
    matches = find_benchmark_matches(docs, benchmark(spark, items), search)
    # Both texts have 39 shingles of weight 2, one of weight 5 and one of weight 8.
    # The benchmark item has one more shingle of weight 8.
    assert matches.where("item_id = 0").first().similarity == pytest.approx(91 / 99)


def test_partitioning_benchmark_does_not_change_matches(spark):
    items = [
        (
            n,
            f"{generate_text(('topic', n % 4), 15)} {generate_text(('question', n), 25)}",
        )
        for n in range(32)
    ]
    docs = documents(
        spark, [(n, f"{text.rpartition(' ')[0]} changed") for n, text in items]
    )

    def collect_matches(search: MatchConfig) -> Counter:
        matches = find_benchmark_matches(docs, benchmark(spark, items), search)
        return row_multiset(
            matches, "doc_id", "item_id", "start", "end", "distance", "similarity"
        )

    assert (
        collect_matches(MatchConfig(part_bytes=1500))
        == collect_matches(MatchConfig())
        != Counter()
    )


def test_edge_case_rows_are_filtered_by_their_own_text(spark):
    items = [(None, generate_text("shared", 40)), (1, None), (2, ""), (3, "One")]
    items += [(4, generate_text("one of two", 30))] * 2
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_docs = drop_contaminated(
        docs, find_benchmark_matches(docs, benchmark(spark, items))
    )
    leaked_items = (generate_text("shared", 40), generate_text("one of two", 30))
    assert clean_docs.columns == docs.columns
    assert row_multiset(clean_docs, "doc_id", "text") == Counter(
        row
        for row in EDGE_CASE_ROWS
        if not any(item in (row[1] or "") for item in leaked_items)
    )


def test_contamination_report_matches_substring_search_on_sample_data(spark, samples):
    corpus_dir = samples / "sf0.01"
    items = (
        pq.read_table(corpus_dir / "benchmark.parquet").sort_by("item_id").to_pylist()
    )
    expected = Counter(
        (
            doc["doc_id"],
            tuple(item["item_id"] for item in items if item["text"] in doc["text"]),
        )
        for doc in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    )
    report = queries.benchmark_contamination(spark, str(corpus_dir))
    assert row_multiset(report, "doc_id", "item_ids") == expected
