"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import re
from collections import Counter
from random import Random

import pytest
import xxhash

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset, make_df
from wardflow.llm.simhash_dedup import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by_brute_force(rows) -> Counter:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )

    def get_min_doc_id(members):
        return min(
            (n for n, value in doc_fingerprints if value in members and n is not None),
            default=None,
        )

    return Counter(
        (doc_id, value, get_min_doc_id(components[value]))
        for doc_id, value in doc_fingerprints
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 2048), (2, 4), (5, 16)])
def test_tiled_search_matches_all_pairs_components(
    spark, as_if_large, radius, tile_size
):
    rng, fingerprints = Random(radius), set()
    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))):
        for _ in range(50):
            fingerprints.add(to_signed_int64(value))
            flipped_bits = rng.sample(range(64), rng.randint(1, radius + 1))
            value ^= sum(1 << bit for bit in flipped_bits)
    edges = find_hamming_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), radius, tile_size
    )
    assert find_components(fingerprints, row_multiset(edges)) == find_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_near_duplicate_groups_match_brute_force(spark, small_pieces):
    words = generate_text("drifting", 300).split()
    rows = list(EDGE_CASE_ROWS)
    for n in range(60):
        words[n * 5] = "EDITED"
        rows.append((200 - n, " ".join(words)))
    rows += [(300 + n, generate_text("often copied", 20)) for n in range(40)]
    expected = group_by_brute_force(rows)
    assert row_multiset(find_near_duplicates(documents(spark, rows))) == expected
    assert len({group for _, _, group in expected}) < len(
        {value for _, value, _ in expected}
    )


def test_keeps_one_row_per_group_and_shuffles_text_once(spark, as_if_large, capsys):
    docs = documents(spark, [*EDGE_CASE_ROWS, (4, "One"), (11, "oNE")])
    deduplicated_df = drop_near_duplicates(docs)
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    # One exchange for each side of the join, and one to select a row per group.
    assert plan.count("Exchange") == 3
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        [1, 4, 5, 6, 8, 8, 9, 10, None, -(2**63), 2**63 - 1]
    )
