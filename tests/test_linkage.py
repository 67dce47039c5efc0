"""Tests for record linkage.

Identity clusters and amendment chains are compared with brute-force results.
Duplicate detection is checked with injected duplicates.
"""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, xxhash64

from tests import awkward
from tests.support import (
    at,
    row_multiset,
    delivery,
    make_df,
    make_event_line,
    make_raw_df,
    read_snapshot,
)
from wardflow.linkage.amendments import find_amendment_roots
from wardflow.linkage.duplicates import find_probable_duplicates
from wardflow.linkage.identity import build_identity_clusters
from wardflow.operators.graph import connected_components
from wardflow.plans.staging import stage
from wardflow.schema import LANDED_LINE, UNIDENTIFIED_PATIENT
from wardflow.sources.snapshot import raw_events


def clusters_by_brute_force(deliveries) -> Counter:
    cluster_by_patient = {}
    ids_by_event = defaultdict(set)
    for row in deliveries:
        if (patient_id := row["patient_id"]) not in (None, UNIDENTIFIED_PATIENT):
            cluster_by_patient[patient_id] = {patient_id}
            ids_by_event[row["event_id"], row["attendance_id"]].add(patient_id)
    for event_key, ids in ids_by_event.items():
        if None not in event_key:
            merged = set().union(
                *(cluster_by_patient[patient_id] for patient_id in ids)
            )
            cluster_by_patient.update(dict.fromkeys(merged, merged))
    return Counter(
        (patient_id, min(ids), len(ids))
        for patient_id, ids in cluster_by_patient.items()
    )


def make_chain_ring_and_star() -> list[dict]:
    chain = [f"C{n}" for n in Random(0).sample(range(300), 300)]
    edges = [
        *pairwise(chain),
        *pairwise("uvwu"),
        *(("hub", f"S{n}") for n in range(100)),
    ]
    return [
        delivery(f"link{n}", patient_id=p) for n, edge in enumerate(edges) for p in edge
    ]


def test_clusters_match_brute_force_for_chains_rings_and_stars(spark, at_either_size):
    deliveries = make_chain_ring_and_star() + awkward.deliveries(9)
    clusters_df = build_identity_clusters(make_raw_df(spark, deliveries))
    assert row_multiset(clusters_df) == clusters_by_brute_force(deliveries)


def test_connected_components_are_exact_across_partitions(spark):
    chains_df = spark.range(60_000, numPartitions=8).where("id % 1000 > 0")
    edges_df = chains_df.select(xxhash64(col("id") - 1), xxhash64("id")).repartition(
        8, "id"
    )
    sizes = row_multiset(connected_components(edges_df), "component", "size")
    assert Counter(
        (size, member_count) for (_, size), member_count in sizes.items()
    ) == {(1000, 1000): 60}


@pytest.mark.parametrize("length", [1, 4, 70])
def test_amendments_resolve_to_root_or_null_for_cycles(spark, length):
    parents = {f"c{n + 1}": f"c{n}" for n in range(length)}
    parents |= {"self": "self", "x": "y", "y": "z", "z": "x", "tail": "x"}
    parents |= {"fork": "c1", "blank": ""}
    lines = [
        make_event_line(event_id, supersedes_event_id=parent)
        for event_id, parent in parents.items()
    ] * 2
    lines += [
        make_event_line("fork", supersedes_event_id="greater"),
        make_event_line("number", supersedes_event_id=5),
        make_event_line("c0", supersedes_event_id="in an invalid line", event_ts=None),
    ]

    def find_root(event_id):
        for depth in range(len(parents) + 1):
            if event_id not in parents:
                return event_id, depth
            event_id = parents[event_id]
        return None, None

    roots_df = find_amendment_roots(
        make_df(spark, LANDED_LINE, [("f", *row) for row in enumerate(lines)])
    )
    assert row_multiset(roots_df) == Counter(
        (event_id, parent, *find_root(event_id)) for event_id, parent in parents.items()
    )


def seen(patient_id, name, days=0, **overrides) -> dict:
    """Build one event delivery for a patient. All names in these tests are fictional."""
    defaults = {
        "patient_id": patient_id,
        "patient_name": name,
        "attendance_id": f"visit of {patient_id}",
    }
    return {
        **delivery(f"event of {patient_id}", event_ts=at(days=days), **defaults),
        **overrides,
    }


def collect_duplicate_pairs(spark, deliveries) -> set[frozenset]:
    raw_df = make_raw_df(spark, deliveries)
    pairs_df = find_probable_duplicates(stage(raw_df), build_identity_clusters(raw_df))
    return set(map(frozenset, row_multiset(pairs_df, "patient_id", "duplicate_id")))


def test_finds_injected_duplicates_among_unrelated_patients(spark, at_either_size):
    rng = Random(0)
    unrelated = [
        seen(f"S{n}", "".join(rng.choices(ascii_lowercase, k=12))) for n in range(200)
    ]
    long_name = "".join(rng.choices(ascii_lowercase, k=3000))
    duplicates = [
        seen("long1", f"{long_name} A"),
        seen("long2", f"{long_name} B"),
        seen("typo1", "Marigold Testwell"),
        seen("typo2", "Marigold Testwall", days=1),
        seen("accent1", "Zoë Exampleton"),
        seen("accent2", "ZOE  EXAMPLETON", days=30, source_system="SOUTH"),
        seen("visit1", "Alexander Mock", attendance_id="shared"),
        seen("visit2", "Aleksander Mock", attendance_id="shared"),
    ]
    negative_cases = [
        seen("linked1", "Already Linked", event_id="corrected", attendance_id="A"),
        seen("linked2", "Already Linked", event_id="corrected", attendance_id="A"),
        seen("linked1", "Already Linked"),
        seen(UNIDENTIFIED_PATIENT, "Marigold Testwell"),
        seen(None, "Marigold Testwell"),
        *(
            seen(f"nameless{n}", name)
            for n, name in enumerate(["nan", "None", "", None] * 2)
        ),
        seen("mixup1", "Quentin Fixture", attendance_id="booked twice"),
        seen("mixup2", "Wilhelmina Sample", attendance_id="booked twice"),
    ]
    expected = {
        frozenset((f"{prefix}1", f"{prefix}2"))
        for prefix in ("long", "typo", "accent", "visit")
    }
    assert (
        collect_duplicate_pairs(spark, unrelated + duplicates + negative_cases)
        == expected
    )


def test_unrelated_patients_on_same_attendance_do_not_affect_matches_or_scores(spark):
    deliveries = []
    for surname, unrelated_count in (("Mock", 0), ("Fixture", 1), ("Stubbins", 50)):
        random_names = (
            "".join(Random(n).choices(ascii_lowercase, k=12))
            for n in range(unrelated_count)
        )
        patient_names = [
            f"Alexander {surname}",
            *(f"{name}{surname}" for name in random_names),
        ]
        patient_names.append(f"Aleksander {surname}")
        deliveries += [
            seen(name, name, days=n / 100, attendance_id=surname)
            for n, name in enumerate(patient_names)
        ]
    raw_df = make_raw_df(spark, deliveries)
    pairs = find_probable_duplicates(
        stage(raw_df), build_identity_clusters(raw_df)
    ).toArrow()
    assert row_multiset(pairs, "patient_id", "duplicate_id") == {
        (f"Alexander {name}", f"Aleksander {name}"): 1
        for name in ("Mock", "Fixture", "Stubbins")
    }
    assert len(row_multiset(pairs, "score")) == 1


def test_earlier_patient_with_same_name_does_not_prevent_match(spark, at_either_size):
    deliveries = [
        seen("A", "Marigold Testwell"),
        seen("B", "Marigold Testwell", days=30),
        seen("C", "Marigold Testwall", days=30.25),
    ]
    raw_df = make_raw_df(spark, deliveries)
    pairs_df = find_probable_duplicates(stage(raw_df), build_identity_clusters(raw_df))
    scores = {
        (row.patient_id, row.duplicate_id): row.score for row in pairs_df.collect()
    }
    # Log-odds: 1.5 (same site) - 1.25 (one edit) + 1.5 (close in time) - ln 2 (two candidates).
    assert scores == {("B", "C"): pytest.approx(0.742, abs=0.001)}


def test_patient_ids_are_compared_using_events_closest_in_time(spark):
    visits = [
        seen(
            "B",
            "Marigold Testwell",
            days,
            event_id=f"e{days}",
            attendance_id=f"visit {days}",
        )
        for days in (0, 29, 31, 60)
    ]
    raw_df = make_raw_df(
        spark, [*visits, seen("C", "Marigold Testwall", 30.75, source_system="SOUTH")]
    )
    pairs_df = find_probable_duplicates(stage(raw_df), build_identity_clusters(raw_df))
    assert row_multiset(pairs_df, "patient_id", "duplicate_id", "mins_apart") == {
        ("C", "B", 6 * 60): 1
    }


def test_matches_non_adjacent_patients_on_same_attendance(spark):
    deliveries = [
        seen(patient_id, "Alexander Mock", days=n / 100, attendance_id="shared")
        for n, patient_id in enumerate("ABCDE")
    ]
    assert collect_duplicate_pairs(spark, deliveries) == set(
        map(frozenset, combinations("ABCDE", 2))
    )


def test_high_frequency_name_produces_no_matches(spark, as_if_large):
    assert (
        collect_duplicate_pairs(
            spark, [seen(f"P{n}", "Common Name", days=n) for n in range(300)]
        )
        == set()
    )


def test_identical_names_match_only_if_name_tokens_are_rare(spark):
    tokens = ("".join(Random(n).choices(ascii_lowercase, k=9)) for n in range(100))
    unrelated = [seen(f"F{n}", f"John {next(tokens)}") for n in range(50)]
    unrelated += [seen(f"S{n}", f"{next(tokens)} Smith") for n in range(50)]
    candidates = [
        seen(f"{name}{n}", name)
        for name in ("John Smith", "Ottoline Mock")
        for n in (1, 2)
    ]
    assert collect_duplicate_pairs(spark, unrelated + candidates) == {
        frozenset(("Ottoline Mock1", "Ottoline Mock2"))
    }


def test_duplicate_detection_meets_precision_and_recall_thresholds_on_withheld_links(
    spark, samples
):
    snapshot_dir = str(samples / "sf0.1")
    true_clusters = clusters_by_brute_force(
        read_snapshot(snapshot_dir)["raw_ed_events"].to_pylist()
    )
    cluster_by_id = {
        patient_id: cluster_id for patient_id, cluster_id, _ in true_clusters
    }
    unlinked_df = make_df(
        spark, "patient_id string, cluster_id string", zip(cluster_by_id, cluster_by_id)
    )
    staged_df = stage(raw_events(spark, snapshot_dir))
    active_id_counts = Counter(
        cluster_by_id[id_]
        for id_ in row_multiset(staged_df, "patient_key")
        if id_ in cluster_by_id
    )

    pairs = row_multiset(
        find_probable_duplicates(staged_df, unlinked_df), "patient_id", "duplicate_id"
    )
    true_positives = [
        cluster_by_id[left]
        for left, right in pairs
        if cluster_by_id[left] == cluster_by_id[right]
    ]
    assert len(true_positives) >= 0.75 * len(pairs)
    assert len(set(true_positives)) >= 0.9 * sum(
        count > 1 for count in active_id_counts.values()
    )
