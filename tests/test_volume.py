"""Tests that large tables are not shuffled when only a few of their rows are needed."""

from contextlib import contextmanager
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    at,
    row_multiset,
    run_reference_sql_on_raw,
    delivery,
    make_df,
    make_raw_df,
    settings,
)
from wardflow.linkage import duplicates
from wardflow.operators.ordered import order_groups, row_number
from wardflow.operators.screen import (
    candidates,
    split_by_keys,
    split_duplicate_candidates,
)
from wardflow.operators.skew import Grouping
from wardflow.plans.patients import build_patient_versions
from wardflow.plans.staging import stage
from wardflow.quality.checks import find_duplicate_values
from wardflow.schema import TRIAGE
from wardflow.storage import scratch
from wardflow.storage.scratch import materialize
from wardflow.storage.sizes import SMALL_INPUT_BYTES, estimate_input_bytes
from wardflow.storage.table import Table
from wardflow.streaming.attendances import AttendanceMilestones, OpenAttendances
from wardflow.streaming.events import LatestEvents
from wardflow.warehouse.build import Warehouse, build_models
from wardflow.warehouse.models import FACT_ATTENDANCES, STAGED_EVENTS

EVENTS, ID_BYTES = 1000, 2000
TOTAL_ID_BYTES = EVENTS * ID_BYTES


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark, {SMALL_INPUT_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="module")
def ids():
    """Generate synthetic IDs long enough to dominate the size of any shuffle or file they are in."""
    rng = Random(1)
    return [rng.randbytes(ID_BYTES // 2).hex() for _ in range(EVENTS)]


@pytest.fixture(scope="module")
def history(spark, ids):
    return materialize(make_raw_df(spark, map(delivery, ids)))


@pytest.fixture(scope="module")
def batch(spark, ids):
    later_timestamps = {"recorded_ts": at(5), "ingestion_ts": at(days=2)}
    return materialize(
        make_raw_df(
            spark,
            [delivery(ids[0], **later_timestamps), delivery("new", **later_timestamps)],
        )
    )


@pytest.fixture
def copied_columns(monkeypatch):
    """Record the column names of every DataFrame written to scratch storage."""
    columns, original_store = set(), scratch.store

    def store_spy(df, *args):
        columns.update(df.columns)
        return original_store(df, *args)

    monkeypatch.setattr(scratch, "store", store_spy)
    return columns


@pytest.fixture
def crowded_bitmaps(monkeypatch):
    """Simulate saturated bitmap filters, which pass every row in the date partitions being read."""
    monkeypatch.setattr("wardflow.operators.screen.candidates", lambda df, keys: df)


@contextmanager
def shuffling_under(spark, limit):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    yield
    assert sum(map(size_if_present, list_shuffle_files() - files_before)) < limit


def size_if_present(path):
    try:
        return path.stat().st_size
    except FileNotFoundError:
        return 0


def test_split_preserves_all_rows_and_has_no_false_negatives(spark):
    values = [None, None, 7, *range(5000)]
    df = make_df(spark, "id long", zip(values))
    lookup_keys = [None, *range(0, 5000, 10)]
    for (candidate_rows, remaining_rows), expected_keys in (
        (split_by_keys(df, make_df(spark, "id long", zip(lookup_keys))), lookup_keys),
        (split_duplicate_candidates(df, ["id"]), [None, 7]),
    ):
        candidate_rows = row_multiset(candidate_rows)
        remaining_rows = row_multiset(remaining_rows)
        assert candidate_rows + remaining_rows == row_multiset(df)
        assert (
            remaining_rows.keys().isdisjoint(expected_keys)
            and len(remaining_rows) > 4000
        )
    assert row_multiset(
        candidates(df, make_df(spark, "id int", zip(lookup_keys)))
    ).keys() >= set(lookup_keys)


def test_patients_with_similar_but_common_names_are_not_compared(spark, monkeypatch):
    # Synthetic names: each forename is combined with two surnames that differ by one letter.
    forenames = ("Ada", "Boris", "Clement", "Dorothea", "Eugen", "Filomena")
    names = [f"{first} {last}" for first in forenames for last in ("Marlow", "Barlow")]
    names += ["Quentin Ashby", "Quentin Ashbi"]
    raw_df = make_raw_df(
        spark,
        [delivery(n, attendance_id=n, patient_id=n, patient_name=n) for n in names],
    )
    clusters_df = raw_df.select("patient_id", col("patient_id").alias("cluster_id"))
    compared_ids = set()
    original_compare = duplicates._closest_sightings

    def compare_spy(candidates_df):
        compared_ids.update(row_multiset(candidates_df.select("person.patient_id")))
        return original_compare(candidates_df)

    monkeypatch.setattr(duplicates, "_closest_sightings", compare_spy)
    duplicates_df = duplicates.find_probable_duplicates(stage(raw_df), clusters_df)
    assert row_multiset(duplicates_df, "patient_id", "duplicate_id") == {
        ("Quentin Ashbi", "Quentin Ashby"): 1
    }
    assert compared_ids == {"Quentin Ashbi", "Quentin Ashby"}


def test_staging_does_not_shuffle_events_without_duplicates(spark, history, batch):
    raw_df = history.union(batch)
    with shuffling_under(spark, TOTAL_ID_BYTES / 10):
        staged_events = STAGED_EVENTS.plan(raw_df).toArrow()
    assert_same_rows(staged_events, stage(raw_df))


def test_stored_model_is_smaller_than_its_uncompressed_ids(spark, tmp_path, history):
    table = Warehouse.at(spark, str(tmp_path)).tables[STAGED_EVENTS.name]
    table.replace(stage(history))
    assert estimate_input_bytes(table.read()) < 0.7 * TOTAL_ID_BYTES


def test_uniqueness_check_shuffles_only_hashes_of_unique_values(
    spark, ids, history, batch
):
    with shuffling_under(spark, TOTAL_ID_BYTES / 10):
        assert row_multiset(
            find_duplicate_values(history.union(batch), "event_id")
        ) == {(ids[0], 2): 1}


def test_streaming_upsert_does_not_shuffle_unchanged_events(
    spark, tmp_path, history, batch
):
    job = LatestEvents(spark, str(tmp_path))
    job.process(job.prepare(history), {"batch": 0})
    with shuffling_under(spark, TOTAL_ID_BYTES / 10):
        job.process(job.prepare(batch), {"batch": 1})
    assert_same_rows(job.events.read(), stage(history.union(batch)))


def make_overnight_visit():
    visit_keys = {"attendance_id": "A2", "patient_id": "P2"}
    return [
        delivery("came", **visit_keys),
        delivery("seen", TRIAGE, at(days=1), **visit_keys),
    ]


def test_patient_versions_shuffle_only_tie_breaking_event_ids(spark, ids):
    deliveries = [delivery(event_id, event_ts=at(n)) for n, event_id in enumerate(ids)]
    deliveries += [delivery(name, event_ts=at(-1), patient_name=name) for name in "cab"]
    deliveries += [delivery(name, event_ts=None, patient_name=name) for name in "zxy"]
    staged_df = materialize(stage(make_raw_df(spark, deliveries)))
    with shuffling_under(spark, TOTAL_ID_BYTES / 10):
        versions = build_patient_versions(staged_df).toArrow()
    assert row_multiset(versions, "opened_by") == dict.fromkeys(
        [*"abc", None, *"xyz"], 1
    )
    assert_same_rows(
        versions.drop_columns("opened_by"),
        run_reference_sql_on_raw("dim_patient", deliveries),
    )


def test_board_aggregates_events_before_shuffle(spark, tmp_path, history):
    job = OpenAttendances(spark, str(tmp_path))
    job.process(job.prepare(history), {"batch": 0})
    with shuffling_under(spark, TOTAL_ID_BYTES / 10):
        job.process(
            job.prepare(make_raw_df(spark, [delivery("seen", TRIAGE)])), {"batch": 1}
        )
    assert row_multiset(job.board.read()) == {("NORTH", "awaiting_review", 1, at()): 1}


def test_partially_read_attendance_is_unchanged(spark, tmp_path, crowded_bitmaps):
    job = OpenAttendances(spark, str(tmp_path))
    for batch_id, deliveries in enumerate((make_overnight_visit(), [delivery("a")])):
        job.process(job.prepare(make_raw_df(spark, deliveries)), {"batch": batch_id})
    phases = row_multiset(job.attendances.read(), "attendance_id", "phase")
    assert phases == {("A1", "awaiting_triage"): 1, ("A2", "awaiting_review"): 1}


def test_new_streaming_events_are_shuffled_only_to_partition_by_date(
    spark, tmp_path, history, batch
):
    job = AttendanceMilestones(spark, str(tmp_path))
    job.process(job.prepare(batch), {"batch": 0})
    with shuffling_under(spark, 1.5 * TOTAL_ID_BYTES):
        job.process(job.prepare(history), {"batch": 1})
    assert row_multiset(
        job.attendances.read(), "arrival_ts", "arrival_recorded_ts"
    ) == {(at(), at(5)): 1}
    assert_same_rows(job._store.staged.read(), stage(job.prepare(history.union(batch))))


def test_build_without_patient_skew_materializes_only_models(spark, copied_columns):
    warehouse = Warehouse.in_scratch(spark, "lean_")
    build_models(warehouse, make_raw_df(spark, make_overnight_visit()))
    fact_df = warehouse.tables[FACT_ATTENDANCES.name].read()
    assert_same_rows(
        fact_df, run_reference_sql_on_raw("fact_attendances", make_overnight_visit())
    )
    assert not copied_columns


def test_window_shuffles_keys_without_their_hashes(spark):
    num_keys = 100_000
    df = materialize(spark.range(num_keys))
    numbered = order_groups(df, Grouping(("id",)), ["id"]).scan(number=row_number())
    with shuffling_under(spark, 8 * num_keys):
        assert row_multiset(numbered.rows(), "number") == {1: num_keys}
