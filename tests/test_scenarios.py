"""Business scenario tests for the data models, with hand-calculated expected results."""

from datetime import datetime, timedelta

import pytest

from tests.support import at, row_multiset, delivery, make_raw_df
from wardflow.plans.attendances import milestone_times
from wardflow.plans.audit import build_staged_history
from wardflow.plans.facts import build_attendance_fact_from_raw, event_fact
from wardflow.plans.patients import enrich_events_with_names, patient_dimension
from wardflow.plans.staging import stage, exclude_senders
from wardflow.schema import ARRIVAL, DEPARTURES, HOME, REVIEW, TRIAGE, WARD

JANUARY = datetime(2026, 1, 1)
FEBRUARY = datetime(2026, 2, 1)
HOUR = timedelta(hours=1)
WAIT_COLUMNS = (
    "arrival_to_triage_mins",
    "arrival_to_review_mins",
    "arrival_to_discharge_mins",
)


def visit(start: datetime) -> list[tuple[str, datetime]]:
    return [
        (event_type, start + n * HOUR)
        for n, event_type in enumerate((ARRIVAL, TRIAGE, REVIEW, HOME))
    ]


def make_sequential_deliveries(events, first=0, **overrides) -> list[dict]:
    return [
        delivery(f"e{n}", *event, at(n), **overrides)
        for n, event in enumerate(events, first)
    ]


def make_name_deliveries(*observations) -> list[dict]:
    return [
        delivery(f"e{n}", event_ts=event_ts, patient_name=name)
        for n, (event_ts, name) in enumerate(observations)
    ]


SCENARIOS = {
    "uneventful visit": (visit(JANUARY), (JANUARY, 60, 120, 180)),
    "arrival amended": (
        [(ARRIVAL, JANUARY), (ARRIVAL, FEBRUARY)],
        (FEBRUARY, None, None, None),
    ),
    "discharge backdated": (
        [(ARRIVAL, FEBRUARY), (HOME, JANUARY + 3 * HOUR), (HOME, JANUARY + 2 * HOUR)],
        (FEBRUARY, None, None, -44520),
    ),
    "triage reported after discharge": (
        [(ARRIVAL, FEBRUARY), (HOME, JANUARY + 3 * HOUR), (TRIAGE, JANUARY + HOUR)],
        (FEBRUARY, -44580, None, -44460),
    ),
    "arrival still missing": ([(HOME, JANUARY + 3 * HOUR)], (None, None, None, None)),
    "arrival reported after discharge": (
        [(HOME, JANUARY + 3 * HOUR), (ARRIVAL, FEBRUARY)],
        (FEBRUARY, None, None, -44460),
    ),
    "ward is not home": (
        [(ARRIVAL, JANUARY), (WARD, FEBRUARY)],
        (JANUARY, None, None, None),
    ),
}


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_attendance_fact_uses_latest_recorded_milestones(spark, scenario):
    events, expected = SCENARIOS[scenario]
    deliveries = make_sequential_deliveries(events)
    (row,) = build_attendance_fact_from_raw(
        make_raw_df(spark, deliveries[::-1] + deliveries)
    ).collect()
    assert tuple(row[column] for column in ("arrival_ts", *WAIT_COLUMNS)) == expected
    assert (row.patient_sk is None) == (row.arrival_ts is None)


def test_name_change_creates_version_referenced_by_later_arrival(spark):
    next_day = JANUARY + 24 * HOUR
    raw_df = make_raw_df(
        spark,
        make_sequential_deliveries(visit(JANUARY), patient_name="Ada Before")
        + make_sequential_deliveries(
            visit(next_day), first=4, patient_name="Ada After"
        ),
    )
    old_version, new_version = (
        patient_dimension(stage(raw_df)).orderBy("from_dttm").collect()
    )
    assert old_version[2:] == (
        "ada before",
        JANUARY,
        datetime(2026, 1, 1, 23, 59, 59, 999_000),
    )
    assert new_version[2:] == ("ada after", next_day, None)
    fact_df = build_attendance_fact_from_raw(raw_df)
    assert row_multiset(fact_df, "patient_sk", *WAIT_COLUMNS) == {
        (new_version.patient_sk, 60, 120, 180): 1
    }


def test_null_name_creates_version_only_after_another_null_name(spark):
    staged_df = stage(
        make_raw_df(
            spark, make_name_deliveries(*zip(map(at, range(4)), ["A", None, None, "A"]))
        )
    )
    versions = row_multiset(patient_dimension(staged_df), "from_dttm", "patient_name")
    assert set(versions) == {(at(0), "a"), (at(2), None), (at(3), "a")}


def test_event_in_gap_between_versions_has_name_but_no_surrogate_key(spark):
    deliveries = make_name_deliveries(
        (at(0), "A"), (at(1, microseconds=-500), "A"), (at(1), "B")
    )
    staged_df = stage(make_raw_df(spark, deliveries))
    unmatched_df = event_fact(staged_df, patient_dimension(staged_df)).where(
        "patient_sk IS NULL"
    )
    assert row_multiset(unmatched_df, "event_id") == {"e1": 1}
    assert ("e1", "a", "b") in row_multiset(
        enrich_events_with_names(staged_df), "event_id", "name_then", "name_now"
    )


def test_simultaneous_versions_share_surrogate_key_without_duplicating_events(spark):
    staged_df = stage(
        make_raw_df(spark, make_name_deliveries((at(), "A"), (at(), "B")))
    )
    dimension_df = patient_dimension(staged_df)
    assert row_multiset(dimension_df, "to_dttm") == {at(milliseconds=-1): 1, None: 1}
    assert row_multiset(
        event_fact(staged_df, dimension_df), "patient_sk"
    ) == row_multiset(dimension_df, "patient_sk")


def test_attendance_in_two_source_systems_has_two_rows_with_same_times(spark):
    raw_df = make_raw_df(
        spark, [delivery("a"), delivery("b", HOME, at(30), source_system="south")]
    )
    rows = row_multiset(
        build_attendance_fact_from_raw(raw_df),
        "source_system",
        "arrival_to_discharge_mins",
    )
    assert rows == {("NORTH", 30): 1, ("SOUTH", 30): 1}


def test_milestone_accepts_multiple_event_types(spark):
    staged_df = stage(
        make_raw_df(spark, make_sequential_deliveries([(HOME, at(50)), (WARD, at(40))]))
    )
    assert row_multiset(milestone_times(staged_df, {"end": DEPARTURES})) == {
        ("A1", at(40), at(1)): 1
    }


def test_excluded_sender_does_not_supersede_production_event(spark):
    raw_df = make_raw_df(
        spark, [delivery("e"), delivery("e", HOME, at(), at(9), source_system="drill")]
    )
    assert row_multiset(stage(exclude_senders(raw_df, ["Drill"])), "event_type") == {
        ARRIVAL: 1
    }


def test_staged_history_ignores_late_arriving_stale_and_duplicate_versions(spark):
    loads = [
        (at(1), at(days=1)),
        (at(3), at(days=2)),
        (at(2), at(days=3)),
        (at(3), at(days=4)),
    ]
    raw_df = make_raw_df(
        spark,
        [
            delivery("e", recorded_ts=recorded, ingestion_ts=ingested)
            for recorded, ingested in loads
        ],
    )
    assert set(
        row_multiset(
            build_staged_history(raw_df), "recorded_ts", "known_from", "known_to"
        )
    ) == {
        (at(1), at(days=1), at(days=2)),
        (at(3), at(days=2), None),
    }
