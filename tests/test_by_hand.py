"""Boundary tests for reports, data quality checks and audits, with hand-computed results.

The malformed input lines are synthetic test data.
"""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import (
    RUN_TS,
    at,
    row_multiset,
    delivery,
    make_event_line,
    write_snapshot,
)
from wardflow.cli import snapshot_queries
from wardflow.schema import (
    ARRIVAL,
    HOME,
    LEFT_UNSEEN,
    REVIEW,
    TRIAGE,
    UNIDENTIFIED_PATIENT,
    WARD,
)

# Timestamp resolution (one microsecond), in minutes.
MICROSECOND_MINS = 1 / 60_000_000
WEEK_MINS = 7 * 24 * 60
DAY = date(2026, 4, 1)
STEPS = {
    "arrival": ARRIVAL,
    "triage": TRIAGE,
    "review": REVIEW,
    "home": HOME,
    "ward": WARD,
    "unseen": LEFT_UNSEEN,
}


def visit(attendance_id, site="NORTH", patient="P1", **step_minutes) -> list[dict]:
    """Build the raw events for one attendance, with ``recorded_ts`` equal to ``event_ts``."""
    common_fields = {
        "attendance_id": attendance_id,
        "source_system": site,
        "patient_id": patient,
    }
    return [
        delivery(
            f"{attendance_id} {step}",
            STEPS[step],
            at(minute),
            at(minute),
            **common_fields,
        )
        for step, minute in step_minutes.items()
    ]


@pytest.fixture
def gives(spark, tmp_path):
    """Return a helper that runs a query on the given rows and checks the selected columns."""

    def assert_query_result(query: str, columns: str, expected: list, raw=(), **tables):
        snapshot = write_snapshot(tmp_path / query, raw_ed_events=raw, **tables)
        actual_df = snapshot_queries()[query](spark, snapshot)
        assert row_multiset(actual_df, *columns.split()) == Counter(expected)

    return assert_query_result


def test_wait_percentiles_are_discrete_and_exclude_negative_waits(gives):
    raw = [row for n in range(-1, 20) for row in visit(f"A{n}", arrival=0, triage=n)]
    columns = "arrival_date measure attendances mean_mins median_mins p95_mins max_mins"
    gives("daily_wait_times", columns, [(DAY, "triage", 20, 9.5, 9, 18, 19)], raw)


def test_rollup_includes_four_hour_boundary_and_separates_null_site_from_total(gives):
    raw = visit("A", arrival=0, home=241 - MICROSECOND_MINS) + visit(
        "B", arrival=0, ward=241
    )
    raw += visit("C", site=None, arrival=0, unseen=-1)
    week_start = date(2026, 3, 30)
    expected = [
        ("system_week", "NORTH", week_start, 2, 2, 0.5),
        ("system_week", None, week_start, 1, 0, None),
        ("system", "NORTH", None, 2, 2, 0.5),
        ("system", None, None, 1, 0, None),
        ("week", None, week_start, 3, 2, 0.5),
        ("total", None, None, 3, 2, 0.5),
    ]
    columns = "level source_system week_start attendances timed within_4h_share"
    gives("outcome_rollup", columns, expected, raw)


def test_steps_sort_by_timestamp_with_care_order_as_tiebreaker(gives):
    raw = visit("A", triage=0, arrival=0) + visit("B", arrival=0, triage=9)
    raw += visit("C", arrival=5, home=5 - MICROSECOND_MINS) + visit("D", review=0)
    pathways = [
        (f"{ARRIVAL}>{TRIAGE}", 0.5, 0),
        (f"{HOME}>{ARRIVAL}", 0.25, 1),
        (REVIEW, 0.25, 0),
    ]
    gives("care_pathways", "pathway share median_span_mins", pathways, raw)
    gives("dq_steps_out_of_order", "attendance_id step", [("C", "departure")], raw)


def test_uses_lowest_valid_category_from_latest_triage(gives):
    def make_triage_line(category, minute):
        attributes = {"triage_category": category}
        return make_event_line(
            "t", event_type=TRIAGE, recorded_ts=at(minute), attributes=attributes
        )

    lines = [
        make_event_line("a"),
        make_triage_line(1, 0),
        make_triage_line("4", 1),
        make_triage_line(3, 1),
        make_triage_line(0, 1),
    ]
    lines += [
        make_event_line("r", event_type=REVIEW, event_ts=at(20)),
        make_event_line("b", attendance_id="A2"),
    ]
    gives(
        "waits_by_triage_category",
        "triage_category attendances reviewed mean_review_mins",
        [(3, 1, 1, 20.0), (None, 1, 0, None)],
        landing_lines=[("f", *numbered_line) for numbered_line in enumerate(lines)],
    )


def test_simultaneous_departure_and_arrival_do_not_overlap(spark, tmp_path, gives):
    raw = visit("A", arrival=0, review=30, home=60) + visit("B", arrival=60, home=120)
    raw += (
        visit("C", arrival=30, ward=45)
        + visit("D", arrival=30)
        + visit("E", arrival=40)
    )
    crowding = [("A", 0, 0), ("B", 0, 0), ("C", 1, 0), ("D", 1, 0), ("E", 2, 1)]
    gives(
        "crowding_at_arrival",
        "attendance_id already_present awaiting_review",
        crowding,
        raw,
    )

    snapshot = write_snapshot(tmp_path, raw_ed_events=raw)
    occupancy_df = snapshot_queries()["hourly_occupancy"](
        spark, snapshot, at(), at(180)
    )
    columns = (
        "hour_start",
        "arrivals",
        "departures",
        "present_at_start",
        "peak_present",
    )
    expected = [(at(), 2, 1, 1, 2), (at(60), 1, 1, 1, 1), (at(120), 0, 1, 0, 0)]
    assert row_multiset(occupancy_df, *columns) == Counter(expected)


def test_seven_day_reattendance_window_is_inclusive(gives):
    raw = (
        visit("A", arrival=0)
        + visit("B", arrival=0, home=60)
        + visit("C", arrival=60 - MICROSECOND_MINS)
    )
    raw += visit("D", arrival=60 + WEEK_MINS) + visit(
        "E", arrival=60 + WEEK_MINS + MICROSECOND_MINS
    )
    raw += visit("F", patient=UNIDENTIFIED_PATIENT, arrival=0)
    kinds = ["first", "unknown", "overlap", "return", "later"]
    expected = list(zip("ABCDE", [None, *"ABCD"], kinds))
    gives("reattendances", "attendance_id previous_attendance_id kind", expected, raw)


def test_frequent_attenders_returns_top_ten_with_ties_broken_by_id(gives):
    patients = [*"abcdefghijz", "z", *[UNIDENTIFIED_PATIENT] * 3]
    raw = [
        row
        for n, p in enumerate(patients)
        for row in visit(f"A{n}", patient=p, arrival=n)
    ]
    gives(
        "frequent_attenders",
        "place patient_key",
        list(enumerate("zabcdefghi", start=1)),
        raw,
    )


def test_out_of_order_requires_strictly_later_event_recorded_strictly_earlier(gives):
    offsets = {
        "overtaken": (0, 11),
        "entered alike": (1, 10),
        "later": (5, 10),
        "ahead": (50, 49),
    }
    raw = [
        delivery(name, ARRIVAL, at(event_mins), at(recorded_mins))
        for name, (event_mins, recorded_mins) in offsets.items()
    ]
    columns = "event_count out_of_order median_lag_mins p95_lag_mins max_lag_mins"
    gives("late_event_report", columns, [(4, 1, 5, 11, 11)], raw)


def test_15_and_30_minute_latency_thresholds_are_inclusive(gives):
    delays = [
        -MICROSECOND_MINS,
        0,
        15,
        15 + MICROSECOND_MINS,
        30,
        30 + MICROSECOND_MINS,
    ]
    raw = [delivery(f"e{n}", ingestion_ts=at(delay)) for n, delay in enumerate(delays)]
    columns = "load_date negative within_15 within_30 late on_time_share"
    gives("load_latency", columns, [(DAY, 1, 2, 2, 1, 0.8)], [*raw, delivery("e1")])

    raw = [
        delivery(
            "e", source_system=str(n), ingestion_ts=RUN_TS - timedelta(minutes=delay)
        )
        for n, delay in enumerate(delays)
    ]
    statuses = zip("12345", ["fresh", "fresh", "slow", "slow", "stale"])
    gives("source_freshness", "source_system status", list(statuses), raw)


def test_feed_gap_of_exactly_two_hours_is_not_reported(gives):
    raw = [
        delivery("e", recorded_ts=at(minute))
        for minute in (0, 120, 240 + MICROSECOND_MINS, 99 * WEEK_MINS)
    ]
    expected = [(at(120), at(240 + MICROSECOND_MINS), 120)]
    gives("feed_silences", "silent_from silent_to silent_mins", expected, raw)


def test_first_report_cutoff_is_30_minutes_after_end_of_day(gives):
    ingestion_mins = {"in time": 16.5 * 60, "too late": 16.5 * 60 + MICROSECOND_MINS}
    raw = [
        delivery(name, ingestion_ts=at(minute))
        for name, minute in ingestion_mins.items()
    ]
    gives(
        "restated_daily_counts",
        "event_date first_reported known_now",
        [(DAY, 1, 2)],
        raw,
    )


def test_key_conflicts_include_null_patient_and_ignore_case(gives):
    raw = visit("A", arrival=0) + visit("A", site="north", home=1)
    raw += visit("", arrival=0) + visit("", patient=None, triage=1, home=2)
    raw += visit(None, arrival=0) + visit(None, site="SOUTH", home=1)
    conflicts = [("", "P1", "patient", 1), ("", None, "patient", 2)]
    columns = "attendance_id patient_key conflict event_count"
    gives("dq_attendance_key_conflicts", columns, conflicts, raw)
    gives(
        "dq_duplicate_keys",
        "model key_value row_count",
        [("fact_attendances", "", 2)],
        raw,
    )


def test_discharge_one_microsecond_before_arrival_is_flagged_as_zero_minutes(gives):
    raw = visit("A", arrival=MICROSECOND_MINS, home=0) + visit("B", arrival=0, home=0)
    gives(
        "dq_discharge_before_arrival",
        "attendance_id arrival_to_discharge_mins",
        [("A", 0)],
        raw,
    )


def test_event_recorded_at_run_time_is_not_flagged_as_future(gives):
    timestamps = [at(), at(), RUN_TS, RUN_TS + timedelta(microseconds=1)]
    raw = [
        *(delivery(None, recorded_ts=ts) for ts in timestamps),
        delivery("e", recorded_ts=RUN_TS),
    ]
    gives("dq_future_events", "event_id outranked_versions", [(None, 2)], raw)


def test_missing_patient_versions_reports_each_reason(gives):
    raw = visit("A", arrival=0, home=9 - MICROSECOND_MINS) + visit(
        "A", patient="P2", triage=5
    )
    raw += visit("B", patient=None, arrival=0)
    raw.append(
        delivery("renamed", HOME, at(9), attendance_id="C", patient_name="Bo Test")
    )
    expected = [
        ("A home", "A", "gap"),
        (None, "A", "before_first_version"),
        ("B arrival", "B", "no_patient"),
        (None, "B", "no_patient"),
        (None, "C", "no_time"),
    ]
    gives("dq_missing_patient_versions", "event_id attendance_id reason", expected, raw)


def test_reassigned_arrival_orphans_events_and_pending_arrivals_are_flagged(gives):
    raw = visit("A", arrival=0, home=1) + visit("B", home=1) + visit(None, home=1)
    raw.append(delivery("A arrival", recorded_ts=at(5), attendance_id="elsewhere"))
    arrivals = [
        delivery("e", "arrival", attendance_id=name, filepath=name) for name in "AB"
    ]
    tables = {"converted_events": arrivals, "load_ledger": [("B",)]}
    expected = [("A home", True), ("B home", False)]
    gives("dq_orphan_events", "event_id arrival_pending", expected, raw, **tables)


def test_only_null_blank_and_exact_placeholder_ids_are_invalid(gives):
    reasons = {
        None: "null",
        "": "blank",
        "  ": "blank",
        "nan": "stand_in",
        "None": "stand_in",
    }
    raw = [
        delivery("e", "arrival ", attendance_id=id_)
        for id_ in [*reasons, "\t", "NaN", "ééé"]
    ]
    gives(
        "dq_missing_attendance_ids", "attendance_id reason", list(reasons.items()), raw
    )
    gives("dq_unknown_event_types", "event_type event_count", [("ARRIVAL ", 1)], raw)
    widths = {"event_id": 1, "patient_id": 2, "event_type": 8, "source_system": 5}
    widths |= {"patient_name": 8, "event_ts": None, "recorded_ts": None}
    profile = [
        ("attendance_id", 1, 4, 7, 6),
        *((name, 0, 0, 1, n) for name, n in widths.items()),
    ]
    columns = "column_name null_rows empty_rows distinct_values max_bytes"
    gives("raw_column_profile", columns, profile, raw)


def test_widths_are_measured_in_bytes(gives):
    events = [delivery("é" * 25 + suffix, filepath="f") for suffix in ("", " ", " ")]
    columns = "column_name bad_rows max_bytes file_rows"
    gives(
        "dq_overlong_values", columns, [("event_id", 2, 51, 3)], converted_events=events
    )


def test_distinguishes_redeliveries_corrections_and_amendments(gives):
    raw = [
        delivery("again", source_filename="a"),
        delivery("again", "arrival", source_filename="b", ingestion_ts=at()),
        delivery("tied", TRIAGE, at(30)),
        delivery("tied", TRIAGE, at(30), patient_id=None),
        delivery("amendment", TRIAGE, at(10), at(1)),
    ]
    redeliveries = [("again", 2, 1, False, False), ("tied", 1, 2, True, True)]
    gives(
        "redelivery_report",
        "event_id files versions moved ambiguous",
        redeliveries,
        raw,
    )
    gives(
        "milestone_amendments",
        "event_type event_count shift_mins",
        [(TRIAGE, 2, -20)],
        raw,
    )
    lineage = [("again", "b", 2), ("amendment", "loaded.parquet", 1)]
    gives("milestone_lineage", "event_id source_filename deliveries", lineage, raw)


def test_as_of_cutoff_and_change_feed_start_are_inclusive(gives):
    raw = [
        delivery("a", ingestion_ts=at(days=14, hours=-8)),
        delivery(
            "a", event_ts=at(5), recorded_ts=at(1), ingestion_ts=at(days=19, hours=-8)
        ),
        delivery(
            "untouched", attendance_id="A2", patient_id="P2", ingestion_ts=at(days=15)
        ),
    ]
    gives(
        "attendances_as_known_at",
        "known_at arrival_ts",
        [(at(days=14, hours=-8), at())],
        raw,
    )
    changes = [("A1", "update", ("arrival_ts", "patient_sk"))]
    gives(
        "attendance_change_feed",
        "attendance_id change_type changed_columns",
        changes,
        raw,
    )


def test_reports_each_load_status_for_converted_files(gives):
    loaded_row_counts = {
        "pending": 0,
        "unrecorded": 1,
        "short": 0,
        "ok": 1,
        "excess": 2,
    }
    file_age_mins = {"pending": 30, "unrecorded": 30 + MICROSECOND_MINS}
    tables = {
        "raw": [
            delivery("e", source_filename=name)
            for name in Counter(loaded_row_counts).elements()
        ],
        "converted_events": [
            delivery("e", filepath=name) for name in loaded_row_counts
        ],
        "converted_files": [
            (f, 1, RUN_TS - timedelta(minutes=file_age_mins.get(f, 0)))
            for f in loaded_row_counts
        ],
        "load_ledger": [("short",), ("ok",), ("excess",), ("gone",)],
    }
    gives(
        "load_reconciliation",
        "filepath status",
        list(zip(loaded_row_counts, loaded_row_counts)),
        **tables,
    )
    gives(
        "pending_files",
        "filename overdue",
        [("pending", False), ("unrecorded", True)],
        **tables,
    )


def test_file_landing_on_schedule_boundary_is_deferred_to_next_run(gives):
    tables = {
        "landing_files": [
            ("blank", 1, at(-MICROSECOND_MINS)),
            ("junk", 1, at(0)),
            ("good", 1, at(30)),
        ],
        "landing_lines": [
            ("blank", 1, " "),
            ("junk", 1, "{"),
            ("good", 1, make_event_line("a")),
        ],
    }
    runs = zip(
        [at(), at(15), at(30), at(45)],
        ["no_data", "no_valid_data", "no_new_files", "ok"],
    )
    gives("ingest_run_guards", "run_ts status", list(runs), **tables)


def test_quarantined_line_counts_per_error_and_is_recoverable_only_if_all_errors_are(
    gives,
):
    path = "landing/year=2026/month=04/day=01/f"
    lines = [
        make_event_line("a", patient_name=None),
        make_event_line("b", patient_name=None, event_ts=""),
        "{",
        make_event_line("c"),
    ]
    gives(
        "quarantine_summary",
        "landed_date source_system reason line_count recoverable",
        [
            (DAY, "NORTH", "missing_patient_name", 2, 1),
            (DAY, "NORTH", "bad_event_ts", 1, 0),
            (DAY, None, "malformed", 1, 0),
        ],
        landing_lines=[(path, *numbered_line) for numbered_line in enumerate(lines)],
    )


def test_duplicate_json_key_counts_once_with_last_value_type(gives):
    lines = ['{"source_system": "n", "x": "1", "x": 1}', '{"source_system": 5}', "[]"]
    gives(
        "landing_field_drift",
        "source_system field json_type declared",
        [
            ("N", "source_system", "string", True),
            ("N", "x", "number", False),
            (None, "source_system", "number", True),
        ],
        landing_lines=[("f", *numbered_line) for numbered_line in enumerate(lines)],
    )


def test_aborted_runs_defer_files_and_name_collision_prevents_move(gives):
    landing_offset_hours = {
        "done": -92.5,
        "_empty": -91.5,
        "a/.junk": -7,
        "a/f": -1,
        "b/f": 0,
    }
    gives(
        "drain_landing_folder",
        "status listed_files new_files clean_lines invalid_lines moved_files",
        [
            ("no_files", 0, 0, 0, 0, 0),
            ("no_new_files", 1, 0, 0, 0, 0),
            ("no_data", 2, 1, 0, 0, 0),
            ("no_valid_data", 3, 2, 0, 1, 0),
            ("ok", 4, 3, 1, 1, 3),
            ("ok", 2, 1, 1, 0, 0),
        ],
        landing_files=[
            (name, 1, RUN_TS + timedelta(hours=h))
            for name, h in landing_offset_hours.items()
        ],
        landing_lines=[
            ("a/.junk", 1, "{"),
            ("a/f", 1, make_event_line("a")),
            ("b/f", 1, make_event_line("a")),
        ],
        convert_ledger=[("done",)],
    )
