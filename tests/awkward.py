"""Synthetic snapshot full of edge cases that are rare in real data: nulls, ties, malformed lines."""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import make_event_line
from wardflow.schema import ARRIVAL, EVENT_FIELDS, EVENT_TYPES, UNIDENTIFIED_PATIENT

# The first timestamp falls in the daylight saving gap of the test session's time zone.
_BASE_TIMESTAMPS = (
    datetime(2026, 3, 8, 2, 0),
    datetime(2026, 3, 15, 2),
    datetime(2026, 4, 30, 17, 30),
)
_OFFSETS = [
    *(timedelta(microseconds=micros) for micros in (0, 0, 1, 500, 1000, 250_000)),
    *(
        timedelta(seconds=seconds)
        for seconds in (59, 60, 900, 901, 1800, 3600, 7200, 14_460)
    ),
    timedelta(days=-365),
]
_LOAD_TIMESTAMPS = [
    *(datetime(2026, 4, day) for day in (1, 10, 15, 20, 24, 27)),
    datetime(2026, 4, 30, 17, 45),
]
_NAMES = [
    "Ada Test",
    "ADA TEST",
    "Ada  Test",
    'Bo "B" Tést',
    "Ж\nЖ",
    "",
    "nan",
    None,
    None,
]


def deliveries(seed: int, count: int = 450) -> list[dict]:
    """Generate skewed raw event rows with one hot key each for event, attendance and patient."""
    rng = Random(seed)

    def random_id(
        prefix: str, cardinality: int, hot_key: str, *edge_cases
    ) -> str | None:
        regular_id = f"{prefix}{rng.randrange(cardinality)}"
        return rng.choices(
            [regular_id, hot_key, rng.choice([None, *edge_cases])], [14, 4, 2]
        )[0]

    def random_timestamp() -> datetime | None:
        return (
            rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS)
            if rng.random() < 0.93
            else None
        )

    rows = [
        {
            "event_id": random_id("e", count * 2 // 3, "again", ""),
            "attendance_id": random_id(
                "A", count // 10, "busy", "", "  ", "nan", "None", "é" * 26
            ),
            "patient_id": random_id("P", count // 15, UNIDENTIFIED_PATIENT, "007", "7"),
            "event_type": rng.choice(
                [*EVENT_TYPES, ARRIVAL, "arrival", "ARRIVAL ", "X", None]
            ),
            "event_ts": random_timestamp(),
            "recorded_ts": random_timestamp(),
            "source_system": rng.choice(
                ["NORTH", "North", "SOUTH", "smoke_test", "", None]
            ),
            "patient_name": rng.choice(_NAMES),
            "source_filename": _converted_path(rng.randrange(-4, 7)),
            "ingestion_ts": rng.choice(_LOAD_TIMESTAMPS),
        }
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 10)


def tables() -> dict[str, list]:
    """Return the rows of all seven tables, keyed by table name."""
    rng = Random(1)
    landing_paths = [
        *(
            f"store://lake/landing/year=2026/month=04/day={29 + n % 2}/f{n // 2}"
            for n in range(12)
        ),
        "store://lake/landing/year=2026/month=02/day=30/no such day+%20.json",
        "store://elsewhere/../..",
        "no-folder",
    ]
    payloads = [
        *_MALFORMED_LINES,
        *_MALFORMED_LINES,
        *(_sent(row, rng) for row in deliveries(2, 200)),
    ]
    converted_events = [
        {
            **{name: row[name] for name in EVENT_FIELDS},
            "filepath": _converted_path(index % 13),
        }
        for index, row in enumerate(deliveries(3, 300) + deliveries(2, 200)[::2])
        if None not in row.values()
    ]
    empty_file_path = "store://lake/landing/empty"
    first_landing_ts = datetime(2026, 4, 30, 10, 30)
    return {
        "raw_ed_events": deliveries(1) + deliveries(2, 200)[::5],
        "landing_lines": [
            (rng.choice(landing_paths), n + 1, text) for n, text in enumerate(payloads)
        ],
        "landing_files": [
            (path, 100 * n, first_landing_ts + timedelta(minutes=30 * n))
            for n, path in enumerate([*landing_paths[1:], empty_file_path])
        ],
        "convert_ledger": [
            (path,)
            for path in (*landing_paths[4:7], *landing_paths[12:], empty_file_path)
        ],
        "converted_events": converted_events,
        "converted_files": [
            (_converted_path(n), 2**33 + n, first_landing_ts) for n in range(1, 15)
        ],
        "load_ledger": [(_converted_path(n),) for n in (-1, 2, 3, 8, 13)],
    }


def _converted_path(file_id: int) -> str:
    return f'store://lake/converted/year=2026/month=04/day={29 + file_id % 2}/"c" {file_id}.parquet'


def _sent(row: dict, rng: Random) -> str:
    attributes = {"triage_category": rng.choice([1, "2", 3, "5", 6, "high", None])}
    extra_fields = rng.choice(
        [{}, {"attributes": attributes}, {"attributes": json.dumps(attributes)}]
    )
    return make_event_line(**{name: row[name] for name in EVENT_FIELDS}, **extra_fields)


# Synthetic lines that are deliberately malformed or unusual.
_MALFORMED_LINES = [
    "",
    " \t ",
    "not json",
    "null",
    "17",
    '"text"',
    "{}",
    f"[{make_event_line('in-array')}]",
    make_event_line("cut")[:-9],
    make_event_line("twice") + make_event_line("twice"),
    make_event_line("quoted").replace('"', "'"),
    make_event_line("wrong-case").replace("event_type", "Event_Type"),
    f"  {make_event_line('padded')}\r",
    make_event_line("repeats")[:-1]
    + ', "patient_id": 7, "source_system": true, "note": [1], "note": "x"}',
    make_event_line("withdrawn")[:-1] + ', "patient_name": null}',
    make_event_line(
        "offset", event_ts="2026-03-08 03:30:00.5+01:00", recorded_ts="2026-03-08"
    ),
    make_event_line(
        "west", event_ts="2026-03-08T02:30:00-00:30", recorded_ts="2026-03-08T02:30:00Z"
    ),
    make_event_line("impossible", event_ts="2026-02-30T10:00:00", recorded_ts=""),
    make_event_line(
        "day-first", event_ts="08/03/2026 02:30", recorded_ts=1772937000123
    ),
    make_event_line("no-such-day", event_ts="31/04/2026 02:30"),
    make_event_line("digits", event_ts="1772937000123", patient_name=None),
    make_event_line(
        "amends", supersedes_event_id="e1", **{'odd "key" ': {"a": 1}, "": 1.5}
    ),
]
