"""Tests for column functions, using plain Python as the reference where possible."""

import hashlib
import json
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from tests.support import row_multiset, make_df
from wardflow.functions import clock, names, paths, timestamps
from wardflow.functions.keys import NULL_KEY_PART, surrogate_key
from wardflow.functions.strict_json import field_type, parse_object, explode_fields


def results(spark, column_func, inputs, data_type="string") -> dict:
    df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return dict(row_multiset(df.withColumn("result", column_func(col("given")))).keys())


def test_parse_iso_is_strict_and_converts_to_utc(spark):
    valid = {
        "2026-01-01": datetime(2026, 1, 1),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
        "2026-01-01T02:00:00+01:00": datetime(2026, 1, 1, 1),
        "2026-01-01T23:45:00.25-00:30": datetime(2026, 1, 2, 0, 15, 0, 250_000),
        "2026-01-01T00:00:00.000001+23:59": datetime(2025, 12, 31, 0, 1, 0, 1),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        *(
            "",
            "2026",
            "2026-1-1",
            "2026-02-29",
            "0000-01-01",
            " 2026-01-01",
            "2026-01-01\n",
        ),
        *(
            "2026-01-01Z",
            "2026-01-01T10:00",
            "2026-01-01T24:00:00",
            "2026-01-01T10:00:60",
        ),
        *(
            "2026-01-01T10:00:00.1234567",
            "2026-01-01T10:00:00+0100",
            "2026-01-01t10:00:00",
        ),
        *("２０２６-01-01", "01/02/2026 10:00", "1772937000123", "now"),
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert results(spark, timestamps.parse_iso, expected) == expected


def test_parse_any_also_accepts_day_first_format_and_epoch_milliseconds(spark):
    expected = {
        "01/02/2026 10:00": datetime(2026, 2, 1, 10),
        "1772937000123": datetime(2026, 3, 8, 2, 30, 0, 123_000),
        "2026-01-01": datetime(2026, 1, 1),
        **dict.fromkeys(
            ["30/02/2026 10:00", "1/2/2026 10:00", "1772937000", "-772937000123"]
        ),
    }
    assert results(spark, timestamps.parse_any, expected) == expected


def test_format_iso_matches_source_system_format(spark):
    times = [datetime(2026, 3, 8, 2, 30), datetime(987, 1, 2, 3, 4, 5, 250_000)]
    expected = {None: None, **{ts: f"{ts.isoformat()}+00:00" for ts in times}}
    assert results(spark, timestamps.format_iso, expected, "timestamp_ntz") == expected


def test_minutes_between_counts_boundaries_regardless_of_session_time_zone(spark):
    start = clock.timestamp_ntz_lit(datetime(2026, 3, 8, 1, 0, 59))
    expected = {
        datetime(2026, 3, 8, 1, 1): 1,
        datetime(2026, 3, 8, 1, 0): 0,
        datetime(2026, 3, 8, 0, 59, 59, 999_999): -1,
        datetime(2026, 3, 8, 2, 30): 90,
        datetime(2026, 3, 8, 4): 180,
        None: None,
    }
    minutes = results(
        spark, lambda ts: clock.minutes_between(start, ts), expected, "timestamp_ntz"
    )
    assert minutes == expected


def test_floor_time_rounds_down_pre_epoch_timestamps(spark):
    expected = {datetime(1969, 12, 31, 23, 59, 59, 5): datetime(1969, 12, 31, 23)}
    floored = results(
        spark, lambda ts: clock.floor_time(ts, clock.HOUR), expected, "timestamp_ntz"
    )
    assert floored == expected


@pytest.mark.parametrize(
    ("row", "text"),
    [
        (("Pé", datetime(2026, 1, 1)), "Pé-2026-01-01 00:00:00"),
        (("P1", datetime(2026, 1, 1, 0, 0, 0, 250_000)), "P1-2026-01-01 00:00:00.25"),
        ((None, None), f"{NULL_KEY_PART}-{NULL_KEY_PART}"),
    ],
)
def test_surrogate_key_is_the_md5_of_its_parts(spark, row, text):
    keys_df = make_df(spark, "id string, at timestamp_ntz", [row]).select(
        surrogate_key("id", "at")
    )
    assert keys_df.first()[0] == hashlib.md5(text.encode()).hexdigest()


def test_strict_json_accepts_only_a_single_well_formed_object(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        *(
            '{"a": "1"',
            "{'a': '1'}",
            '{a: "1"}',
            '{"a": "1",}',
            '{"a": "1"} x',
            '{"a": "1"},',
        ),
        *(
            '{"a": "1"}{"a": "2"}',
            '{"a": "1"},{"a": "2"}',
            '{"a": "1"}]',
            '[{"a": "1"}]',
            "[]",
        ),
        *(
            '{"a": 01}',
            '{"a": NaN}',
            '{"a": "1" /**/}',
            '{"a": "\t"}',
            '{"a": "\\x"}',
            '""',
        ),
        *(
            '{"a": "1", "b": [1,]}',
            '{"a": "1", "b": "\t"}',
            '{"a": "1"},{"_seal": "0"}]',
        ),
        *("null", "1", '"a"', "true", '\ufeff{"a": "1"}'),
    ]
    expected = {
        ' {"a": "\\u00e9\\n"} ': "é\n",
        '{"a": "1", "a": "2"}': "2",
        '{"a": "1", "a": null}': "absent",
        '{"A": "1"}': "absent",
        '{"a": 7}': "7",
        '{"a": [true,{"b":null}]}': '[true,{"b":null}]',
        '{"b": {"a": "inner"}, "a": ""}': "",
        **dict.fromkeys(malformed),
    }

    def extract_field(text):
        parsed = parse_object(text, ["a"])
        return when(parsed.isNotNull(), coalesce(parsed["a"], lit("absent")))

    assert results(spark, extract_field, expected) == expected
    malformed_df = make_df(spark, "text string", [(text,) for text in malformed])
    assert explode_fields(malformed_df, "text", "a").isEmpty()


def test_parse_object_preserves_nested_numeric_literals(spark):
    values = [
        "[1.50,-0,7]",
        '{"b":{"c":1e400},"d":"2.50"}',
        '["x",[12345678901234567.0],null]',
    ]
    expected = {f'{{"a": {value}}}': value for value in values}
    assert (
        results(spark, lambda text: parse_object(text, ["a"])["a"], expected)
        == expected
    )


def test_json_type_detection_distinguishes_strings_from_other_types(spark):
    values_by_type = {
        "string": ["1", "{}", " ", "", 'say "x"', "true"],
        "number": [1, -2.5],
    }
    values_by_type |= {
        "null": [None],
        "boolean": [False],
        "object": [{"a": "b"}],
        "array": [[]],
    }
    expected = {
        json.dumps({"a": v}): json_type
        for json_type, values in values_by_type.items()
        for v in values
    }
    assert results(spark, lambda text: field_type(text, "a"), expected) == expected
    fields_df = explode_fields(
        make_df(spark, "text string", zip(expected)), "text", "a"
    )
    assert set(row_multiset(fields_df, "text", "field", "json_type", "a")) == {
        (text, "a", json_type, json.loads(text)["a"] if json_type == "string" else None)
        for text, json_type in expected.items()
    }


def test_folder_date_parses_only_valid_partition_dates(spark):
    expected = {
        "s://l/year=2026/month=04/day=30/f": date(2026, 4, 30),
        "s://l/year=2026/month=02/day=30/f": None,
        "s://l/f": None,
    }
    assert results(spark, paths.folder_date, expected) == expected


def test_name_normalization_removes_accents_whitespace_and_nicknames(spark):
    spellings = ["Zoë Test", "ZOE  TEST ", "Zoe\u0308 Tesst", 'Zoe "Zo" Test Jr.']
    assert set(results(spark, names.simplified, spellings).values()) == {"zoetest"}


@pytest.mark.parametrize("letters", [5, 63, 64, 65, 201])
def test_spelling_keys_match_within_one_edit_and_key_count_is_bounded(spark, letters):
    name, unrelated_name = (
        "".join(Random(seed).choices("abcdeé", k=letters)) for seed in (0, 1)
    )
    variants = {
        name[:start] + letter + name[end:]
        for start in range(letters + 1)
        for letter, end in (("x", start), ("x", start + 1), ("", start + 1))
    }
    keys = results(spark, names.spelling_keys, [*variants, unrelated_name])
    assert {
        candidate for candidate in keys if set(keys[candidate]) & set(keys[name])
    } == variants
    assert max(map(len, keys.values())) < 70


@pytest.mark.parametrize("letters", [7, 16, 17, 64, 201])
def test_spelling_keys_match_within_two_edits_at_any_name_length(spark, letters):
    rng = Random(letters)

    def apply_random_edit(name: str) -> str:
        start = rng.randrange(len(name) + 1)
        return name[:start] + rng.choice(["x", ""]) + name[start + rng.randrange(2) :]

    name, unrelated_name = (
        "".join(rng.choices("abcdefghé", k=letters)) for _ in range(2)
    )
    variants = {name, *(apply_random_edit(apply_random_edit(name)) for _ in range(150))}
    keys = results(
        spark, lambda text: names.spelling_keys(text, True), [*variants, unrelated_name]
    )
    assert {
        candidate for candidate in keys if set(keys[candidate]) & set(keys[name])
    } == variants
