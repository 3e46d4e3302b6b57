"""Tests for string parsing, null-aware predicates, and exact arithmetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array_size
from crashlake.functions.columns import fingerprint, string_schema
from crashlake.functions.json_arrays import count_records, parse_records
from crashlake.functions.parsing import (
    as_integer,
    normalise_name,
    as_number,
    parse_timestamp,
    parse_year_month,
)
from crashlake.functions.predicates import is_at_most, matches_selection, is_none_of
from crashlake.functions.times import Period, epoch_micros, start_of_hour
from crashlake.session import create_small_dataframe


def evaluate(spark, expression, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def get_matching_texts(spark, condition, texts):
    return {
        text for text, is_match in evaluate(spark, condition, texts).items() if is_match
    }


def test_integer_parsing(spark):
    valid = {"0": 0, "025": 25, " -7 ": -7, "+3": 3, "9223372036854775807": 2**63 - 1}
    invalid = [
        None,
        "",
        " ",
        "30.0",
        "1,200",
        "1 2",
        "NaN",
        "\t4",
        "5\n",
        "٣",
        "--1",
        "9223372036854775808",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, as_integer("text"), expected) == expected


def test_number_parsing(spark):
    valid = {
        "7": 7.0,
        " 7. ": 7.0,
        ".5": 0.5,
        "-1e3": -1000.0,
        "+2.5E-1": 0.25,
        "1e308": 1e308,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "e3",
        "1e",
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "1e999",
        "-1e999",
        "1\n",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, as_number("text"), expected) == expected


def test_as_number_normalises_negative_zero(spark):
    assert math.copysign(1, evaluate(spark, as_number("text"), ["-0.0"])["-0.0"]) == 1


def test_as_number_rejects_long_invalid_input_without_backtracking(spark):
    text = "1" * 200_000 + "x"
    assert evaluate(spark, as_number("text"), [text]) == {text: None}


def test_timestamp_parsing(spark):
    valid = {
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    }
    invalid = [
        None,
        "2023-02-29T00:00:00",
        "2023-01-01",
        "2023-01-01 10:00:00",
        "2023-01-01T24:00:00",
    ]
    invalid += [
        "2023-01-01T10:00:00Z",
        " 2023-01-01T10:00:00",
        "2023-01-01T10:00:00.1234567",
        "0000-01-01T00:00:00",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_timestamp("text"), expected) == expected
    assert set(evaluate(spark, parse_year_month("text"), expected).values()) == {
        "2023-03",
        "2024-02",
        None,
    }


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    texts = [
        "2023-03-12T02:30:00.25",
        "2023-11-05T01:30:00",
        "1969-12-31T23:59:59.999999",
        "9999-12-31T23:59:59",
    ]
    timestamps = {text: datetime.fromisoformat(text) for text in texts}
    micros = {
        text: (ts - datetime(1970, 1, 1)) // datetime.resolution
        for text, ts in timestamps.items()
    }
    hours = {
        text: ts.replace(minute=0, second=0, microsecond=0)
        for text, ts in timestamps.items()
    }
    assert evaluate(spark, epoch_micros(parse_timestamp("text")), texts) == micros
    assert evaluate(spark, start_of_hour(parse_timestamp("text")), texts) == hours


def test_name_normalisation(spark):
    expected = {
        " Große Straße ": "GROSSE STRASSE",
        "élan\t": "ÉLAN\t",
        "  ": None,
        None: None,
    }
    assert evaluate(spark, normalise_name("text"), expected) == expected


def test_year_period_ends_at_last_whole_second(spark):
    inside = {"2023-01-01T00:00:00", "2023-12-31T23:59:59.000"}
    outside = {
        "2022-12-31T23:59:59.999999",
        "2023-12-31T23:59:59.500",
        "2023-13-01T00:00:00",
        None,
    }
    assert (
        get_matching_texts(spark, Period.year(2023).contains("text"), inside | outside)
        == inside
    )


@pytest.mark.parametrize(
    "end", [datetime(2022, 1, 1), datetime(2024, 1, 1, tzinfo=UTC)]
)
def test_period_rejects_reversed_or_timezone_aware_bounds(end):
    with pytest.raises(ValueError, match="period"):
        Period(datetime(2023, 1, 1), end)


def test_is_at_most_excludes_non_numeric_values(spark):
    years = ["2024", "2024.5", "-3", "n/a", "NaN", None]
    assert get_matching_texts(spark, is_at_most("text", 2024), years) == {"2024", "-3"}


def test_is_none_of_excludes_exact_matches_and_keeps_nulls(spark):
    assert get_matching_texts(
        spark, is_none_of("text", ["a"]), ["a", "A", "", None]
    ) == {"A", "", None}
    assert get_matching_texts(spark, is_none_of("text", []), ["a", None]) == {"a", None}


@pytest.mark.parametrize(
    ("choices", "kept"),
    [
        (None, {"a", "b", None}),
        ([], {"a", "b", None}),
        (["a", "a"], {"a"}),
        ([None], {None}),
        (["b", None], {"b", None}),
    ],
)
def test_matches_selection(spark, choices, kept):
    assert (
        get_matching_texts(spark, matches_selection("text", choices), ["a", "b", None])
        == kept
    )


def test_fingerprint_distinguishes_column_positions(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("null", None),
        ("a", None),
    ]
    fingerprints_df = create_small_dataframe(
        spark, rows, "`x.y` string, z string"
    ).select(fingerprint(["x.y", "z"]))
    assert fingerprints_df.distinct().count() == len(set(rows))


def test_fingerprint_distinguishes_microseconds(spark):
    rows = [(datetime(2023, 3, 12, 2, 30, 0, micros),) for micros in (1, 2)]
    assert (
        create_small_dataframe(spark, rows, "at timestamp_ntz")
        .select(fingerprint(["at"]))
        .distinct()
        .count()
        == 2
    )


def _parse_records_in_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        records = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return (
        records
        if isinstance(records, list) and all(isinstance(item, dict) for item in records)
        else None
    )


def test_json_array_parsing_matches_strict_parser(spark):
    # All response bodies are synthetic, and most are intentionally malformed.
    valid_json = '[{"a": "1", "b": null}, {},\n {"b": "\\u00e9\\"]}\\n😀"}]'
    bodies = {
        None,
        "",
        "[]",
        " [ ] ",
        "{}",
        "null",
        "[null]",
        "[1]",
        '[""]',
        "[[]]",
        "[{}] x",
        "[{}][]",
        "[{}],[]",
    }
    bodies |= {
        "[{'a': '1'}]",
        '[{"a": NaN}]',
        '[],"x":[]',
        '[]},"page":{"x":[]',
        "[]}}",
        valid_json,
    }
    rng = random.Random(1)
    for i in range(len(valid_json)):
        extra_char = rng.choice('[]{}",:\\x\t')
        bodies |= {
            valid_json[:i],
            valid_json[:i] + valid_json[i + 1 :],
            valid_json[:i] + extra_char + valid_json[i:],
        }

    expected = {body: _parse_records_in_python(body) for body in bodies}
    lengths = {
        body: None if records is None else len(records)
        for body, records in expected.items()
    }
    assert evaluate(spark, parse_records("text"), bodies) == expected
    assert evaluate(spark, count_records("text"), bodies) == lengths
    assert (
        evaluate(spark, array_size(parse_records("text", string_schema(["b"]))), bodies)
        == lengths
    )
