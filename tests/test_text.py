"""Test the text and time column functions."""

import sys
from datetime import date, datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from grandstand.functions import text, times
from tests import plain
from tests.comparing import evaluate_column_function


def assert_outputs_match(spark, function, expected: dict):
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, expected)))
        == expected
    )


def test_whitespace_handling_matches_python(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    assert sorted(text.WHITE_SPACE) == whitespace
    characters = [*whitespace, "\u200b", "\ufeff", "\u180e", "\0"]
    assert_outputs_match(spark, text.is_blank, {c: c in whitespace for c in characters})
    assert_outputs_match(
        spark, text.trim, {f"{c}a{c}b{c}": f"{c}a{c}b{c}".strip() for c in characters}
    )


def test_standard_id_examples(spark):
    examples = {
        "Cup 25": "cup25",
        "league:04": "league04",
        "Grand Prix 7": "grand7",
        "cup-25-heat-3": "cup25",
        "2026 rally #04": "rally04",
        "Fórmula 1": "f1",
        "cup ٢٥": "cup٢٥",
        "2026 Gala": "2026gala",
        "Night_Show": "nightshow",
        "a.b/c": "a.b/c",
        " :_-\xa0": "",
        "": "",
        None: None,
    }
    assert_outputs_match(spark, text.standard_id, examples)


def test_standard_id_matches_python_on_all_short_inputs(spark):
    texts = [
        "".join(chars) for n in range(6) for chars in product("aB7٣É-\n", repeat=n)
    ]
    assert evaluate_column_function(spark, text.standard_id, texts) == [
        plain.standardize_id(t) for t in texts
    ]


def test_standard_id_does_not_truncate_long_inputs(spark):
    long_text = "Ab " * 200_000
    assert evaluate_column_function(
        spark, text.standard_id, [long_text, long_text + "9"]
    ) == ["ab" * 200_000, "ab9"]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZ09٣ΣσİKßÑ\U00010400 \t\xa0\x1c:_-."), min_size=100))
def test_keys_and_ids_follow_unicode_case_rules(spark, texts):
    assert evaluate_column_function(spark, text.standard_id, texts) == [
        plain.standardize_id(t) for t in texts
    ]
    keys = evaluate_column_function(spark, text.match_key, [*texts, None])
    assert keys == [plain.match_key(t) for t in [*texts, None]]
    assert evaluate_column_function(spark, text.match_key, keys) == keys


def test_equals_trimmed_requires_exact_match_after_trimming(spark):
    equal = dict.fromkeys(["Other", " Other ", "\tOther\n", "\xa0Other"], True)
    unequal = dict.fromkeys(
        ["other", "OTHER", "Others", "Other, unknown", "", None], False
    )
    assert_outputs_match(
        spark, lambda value: text.equals_trimmed(value, "Other"), equal | unequal
    )


def test_casts_accept_only_strict_formats(spark):
    invalid = dict.fromkeys(
        ["", "+1", "1e3", "1,204.5", "~12", "٣", "1.", ".5", "yes", "t", None]
    )
    integers = {
        "\xa0-007 ": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    }
    assert_outputs_match(spark, text.to_integer, invalid | integers)
    assert_outputs_match(
        spark, text.to_number, invalid | {" -0.25": -0.25, "12": 12.0, "NaN": None}
    )
    assert_outputs_match(
        spark, text.to_flag, invalid | {" TRUE": True, "False\t": False, "1": None}
    )


def test_parse_timestamp_requires_valid_datetime_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2026-03-08 02:30:00", "0001-01-02 00:00:00"]
    invalid = [
        "2026-02-29 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 00:00:60",
        "2026-01-01",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        " 2026-01-01 00:00:00",
        "2026-01-01 00:00:00.0",
        "",
        None,
    ]
    expected = {value: value for value in valid} | dict.fromkeys(invalid)
    assert_outputs_match(
        spark, lambda value: times.parse_timestamp(value).cast("string"), expected
    )


def test_to_seconds_ignores_dst_transitions(spark):
    timestamps = ["2026-03-08 01:30:00", "2026-03-08 02:30:00", "2026-11-01 01:30:00"]
    expected = {
        ts: (datetime.fromisoformat(ts) - datetime.min).total_seconds()
        for ts in timestamps
    }
    assert_outputs_match(
        spark, lambda value: times.to_seconds(times.parse_timestamp(value)), expected
    )


def test_weeks_start_on_monday(spark):
    expected = {
        "2026-03-08 23:59:59": date(2026, 3, 2),
        "2026-03-09 00:00:00": date(2026, 3, 9),
    }
    assert_outputs_match(
        spark, lambda value: times.start_of_week(times.parse_timestamp(value)), expected
    )
