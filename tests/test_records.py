"""Test JSON and CSV line parsing against Python's parsers. Malformed lines are synthetic."""

import csv
import json
import random
from itertools import product

import pytest
from pyspark.sql import Observation, Row
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from grandstand.functions.csv_text import csv_fields
from grandstand.functions.json_text import RecordLayout, is_json, is_object
from grandstand.operators import records
from grandstand.operators.difference import diff_records
from grandstand.plans import feeds
from grandstand.schemas import EVENT_JSON_KEYS
from tests import plain, samples
from tests.comparing import (
    assert_same_rows,
    evaluate_column_function,
    get_physical_plan,
    read_shard_lines,
)
from tests.samples import make_df

LAYOUT = RecordLayout(("a", "b", "ñ.c"))


def lines(spark, texts):
    return make_df(spark, enumerate(texts), "line_no long, line_text string")


def round_trip_records(spark, texts):
    parsed_df = records.parse_json_lines(lines(spark, texts), LAYOUT)
    record = when(col("members").isNotNull(), LAYOUT.join(col("members")))
    return [row[1] for row in sorted(parsed_df.select("line_no", record).collect())]


def generate_random_json_object(rng, depth=0):
    keys = [
        '"a"',
        '"b"',
        '"ñ.c"',
        '"\\u00f1.c"',
        '"\\u0061"',
        '"A"',
        '""',
        '"x\\"a"',
        '"\\":"',
    ]
    scalars = [
        "0",
        "-0",
        "12",
        "1.50",
        "1e400",
        "-3E-2",
        "9" * 30,
        "true",
        "false",
        "null",
        '""',
    ]
    scalars += [
        '"x"',
        '"}, {"',
        '"\\"a\\": 1, "',
        '"\\\\"',
        '"\\\\u00f1"',
        '"\\ud83d\\ude00 😀"',
    ]
    scalars += ['"\\t\\/\\u0009\\u0022\\u005C"', '"[ \u2028 ]"', '"\\ud800"', '"$1"']

    def random_whitespace():
        return rng.choice(["", "", "", "", " ", " \t"])

    def random_value(level):
        kind = rng.randrange(8) if level < 3 else 7
        if kind == 0:
            return generate_random_json_object(rng, level + 1)
        if kind == 1:
            items = (
                random_whitespace() + random_value(level + 1)
                for _ in range(rng.randrange(3))
            )
            return "[" + ",".join(items) + "]"
        return rng.choice(scalars)

    selected_keys = (
        keys[:3] if rng.random() < 0.4 else rng.choices(keys, k=rng.randrange(5))
    )
    return (
        "{"
        + ",".join(
            f"{random_whitespace()}{key}:{random_whitespace()}{random_value(depth)}"
            for key in selected_keys
        )
        + random_whitespace()
        + "}"
    )


def test_rejects_lines_that_are_not_a_single_valid_json_object(spark):
    invalid = [
        '{"a":1',
        '{"a":1} junk',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
    ]
    invalid += [
        '{"a":1}],[{}',
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1/**/}',
        "{,}",
    ]
    invalid += [
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":{"b":1,}}',
        '[{"a":1}]',
        "17",
        "null",
        "",
        " ",
    ]
    invalid += ['\ufeff{"a":1}', '{"a":\xa01}', '{"a":1"b":2}', "1\t2\t3", '{"a":1,}']
    invalid += [
        '{"a":1.}',
        '{"a":-}',
        '{"a":1e}',
        '{"a":[1,]}',
        '{"a":[,]}',
        '{"a":1,"x":2,}',
    ]
    assert round_trip_records(spark, invalid) == [None] * len(invalid)


def test_json_validation_matches_python_on_all_short_inputs(spark):
    def is_valid_in_python(text):
        return bool(
            plain.record(f'{{"v":{text}}}') and plain.record(f'{{"v":[{text}]}}')
        )

    tokens = ["{", "}", "[", "]", ",", '"k":', "1"]
    texts = [
        "".join(sequence)
        for size in range(7)
        for sequence in product(tokens, repeat=size)
    ]
    texts += [
        '{"k":1,1}',
        '[1,"k":1]',
        '{"k":[1,{"k":1},[]],"k":{}}',
        '{"k":[1},1]',
        "1 1",
        '"k""k"',
    ]
    assert evaluate_column_function(spark, is_json, texts) == list(
        map(is_valid_in_python, texts)
    )
    objects = [f"{{{text}}}" for text in texts]
    assert evaluate_column_function(spark, is_object, objects) == list(
        map(is_valid_in_python, objects)
    )


def test_long_numbers_long_keys_and_deep_values_are_valid_in_any_key_order(spark):
    members = [
        f'"x":{"9" * 2_000}',
        f'"{"k" * 60_000}":1',
        f'"x":{"[" * 3_000}1,2{"]" * 3_000}',
    ]
    texts = [text for m in members for text in (f'{{"a":1,{m}}}', f'{{{m}, "a":1}}')]
    assert round_trip_records(spark, texts) == [
        f'{{"a":1,{m}}}' for m in members for _ in range(2)
    ]


def test_deduplicates_keys_in_large_object(spark):
    members = ",".join(f'"k{i}":[{i}]' for i in range(50_000))
    assert round_trip_records(spark, [f'{{"k7":0,{members}}}']) == [f"{{{members}}}"]


def test_round_trip_preserves_values_and_removes_unnecessary_escapes(spark):
    examples = {
        "\xa0{ } ": "{}",
        '{"a": 1, "a": null}': '{"a":null}',
        '{"x": 1, "b": 366.0, "x": [1.50, {"a": 2}]}': '{"b":366.0,"x":[1.50,{"a":2}]}',
        '{"a": "Ca\\u00f1\\u00F3n \\ud83c\\udfc1"}': '{"a":"Cañón 🏁"}',
        '{"\\u00e9": "\\\\u00e9 \\n"}': '{"é":"\\\\u00e9 \\n"}',
    }
    assert round_trip_records(spark, examples) == list(examples.values())


def test_parsing_matches_python_on_random_and_corrupted_lines(spark):
    rng = random.Random(1)
    texts = [generate_random_json_object(rng) for _ in range(4_000)]
    for text in texts[:]:
        position = rng.randrange(len(text))
        texts.append(
            text[:position] + rng.choice(["", *'{}[]",:\\ 0e']) + text[position + 1 :]
        )
    for text, result in zip(texts, round_trip_records(spark, texts)):
        assert (result and plain.record(result)) == plain.record(text), text
        assert (result is None) == (plain.record(text) is None), text


def test_round_trip_preserves_large_and_deeply_nested_records(spark):
    values = [
        'é\n"' * 50_000,
        list(range(20_000)),
        json.loads("[" * 200 + "1,2" + "]" * 200),
    ]
    texts = [
        json.dumps({key: value, "b": 1}) for value in values for key in ("a", "other")
    ]
    assert [json.loads(text) for text in round_trip_records(spark, texts)] == list(
        map(json.loads, texts)
    )


def test_ingest_jsonl_enforces_schema_types(spark):
    schema = StructType.fromDDL(
        "text string, `n.of` long, flag boolean, tags array<double>"
    )
    examples = {
        '{"T": "a\\"b", "n.of": -5, "flag": true, "tags": [1.5]}': (
            'a"b',
            -5,
            True,
            [1.5],
        ),
        '{"T": 1772449584.50, "n.of": 5.0, "flag": "true"}': (
            "1772449584.50",
            None,
            None,
            None,
        ),
        '{"T": {"a": [1]}, "n.of": "5", "flag": 1, "tags": 2}': (
            '{"a":[1]}',
            None,
            None,
            None,
        ),
        '{"T": "null", "n.of": 9223372036854775808, "flag": false}': (
            "null",
            None,
            False,
            None,
        ),
        '{"T": "", "n.of": 1, "n.of": 1e3, "tags": null}': ("", None, None, None),
        '{"T": null, "t": "x", "inner": {"flag": true}}': (None, None, None, None),
    }
    invalid_metrics = Observation()
    lines_df = lines(spark, [*examples, " ", "{"])
    typed_df = records.ingest_jsonl(lines_df, schema, {"text": "T"}, invalid_metrics)
    assert [tuple(row)[1:] for row in sorted(typed_df.collect())] == list(
        examples.values()
    )
    assert invalid_metrics.get == {"rows": 1}


def test_filtering_on_a_field_does_not_reparse_json(spark, awkward_dir):
    plan = get_physical_plan(
        feeds.json_feed(spark, awkward_dir).filter("device_type = 'Phone'")
    )
    assert plan.count("regexp_replace(line_text") == 1


def test_record_layout_requires_at_least_one_key():
    with pytest.raises(ValueError):
        RecordLayout(())


def test_diff_records_compares_only_content_and_counts(spark):
    old = [
        '{"a": 1.50, "b": {"y": "\\u00e9", "x": null}}',
        "{}",
        "{}",
        '{"a":null}',
        '{"a":[1,2]}',
    ]
    new = ['{"b":{"x":null,"y":"é"},"a":1.5}', "{}", "{} junk", '{"a":[2,1]}']
    assert_same_rows(
        diff_records(lines(spark, old), lines(spark, new)).collect(),
        [
            ("{}", 2, 1),
            ("{} junk", 0, 1),
            ('{"a":null}', 1, 0),
            ('{"a":[1,2]}', 1, 0),
            ('{"a":[2,1]}', 0, 1),
        ],
    )


def test_csv_fields_matches_python_on_all_short_lines(spark):
    texts = ["".join(chars) for n in range(8) for chars in product('a,"\\', repeat=n)]
    texts += [' "a,b", c ', '"é\u2028,"\x85,']
    assert evaluate_column_function(spark, csv_fields, texts) == [
        next(csv.reader([text])) for text in texts
    ]


def test_rejected_csv_rows_are_unaffected_by_column_pruning(spark):
    column_names = ["Pop. Growth (2024, %)", "b`c", "d"]
    texts = ['a,"b, x",c', "a,,", "a,b", "a,b,c,", "", " "]
    dropped_metrics = Observation()
    df = records.ingest_csv(lines(spark, texts), column_names, dropped_metrics)
    assert df.columns == ["line_no", *column_names]
    assert sorted(df.collect()) == [Row(0, "a", "b, x", "c"), Row(1, "a", "", "")]
    assert dropped_metrics.get == {"rows": 4}
    assert df.count() == len(df.select("d").collect()) == 2


def test_exported_shards_match_source_table(spark, awkward_dir, tmp_path):
    expected_rows = [
        row[:8] for row in samples.generate_edge_case_tables()["fan_events"]
    ]
    returned_rows = feeds.export_events(
        spark, awkward_dir, str(tmp_path), "typed"
    ).collect()
    written_lines = read_shard_lines(tmp_path, "typed")
    assert {tuple(json.loads(line)) for line in written_lines} == {
        tuple(EVENT_JSON_KEYS.values())
    }
    assert_same_rows(
        (json.loads(line).values() for line in written_lines), expected_rows
    )
    assert_same_rows(
        (row[:9] for row in returned_rows), ((*row, 8) for row in expected_rows)
    )
    assert sorted(row.record for row in returned_rows) == sorted(written_lines)
    assert {"ñ", "\U0001d405"} <= set("".join(written_lines))
