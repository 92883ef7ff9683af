"""Test JSON leaf extraction, canonicalization and the layer audit. All records are synthetic."""

import json
import random
import time

from pyspark.sql.functions import col, size

from grandstand.functions.json_leaves import canonical, extract_leaves
from grandstand.plans import layers
from grandstand.plans.audit import audit_layer
from grandstand.plans.undeclared import flatten_undeclared_fields
from grandstand.schemas import EVENT_JSON_KEYS
from grandstand.sources.tables import read_tables
from grandstand.sources.workspace import materialize
from tests import plain, samples
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    evaluate_column_function,
    get_physical_plan,
)


def reference_leaves(value, path):
    if isinstance(value, (dict, list)) and value:
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from reference_leaves(
                child, f"{path}/" + str(key).replace("~", "~0").replace("/", "~1")
            )
    elif isinstance(value, plain.JsonNumber):
        is_int64 = value.lstrip("-").isdigit() and -(2**63) <= int(value) < 2**63
        yield path, "number", None, int(value) if is_int64 else None, float(value)
    else:
        json_type = {str: "string", bool: "boolean", dict: "object", list: "array"}.get(
            type(value), "null"
        )
        yield path, json_type, {"string": value, "boolean": json.dumps(value)}.get(
            json_type
        ), None, None


def random_value(rng, depth):
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(
            ["null", "true", "-0", "1.50", "1e3", "9" * 19, '"],\\"\\u00e9:"', '""']
        )
    values = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if rng.random() < 0.4:
        return f"[{', '.join(values)}]"
    keys = rng.choices(
        ["a", "\\u0061", "", "0", "a/b~", "FanID", "x. y"], k=len(values)
    )
    return (
        "{" + ", ".join(f'"{key}": {value}' for key, value in zip(keys, values)) + "}"
    )


def test_undeclared_leaves_match_python_reference(
    spark, data_root, empty_dir, tmp_path
):
    rng = random.Random(6)
    texts = [random_value(rng, 5) for _ in range(400)] + [
        '{"a":' + '[{"b":' * 150 + "1" + "}]" * 150 + "}"
    ]
    synthetic_dir = samples.write_tables(
        tmp_path,
        fan_lines=samples.make_line_rows("f", texts, samples.DELIVERY_TIMES[0]),
    )
    for data_dir in (synthetic_dir, str(data_root / "sf0.01"), empty_dir):
        expected = [
            (file_name, line_no, *leaf)
            for file_name, line_no, text, _ in connect_duckdb(data_dir)
            .table("fan_lines")
            .fetchall()
            for key, value in (plain.record(text) or {}).items()
            if key not in EVENT_JSON_KEYS.values()
            for leaf in reference_leaves({key: value}, "")
        ]
        assert_same_rows(flatten_undeclared_fields(spark, data_dir).collect(), expected)


def test_leaf_extraction_time_scales_linearly_with_array_width(spark):
    def time_extraction(n_rows, width):
        members = ['"Laps":[' + ",".join(['{"n":0,"n":1}'] * width) + "]"] * n_rows
        df = samples.make_df(spark, [(member,) for member in members], "member string")
        leaf_counts = df.repartition(1).select(size(extract_leaves(col("member"))))
        start_time = time.perf_counter()
        assert leaf_counts.collect() == [(width,)] * n_rows
        return time.perf_counter() - start_time

    baseline_seconds = time_extraction(3000, 10)
    assert time_extraction(1, 30_000) < 3 * baseline_seconds + 2


def test_canonical_forms_match_iff_values_are_equal(spark):
    groups = [
        ["100", "1e2", "100.00", "0.1E+3", "1000e-1"],
        ["0", "-0.0", "0e9"],
        ['"\\n"', '"\\u000a"'],
        [
            '{"a":[1,{"b":2,"c":3}],"d":null}',
            '{"d":1,"d":null,"a":[1.0,{"c":3,"b":2}]}',
        ],
    ]
    distinct_values = [
        "-100",
        '"100"',
        "1" * 30,
        "1" * 29 + "2",
        "[1,2]",
        "[2,1]",
        '{"0":1,"1":2}',
        "{}",
        "[]",
    ]
    groups += [
        [value]
        for value in [*distinct_values, '{"a":null}', "[[]]", "null", "", "false"]
    ]
    values = [value for group in groups for value in group]
    canonical_forms = dict(
        zip(values, evaluate_column_function(spark, canonical, values))
    )
    assert all(
        len({canonical_forms[value] for value in group}) == 1 for group in groups
    )
    assert len(set(canonical_forms.values())) == len(groups)


def test_audit_scans_once_and_matches_equivalent_json(spark, tmp_path, written_plans):
    equal_pairs = [
        ('"n":100', '"n":1e2'),
        ('"n":0', '"n":-0.0'),
        ('"n":-10000000000000000000', '"n":-1e19'),
        ('"n":100000000000000000000', '"n":1.0e20'),
        ('"a\\n":"\\t","b":[10]', '"b":[1e1],"a\\u000a":"\\u0009"'),
        ('"Timestamp":70', '"Timestamp":70.0'),
    ]
    unequal_pairs = [
        ('"m":1', '"m":"1"'),
        ('"m":10', '"m":1e-1'),
        ('"DeviceType":null', '"m":null'),
    ]
    source_lines, stored_lines = (
        [f'{{{members},"RaceID":null,"LocationData":null}}' for members in side]
        for side in zip(*equal_pairs, *unequal_pairs)
    )
    lines = samples.make_line_rows("f", source_lines, samples.DELIVERY_TIMES[0])
    data_dir = samples.write_tables(tmp_path, fan_lines=lines)
    (tmp_path / f"{layers.ENRICHED_EVENTS.prefix}-00000.jsonl").write_text(
        "\n".join(stored_lines)
    )

    lines, countries = read_tables(spark, data_dir, "fan_lines", "country_lines")
    audit_df = audit_layer(lines, layers.country_rows(countries), str(tmp_path))
    assert (
        sum(
            "Scan text" in plan
            for plan in [*written_plans, get_physical_plan(audit_df)]
        )
        == 1
    )
    assert (
        sorted(row[-3:] for row in audit_df.collect())
        == [(0, 1, 0)] * 3 + [(1, 0, 0)] * 3
    )


def test_audit_joins_parsed_events_once(spark, tmp_path, written_plans, monkeypatch):
    df_class = type(spark.range(0))
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def capture_plan(action):
        def wrapper(df):
            written_plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr("grandstand.plans.audit.materialize", materialize_spy)
    for name in ("count", "collect"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))

    # Synthetic input: a heavily duplicated event with a null fan ID, plus blank and truncated lines.
    hot_event = '{"FanID":null,"RaceID":null,"LocationData":null}'
    lines = samples.make_line_rows(
        "f", [*[hot_event] * 40, "{}", "", '{"FanID":'], samples.DELIVERY_TIMES[0]
    )
    data_dir = samples.write_tables(tmp_path, fan_lines=lines)
    stored_lines = [*[hot_event] * 38, '{"FanID":null,"RaceID":null}', ""]
    (tmp_path / f"{layers.ENRICHED_EVENTS.prefix}-00000.jsonl").write_text(
        "\n".join(stored_lines)
    )

    lines, countries = read_tables(spark, data_dir, "fan_lines", "country_lines")
    rows = audit_layer(lines, layers.country_rows(countries), str(tmp_path)).collect()
    assert sorted(row[-3:] for row in rows) == [(1, 0, 0), (40, 39, 1)]
    events_dir_name = materialized_dfs[0].inputFiles()[0].split("/")[-3]
    event_scan_plans = [plan for plan in written_plans if events_dir_name in plan]
    assert ["Join" in plan for plan in event_scan_plans] == [False, False, True]


def test_audit_of_empty_input_returns_no_rows(spark, empty_dir, tmp_path):
    lines, countries = read_tables(spark, empty_dir, "fan_lines", "country_lines")
    for empty_df in (lines, lines.limit(0)):
        assert audit_layer(
            empty_df, layers.country_rows(countries), str(tmp_path / "absent")
        ).isEmpty()
