"""Data quality tests beyond the reference SQL comparisons. The malformed lines are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from grandstand.plans import (
    estimates,
    event_quality,
    feeds,
    layers,
    line_quality,
    loads,
    rejects,
)
from grandstand.plans.events import serialize_records
from grandstand.plans.twins import get_reference_sql
from grandstand.schemas import EVENT_JSON_KEYS, TABLE_SCHEMAS
from grandstand.sources.stored import read_version
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows, read_shard_lines

FIRST_EVENT = dict(
    zip(EVENT_JSON_KEYS.values(), samples.event(viewer_country="D'Arland"))
)
SECOND_EVENT = FIRST_EVENT | {
    "DeviceType": "Other",
    "Note": "}, {",
    "Player": {"stalls": [{"at": 12}]},
}


def recover_rejected_events(spark, texts):
    lines = samples.make_df(
        spark, samples.make_line_rows("f", texts), TABLE_SCHEMAS["country_lines"]
    )
    return rejects.recover_events(rejects.get_rejected_json_lines(lines))


def test_repairs_each_type_of_malformed_json(spark):
    first = json.dumps(FIRST_EVENT)
    second = json.dumps(SECOND_EVENT)
    repair_cases = {
        first + " ack": ("stray_text", [FIRST_EVENT]),
        "INFO sent " + second + "]": ("stray_text", [SECOND_EVENT]),
        first + second: ("run_together", [FIRST_EVENT, SECOND_EVENT]),
        second + ", " + first: ("run_together", [SECOND_EVENT, FIRST_EVENT]),
        f"[{first}, {second}]": ("in_array", [FIRST_EVENT, SECOND_EVENT]),
        second[:-1] + ", }": ("trailing_comma", [SECOND_EVENT]),
        first.replace('"', "'"): ("single_quotes", [FIRST_EVENT]),
        second.replace("'", "\\'").replace('"', "'"): ("single_quotes", [SECOND_EVENT]),
        first[:-1]: ("cut_off", [FIRST_EVENT]),
    }
    ignored_lines = [
        "WARN flush took 74 ms",
        "17",
        '[{"at": 1}]',
        first[:30],
        first,
        "",
    ]
    rows = sorted(
        serialize_records(
            recover_rejected_events(spark, [*repair_cases, *ignored_lines])
        ).collect()
    )
    assert [
        (row.line_no, row.part_no, row.repair, json.loads(row.record)) for row in rows
    ] == [
        (line_no, part_no, repair, event)
        for line_no, (repair, events) in enumerate(repair_cases.values(), start=1)
        for part_no, event in enumerate(events, start=1)
    ]


def test_truncation_at_any_offset_never_yields_incorrect_values(spark):
    line = json.dumps(SECOND_EVENT)
    rows = serialize_records(
        recover_rejected_events(
            spark, [line[:length] for length in range(1, len(line))]
        )
    ).collect()
    min_recoverable_length = line.index(', "ViewerLocationCountry"')
    assert sorted(row.line_no for row in rows) == list(
        range(min_recoverable_length, len(line))
    )
    for row in rows:
        assert all(
            SECOND_EVENT[key] == value for key, value in json.loads(row.record).items()
        )


def test_deeply_nested_malformed_record_is_fully_recovered(spark):
    event = {"Deep": json.loads('[{"a":' * 100 + "1" + "}]" * 100)} | SECOND_EVENT
    [row] = serialize_records(
        recover_rejected_events(spark, [json.dumps(event) + " ack"])
    ).collect()
    assert (row.repair, json.loads(row.record)) == ("stray_text", event)


def test_nested_objects_in_truncated_record_are_not_recovered_as_events(spark):
    line = json.dumps(FIRST_EVENT | {"Stalls": [{"Timestamp": name} for name in "abc"]})
    fragments = [line[:length] for length in range(1, len(line))] + [
        line[line.index('"Stalls') :]
    ]
    rows = serialize_records(recover_rejected_events(spark, fragments)).collect()
    assert rows and all(row.part_no == 1 and "FanID" in row.record for row in rows)


def test_truncated_records_do_not_bypass_cleaned_layer_device_filter(spark, tmp_path):
    line = json.dumps(SECOND_EVENT)
    folders = layers.get_default_folders(str(tmp_path), *layers.DATASETS[:3])
    records = materialize(
        recover_rejected_events(
            spark, [line[:length] for length in range(1, len(line))]
        )
    )
    rejects.replay_records(records, folders, 1)
    assert (
        len(read_shard_lines(tmp_path / "raw", layers.RAW_EVENTS.prefix))
        == records.count()
        > 0
    )
    assert read_shard_lines(tmp_path / "tratado", layers.CLEANED_EVENTS.prefix) == []


def test_replay_preserves_loaded_records(spark, awkward_dir, tmp_path):
    dataset = layers.ENRICHED_EVENTS
    layer_dir = str(tmp_path / "layer")
    countries = layers.country_rows(read_table(spark, awkward_dir, "country_lines"))
    lines = read_table(spark, awkward_dir, "fan_lines")
    loads.IncrementalFileLoader(countries, layer_dir, f"{tmp_path}/ledger").load_lines(
        lines
    )
    loaded_lines = read_shard_lines(layer_dir, dataset.prefix)
    rejects.replay_records(
        recover_rejected_events(spark, [json.dumps(FIRST_EVENT) + "!"]),
        {dataset: layer_dir},
        1,
        countries,
    )
    with pytest.raises(FileExistsError):
        loads.IncrementalFileLoader(
            countries, layer_dir, f"{tmp_path}/another"
        ).load_lines(lines.limit(1))
    assert read_shard_lines(layer_dir, dataset.prefix)[:-1] == loaded_lines


@pytest.mark.parametrize(
    "job",
    [
        rejects.quarantine_rejected_lines,
        rejects.repair_rejected_lines,
        event_quality.validate_events,
        feeds.unify_feeds,
        estimates.approx_unique_fans,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    assert_same_rows(
        *(job(spark, awkward_dir, str(tmp_path)).collect() for _ in range(2))
    )


def test_repair_job_reports_replayed_records(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    rows = rejects.repair_rejected_lines(spark, data_dir, str(tmp_path)).collect()
    raw_lines = read_shard_lines(tmp_path / "raw", layers.RAW_EVENTS.prefix)
    cleaned_lines = read_shard_lines(tmp_path / "tratado", layers.CLEANED_EVENTS.prefix)
    assert sorted(raw_lines) == sorted(row.record for row in rows)
    assert len(cleaned_lines) == sum(row.kept for row in rows)
    rejected_df = rejects.get_rejected_json_lines(
        read_table(spark, data_dir, "fan_lines")
    )
    event_line_count = rejected_df.filter(col("line_text").contains("FanID")).count()
    assert len({(row.file_name, row.line_no) for row in rows}) > 0.85 * event_line_count


def test_csv_rows_are_recovered_only_when_column_count_matches(spark, tmp_path):
    texts = [
        "header",
        'a;"b;";c,d;e;f;g;h;i',
        "a,b,c,d,e,f,g,,",
        "a,b,c,d,e,f,g,h,i",
        "a,b,c",
    ]
    texts += [
        "d,e,f,g,h,i",
        'a,b,"c',
        'd, e",f,g,h,i,j',
        'a,"b',
        "c,d,e,f,g,h,i",
        'a,"b',
        "",
    ]
    lines = samples.make_line_rows("f", texts, samples.DELIVERY_TIMES[0])
    data_dir = samples.write_tables(tmp_path, fan_csv_lines=lines)
    assert sorted(rejects.repair_rejected_csv_lines(spark, data_dir).collect()) == [
        ("f", 2, "semicolons", "a", "b;", "c,d", *"efghi"),
        ("f", 3, "trailing_comma", *"abcdefg", ""),
        ("f", 7, "line_break", "a", "b", "c\nd, e", *"fghij"),
        ("f", 9, "line_break", "a", "b\nc", *"defghi"),
    ]


def test_validation_routes_each_event_to_either_passed_or_failed(
    spark, awkward_dir, tmp_path
):
    events = read_table(spark, awkward_dir, "fan_events")
    event_quality.quarantine_invalid_events(events, str(tmp_path / "out"))
    stored_df = read_version(spark, str(tmp_path / "out"))
    passed, failed = (
        stored_df.filter(col("verdict") == verdict).drop("verdict").collect()
        for verdict in ("passed", "failed")
    )
    assert_same_rows((row[:-1] for row in passed + failed), events.collect())
    assert all(row.violations for row in failed) and not any(
        row.violations for row in passed
    )


def test_resent_file_detection_is_exact_when_all_fingerprints_collide(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_quality, "fingerprint", lambda name: F.max(lit("")))
    rng, rows = random.Random(4), []
    for i, lines in enumerate(["aab", "abb", "aba", "bab", "bba", "abc"]):
        rows += samples.make_line_rows(
            f"file-{i}", lines, rng.choice(samples.DELIVERY_TIMES)
        )
    data_dir = samples.write_tables(tmp_path, fan_lines=rows)
    job = line_quality.resent_files
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)


def test_quarantine_writes_events_without_sorting(spark, awkward_dir, tmp_path):
    events = read_table(spark, awkward_dir, "fan_events")
    passed, failed = event_quality.quarantine_invalid_events(events, str(tmp_path))
    # A sort added by the writer only appears in the plan of the completed write.
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_same_rows(
        passed.union(failed.drop("violations")).collect(), events.collect()
    )
