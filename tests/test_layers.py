"""End-to-end tests for the layer pipeline, checked against a pure Python reference."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from grandstand import cli
from grandstand.operators.records import parse_json_lines
from grandstand.plans import layers
from grandstand.sources import files
from tests import plain, samples
from tests.comparing import assert_shard_records

EDGE_CASE_TABLES = samples.generate_edge_case_tables()


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return [
        samples.write_files(tmp_path_factory.mktemp(table), EDGE_CASE_TABLES[table])
        for table in ("fan_lines", "country_lines")
    ]


def run(spark, inputs, root, **stages):
    folders = (f"{root}/{name}/" for name in ("raw", "tratado", "enriquecido"))
    return layers.run_layers(spark, *inputs, *folders, **stages)


def get_shard_mtimes(root, dataset):
    shards = Path(root, dataset.folder).glob(f"{dataset.prefix}-*.jsonl")
    return {path: path.stat().st_mtime_ns for path in shards}


def replace_preserving_size_and_mtime(path, old, new):
    original_stat = path.stat()
    path.write_bytes(path.read_bytes().replace(old, new))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert path.stat().st_size == original_stat.st_size


def test_rerun_detects_content_changes_with_same_size_and_mtime(
    spark, inputs, tmp_path
):
    events_path = tmp_path / "events.json"
    events_path.write_text('{"FanID":"ab"}\n' * 2)
    paths = [str(events_path), inputs[1]]
    raw = layers.RAW_EVENTS
    run(spark, paths, tmp_path, raw=True)
    replace_preserving_size_and_mtime(events_path, b"ab", b"cd")
    run(spark, paths, tmp_path)
    assert_shard_records(tmp_path / raw.folder, raw.prefix, [{"FanID": "cd"}] * 2)
    # Simulate corruption of the stored layer.
    for shard in get_shard_mtimes(tmp_path, raw):
        replace_preserving_size_and_mtime(shard, b"cd", b"??")
    run(spark, paths, tmp_path)
    assert_shard_records(tmp_path / raw.folder, raw.prefix, [{"FanID": "cd"}] * 2)


def test_empty_layers_can_be_rewritten(spark, tmp_path):
    (tmp_path / "empty").touch()
    for _ in range(2):
        assert set(run(spark, [str(tmp_path / "empty")] * 2, tmp_path).values()) == {0}
    for dataset in layers.DATASETS:
        assert [
            path.stat().st_size for path in get_shard_mtimes(tmp_path, dataset)
        ] == [0]


@pytest.mark.parametrize("missing", [0, 1])
def test_missing_input_fails_before_any_write(spark, inputs, tmp_path, missing):
    paths = [
        f"{tmp_path}/nothing*" if i == missing else path
        for i, path in enumerate(inputs)
    ]
    with pytest.raises(AnalysisException):
        run(spark, paths, tmp_path)
    assert not list(tmp_path.iterdir())


def test_cli_runs_report(spark, awkward_dir, tmp_path):
    out_dir = str(Path(tmp_path, "result"))
    cli.main(
        [
            "run",
            "plans.races.click_funnel",
            "--data-dir",
            awkward_dir,
            "--result-dir",
            out_dir,
        ]
    )
    assert "conversion_rate" in spark.read.parquet(out_dir).columns
    with pytest.raises(SystemExit):
        cli.main(["run", "plans.races.nothing", "--data-dir", awkward_dir])
