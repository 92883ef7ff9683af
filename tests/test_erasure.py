"""Test fan erasure from stored layers: which records are deleted and which are retained."""

import json
from pathlib import Path

import pytest

from grandstand import cli
from grandstand.plans import layers
from grandstand.sources import files

EVENT_DATASETS = (layers.RAW_EVENTS, layers.CLEANED_EVENTS, layers.ENRICHED_EVENTS)
FAN_IDS_TO_ERASE = ["F1", "F1", "7", "Zoë", "never seen", None]
LINES_TO_ERASE = [
    '{"FanID":"F1"}',
    '{"FanID":7}',
    '{"a":1, "FanID":"Zo\\u00eb"}',
    '{"FanID":0,"FanID":"F1"}',
]
LINES_TO_RETAIN = [
    '{"FanID":"F2","Note":"F1","n":1.50}',
    '{"FanID":"F2","Note":"F1","n":1.50}',
    '{"FanID":"F1","FanID":"F2"} \r',
    '{"FanID":"f1"}',
    '{"FanID":" F1"}',
    '{"FanID":null}',
    '{"Friend":{"FanID":"F1"}}',
]
MIXED_LINES = [
    *LINES_TO_ERASE[:2],
    *LINES_TO_RETAIN[:3],
    *LINES_TO_ERASE[2:],
    *LINES_TO_RETAIN[3:],
]
RETAINED_FAN_COUNTS = [
    ("F2", 0, 6, 6, 6),
    ("f1", 0, 2, 2, 2),
    (" F1", 0, 2, 2, 2),
    (None, 0, 4, 4, 4),
]
ERASED_FAN_COUNTS = [("F1", 12, 0, 0, 0), ("7", 6, 0, 0, 0), ("Zoë", 6, 0, 0, 0)]


@pytest.fixture
def folders(tmp_path):
    """Write three shards per dataset, in which some, all and none of the records are to be erased.

    The root path deliberately contains special characters.
    """
    folders = layers.get_default_folders(str(tmp_path / "a+b %20é[1]"))
    for dataset in layers.DATASETS:
        for shard_index, lines in enumerate(
            [MIXED_LINES, LINES_TO_ERASE, LINES_TO_RETAIN]
        ):
            write(shard(folders, dataset, shard_index), lines)
    return folders


def shard(folders, dataset, shard_index):
    return Path(folders[dataset]) / f"{dataset.prefix}-{shard_index:05d}.jsonl"


def write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def read_file_lines(path):
    return path.read_bytes().decode().split("\n")[:-1]


def assert_erased(folders):
    for dataset in EVENT_DATASETS:
        assert [read_file_lines(shard(folders, dataset, n)) for n in range(3)] == [
            LINES_TO_RETAIN,
            [],
            LINES_TO_RETAIN,
        ]
        assert len(list(Path(folders[dataset]).glob(f"{dataset.prefix}*"))) == 3
    assert read_file_lines(shard(folders, layers.RAW_COUNTRIES, 0)) == MIXED_LINES


def test_erase_command_deletes_records_and_reports_counts(
    spark, folders, tmp_path, capsys
):
    write(tmp_path / "requests.txt", ["F1", "7", "Zoë"])
    flags = ("--raw-dir", "--cleaned-dir", "--enriched-dir")
    dir_args = [
        arg for flag, d in zip(flags, EVENT_DATASETS) for arg in (flag, folders[d])
    ]
    receipt_dir = str(tmp_path / "receipt")
    cli.main(
        [
            "erase",
            "--fans",
            str(tmp_path / "requests.txt"),
            "--receipt-dir",
            receipt_dir,
            *dir_args,
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"fans": 3, "erased": 24}
    assert_erased(folders)
