"""Test job discovery, naming and lookup."""

from pathlib import Path

import pytest

from grandstand import catalogue, cli

JOBS = catalogue.discover_jobs()


def test_short_names_are_unique_and_in_the_readme():
    names = [job.__name__ for job in JOBS.values()]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert len(set(names)) == len(names)
    assert not [name for name in names if f"`{name}`" not in readme]


def test_help_lists_each_job_with_its_summary(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and catalogue.summary(job) in help_text
        for name, job in JOBS.items()
    )


def test_job_without_output_dir_rejects_work_dir_option(capsys):
    assert catalogue.accepts_output_dir(JOBS["streaming.totals.stream_fan_state"])
    with pytest.raises(SystemExit):
        cli.main(["run", "fan_churn_model", "--data-dir", "in", "--work-dir", "out"])
    assert "takes no --work-dir" in capsys.readouterr().err
