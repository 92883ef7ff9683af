"""Tests that jobs are documented in the README and can be run from the CLI."""

from pathlib import Path

from grandstand import catalogue
from grandstand.llm import jobs
from grandstand.llm.__main__ import main


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert not [
        name for name in catalogue.get_module_jobs(jobs) if f"`{name}`" not in readme
    ]


def test_cli_writes_job_result(spark, corpus_dir, tmp_path):
    main(["chat_samples", "--data-dir", corpus_dir, "--result-dir", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").first().text.endswith("<|im_end|>")
