"""``python -m grandstand.llm JOB --data-dir TABLES --result-dir OUT`` runs one job."""

import argparse

from grandstand import catalogue
from grandstand.llm import jobs
from grandstand.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Run a job of ``grandstand.llm.jobs`` and write its result as a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="python -m grandstand.llm", description=jobs.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in catalogue.get_module_jobs(jobs).items():
        job_parser = subparsers.add_parser(name, help=catalogue.summary(job))
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result-dir", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.result_dir)


if __name__ == "__main__":
    main()
