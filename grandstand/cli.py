"""Command-line interface, run as ``python -m grandstand COMMAND`` or through ``spark-submit``."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from grandstand import catalogue
from grandstand.operators.difference import diff_records
from grandstand.plans import layers
from grandstand.plans.erasure import erase_from_layers
from grandstand.plans.events import totals
from grandstand.plans.loads import IncrementalFileLoader
from grandstand.session import build_session
from grandstand.sources.lines import read_lines, read_numbered_lines, stream_lines
from grandstand.sources.stored import save_version
from grandstand.sources.workspace import materialize
from grandstand.streaming.lines import start_enriched_layer

_DEFAULT_DIRS = layers.get_default_folders("output")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command is _run_job
        and options.work_dir
        and not catalogue.accepts_output_dir(options.job)
    ):
        parser.error(f"{options.job.__name__} keeps nothing, so it takes no --work-dir")
    options.command(build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grandstand", description="Fan-engagement data jobs."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    # Each option's second name is an alias used by existing job definitions.
    input_args, upstream_args, enriched_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    input_args.add_argument(
        "--events", "--json_glob", required=True, help="glob of JSON Lines files"
    )
    input_args.add_argument(
        "--countries", "--csv_path", required=True, help="country CSV file or glob"
    )
    upstream_args.add_argument(
        "--raw-dir", "--out_raw", default=_DEFAULT_DIRS[layers.RAW_EVENTS]
    )
    upstream_args.add_argument(
        "--cleaned-dir", "--out_tratado", default=_DEFAULT_DIRS[layers.CLEANED_EVENTS]
    )
    enriched_args.add_argument(
        "--enriched-dir",
        "--out_enriquecido",
        default=_DEFAULT_DIRS[layers.ENRICHED_EVENTS],
    )
    common_parents = [input_args, enriched_args]

    layers_parser = subparsers.add_parser(
        "layers",
        parents=[input_args, upstream_args, enriched_args],
        help="write the chosen layers anew",
    )
    stage_group = layers_parser.add_argument_group(
        "stages", "They combine freely; none means all three."
    )
    stage_group.add_argument("--raw", "--do_p1", action="store_true")
    stage_group.add_argument("--cleaned", "--do_p2", action="store_true")
    stage_group.add_argument("--enriched", "--do_p3", action="store_true")
    layers_parser.set_defaults(command=_write_layers)

    load_parser = subparsers.add_parser(
        "load", parents=common_parents, help="add new files to the enriched layer"
    )
    load_parser.add_argument(
        "--ledger-dir", required=True, help="where the loaded files are recorded"
    )
    load_parser.set_defaults(command=_load_new_files)

    watch_parser = subparsers.add_parser(
        "watch", parents=common_parents, help="stream into the enriched layer"
    )
    watch_parser.add_argument(
        "--state-dir", required=True, help="where the stream keeps its progress"
    )
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and end"
    )
    watch_parser.set_defaults(command=_watch)

    erase_parser = subparsers.add_parser(
        "erase",
        parents=[upstream_args, enriched_args],
        help="erase fans from the layers",
    )
    erase_parser.add_argument(
        "--fans", required=True, help="glob of text files with one fan ID per line"
    )
    erase_parser.add_argument(
        "--receipt-dir", required=True, help="where each run's receipt is kept"
    )
    erase_parser.set_defaults(command=_erase)

    compare_parser = subparsers.add_parser(
        "compare", help="check that two outputs hold the same records"
    )
    compare_parser.add_argument("old", help="glob of JSON Lines files")
    compare_parser.add_argument("new", help="glob of JSON Lines files")
    compare_parser.add_argument(
        "--result-dir", help="save the differences here instead of showing some"
    )
    compare_parser.set_defaults(command=_compare)

    job_help = (
        f"  {name}\n    {catalogue.summary(job)}"
        for name, job in catalogue.discover_jobs().items()
    )
    run_parser = subparsers.add_parser(
        "run",
        help="run a job or report on a folder of Parquet tables",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument(
        "job", type=_job, help="one of those below, with or without its module"
    )
    run_parser.add_argument("--data-dir", required=True)
    run_parser.add_argument(
        "--work-dir", help="for a job that keeps tables or models: where it does"
    )
    run_parser.add_argument(
        "--result-dir", help="save the result here as Parquet instead of showing it"
    )
    run_parser.set_defaults(command=_run_job)
    return parser


def _write_layers(spark: SparkSession, options: argparse.Namespace) -> None:
    counters = layers.run_layers(
        spark,
        options.events,
        options.countries,
        options.raw_dir,
        options.cleaned_dir,
        options.enriched_dir,
        raw=options.raw,
        cleaned=options.cleaned,
        enriched=options.enriched,
    )
    print(json.dumps({str(counter): value for counter, value in counters.items()}))


def _load_new_files(spark: SparkSession, options: argparse.Namespace) -> None:
    loader = IncrementalFileLoader(
        _load_countries(spark, options), options.enriched_dir, options.ledger_dir
    )
    loader.load_files(options.events)
    print(json.dumps(loader.last_load().first().asDict()))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    lines_df = stream_lines(spark, options.events)
    countries_df = _load_countries(spark, options)
    start_enriched_layer(
        lines_df,
        countries_df,
        options.enriched_dir,
        options.state_dir,
        options.interval,
    ).awaitTermination()


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    fans_df = read_lines(spark, options.fans).select(col("line_text").alias("fan_id"))
    layer_dirs = {
        layers.RAW_EVENTS: options.raw_dir,
        layers.CLEANED_EVENTS: options.cleaned_dir,
        layers.ENRICHED_EVENTS: options.enriched_dir,
    }
    receipt_df = erase_from_layers(fans_df.filter(col("fan_id") != ""), layer_dirs)
    erased_df = save_version(receipt_df, options.receipt_dir).filter(col("erased") > 0)
    print(
        json.dumps(
            erased_df.agg(F.count("*").alias("fans"), *totals("erased"))
            .first()
            .asDict()
        )
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    old_df = read_lines(spark, options.old)
    new_df = read_lines(spark, options.new)
    diff_df = materialize(diff_records(old_df, new_df))
    _write_or_show(diff_df, options.result_dir)
    if count := diff_df.count():
        raise SystemExit(f"{count} records differ")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_dirs = (
        [options.data_dir, options.work_dir] if options.work_dir else [options.data_dir]
    )
    _write_or_show(options.job(spark, *job_dirs), options.result_dir)


def _write_or_show(result_df: DataFrame, result_dir: str | None) -> None:
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)


def _load_countries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return materialize(
        layers.country_rows(read_numbered_lines(spark, options.countries))
    )


def _job(name: str) -> catalogue.Job:
    for full_name, job in catalogue.discover_jobs().items():
        if name in (full_name, job.__name__):
            return job
    raise argparse.ArgumentTypeError(f"there is no job {name!r}")
