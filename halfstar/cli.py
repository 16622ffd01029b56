"""Command-line interface for listing jobs, running a job and ingesting raw files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import discover_jobs
from halfstar.plans import ingest, study
from halfstar.session import build_session
from halfstar.sources.archives import read_archives
from halfstar.sources.store import Store
from halfstar.sources.text import read_lines
from halfstar.streaming.runner import AVAILABLE_NOW, Pace

# Maps each kind of raw file to its (reader, processor) functions.
_FILE_LOADERS = {
    "ratings": (read_lines, ingest.land_rating_lines),
    "catalogue": (read_lines, ingest.land_catalogue_lines),
    "archives": (read_archives, ingest.land_folder),
    "study": (read_archives, study.study_folder),
}

# Preserve leading and trailing whitespace, and escape quotes the way spreadsheets expect.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, reusing the ``spark`` session if provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    spark = spark or build_session(args.master)
    result = (
        _run_job(spark, args) if args.command == "run" else _load_files(spark, args)
    )
    if args.export:
        result.write.save(
            args.export, args.format, **(_CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        result.orderBy(*result.columns).show(args.rows, truncate=60)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    cli_kwargs = {"output": args.output, "pace": Pace(args.files_per_batch, args.every)}
    if args.pattern:
        cli_kwargs["patterns"] = args.pattern
    job_kwargs = {
        name: value
        for name, value in cli_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    if "output" in job_kwargs:
        job_kwargs["output"] = Store.at(spark, args.output).root
        print(f"Writing tables to {job_kwargs['output']}")
    return job(spark, args.input, **job_kwargs)


def _load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    read, process = _FILE_LOADERS[args.kind]
    return process(read(spark, args.path), Store(spark, args.output))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    common.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the result to this new folder instead of printing it",
    )
    common.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="the export's format",
    )

    parser = argparse.ArgumentParser(
        prog="halfstar", description="Analytics for user-item star ratings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job on a folder of input tables"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds ratings.parquet and the other tables",
    )
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="where the job publishes its tables, if it writes any",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        default=AVAILABLE_NOW.files_per_batch,
        help="for streaming jobs",
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, e.g. '1 minute'",
    )
    run.add_argument(
        "--pattern",
        action="append",
        metavar="REGEX",
        help="for genre_regex_filter; may be repeated",
    )

    files = subparsers.add_parser(
        "files",
        parents=[common],
        help="load raw files, or run the whole study on ZIP files",
    )
    files.add_argument("kind", choices=_FILE_LOADERS)
    files.add_argument("path", help="a file, folder or pattern")
    files.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the tables are published",
    )
    return parser
