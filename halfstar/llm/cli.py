"""Command-line interface for running a corpus job and writing its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from halfstar.llm import jobs
from halfstar.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the job, reusing the ``spark`` session if provided."""
    parser = argparse.ArgumentParser(
        prog="halfstar.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            subparser = subparsers.add_parser(name, help=job.__doc__)
            subparser.add_argument(
                "--input",
                required=True,
                metavar="FOLDER",
                help="holds the corpus tables",
            )
            subparser.add_argument(
                "--output",
                required=True,
                metavar="FOLDER",
                help="a new folder for the result",
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.input).write.parquet(args.output)
