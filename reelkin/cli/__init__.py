"""Command-line interface: one subcommand per job, taking input locations, an output location and parameters."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelkin.cli import batch, streams
from reelkin.runtime.scratch import scratch_scope
from reelkin.runtime.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="reelkin",
        description="Hybrid movie recommendations on Spark.",
        epilog="An input is a Parquet path, a path ending in .csv, csv:PATH, table:NAME or stored:PATH.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    batch.JOBS.attach(subparsers)
    streams.JOBS.attach(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and clean up its scratch tables."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.run(spark, args)
