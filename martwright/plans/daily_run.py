"""Command-line entry point of the daily run.

    python -m martwright.plans.daily_run --input <folder> --root <storage root> [--date YYYY-MM-DD]

Builds both marts for the run date (default: today, UTC) under the storage root,
from the raw exports in the input folder, and prints the row counts of the
stored copies. An invalid date stops the run before anything is read or
written; any failure exits with a non-zero status and leaves no committed copy
for the table that failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from martwright import schemas
from martwright.functions.snapshot import run_date_key
from martwright.plans.materialize import snapshot_read
from martwright.plans.pipeline import build_dated, dated_row_counts, raw_inputs


def daily_run(spark: SparkSession, input_folder: str, root: str, run_date=None) -> DataFrame:
    """Run the dual-mart build for the date and return that date's stored customers mart copy."""
    key = run_date_key(run_date)
    build_dated(spark, raw_inputs(spark, input_folder), root, key)
    return snapshot_read(spark, root, "customers", key, schemas.CUSTOMERS_MART)


def parse_args(argv):
    parser = argparse.ArgumentParser(prog="martwright-daily", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the raw exports")
    parser.add_argument("--root", required=True, help="storage root of the dated copies")
    parser.add_argument("--date", default=None, help="run date YYYY-MM-DD (default: today, UTC)")
    args = parser.parse_args(argv)
    try:
        args.key = run_date_key(args.date)
    except ValueError as e:
        parser.error(str(e))
    return args


def main(argv=None, spark: SparkSession | None = None) -> int:
    try:
        args = parse_args(argv)
    except SystemExit as e:
        return int(e.code or 2)
    spark = spark or SparkSession.builder.appName("martwright-daily").getOrCreate()
    try:
        daily_run(spark, args.input, args.root, args.key)
        dated_row_counts(spark, _run_for(spark, args.root, args.key)).show(truncate=False)
    except Exception as e:  # reported and turned into the exit status
        print(f"daily run failed: {e}", file=sys.stderr)
        return 1
    return 0


def _run_for(spark, root, key):
    from martwright.plans.materialize import SnapshotRun

    return SnapshotRun(spark, root, key)


__all__ = ["daily_run", "main", "parse_args", "raw_inputs"]

if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
