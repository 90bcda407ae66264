"""Command line: list the jobs, or run one on a source folder and save its result.

    python -m flightstats list
    python -m flightstats run NAME --source FOLDER --out FOLDER [--format parquet|csv|json|files] [--batch N] [--master URL]
    python -m flightstats reports --archive FOLDER --out FOLDER [--records] [--master URL]

With ``--format files`` a job writes the files it is known for: headerless
text, value lists, ranking reports, a batch's folder or the corrected table.
``reports`` goes from the archive's own text files to the six ranking
reports.  Both add a new version on a rerun.
"""

from __future__ import annotations

import argparse
import sys

from flightstats.plans.archive import archive_to_reports
from flightstats.plans.catalog import JOBS
from flightstats.plans.outputs import WRITERS, write_batch


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightstats")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--source", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", required=True, help="output folder (must not exist yet, except with --format files)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "files", "report"])
    run.add_argument("--batch", type=int, default=None, help="extraction batch, for clean_flights_for_batch")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    reports = sub.add_parser("reports", help="text files to the flights table and six ranking reports")
    reports.add_argument("--archive", required=True, help="folder of monthly text files")
    reports.add_argument("--records", action="store_true", help="the files hold extracted eleven-field records")
    reports.add_argument("--out", required=True, help="output folder; a rerun adds new versions")
    reports.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)
    own_files = args.command == "run" and args.format in ("files", "report")
    if own_files and args.name not in WRITERS:
        parser.error(f"files are written by {', '.join(sorted(WRITERS))}")
    if args.command == "run" and args.batch is not None and not (own_files and args.name == "clean_flights_for_batch"):
        parser.error("--batch goes with clean_flights_for_batch --format files")

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    from flightstats.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.command == "reports":
        archive_to_reports(spark, args.archive, args.out, args.records)
        return 0
    if args.batch is not None:
        write_batch(spark, args.source, args.out, args.batch)
        return 0
    result = JOBS[args.name](spark, args.source)
    if own_files:
        WRITERS[args.name](result, args.out, args.source)
        return 0
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
