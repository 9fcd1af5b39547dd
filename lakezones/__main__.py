"""Run one job over a tables folder.

    python -m lakezones <job> <tables_dir> [--output PATH] [--format parquet|json|csv] [--show N] [--zone PATH]

With ``--output`` the result is written there (the folder must not exist
yet); otherwise its first rows are printed.  With ``--zone`` a job that keeps a
zone (cleansed tables, or messages and the ledger of sent files) keeps it there
from run to run.  ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from pyspark.sql import SparkSession

from lakezones.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakezones", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--output", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--zone", help="lasting zone of the job; by default each run has its own")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"give a job (one of --list) and a tables folder; got {args.job!r}")
    job = JOBS[args.job]
    lasting = {"zone": args.zone} if args.zone else {}
    if lasting and "zone" not in signature(job).parameters:
        parser.error(f"{args.job} keeps no zone")
    spark = SparkSession.builder.appName(f"lakezones-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **lasting)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
