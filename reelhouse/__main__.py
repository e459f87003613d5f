"""Run one job from the command line.

    python -m reelhouse <job> <tables_dir> [--out PATH] [--show N]

With ``--out`` the result is written as Parquet to a path that must not exist
yet; otherwise its first rows are printed. ``python -m reelhouse --list``
names every job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelhouse.plans.registry import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelhouse", description="Run one job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"reelhouse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
