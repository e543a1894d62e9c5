"""Command line: run one job over a delivery folder.

    python -m dealflow refresh_warehouse /data/crm/2024-06-30
    python -m dealflow quarter_region_benchmark /data/crm/2024-06-30 --show 20
    python -m dealflow manager_scorecard /data/crm/2024-06-30 --output /data/reports/scorecard
    python -m dealflow win_rate_trend /data/crm/2024-06-30 --exclude 2024-Q2,2024-Q3
    python -m dealflow --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dealflow.plans import jobs


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dealflow", description="Run a dealflow job on Spark.")
    parser.add_argument("job", nargs="?", help="job name, e.g. refresh_warehouse")
    parser.add_argument("source_dir", nargs="?", help="folder of one export delivery")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="also write the result as Parquet to this folder")
    settings = ("exclude", "quarter", "as_of", "min_days")
    parser.add_argument("--exclude", type=lambda v: tuple(v.split(",")), help="quarters to leave out")
    parser.add_argument("--quarter", help="quarter that quotas are compared for")
    parser.add_argument("--as-of", help="day that open deals are aged to")
    parser.add_argument("--min-days", type=int, help="days after which a deal is stuck")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(job_names())}")
    job = getattr(jobs, f"run_{args.job}")
    given = {name: getattr(args, name) for name in settings if getattr(args, name) is not None}
    if surplus := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(surplus))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"dealflow-{args.job}").getOrCreate()
    result = job(spark, args.source_dir, **given)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
