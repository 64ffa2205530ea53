"""Run one job from the command line.

    python -m tickerlake <job> <data_dir> [--out PATH] [--show N]

``<job>`` is a function of ``tickerlake.plans.jobs`` (``last_quotes``,
``build_and_test_models``, ``stream_ingest`` ...). The result is written as
Parquet to ``--out`` when given, otherwise its row count is printed and up to
``--show`` rows are shown. ``python -m tickerlake --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickerlake.plans import jobs

HELPERS = {"job_root", "job_checkpoint"}


def job_names() -> list[str]:
    """Public functions of ``tickerlake.plans.jobs`` taking ``(spark, data_dir, ...)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in HELPERS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickerlake", description="Run one tickerlake job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"tickerlake {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
