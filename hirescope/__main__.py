"""Run one job from the command line, for schedulers and spark-submit.

    spark-submit --py-files hirescope.zip -m hirescope seniority_trends s3://bucket/tables s3://bucket/out/trends
    python -m hirescope --list

The job's result is written as Parquet to the output folder (replacing it),
or shown when no output folder is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirescope import entrypoints


def jobs() -> dict:
    """Public job functions of :mod:`hirescope.entrypoints` by name."""
    return {
        name: fn for name, fn in vars(entrypoints).items()
        if inspect.isfunction(fn) and fn.__module__ == entrypoints.__name__ and not name.startswith("_")
    }


def summary(name: str, fn) -> str:
    """First docstring line of the job, or of the plan function it runs."""
    from hirescope.plans import (
        companies, industries, ingest, learning, models, quality, refresh, reports, sketches, skills, survey,
    )

    docs = [inspect.getdoc(fn)]
    for module in (models, reports, quality, skills, industries, survey, sketches, companies, ingest, refresh, learning):
        target = getattr(module, name, None)
        if inspect.isfunction(target):
            docs.append(inspect.getdoc(target))
    text = next((d for d in docs if d), "")
    return " ".join(text.split("\n\n")[0].split())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirescope", description="Run a hirescope job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to as Parquet")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(f"{name}\t{summary(name, available[name])}")
        return 0
    if not args.job or not args.tables:
        parser.error("job and tables are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hirescope-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
