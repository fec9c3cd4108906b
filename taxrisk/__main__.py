"""Command line: list the jobs, or run one and write its result.

    python -m taxrisk list
    python -m taxrisk run build_company_scores --source <tables folder> --output <folder> [--format csv]

The session is created with the usual builder, so `spark-submit` settings and `spark-defaults.conf` apply;
`--checkpoint-dir` sets `spark.checkpoint.dir` when the environment does not.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from taxrisk.jobs import backtest, features, investigations, marts, model, refresh, reports, views

JOB_MODULES = (marts, features, model, backtest, refresh, reports, views, investigations)


def jobs() -> dict[str, Callable]:
    """Every public job: a function of (spark, source folder) returning a DataFrame, from the job modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_table = str(sig.return_annotation) == "DataFrame"
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_table
                    and list(sig.parameters)[:2] == ["spark", "root"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="taxrisk", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding <table>.parquet for each source table")
    run.add_argument("--output", required=True, help="folder to write the result to")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--checkpoint-dir", help="shared folder for marts, when spark.checkpoint.dir is not set")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m taxrisk list`")

    from pyspark.sql import SparkSession

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"taxrisk-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    try:
        result = registry[args.job](spark, args.source)
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    finally:
        if existing is None:  # only stop a session this command started
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
