"""Run one job from the command line and store its result as Parquet.

    python -m sigmaline detect_anomalies /data/tables /data/out/alerts
    python -m sigmaline daily_baselines /data/tables /data/out/limits --set as_of=today --set store=/data/baselines
    python -m sigmaline --list

The session comes from ``SparkSession.builder`` (configure it with
``spark-submit`` options); jobs that publish write below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame

from sigmaline.plans import baselines, detection, ingest, notifications, streams

MODULES = (baselines, detection, ingest, notifications, streams)


def jobs() -> dict:
    """Every public job function: a plan function taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def parameters(job, pairs: list[str]) -> dict:
    """A job's own parameters from ``name=value`` texts, typed like their
    defaults. A date is ``yyyy-mm-dd`` or ``today``."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    found = {}
    for pair in pairs:
        name, _, text = pair.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has: {', '.join(known) or 'none'}")
        default = known[name].default
        if isinstance(default, dt.datetime):
            found[name] = dt.datetime.combine(dt.date.today(), dt.time()) if text == "today" else dt.datetime.fromisoformat(text)
        else:
            found[name] = int(text) if isinstance(default, int) else text
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sigmaline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as as_of=2026-03-21")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, the tables folder and an output folder")
    try:
        given = parameters(available[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sigmaline-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **given)
    result.write.mode("overwrite").parquet(args.output)
    print(f"{args.job}: {spark.read.parquet(args.output).count()} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
