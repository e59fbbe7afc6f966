"""Command line: list the jobs or run one over a folder of tables.

    python -m stratus list
    python -m stratus run monthly_peak_report --tables /data/tables --out /data/out/peaks
    python -m stratus run daily_stats --tables /data/tables --show 20

``run`` writes the job's result to ``--out`` (which must not exist) in the
chosen format, or prints the first rows with ``--show``.  The session comes
from ``spark-submit`` settings when run through it, or is a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stratus.plans import climate, estimates, ingest, keys, models, payloads, places, reports

_MODULES = [reports, payloads, ingest, keys, places, climate, estimates, models]


def jobs() -> dict:
    """Every public job function of the plans: name to function taking (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratus", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with <table>.parquet datasets")
    run.add_argument("--out", help="output path (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m stratus list'")
    if not args.out and not args.show:
        parser.error("give --out or --show")

    from pyspark.sql import SparkSession

    from stratus.session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    result = available[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
