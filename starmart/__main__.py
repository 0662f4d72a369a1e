"""Command line: build a warehouse or run one job.

    python -m starmart list
    python -m starmart build --source /lake --target /warehouse [--csv] [--feed-state SP] [--balance-years]
    python -m starmart run drill_across_trade_balance --source /lake \\
        --param municipality="SAO CARLOS" --param state=SP [--output /out/balance] [--show 20]

The session comes from `SparkSession.builder.getOrCreate()`, so master and
settings are whatever `spark-submit` or the environment provide.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starmart import jobs
from starmart.plans.warehouse import build_warehouse, stored_row_counts
from starmart.sources.csv_tables import CsvTables
from starmart.sources.parquet import save_result
from starmart.sources.tables import RawTables


def job_names() -> list[str]:
    """Every job of `starmart.jobs` that takes (spark, source_dir, ...) and returns a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "source_dir"] and sig.return_annotation in ("DataFrame",):
                names.append(name)
    return sorted(names)


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    build = sub.add_parser("build", help="build and store the warehouse")
    build.add_argument("--source", required=True, help="folder of the raw tables")
    build.add_argument("--target", required=True, help="folder that holds the builds")
    build.add_argument("--csv", action="store_true", help="the source holds a folder of CSV files for each table")
    build.add_argument("--feed-state")
    build.add_argument("--balance-years", action="store_true",
                       help="shuffle each fact once so every year is written as evenly sized files")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder of the raw tables, or of a complete build")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--output", help="save the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return

    spark = SparkSession.builder.appName(f"starmart-{args.command}").getOrCreate()
    if args.command == "build":
        folder = build_warehouse((CsvTables if args.csv else RawTables)(spark, args.source), args.target, feed_state=args.feed_state,
                                 balance_years=args.balance_years)
        print(f"complete build: {folder}")
        stored_row_counts(spark, folder).show(truncate=False)
        return

    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see `python -m starmart list`")
    params = dict(p.split("=", 1) for p in args.param)
    result = getattr(jobs, args.job)(spark, args.source, **{k: _value(v) for k, v in params.items()})
    if args.output:
        save_result(result, args.output)
        print(f"saved: {args.output}")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
