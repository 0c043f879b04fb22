"""Run one ready-made query over a data folder, or publish prices of a CSV export.

    python -m listing_analytics QUERY DATA_FOLDER [--output PATH] [--show N]
    python -m listing_analytics publish CSV_PATH --target TABLE_FOLDER [--output PATH] [--show N]

With --output the result is written there as Parquet (the folder must not
exist); otherwise the first rows are printed.  ``--list`` names the queries.
``publish`` fits the price model on a listings export and appends the
predictions of new VINs to the table in --target, creating it on first use.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from listing_analytics.plans import pricing, queries


def available() -> dict:
    """Query name to function, for every public query of ``plans.queries``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the query, and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m listing_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--target")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.query:
        print("\n".join(sorted(names)))
        return 0
    publishing = args.query == "publish"
    if publishing and not (args.folder and args.target):
        parser.error("publish needs the path of a CSV export and --target")
    if args.target and not publishing:
        parser.error("--target goes with publish")
    if not publishing and (args.query not in names or not args.folder):
        parser.error(f"give a query from --list and a data folder, not {args.query!r}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"listing-analytics {args.query}").getOrCreate()
    if publishing:
        result = pricing.publish_export(spark, args.folder, args.target)
    else:
        result = names[args.query](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
