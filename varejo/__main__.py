"""Command line: run a report or job over a tables folder.

    python -m varejo list
    python -m varejo run sales_by_line_month /data/retail --show 20
    python -m varejo run refresh_all_summaries /data/retail
    python -m varejo run sales_by_month /data/retail --out /data/out/sales_by_month
    python -m varejo run post_search_newest /data/retail --param year=2020 --param month=1

``--out`` writes the result as Parquet instead of showing it; ``--param name=value``
overrides a default parameter (whole numbers are passed as int).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from varejo.jobs import tasks
from varejo.plans import estimates, marketing, posts, sales, stores, workbooks
from varejo.session import build_session


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the report and task modules that takes (spark, tables_dir)."""
    found = {}
    for module in (sales, stores, posts, marketing, workbooks, estimates, tasks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="varejo", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--param", action="append", default=[], help="name=value overriding a default")
    args = parser.parse_args(argv)

    reports = catalogue()
    if args.command == "list":
        for name, fn in sorted(reports.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.name not in reports:
        print(f"unknown report {args.name!r}; see 'python -m varejo list'", file=sys.stderr)
        return 2
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    accepted = set(inspect.signature(reports[args.name]).parameters) - {"spark", "tables_dir"}
    unknown = set(params) - accepted
    if unknown:
        print(f"{args.name} takes no parameter {sorted(unknown)}; it takes {sorted(accepted)}", file=sys.stderr)
        return 2
    spark = build_session("varejo-cli")
    result = reports[args.name](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
