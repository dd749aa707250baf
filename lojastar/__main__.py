"""Command line: run a report over a feed directory, or the whole refresh.

    python -m lojastar report region_summary --feeds /data/feeds [--out /data/reports/region]
    python -m lojastar report dashboard_report --warehouse /data/warehouse --set first_date=2025-03-01 --set regions=Sul,Norte
    python -m lojastar refresh --landing /data/landing --warehouse /data/warehouse --state /data/state
    python -m lojastar list
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import functions as F

from lojastar import jobs
from lojastar.plans.refresh import full_refresh
from lojastar.session import build_session
from lojastar.sources.lake import Lakehouse


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "feeds_dir"]
    )


def report_parameters(name: str, given: Sequence[str]) -> dict[str, object]:
    """The ``name=value`` settings of a report, as the types of its parameters ask; lists are comma-separated."""
    known = {p.name: p for p in list(inspect.signature(getattr(jobs, name)).parameters.values())[2:]}
    found: dict[str, object] = {}
    for setting in given:
        key, equals, text = setting.partition("=")
        if key not in known or not equals:
            raise ValueError(f"{name} takes {', '.join(f'{k}=...' for k in known) or 'no parameters'}, not {setting!r}")
        kind = str(known[key].annotation)
        if kind.startswith("Sequence"):
            found[key] = text.split(",") if text else []
        elif kind == "bool":
            found[key] = text.lower() in ("1", "true", "yes")
        else:
            found[key] = {"int": int, "float": float}.get(kind, str)(text)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lojastar", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=report_names())
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--feeds", help="directory with the four feed tables")
    source.add_argument("--warehouse", help="read the gold tables that a refresh stored here, without a rebuild")
    rep.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the report; lists are comma-separated")
    rep.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    rep.add_argument("--rows", type=int, default=20, help="rows to show")
    ref = sub.add_parser("refresh", help="ingest new landing files and rebuild silver, gold and monitoring")
    ref.add_argument("--landing", required=True)
    ref.add_argument("--warehouse", required=True)
    ref.add_argument("--state", required=True, help="shared folder for streaming progress")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    parameters = {}
    if args.command == "report":
        try:
            parameters = report_parameters(args.name, args.set)
        except ValueError as error:
            parser.error(str(error))
    spark = build_session("lojastar", master=args.master)
    if args.command == "report":
        df = getattr(jobs, args.name)(spark, args.feeds or Lakehouse(spark, args.warehouse), **parameters)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
        return 0
    full_refresh(spark, args.landing, Lakehouse(spark, args.warehouse), args.state, F.current_timestamp()).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
