"""Command line: run the whole refresh, or one report into a Parquet folder.

    python -m paddock refresh RAW PROCESSED PRESENTATION REPORTS [--tag ergast] [--format csv] [--run-id ID]
    python -m paddock report NAME RAW OUT

``report`` runs any function of ``(spark, raw_dir)`` in :mod:`paddock.plans`
(for example ``standings.season_driver_standings``) and writes its rows to
``OUT``, replacing it.  A refresh that was stopped goes on where it was when it
is started again with the run id that it printed.  The Spark session comes from the environment
(``spark-submit`` options or defaults).
"""

from __future__ import annotations

import argparse
import importlib
import uuid

from pyspark.sql import SparkSession

from paddock.plans.loads import DEFAULT_SOURCE
from paddock.plans.refresh import full_refresh
from paddock.sources.raw import FORMATS


def _report(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit("give the report as module.function, for example standings.season_driver_standings")
    return getattr(importlib.import_module(f"paddock.plans.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="raw feeds to the yearly trend report")
    for name in ("raw", "processed", "presentation", "reports"):
        refresh.add_argument(name)
    refresh.add_argument("--tag", default=DEFAULT_SOURCE, help="data-source label written on every row")
    refresh.add_argument("--format", choices=FORMATS, default=FORMATS[0], help="file format of the raw feeds")
    refresh.add_argument("--run-id", help="id of a stopped run to continue")
    report = commands.add_parser("report", help="one report into a Parquet folder")
    report.add_argument("name", help="module.function under paddock.plans")
    report.add_argument("raw")
    report.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"paddock {args.command}").getOrCreate()
    if args.command == "refresh":
        run_id = args.run_id or uuid.uuid4().hex
        print(f"run id {run_id}", flush=True)
        full_refresh(spark, args.raw, args.processed, args.presentation, args.reports, tag=args.tag, run_id=run_id,
                     file_format=args.format).show(50)
    else:
        _report(args.name)(spark, args.raw).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
