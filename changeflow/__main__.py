"""Command line for the jobs, for ``spark-submit`` or ``python -m changeflow``.

    python -m changeflow daily --workbooks DIR --root DIR
        Land every .xlsx under DIR into bronze, rebuild silver, refresh gold,
        rank the leaderboard and write the SLA report, one warehouse per
        layer under --root.

    python -m changeflow gold --silver-feed PATH --root DIR [--until-version N]
        One incremental gold run from the published cursor.

    python -m changeflow report NAME --data DIR --out PATH
        Run a report of changeflow.plans over the Parquet tables named
        <table>.parquet under --data and write it as Parquet to --out.

The session comes from the environment (master, resources and
``spark.checkpoint.dir`` are set by spark-submit or spark-defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from changeflow import schemas
from changeflow.plans import bronze, gold, model, reports, silver
from changeflow.sources.tables import Warehouse

REPORT_MODULES = (reports, gold, silver, bronze, model)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="workbooks to bronze, silver, gold, leaderboard and SLA")
    daily.add_argument("--workbooks", required=True)
    daily.add_argument("--root", required=True)
    refresh = sub.add_parser("gold", help="one incremental gold run from a silver change feed")
    refresh.add_argument("--silver-feed", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--until-version", type=int)
    report = sub.add_parser("report", help="run one report and write it as Parquet")
    report.add_argument("name")
    report.add_argument("--data", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"changeflow-{args.command}").getOrCreate()
    if args.command == "daily":
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(args.workbooks)
        layers = bronze.daily_run(spark, files, args.root)
        print(f"published gold run {layers['gold'].state()['run']} with cursor {layers['gold'].cursor()}")
    elif args.command == "gold":
        feed = spark.read.schema(schemas.SILVER_FEED).parquet(args.silver_feed)
        commit = gold.refresh_gold(spark, feed, Warehouse(spark, args.root), until_version=args.until_version)
        print("no new changes" if commit is None else f"published run {commit['run']}, cursor {commit['cursor']}")
    else:
        _report(args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
