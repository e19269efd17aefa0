"""Command line: ``python -m marketlens refresh|publish ...`` (or via spark-submit).

    refresh --exports DIR --root DIR [--calendar-start D --calendar-end D]
            [--format auto|parquet|csv] [--normalise-status]
    publish --root DIR [--period-start D --period-end D] [--category C ...]
            [--customer-state S ...] [--seller-state S ...] [--format parquet|csv]

The Spark session comes from the environment (master, memory and
``spark.checkpoint.dir`` are set by spark-submit or the cluster defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketlens.params import DEFAULT_CALENDAR, DEFAULT_PERIOD, Filters, Period
from marketlens.plans import pipeline


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens")
    commands = parser.add_subparsers(dest="command", required=True)

    refresh = commands.add_parser("refresh", help="rebuild the raw, staging and warehouse layers")
    refresh.add_argument("--exports", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--calendar-start", default=str(DEFAULT_CALENDAR.start))
    refresh.add_argument("--calendar-end", default=str(DEFAULT_CALENDAR.end))
    refresh.add_argument("--format", default="auto", choices=["auto", "parquet", "csv"])
    refresh.add_argument("--normalise-status", action="store_true")

    publish = commands.add_parser("publish", help="write the report datasets of the committed warehouse")
    publish.add_argument("--root", required=True)
    publish.add_argument("--period-start", default=str(DEFAULT_PERIOD.start))
    publish.add_argument("--period-end", default=str(DEFAULT_PERIOD.end))
    publish.add_argument("--category", action="append")
    publish.add_argument("--customer-state", action="append")
    publish.add_argument("--seller-state", action="append")
    publish.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"marketlens-{args.command}").getOrCreate()
    if args.command == "refresh":
        result = pipeline.refresh(
            spark,
            args.exports,
            args.root,
            calendar=Period.of(args.calendar_start, args.calendar_end),
            fmt=args.format,
            normalise_status=args.normalise_status,
        )
        result.control_figures.show(truncate=False)
    else:
        filters = Filters(
            period=Period.of(args.period_start, args.period_end),
            categories=args.category,
            customer_states=args.customer_state,
            seller_states=args.seller_state,
        )
        pipeline.publish_report(spark, args.root, filters, fmt=args.format).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
