"""Command line: run the main jobs with ``spark-submit -m starmart`` or
``python -m starmart``; the session takes its settings from the submit.

    python -m starmart build-star --source RAW --warehouse WH [--country C] [--date YYYY-MM-DD]
    python -m starmart export --source RAW --output OUT [--country C] [--since YYYY-MM-DD]
    python -m starmart ingest-weather --landing IN --target T --checkpoint CK
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from starmart.plans import exports, star
from starmart.plans.staging import DEFAULT_COUNTRY, DEFAULT_DATE
from starmart.streaming import ingest


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build-star", help="full refresh of the staging and star tables")
    build.add_argument("--source", required=True)
    build.add_argument("--warehouse", required=True)
    build.add_argument("--country", default=DEFAULT_COUNTRY)
    build.add_argument("--date", default=DEFAULT_DATE.isoformat())
    build.add_argument("--database", default="starmart")
    export = sub.add_parser("export", help="write the cleaned sources as Parquet and JSON Lines")
    export.add_argument("--source", required=True)
    export.add_argument("--output", required=True)
    export.add_argument("--country", default=DEFAULT_COUNTRY)
    export.add_argument("--since", default=DEFAULT_DATE.isoformat())
    weather = sub.add_parser("ingest-weather", help="merge landed weather files into current readings")
    weather.add_argument("--landing", required=True)
    weather.add_argument("--target", required=True)
    weather.add_argument("--checkpoint", required=True)
    weather.add_argument("--max-files", type=int, default=None)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"starmart-{args.command}").getOrCreate()
    if args.command == "build-star":
        run = star.run_star(spark, args.source, args.warehouse, args.country, args.date, database=args.database)
        print(json.dumps({"stages_run": run.stages_run, "reports": run.reports, "tables": run.locations}))
    elif args.command == "export":
        report = exports.export_cleaned_files(spark, args.source, args.output, args.country, args.since)
        print(json.dumps([r.asDict() for r in report.collect()]))
    else:
        current = ingest.ingest_weather(spark, args.landing, args.target, args.checkpoint, args.max_files)
        print(json.dumps({"station_months": current.count()}))


if __name__ == "__main__":
    main()
