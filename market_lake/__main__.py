"""CLI entry point for schedulers: ``python -m market_lake`` runs the pipeline for a date range."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from market_lake.functions.times import date_range
from market_lake.operators.bronze import PAGE_SIZE, latest_documents
from market_lake.plans.load import LoadMode
from market_lake.plans.pipeline import AFTER_SILVER, STAGES, Pipeline
from market_lake.seeds import read_seeds, create_default_seeds
from market_lake.session import build_session
from market_lake.sources.dated import DatedLake
from market_lake.sources.lake import Lake
from market_lake.sources.warehouse import Warehouse


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="market_lake",
        description="Take days of coin quotes through Bronze, Silver and Gold into the warehouse.",
        epilog="Exits with 1 if any day failed; the other days are still carried through.",
    )
    add_arg = parser.add_argument
    add_arg(
        "--lake",
        required=True,
        help="root folder of Bronze, Silver, Gold and the run log",
    )
    add_arg("--warehouse", required=True, help="folder of the warehouse tables")
    add_arg(
        "--namespace",
        default="market",
        help="catalog namespace of the warehouse tables",
    )
    add_arg(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="first day",
    )
    add_arg("--until", type=date.fromisoformat, help="last day of a backfill")
    add_arg(
        "--stages",
        nargs="+",
        choices=STAGES,
        help="stages to run, in order; by default all",
    )
    add_arg("--quotes", help="Parquet table of the polled feed, for the bronze stage")
    add_arg(
        "--envelopes", help="Parquet table of raw documents, to read instead of Bronze"
    )
    add_arg(
        "--adopt",
        nargs=2,
        metavar=("SILVER", "GOLD"),
        help="YYYY/MM/DD folders to take over",
    )
    add_arg(
        "--seeds",
        help="folder with the dim_category, dim_platform and coin_mapping tables",
    )
    add_arg("--page-size", type=int, default=PAGE_SIZE, help="coins per raw document")
    add_arg(
        "--all-pages",
        action="store_true",
        help="land the whole market, not just page 1",
    )
    add_arg(
        "--load-mode", choices=[mode.value for mode in LoadMode], default="stable_keys"
    )
    args = parser.parse_args(argv)
    args.stages = args.stages or (AFTER_SILVER if args.adopt else STAGES)
    if args.adopt and set(args.stages) - set(AFTER_SILVER):
        parser.error("--adopt has only the stages gold and load")
    if "bronze" in args.stages and not args.quotes:
        parser.error("the bronze stage needs --quotes")
    if args.until and args.until < args.date:
        parser.error("--until lies before --date")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    pipeline = Pipeline(
        Lake(spark, args.lake),
        Warehouse(spark, args.namespace, args.warehouse),
        read_seeds(spark, args.seeds) if args.seeds else create_default_seeds(spark),
        page_size=args.page_size,
        page=None if args.all_pages else 1,
        load_mode=LoadMode(args.load_mode),
    )
    days = date_range(args.date, args.until or args.date)
    if args.adopt:
        report = pipeline.adopt(
            DatedLake(spark, *args.adopt), days, args.stages, check=False
        )
        return 1 if report.failures else 0
    quotes = documents = None
    if args.quotes:
        # Infer the schema from the files so that new feed fields also reach Bronze.
        quotes = spark.read.parquet(args.quotes)
    if args.envelopes:
        documents = latest_documents(spark.read.parquet(args.envelopes), days)
    report = pipeline.run(days, args.stages, quotes, documents, check=False)
    return 1 if report.failures else 0


def main() -> int:
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("market_lake").setLevel(logging.INFO)
    return run(build_session(), args)


if __name__ == "__main__":
    sys.exit(main())
