"""The command line. Each command returns tables, which are shown or, with ``--output``, stored."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from jobgauge.analysis.reports import TOP_N
from jobgauge.analysis.scores import MIN_POSTINGS
from jobgauge.analysis.selection import Selection
from jobgauge.analysis.selection_dashboards import DIRECTIONS, REPORTS
from jobgauge.loading.merge import merge_updates
from jobgauge.named_queries import NAMED_QUERIES
from jobgauge.plans.archive import archive_expired
from jobgauge.plans.dashboard import refresh_dashboard
from jobgauge.plans.market_report import build_market_report
from jobgauge.plans.publishing import publish_clean_export
from jobgauge.plans.warehouse import (
    build_warehouse,
    write_auxiliary_tables,
    open_warehouse,
    build_warehouse_catalog,
)
from jobgauge.schema import Tables
from jobgauge.session import get_session
from jobgauge.sources.csv_export import MAX_FIELDS
from jobgauge.sources.tables import open_store, open_tables, read_table, write_tables
from jobgauge.streaming import alerts, live_ranking, postings, weekly_demand
from jobgauge.streaming.runner import read_parquet_stream

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100
_DASHBOARD_CHOICES = ("report", "sort_key", "direction")


def _build(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Build or replace a warehouse from CSV export files."""
    options = {
        "multiline": not args.single_line,
        "sep": args.sep,
        "max_fields": args.max_fields,
    }
    build_warehouse(spark, args.csv, args.warehouse, **options)
    return {}


def _merge(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Merge re-exported postings into a warehouse."""
    store = merge_updates(spark.read.parquet(args.updates), args.warehouse)
    logger.info("The warehouse is now at version %d", store.version)
    return {}


def _archive(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Move the postings that expired before a day from a warehouse into an archive."""
    archive_expired(spark, args.warehouse, args.archive, args.before)
    return {}


def _publish(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Write a warehouse as a clean CSV export, and print the folder of its files."""
    print(publish_clean_export(spark, args.warehouse, args.export))
    return {}


def _catalog(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """List a warehouse's tables, views, columns and sizes."""
    return {
        "catalog": build_warehouse_catalog(spark, args.warehouse).orderBy(
            "relation_name", "ordinal"
        )
    }


def _superseded(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """List the folders of older versions, which can be deleted once nothing reads them."""
    print(*open_store(spark, args.warehouse).superseded_folders(), sep="\n")
    return {}


def _sql(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Run Spark SQL on a warehouse's tables and views."""
    open_warehouse(spark, args.warehouse, args.dates)
    return {"result": spark.sql(args.statement)}


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Run the dashboard. A filter that isn't given keeps its default range."""
    filters = {field.name: getattr(args, field.name) for field in fields(Selection)}
    selection = {name: tuple(values) for name, values in filters.items() if values}
    orders = {report: (key, True) for report, key in args.lowest_first}
    orders |= {report: (key, False) for report, key in args.highest_first}
    dashboard = refresh_dashboard(
        spark,
        args.warehouse,
        selection,
        args.top,
        args.opportunity_min_postings,
        args.shortage_min_postings,
        orders,
    )
    logger.info("Categories included: %s", dashboard.categories_included)
    return dashboard.tables()


def _report(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Run the analyst report on the whole market."""
    report = build_market_report(spark, args.warehouse, args.top, args.min_postings)
    logger.info("Tables and views: %s", ", ".join(report.relations))
    return report.tables()


def _query(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Run one of the ready-made queries."""
    choices = {
        name: choice for name in _DASHBOARD_CHOICES if (choice := getattr(args, name))
    }
    if choices and args.name != "selection_dashboards":
        raise ValueError(
            "--report, --sort-key and --direction go with selection_dashboards"
        )
    given = {"filter_selections": args.selections, "job_updates": args.updates}
    if tables := {
        name: spark.read.parquet(path) for name, path in given.items() if path
    }:
        write_auxiliary_tables(spark, args.warehouse, **tables)
    return {args.name: NAMED_QUERIES[args.name](spark, args.warehouse, **choices)}


def _stream(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Keep a folder of tables current from arriving Parquet files."""
    kind = "jobs_raw" if args.job in ("load", "weekly-demand") else "job_updates"
    rows = read_parquet_stream(spark, args.arrivals, kind)
    target = {"folder": args.target, "interval": args.every}
    match args.job:
        case "load":
            queries = postings.load_postings(rows, **target)
        case "weekly-demand":
            queries = [weekly_demand.track_weekly_demand(rows, **target)]
        case "latest":
            queries = [postings.upsert_latest_postings(rows, **target)]
        case "gains":
            queries = [postings.track_application_gains(rows, **target)]
        case "ranking" if args.warehouse:
            categories = read_table(spark, args.warehouse, "category")
            queries = [live_ranking.track_shortage_ranking(rows, categories, **target)]
        case "alerts" if args.warehouse and args.selections:
            static = open_tables(spark, args.warehouse), spark.read.parquet(
                args.selections
            )
            queries = [alerts.alert_selections(rows, *static, **target)]
        case _:
            raise ValueError(
                "ranking needs --warehouse, and alerts needs --selections as well"
            )
    for query in queries:
        query.awaitTermination()
    return {}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobgauge", description="Job-market analytics on Spark."
    )
    parser.add_argument("--spark-log-level", default="ERROR", metavar="LEVEL")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run, *positional: str, shows_tables: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run, output=None)
        for name in positional:
            sub.add_argument(name)
        if shows_tables:
            sub.add_argument(
                "--output", metavar="FOLDER", help="store the results, whole"
            )
        return sub

    build = command(_build, "csv", "warehouse", shows_tables=False)
    build.add_argument("--sep", default=",", help="the field separator")
    build.add_argument(
        "--single-line", action="store_true", help="no field spans lines"
    )
    build.add_argument("--max-fields", type=int, default=MAX_FIELDS, metavar="N")

    command(_merge, "updates", "warehouse", shows_tables=False)
    archive = command(_archive, "warehouse", "archive", shows_tables=False)
    archive.add_argument(
        "--before", type=date.fromisoformat, required=True, metavar="DAY"
    )
    command(_publish, "warehouse", "export", shows_tables=False)
    command(_catalog, "warehouse")
    command(_superseded, "warehouse", shows_tables=False)

    span = {"nargs": 2, "metavar": ("FROM", "TO")}
    sql = command(_sql, "warehouse", "statement")
    sql.add_argument(
        "--dates", type=date.fromisoformat, help="open only these days", **span
    )

    query = command(_query, "warehouse")
    query.add_argument("name", choices=NAMED_QUERIES, metavar="name")
    for option, what in (
        ("--selections", "saved selections"),
        ("--updates", "update rows"),
    ):
        query.add_argument(
            option, metavar="PARQUET", help=f"first keep these {what} with it"
        )
    query.add_argument(
        "--report", choices=REPORTS, metavar="NAME", help="one dashboard table"
    )
    query.add_argument(
        "--sort-key", metavar="COLUMN", help="dashboard tables only in this order"
    )
    query.add_argument(
        "--direction", choices=DIRECTIONS, help="and only in this direction"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in NAMED_QUERIES.items()
    )

    threshold = {"type": int, "default": MIN_POSTINGS, "metavar": "N"}
    order = {
        "nargs": 2,
        "metavar": ("REPORT", "COLUMN"),
        "action": "append",
        "default": [],
    }
    dashboard = command(_dashboard, "warehouse")
    dashboard.add_argument(
        "--category", dest="categories", metavar="NAME", action="append"
    )
    dashboard.add_argument("--salary", type=int, **span)
    dashboard.add_argument("--experience", type=int, **span)
    dashboard.add_argument("--dates", type=date.fromisoformat, **span)
    dashboard.add_argument("--top", type=int, default=TOP_N, metavar="N")
    dashboard.add_argument("--opportunity-min-postings", **threshold)
    dashboard.add_argument("--shortage-min-postings", **threshold)
    dashboard.add_argument("--highest-first", **order)
    dashboard.add_argument("--lowest-first", **order)

    report = command(_report, "warehouse")
    report.add_argument("--top", type=int, default=TOP_N, metavar="N")
    report.add_argument("--min-postings", **threshold)

    stream = command(_stream, shows_tables=False)
    stream.add_argument(
        "job", choices=("load", "weekly-demand", "latest", "gains", "ranking", "alerts")
    )
    stream.add_argument("arrivals", help="the folder that files arrive in")
    stream.add_argument("target", help="the folder for the job's tables and checkpoint")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    stream.add_argument("--warehouse", metavar="FOLDER")
    stream.add_argument("--selections", metavar="PARQUET")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A missing input or a bad option ends it with a message and status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("jobgauge").setLevel(logging.INFO)
    spark = get_session()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        tables = args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"jobgauge: {error}") from None

    if args.output:
        write_tables(spark, tables, args.output)
        return
    for name, rows in tables.items():
        print(name)
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)
