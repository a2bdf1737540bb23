"""Load, validate and analyse a product catalog. Paths may be on any file system Spark supports."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwork.dump.categories import distinct_paths
from shelfwork.dump.records import parse_dump
from shelfwork.model import EXAMPLE_PRODUCT
from shelfwork.plans import catalog_loads, csv_loads, dump_loads, publishing, recrawls
from shelfwork.plans.category_migration import migrate_categories
from shelfwork.quality.constraints import require_no_violations
from shelfwork.reports.dashboard import LIST_LENGTHS
from shelfwork.session import build_session
from shelfwork.sources.csv_files import read_export_files
from shelfwork.sources.dump_files import read_dump_files, stream_dump_files
from shelfwork.sources.feeds import stream_feed
from shelfwork.sources.tables import read_catalog, read_table
from shelfwork.storage.snapshots import Snapshot
from shelfwork.storage.warehouse import Warehouse
from shelfwork.streaming.activity import ReviewSessions, TrendingProducts
from shelfwork.streaming.products import NewestDumpRecords, ProductUpserts
from shelfwork.streaming.reviews import DailyRatings, MostActiveCustomers, ReviewIngest

_QUERY_PACKAGES = (
    "dump",
    "plans",
    "quality",
    "reports",
    "graph",
    "estimates",
    "learning",
)

# Streaming job name -> (job class, input feed or None for dump files, needs the products table).
_STREAMS = {
    "dump-files": (NewestDumpRecords, None, False),
    "upsert-products": (ProductUpserts, "product_feed", True),
    "review-ingest": (ReviewIngest, "review_feed", True),
    "active-customers": (MostActiveCustomers, "review_feed", True),
    "daily-rating": (DailyRatings, "review_feed", False),
    "trending-products": (TrendingProducts, "review_feed", False),
    "review-sessions": (ReviewSessions, "review_feed", False),
}

_OPTIONS = {
    "input": {"required": True, "help": "the file or folder to read"},
    "output": {"required": True, "help": "the folder to write to"},
    "warehouse": {"required": True, "help": "the folder that holds the loaded tables"},
    "data": {"required": True, "help": "a folder of <table>.parquet tables"},
    "on-error": {
        "choices": ("fail", "quarantine"),
        "default": "fail",
        "help": "on bad input",
    },
    "product": {"default": EXAMPLE_PRODUCT, "help": "the asin to report on"},
    "metric": {
        "choices": ("helpful", "votes"),
        "default": "helpful",
        "help": "of helpfulness",
    },
    "export": {"help": "which of the loaded CSV exports is meant"},
    "format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "of the saved reports",
    },
    "version": {
        "type": int,
        "help": "an earlier version to read instead of the served one",
    },
    "keep": {"type": int, "default": 2, "help": "how many versions must stay readable"},
    "top": {"type": int, "help": "the length of every ranking"},
    "allow-empty": {
        "action": "store_true",
        "help": "let a load without products replace others",
    },
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"shelfwork.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load dump files into the six tables and three views."""
    options = {"on_error": args.on_error, "allow_empty": args.allow_empty}
    return dump_loads.ingest(spark, args.input, args.warehouse, **options).row_counts()


def _to_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert dump files into six CSV datasets."""
    print(dump_loads.convert_to_csv(spark, args.input, args.output))


def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV exports written by to-csv or laid out as <input>/<export>/<table>.csv."""
    lines = read_export_files(spark, args.input)
    if args.on_error == "quarantine":
        return csv_loads.load_with_quarantine(lines, args.warehouse)
    statuses = csv_loads.load_until_failure(lines, args.warehouse)
    require_no_violations(
        statuses.filter("status = 'failed'"), "some exports stopped at a faulty table"
    )
    return statuses


def _append_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a new batch of CSV exports to the existing tables."""
    statuses = csv_loads.append_delivery(
        read_export_files(spark, args.input), args.warehouse
    )
    require_no_violations(
        statuses.filter("status = 'failed'"), "some exports stopped at a faulty table"
    )
    return statuses


def _load_mapped(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one CSV export using a file-to-table mapping, quarantining invalid lines."""
    pairs = (entry.rpartition("=") for entry in args.files)
    mapping = {name: (args.export or "export", table) for name, _, table in pairs}
    statuses = csv_loads.load_mapped_files(spark, args.input, mapping, args.warehouse)
    require_no_violations(
        statuses.filter("status = 'missing'"),
        "nothing was loaded, as files are missing",
    )
    return statuses


def _load_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the catalog from a data directory table by table, resuming any interrupted run."""
    source = read_catalog(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    catalog_loads.resume_load(source, warehouse)
    return catalog_loads.build_load_report(source, warehouse)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge newer dump files into a warehouse."""
    warehouse = Warehouse.open(spark, args.warehouse)
    actions = recrawls.merge_dump(read_dump_files(spark, args.input), warehouse)
    return actions.groupBy("action").count()


def _migrate_categories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate a warehouse's categories to the ids, titles and parents in newer dump files."""
    warehouse = Warehouse.open(spark, args.warehouse)
    if warehouse.scope:
        raise ValueError(
            f"{args.warehouse} holds CSV exports, each with a tree of its own"
        )
    dump = parse_dump(read_dump_files(spark, args.input), reviews=False).well_formed()
    return migrate_categories(
        distinct_paths(dump), warehouse.catalog(), warehouse
    ).row_counts()


def _versions(spark: SparkSession, args: Namespace) -> None:
    """List a warehouse's committed versions, marking the one currently served."""
    history = Warehouse(spark, args.warehouse).history()
    for version in sorted(set(history)):
        print(f"{version} (served)" if version == history[-1] else version)


def _roll_back(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll a warehouse back to an earlier version without rewriting its tables."""
    return Warehouse(spark, args.warehouse).roll_back(args.version).row_counts()


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the data files that appends and merges have spread across multiple loads."""
    return Warehouse.open(spark, args.warehouse).compact().row_counts()


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List warehouse directories that are referenced only by older versions and can be deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep):
        print(folder)


def _dashboard(spark: SparkSession, args: Namespace) -> Mapping[str, DataFrame]:
    """Save and show the eight reports."""
    snapshot = _resolve_snapshot(Warehouse.open(spark, args.warehouse), args)
    source = snapshot.catalog(args.export) if args.export else snapshot
    limits = dict.fromkeys(LIST_LENGTHS, args.top) if args.top else None
    return publishing.save_dashboard(
        source, args.product, args.output, args.metric, limits, args.format
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against a warehouse's tables and views."""
    warehouse = Warehouse.open(spark, args.warehouse)
    database = warehouse.database
    if args.version is not None:
        database += f"_v{args.version}"
        warehouse.snapshot(args.version).serve_as(database)
    spark.catalog.setCurrentDatabase(database)
    return spark.sql(args.statement)


def _resolve_snapshot(warehouse: Warehouse, args: Namespace) -> Snapshot:
    return (
        warehouse.served() if args.version is None else warehouse.snapshot(args.version)
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query against a data directory."""
    result = discover_queries()[args.name](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on files arriving in an input directory."""
    job_class, feed, needs_products = _STREAMS[args.job]
    if needs_products and not args.data:
        raise SystemExit(f"{args.job} needs --data for the products table")
    products_or_spark = (
        read_table(spark, args.data, "products") if needs_products else spark
    )
    job = job_class(products_or_spark, args.output)
    stream = (
        stream_feed(spark, feed, args.input)
        if feed
        else stream_dump_files(spark, args.input)
    )
    if args.every:
        job.start(stream, args.every).awaitTermination()
    else:
        job.catch_up(stream)
    return job.result()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfwork", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *options: str) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("ingest", _ingest, "input", "warehouse", "on-error", "allow-empty")
    add_command("to-csv", _to_csv, "input", "output")
    add_command("load-csv", _load_csv, "input", "warehouse", "on-error")
    add_command("append-csv", _append_csv, "input", "warehouse")
    mapped_parser = add_command(
        "load-mapped", _load_mapped, "input", "warehouse", "export"
    )
    mapped_parser.add_argument("files", nargs="+", metavar="file=table")
    add_command("load-tables", _load_tables, "data", "warehouse")
    add_command("merge", _merge, "input", "warehouse")
    add_command("migrate-categories", _migrate_categories, "input", "warehouse")
    add_command("versions", _versions, "warehouse")
    add_command("roll-back", _roll_back, "warehouse").add_argument("version", type=int)
    add_command("compact", _compact, "warehouse")
    add_command("unused", _unused, "warehouse", "keep")
    report_options = ("product", "metric", "export", "format", "top", "version")
    add_command("dashboard", _dashboard, "warehouse", "output", *report_options)
    add_command("sql", _sql, "warehouse", "version").add_argument("statement")

    queries = add_command("query", _query).add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, function in discover_queries().items():
        query_parser = queries.add_parser(
            name, help=function.__doc__.replace("%", "%%")
        )
        query_parser.add_argument("--data", **_OPTIONS["data"])
        query_parser.add_argument(
            "--output", help="a new folder to save the result in, as Parquet"
        )

    stream_parser = add_command("stream", _stream, "input", "output")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--data", help="the data folder, for the jobs that look up products"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result. Invalid input exits with a message, not a traceback."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, Mapping):
        for name, df in result.items():
            print(name)
            df.show(args.rows, truncate=60)
    elif result is not None:
        result.show(args.rows, truncate=60)
