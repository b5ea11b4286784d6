"""The command line: ``python -m watchlist_spark <command>``. The exit status is 1 if any part failed."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark import queries
from watchlist_spark.model import (
    LOAD_MODES,
    MAX_ERRORS,
    STANDARD_SCHEMA,
    with_system_columns,
)
from watchlist_spark.operators import reports
from watchlist_spark.operators.candidates import rank_candidates
from watchlist_spark.operators.catalog import category_entries
from watchlist_spark.operators.screening import screen_exact, screen_fuzzy
from watchlist_spark.plans import from_files
from watchlist_spark.plans.drop_files import LoadOptions, read_routes
from watchlist_spark.plans.extract import extract_downloads, unify_downloads
from watchlist_spark.plans.from_files import Publisher
from watchlist_spark.plans.load_database import load_newest_drop_into
from watchlist_spark.plans.load_drops import load_missed_drops, load_latest_drop_folder
from watchlist_spark.plans.maintenance import compact_tables, export_tables
from watchlist_spark.plans.upsert_drop import upsert_latest_drop_folder
from watchlist_spark.plans.workflows import run_nightly
from watchlist_spark.session import start_session
from watchlist_spark.sinks.database import DEFAULT_BATCH_SIZE, Database
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.sources.catalog import read_categories
from watchlist_spark.sources.files import read_archives
from watchlist_spark.sources.tables import SCHEMAS
from watchlist_spark.storage import write_table
from watchlist_spark.streaming.alerts import raise_alerts
from watchlist_spark.streaming.drops import watch_drop_root
from watchlist_spark.streaming.entity_lines import ingest_entity_lines
from watchlist_spark.streaming.feed import Feed
from watchlist_spark.streaming.statements import (
    consolidate_statements,
    count_statements,
)

log = logging.getLogger(__name__)

Args = argparse.Namespace

REPORTS: dict[str, Callable[[DataFrame, Args], DataFrame]] = {
    "counts": lambda tables, args: reports.table_counts(tables),
    "types": lambda tables, args: reports.count_by(
        tables, "entity_type", keep_nulls=True
    ),
    "countries": lambda tables, args: reports.count_by(tables, "country"),
    "programs": lambda tables, args: reports.count_by(tables, "sanction_program"),
    "recent": lambda tables, args: reports.recent_additions(
        tables, date.today(), args.days
    ),
    "sample": lambda tables, args: reports.first_rows(tables),
    "search": lambda tables, args: reports.search_names(tables, args.pattern),
}
SCREENING_METHODS = {
    "exact": screen_exact,
    "fuzzy": screen_fuzzy,
    "ranked": rank_candidates,
}


def extract(spark: SparkSession, args: Args) -> bool:
    """Write one unified entity file from lists or statements."""
    publisher = Publisher(spark, args.source, args.encoding)
    result = from_files.extract(
        publisher,
        args.mode,
        args.output,
        args.datasets,
        args.max_datasets,
        args.single_file,
    )
    return result.path is not None


def unpack(spark: SparkSession, args: Args) -> bool:
    """Write the entities of a folder of plain or packed CSV downloads in UTF-8 as Parquet."""
    write_table(
        extract_downloads(
            read_archives(spark, args.source), f"{args.output}.unreadable"
        ),
        args.output,
    )
    return True


def unify(spark: SparkSession, args: Args) -> bool:
    """Write the entities of a folder of plain or packed CSV downloads in any encoding as one unified file."""
    return not unify_downloads(
        read_archives(spark, args.source), args.output, args.single_file
    ).isEmpty()


def publish(spark: SparkSession, args: Args) -> bool:
    """The nightly fetch job: write one file per category into the run date's folder."""
    publisher = Publisher(spark, args.source, args.encoding)
    categories = read_categories(spark, args.categories)
    return _none_failed(
        from_files.publish(
            publisher, categories, args.drop_root, args.run_date, args.only
        )
    )


def load_drop(spark: SparkSession, args: Args) -> bool:
    """The nightly write job: load the newest drop into the category tables."""
    routes = read_routes(read_categories(spark, args.categories))
    warehouse = Warehouse(spark, args.warehouse)
    if args.mode == "upsert":
        print(json.dumps(upsert_latest_drop_folder(args.drop_root, routes, warehouse)))
        return True
    options = replace(
        _build_load_options(args),
        once=args.mode == "incremental",
        dense_keys=args.dense_keys,
    )
    return _none_failed(
        load_latest_drop_folder(args.drop_root, routes, warehouse, options)
    )


def load_database(spark: SparkSession, args: Args) -> bool:
    """Load the newest drop straight into the tables of a relational database."""
    routes = read_routes(read_categories(spark, args.categories))
    database = _build_database(spark, args)
    return _none_failed(
        load_newest_drop_into(
            database, args.drop_root, routes, args.quarantine, _build_load_options(args)
        )
    )


def backfill(spark: SparkSession, args: Args) -> bool:
    """Load every drop that isn't loaded yet, oldest first."""
    routes = read_routes(read_categories(spark, args.categories))
    warehouse = Warehouse(spark, args.warehouse)
    return _none_failed(load_missed_drops(args.drop_root, routes, warehouse))


def nightly(spark: SparkSession, args: Args) -> bool:
    """Both nightly jobs in one run: publish today's drop, then load it."""
    publisher = Publisher(spark, args.source, args.encoding)
    categories = read_categories(spark, args.categories)
    catalog = publisher.catalog()
    lists = publisher.lists(category_entries(categories, catalog))
    published, loaded = run_nightly(
        categories, catalog, lists, args.drop_root, Warehouse(spark, args.warehouse)
    )
    return _none_failed([*published, *loaded])


def load_csv(spark: SparkSession, args: Args) -> bool:
    """Load CSV files of any layout into typed tables named after them."""
    warehouse = Warehouse(spark, args.warehouse)
    options = args.encoding, args.keep_leading_zeros, args.infer_types
    load = from_files.load_csv_files(args.paths, warehouse, args.mode, *options)
    load.files.show(truncate=False)
    return load.files.filter("status != 'loaded'").isEmpty()


def push(spark: SparkSession, args: Args) -> bool:
    """Load warehouse tables into a relational database."""
    database = _build_database(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    tables = args.tables or [
        table for table in warehouse.tables if "object_key" in warehouse.layout(table)
    ]
    print(
        json.dumps(
            {
                table: database.load(warehouse.read(table), table, args.mode)
                for table in tables
            }
        )
    )
    return True


def compact(spark: SparkSession, args: Args) -> bool:
    """Remove duplicate rows from the entity tables."""
    print(json.dumps(compact_tables(Warehouse(spark, args.warehouse), args.tables)))
    return True


def export(spark: SparkSession, args: Args) -> bool:
    """Export entity tables as unified CSV."""
    export_tables(_read_entities(spark, args), args.output, args.single_file)
    return True


def report(spark: SparkSession, args: Args) -> bool:
    """Show a report on the entity tables."""
    return _write_output(REPORTS[args.name](_read_entities(spark, args), args), args)


def screen(spark: SparkSession, args: Args) -> bool:
    """Screen a Parquet table of requests against the entity tables."""
    requests = spark.read.schema(SCHEMAS["screening_requests"]).parquet(args.source)
    hits = SCREENING_METHODS[args.match](requests, _read_entities(spark, args))
    if args.match == "ranked":
        hits, members = hits
        if args.output:
            write_table(members, f"{args.output}.members")
    return _write_output(hits, args)


def adopt(spark: SparkSession, args: Args) -> bool:
    """Take over loaded Parquet tables, stacked with a table_name column, without copying them."""
    Warehouse(spark, args.warehouse).adopt(args.source)
    return True


def stream(spark: SparkSession, args: Args) -> bool:
    """Run a streaming job on the files that land in a folder."""
    feed = Feed(args.source, args.checkpoint, args.format, interval=args.interval)
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "drops" and not args.categories:
        raise ValueError("the drops job needs --categories")
    jobs = {
        "drops": lambda: watch_drop_root(
            feed, read_routes(read_categories(spark, args.categories)), warehouse
        ),
        "statements": lambda: consolidate_statements(feed, warehouse),
        "daily-counts": lambda: count_statements(feed, warehouse),
        "entity-lines": lambda: ingest_entity_lines(feed, warehouse),
        "alerts": lambda: raise_alerts(feed, _read_entities(spark, args), warehouse),
    }
    jobs[args.job]().awaitTermination()
    return True


def query(spark: SparkSession, args: Args) -> bool:
    """Run a ready-made query on a folder of Parquet tables."""
    return _write_output(queries.get_queries()[args.name](spark, args.source), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchlist", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default as the Spark installation says"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--source": {"required": True, "help": "the input folder"},
        "--output": {
            "required": True,
            "help": "where to write; an earlier output is replaced",
        },
        "--warehouse": {"required": True, "help": "the folder of the loaded tables"},
        "--drop-root": {"required": True, "help": "the folder of the dated drops"},
        "--categories": {
            "required": True,
            "help": "the JSON file of category settings",
        },
        "--tables": {"nargs": "+", "help": "by default all that suit the command"},
        "--encoding": {
            "default": "utf-8",
            "choices": ("utf-8", "latin-1", "iso-8859-1", "cp1252", "windows-1252"),
        },
        "--infer-types": {
            "action": argparse.BooleanOptionalAction,
            "help": "give new columns voted types, not text",
        },
        "--max-errors": {
            "type": int,
            "default": MAX_ERRORS,
            "help": "refuse a file with more bad rows",
        },
        "--database": {
            "required": True,
            "help": "a JSON file with url, or host, port and database; user; password",
        },
        "--batch-size": {"type": int, "default": DEFAULT_BATCH_SIZE},
        "--single-file": {
            "action": "store_true",
            "help": "write one file instead of parts; for small outputs",
        },
    }
    result = {"help": "write all rows here as Parquet, instead of showing the first"}

    def command(run: Callable, *options: str) -> Callable:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for option in options:
            sub.add_argument(option, **shared[option])
        return sub.add_argument

    add = command(extract, "--source", "--output", "--encoding", "--single-file")
    add("--mode", required=True, choices=from_files.EXTRACT_MODES)
    add("--datasets", help="dataset names with commas between, for mode specific")
    add("--max-datasets", type=int)
    command(unpack, "--source", "--output")
    command(unify, "--source", "--output", "--single-file")
    add = command(publish, "--source", "--categories", "--drop-root", "--encoding")
    add("--run-date", type=date.fromisoformat, help="by default today")
    add("--only", nargs="+", help="categories, or single datasets, to publish")
    add = command(
        load_drop,
        "--drop-root",
        "--categories",
        "--warehouse",
        "--max-errors",
        "--infer-types",
    )
    add("--mode", default="incremental", choices=(*LOAD_MODES, "upsert"))
    add(
        "--dense-keys", action="store_true", help="number each file's rows without gaps"
    )
    into_database = ("--database", "--batch-size")
    add = command(
        load_database,
        "--drop-root",
        "--categories",
        *into_database,
        "--max-errors",
        "--infer-types",
    )
    add("--mode", default="incremental", choices=("incremental", "append"))
    add(
        "--quarantine",
        required=True,
        help="where to write the rejected rows, as Parquet",
    )
    command(backfill, "--drop-root", "--categories", "--warehouse")
    command(
        nightly, "--source", "--categories", "--drop-root", "--warehouse", "--encoding"
    )
    add = command(load_csv, "--warehouse", "--encoding", "--infer-types")
    add("paths", nargs="+")
    add("--mode", default="append", choices=LOAD_MODES)
    add(
        "--keep-leading-zeros",
        action="store_true",
        help="keep columns with values like 007 as text",
    )
    add = command(push, "--warehouse", "--tables", *into_database)
    add("--mode", default="replace", choices=LOAD_MODES)
    command(compact, "--warehouse", "--tables")
    command(export, "--warehouse", "--tables", "--output", "--single-file")
    add = command(report, "--warehouse", "--tables")
    add("name", choices=REPORTS)
    add("--pattern", default="%", help="for search; %% stands for any text")
    add("--days", type=int, default=7, help="for recent")
    add("--output", **result)
    add = command(screen, "--source", "--warehouse", "--tables")
    add("match", choices=SCREENING_METHODS)
    add("--output", **result)
    command(adopt, "--source", "--warehouse")
    add = command(stream, "--source", "--warehouse", "--tables")
    add(
        "job", choices=("drops", "statements", "daily-counts", "entity-lines", "alerts")
    )
    add("--checkpoint", required=True)
    add("--categories", help="the JSON file of category settings, for drops")
    add(
        "--format",
        default="parquet",
        choices=("parquet", "json", "orc"),
        help="of the landing files; drops are CSV",
    )
    add(
        "--interval",
        help="keep running, and look for files this often, such as '1 minute'",
    )
    add = command(query, "--source")
    add(
        "name",
        choices=sorted(queries.get_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add("--output", **result)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return 0 if args.run(start_session(args.master), args) else 1
    except (ValueError, OSError) as error:
        log.error("%s", error)
        return 1


def _build_load_options(args: Args) -> LoadOptions:
    return LoadOptions(
        args.mode, max_errors=args.max_errors, infer_types=bool(args.infer_types)
    )


def _build_database(spark: SparkSession, args: Args) -> Database:
    return Database.from_settings(
        spark, json.loads(Path(args.database).read_text()), args.batch_size
    )


def _read_entities(spark: SparkSession, args: Args) -> DataFrame:
    return Warehouse(spark, args.warehouse).stacked(
        args.tables, with_system_columns(STANDARD_SCHEMA)
    )


def _write_output(rows: DataFrame, args: Args) -> bool:
    if args.output:
        write_table(rows, args.output)
    else:
        rows.show(truncate=40)
    return True


def _none_failed(files: list) -> bool:
    for file in files:
        print(json.dumps(asdict(file)))
    return all(file.status != "failed" for file in files)
