"""Queries that compact the loaded tables and export them to files, a lookup store and a database."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchlist_spark.model import CATEGORY_SCHEMA, MAX_ERRORS
from watchlist_spark.operators.drops import get_latest_drop
from watchlist_spark.operators.frames import union_all
from watchlist_spark.plans.drop_files import LoadOptions, read_routes
from watchlist_spark.plans.load_database import load_files_into
from watchlist_spark.plans.maintenance import compact_tables, export_tables
from watchlist_spark.queries.inputs import (
    RUN_TIME,
    require_success,
    create_loaded_warehouse,
)
from watchlist_spark.session import run_concurrently
from watchlist_spark.sinks.database import DEFAULT_BATCH_SIZE, Database
from watchlist_spark.sinks.lookup_store import (
    INDEXED_COLUMNS,
    look_up,
    write_lookup_store,
)
from watchlist_spark.sources.tables import read_table
from watchlist_spark.storage import checkpoint, scratch_path

JDBC_URL_KEY = "spark.watchlist.jdbcUrl"


def compact_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the tables, returning each retained row with its count of removed duplicates."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    compact_tables(warehouse)
    output_schema = {
        "entity_id": "string",
        "name": "string",
        "created_at": "timestamp_ntz",
    }
    entities = warehouse.stacked(
        columns={"object_key": "bigint", "_removed": "bigint"} | output_schema
    )
    return entities.selectExpr(
        "object_key", "table_name", *output_schema, "_removed AS removed_count"
    )


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each table as unified CSV and return the exported rows."""
    return export_tables(
        read_table(spark, data_dir, "loaded_entities"), scratch_path(spark, "export")
    )


def lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup store, and look up the most recently loaded value of each indexed column."""
    entities = read_table(spark, data_dir, "loaded_entities")
    store_path = scratch_path(spark, "lookup")
    latest_values = entities.selectExpr(
        *(
            f"max_by({c}, IF({c} IS NULL, NULL, object_key)) AS {c}"
            for c in INDEXED_COLUMNS
        )
    )
    _, lookup_values = run_concurrently(
        spark, lambda: write_lookup_store(entities, store_path), latest_values.first
    )
    matches = look_up(
        spark,
        store_path,
        **{
            column: value
            for column, value in lookup_values.asDict().items()
            if value is not None
        },
    )
    return matches.select(
        "lookup_column", "object_key", "lookup_value", "table_name", "entity_id", "name"
    )


def load_database_batches(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Write each table to a relational database in batches, and return the rows read back.

    Connects to the JDBC URL configured in ``spark.watchlist.jdbcUrl``. If it is unset, a local
    session falls back to an embedded database.
    """
    database = _get_database(spark, batch_size)
    entities = read_table(spark, data_dir, "loaded_entities")
    return _read_database_tables(database, database.load_tables(entities), entities)


def load_database_incremental(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Seed a database with the loaded tables, insert the latest drop's rows with new IDs, and return all rows.

    See ``load_database_batches`` for how the database is configured.
    """
    database = _get_database(spark, batch_size)
    entities = read_table(spark, data_dir, "loaded_entities")
    existing_tables, drop_rows, routes = run_concurrently(
        spark,
        lambda: database.load_tables(entities),
        lambda: get_latest_drop(read_table(spark, data_dir, "drop_rows")),
        lambda: read_routes(read_table(spark, data_dir, "list_categories")),
    )
    options = LoadOptions("incremental", RUN_TIME, MAX_ERRORS, CATEGORY_SCHEMA)
    reports = load_files_into(
        database, drop_rows, routes, scratch_path(spark, "quarantine"), options
    )
    require_success([report for report in reports if report.error_count <= MAX_ERRORS])
    return _read_database_tables(
        database,
        {
            *existing_tables,
            *(report.table_name for report in reports if not report.error),
        },
        entities,
    )


def _get_database(spark: SparkSession, batch_size: int) -> Database:
    if url := spark.conf.get(JDBC_URL_KEY, None):
        return Database(spark, url, batch_size=batch_size)
    return Database.embedded(spark, scratch_path(spark, "database"), batch_size)


def _read_database_tables(
    database: Database, table_names: Iterable[str], schema_template: DataFrame
) -> DataFrame:
    table_dfs = (
        database.read(name).withColumn("table_name", lit(name))
        for name in sorted(table_names)
    )
    # Materialize the rows now, because a later load may modify these tables.
    return checkpoint(union_all([schema_template.filter("false"), *table_dfs]))
