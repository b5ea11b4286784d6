"""Queries that load the nightly drops into the category tables."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.functions.sql import to_columns
from watchlist_spark.model import (
    CATEGORY_SCHEMA,
    FILE_DROP_SCHEMA,
    MAX_ERRORS,
    TableSchema,
    with_system_columns,
)
from watchlist_spark.operators.drops import get_latest_drop
from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.operators.reports import id_counts
from watchlist_spark.plans.drop_files import LoadOptions, Routes, read_routes
from watchlist_spark.plans.load_drops import commit_files, load_files, stage_files
from watchlist_spark.plans.upsert_drop import upsert_drop
from watchlist_spark.queries.inputs import (
    RUN_TIME,
    require_success,
    create_empty_warehouse,
    create_loaded_warehouse,
    reports_to_df,
)
from watchlist_spark.session import run_concurrently
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.sources.tables import read_table

_COUNTS_SCHEMA = "inserted_count bigint, skipped_count bigint, error_count bigint"


def load_latest_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new rows from the latest drop, rejecting files over the error threshold. Return a per-file report."""
    options = LoadOptions(
        run_time=RUN_TIME, max_errors=MAX_ERRORS, new_table=CATEGORY_SCHEMA, once=True
    )
    reports = load_files(*_prepare_load_inputs(spark, data_dir), options)
    file_info_schema = "file_name string, folder string, table_name string, status string, table_created boolean"
    return reports_to_df(
        spark, reports, file_info_schema, "row_count bigint", _COUNTS_SCHEMA
    )


def load_full_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each table with the typed rows of its latest file and return the loaded rows."""
    drop_rows, routes = run_concurrently(
        spark,
        lambda: _read_latest_drop(spark, data_dir),
        lambda: _read_category_routes(spark, data_dir),
    )
    warehouse = create_empty_warehouse(spark)
    require_success(
        load_files(
            drop_rows,
            routes,
            warehouse,
            LoadOptions("replace", RUN_TIME, new_table=FILE_DROP_SCHEMA),
        )
    )
    return _read_rows_after_key(0, warehouse, FILE_DROP_SCHEMA)


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert rows with new IDs from the latest drop and return them as stored."""
    drop_rows, routes, warehouse = _prepare_load_inputs(spark, data_dir)
    last_key = warehouse.last_key
    require_success(
        load_files(
            drop_rows,
            routes,
            warehouse,
            LoadOptions("incremental", RUN_TIME, new_table=CATEGORY_SCHEMA),
        )
    )
    return _read_rows_after_key(last_key, warehouse, CATEGORY_SCHEMA)


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest drop without deduplication and return row and ID counts for each table."""
    drop_rows, routes, warehouse = _prepare_load_inputs(spark, data_dir)
    counts_before = {table: warehouse.row_count(table) for table in warehouse.tables}
    options = LoadOptions("append", RUN_TIME, new_table=CATEGORY_SCHEMA)
    reports = require_success(load_files(drop_rows, routes, warehouse, options))

    def compute_totals(table: str) -> tuple:
        file_reports = [report for report in reports if report.table_name == table]
        return (
            table,
            counts_before.get(table, 0),
            sum(r.inserted_count for r in file_reports),
            sum(r.error_count for r in file_reports),
        )

    schema = "table_name string, rows_before bigint, inserted_count bigint, error_count bigint"
    counts_after = id_counts(
        warehouse.stacked(columns={"entity_id": "string"})
    ).withColumnRenamed("row_count", "rows_after")
    return (
        create_local_df(spark, map(compute_totals, warehouse.tables), schema)
        .join(counts_after, "table_name", "left")
        .fillna(0)
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a load after its first commit, restart it, and return per-table counts."""
    drop_rows, routes, warehouse = _prepare_load_inputs(spark, data_dir)
    last_key = warehouse.last_key
    options = LoadOptions(run_time=RUN_TIME, new_table=CATEGORY_SCHEMA, once=True)
    commit_files(warehouse, stage_files(drop_rows, routes, warehouse, options)[:1])

    reopened_warehouse = Warehouse(spark, warehouse.root)
    require_success(load_files(drop_rows, routes, reopened_warehouse, options))
    loaded_rows = reopened_warehouse.stacked(
        columns={"object_key": "bigint", "entity_id": "string"}
    )
    return loaded_rows.groupBy("table_name").agg(
        *to_columns(
            "count(*) AS row_count",
            f"count_if(object_key > {last_key}) AS new_rows",
            "count(DISTINCT entity_id) AS distinct_ids",
            "count_if(entity_id IS NULL) AS null_id_rows",
            "count(DISTINCT object_key) AS distinct_keys",
        )
    )


def backfill_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed nightly runs by loading every dated drop, oldest first. Return a per-file report."""
    routes, warehouse = run_concurrently(
        spark,
        lambda: _read_category_routes(spark, data_dir),
        lambda: create_loaded_warehouse(spark, data_dir),
    )
    options = LoadOptions(run_time=RUN_TIME, new_table=CATEGORY_SCHEMA, once=True)
    reports = require_success(
        load_files(read_table(spark, data_dir, "drop_rows"), routes, warehouse, options)
    )
    file_info_schema = "folder string, file_name string, table_name string"
    return reports_to_df(
        spark, reports, file_info_schema, _COUNTS_SCHEMA, "table_rows bigint"
    )


def upsert_latest_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest drop into the tables and return every row, marked as kept, updated or inserted."""
    drop_rows, routes, warehouse = _prepare_load_inputs(spark, data_dir)
    upsert_drop(drop_rows, routes, warehouse, RUN_TIME)
    schema = with_system_columns(CATEGORY_SCHEMA)
    return warehouse.stacked(
        columns=schema | {"_change": "string", "_row": "bigint"}
    ).selectExpr(
        "coalesce(_change, 'kept') AS outcome",
        "IF(_change = 'inserted', _row, object_key) AS ref_no",
        "table_name",
        *schema,
    )


def _prepare_load_inputs(spark: SparkSession, data_dir: str) -> list:
    """Return the latest drop's rows, the routes, and a warehouse seeded with the loaded tables."""
    return run_concurrently(
        spark,
        lambda: _read_latest_drop(spark, data_dir),
        lambda: _read_category_routes(spark, data_dir),
        lambda: create_loaded_warehouse(spark, data_dir),
    )


def _read_latest_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_drop(read_table(spark, data_dir, "drop_rows"))


def _read_category_routes(spark: SparkSession, data_dir: str) -> Routes:
    return read_routes(read_table(spark, data_dir, "list_categories"))


def _read_rows_after_key(
    last_key: int, warehouse: Warehouse, data_schema: TableSchema
) -> DataFrame:
    schema = with_system_columns(data_schema)
    new_rows = warehouse.stacked(columns=schema | {"_row": "bigint"}).filter(
        f"object_key > {last_key}"
    )
    return new_rows.selectExpr("_row AS row_no", "table_name", *schema)
