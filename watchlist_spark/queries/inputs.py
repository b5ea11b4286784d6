"""Shared helpers for the predefined queries: run timestamp, input readers and scratch warehouse setup."""

from collections.abc import Iterable
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.operators.records import RawLists
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.sources.tables import read_table, table_path
from watchlist_spark.storage import scratch_path

# Use a fixed run timestamp so that results are reproducible.
RUN_TIME = datetime(2025, 6, 30, 12)


def read_raw_lists(spark: SparkSession, data_dir: str) -> RawLists:
    return RawLists(
        read_table(spark, data_dir, "list_records"),
        read_table(spark, data_dir, "entity_lines"),
    )


def read_categories_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "list_categories"), read_table(
        spark, data_dir, "dataset_catalog"
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the loaded tables, which are read in place."""
    warehouse = create_empty_warehouse(spark)
    warehouse.adopt(table_path(data_dir, "loaded_entities"))
    return warehouse


def require_success(reports: list) -> list:
    """Raise if any report has an error, so that a query cannot silently return partial results."""
    if failed_reports := [report for report in reports if report.error]:
        raise RuntimeError(f"the run is incomplete: {failed_reports}")
    return reports


def reports_to_df(
    spark: SparkSession, reports: Iterable, *column_defs: str
) -> DataFrame:
    """Convert a job's per-file reports to a DataFrame, selecting fields by their DDL column definitions."""
    return create_local_df(spark, map(asdict, reports), ", ".join(column_defs))
