"""End-to-end extract and load workflows. The two stages exchange data only through intermediate files."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from watchlist_spark.functions import naming
from watchlist_spark.functions.sql import literal
from watchlist_spark.model import with_system_columns
from watchlist_spark.operators.conversion import cast_to_schema
from watchlist_spark.operators.frames import evaluate_constant
from watchlist_spark.operators.records import RawLists
from watchlist_spark.plans.drop_files import FileLoad, LoadOptions, read_routes
from watchlist_spark.plans.extract import ExtractionResult
from watchlist_spark.plans.load_drops import load_parsed_drops
from watchlist_spark.plans.publish import CategoryFile, publish_drop
from watchlist_spark.sinks.warehouse import (
    TableChange,
    Warehouse,
    audit_columns,
    utc_now,
)
from watchlist_spark.sources.csv_files import column_names, read_csv
from watchlist_spark.sources.drop_area import read_published


def load_extraction(
    extraction: ExtractionResult, warehouse: Warehouse, run_time: datetime | None = None
) -> str:
    """Load a unified file as strings, creating or replacing the table named after it. Return the table name."""
    if extraction.path is None:
        raise ValueError(
            "the extraction found no entities, so there is no file to load"
        )
    spark = warehouse.spark
    table_name = evaluate_constant(spark, naming.table_name(literal(extraction.path)))
    schema = dict.fromkeys(column_names(spark, extraction.columns), "string")
    staging = warehouse.staging()
    staging.write(
        cast_to_schema(
            read_csv(spark, extraction.path, extraction.columns).toDF(*schema),
            schema,
            f"monotonically_increasing_id() + {warehouse.last_key + 1}L AS object_key",
            *audit_columns(run_time or utc_now()),
            *(
                f"{literal(table_name)} AS _table",
                "0 AS _part",
                "'inserted' AS _outcome",
            ),
        )
    )
    inserted_segments = staging.finish().segments(0, "inserted")
    warehouse.commit(
        [
            TableChange(
                table_name, with_system_columns(schema), inserted_segments, replace=True
            )
        ]
    )
    return table_name


def run_nightly(
    categories: DataFrame,
    catalog: DataFrame,
    raw_lists: RawLists,
    drop_root: str,
    warehouse: Warehouse,
    options: LoadOptions | None = None,
) -> tuple[list[CategoryFile], list[FileLoad]]:
    """Publish the nightly drop, then load new entities from only those files into the category tables.

    A publisher's free-text field may have the same name as a typed column. To avoid losing the entity,
    a value that fails the cast is loaded as null. The invalid value is counted and quarantined.
    """
    options = replace(options or LoadOptions(once=True), keep_unfit=True)
    published = publish_drop(
        categories,
        catalog,
        raw_lists,
        drop_root,
        options.run_time.date(),
        with_origin=True,
    )
    headers_by_file = {
        tuple(file.file_path.split("/")): file.header
        for file in published
        if file.file_path
    }
    if not headers_by_file:
        return published, []
    drops = read_published(warehouse.spark, drop_root, headers_by_file)
    return published, load_parsed_drops(
        drops, read_routes(categories), warehouse, options
    )
