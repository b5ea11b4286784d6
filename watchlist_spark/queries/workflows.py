"""End-to-end queries that extract to files and then load them."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.functions.sql import to_ddl
from watchlist_spark.model import ORIGIN_COLUMNS, STANDARD_COLUMNS, STANDARD_SCHEMA
from watchlist_spark.operators.catalog import category_entries
from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.operators.reports import count_by_type_and_country
from watchlist_spark.plans.drop_files import LoadOptions
from watchlist_spark.plans.extract import (
    ExtractionResult,
    extract_lists,
    extract_statements,
)
from watchlist_spark.plans.publish import NO_ENTITIES
from watchlist_spark.plans.workflows import load_extraction, run_nightly
from watchlist_spark.queries.inputs import (
    RUN_TIME,
    require_success,
    read_categories_and_catalog,
    create_empty_warehouse,
    create_loaded_warehouse,
    read_raw_lists,
)
from watchlist_spark.sources.tables import read_table
from watchlist_spark.storage import scratch_path


def consolidated_extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the statements into a unified file and load it into a new table."""
    output_path = f"{scratch_path(spark, 'out')}/consolidated_entities.csv"
    extraction = extract_statements(
        read_table(spark, data_dir, "entity_statements"),
        output_path,
        with_first_line=True,
    )
    return _load_and_read_extraction(spark, extraction).selectExpr(
        "bigint(first_line) AS first_line", "object_key", *STANDARD_COLUMNS
    )


def extract_load_report(
    spark: SparkSession, data_dir: str, category: str = "sanctions"
) -> DataFrame:
    """Extract one category, load the file, and count the loaded rows by type and country."""
    categories, catalog = read_categories_and_catalog(spark, data_dir)
    entries = category_entries(
        categories.filter(categories.category == category), catalog
    )
    output_path = f"{scratch_path(spark, 'out')}/{category}_entities.csv"
    return count_by_type_and_country(
        _load_and_read_extraction(
            spark, extract_lists(entries, read_raw_lists(spark, data_dir), output_path)
        )
    )


def nightly_fetch_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and load the category drop files, and return the inserted rows with their lineage."""
    categories, catalog = read_categories_and_catalog(spark, data_dir)
    warehouse = create_loaded_warehouse(spark, data_dir)
    previous_max_key = warehouse.last_key
    drop_root = scratch_path(spark, "drops")
    options = LoadOptions(run_time=RUN_TIME)
    publish_results, load_results = run_nightly(
        categories,
        catalog,
        read_raw_lists(spark, data_dir),
        drop_root,
        warehouse,
        options,
    )
    require_success(
        [
            result
            for result in publish_results + load_results
            if result.error != NO_ENTITIES
        ]
    )

    output_columns = ("name", "entity_id", "entity_type", "country", "dataset")
    read_schema = dict.fromkeys((*output_columns, "_source"), "string") | dict.fromkeys(
        ("object_key", *ORIGIN_COLUMNS), "bigint"
    )
    return (
        warehouse.stacked(columns=read_schema)
        .filter(f"object_key > {previous_max_key}")
        .selectExpr("*", "substring_index(_source, '/', -1) AS file_name")
        .join(categories.select("category", "file_name"), "file_name")
        .selectExpr(
            "category",
            "_catalog_pos AS catalog_pos",
            "_record_no AS record_no",
            "table_name",
            *output_columns,
        )
    )


def _load_and_read_extraction(
    spark: SparkSession, extraction: ExtractionResult
) -> DataFrame:
    if extraction.path is None:
        return create_local_df(
            spark,
            [],
            to_ddl({"first_line": "string", "object_key": "bigint"} | STANDARD_SCHEMA),
        )
    warehouse = create_empty_warehouse(spark)
    return warehouse.read(load_extraction(extraction, warehouse, RUN_TIME))
