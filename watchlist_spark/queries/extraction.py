"""Queries that extract entities from wide CSV lists, JSON lines and downloaded archives."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.model import CORE_COLUMNS
from watchlist_spark.operators import archives, entities, records
from watchlist_spark.operators.catalog import category_entries, select_datasets
from watchlist_spark.plans import extract
from watchlist_spark.plans.publish import publish_drop
from watchlist_spark.queries.inputs import (
    RUN_TIME,
    read_categories_and_catalog,
    read_raw_lists,
    reports_to_df,
)
from watchlist_spark.sources.tables import read_table
from watchlist_spark.storage import scratch_path, write_table

NAMED_DATASETS = "xa_asset_freezes, xd_port_bans, office_holders, xh_mayors, xj_grant_bans, xm_wanted, no_such_list"


def extract_all_datasets(
    spark: SparkSession, data_dir: str, max_datasets: int | None = None
) -> DataFrame:
    """Write the 50 largest source datasets to one unified file and return their entities."""
    catalog = read_table(spark, data_dir, "dataset_catalog")
    return _run_extraction(
        spark, data_dir, select_datasets(catalog, "all", max_datasets=max_datasets)
    )


def extract_specific_datasets(
    spark: SparkSession,
    data_dir: str,
    dataset_names: str = NAMED_DATASETS,
    max_datasets: int | None = 5,
) -> DataFrame:
    """Write up to ``max_datasets`` of the named datasets to one unified file and return their entities."""
    catalog = read_table(spark, data_dir, "dataset_catalog")
    return _run_extraction(
        spark,
        data_dir,
        select_datasets(catalog, "specific", dataset_names, max_datasets),
    )


def publish_category_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV per category to the run date's folder and return a per-file report."""
    raw_lists = read_raw_lists(spark, data_dir)
    drop_root = scratch_path(spark, "drops")
    reports = publish_drop(
        *read_categories_and_catalog(spark, data_dir),
        raw_lists,
        drop_root,
        RUN_TIME.date(),
    )
    summary_schema = (
        "dataset_count bigint, entity_count bigint, field_names array<string>"
    )
    return reports_to_df(
        spark,
        reports,
        "category string, status string, file_path string",
        summary_schema,
    )


def standardise_list_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field, with standardised field names, for each CSV record that has a name."""
    return records.explode_fields(
        records.parse_csv(read_table(spark, data_dir, "list_records"))
    )


def flatten_entity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field for each JSON record that has a name. Malformed lines are quarantined."""
    return extract.flatten_lines(
        read_table(spark, data_dir, "entity_lines"), scratch_path(spark, "quarantine")
    )


def union_canonical_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of entities from CSV lists, JSON lists and statements, with canonical column names."""
    statements = read_table(spark, data_dir, "entity_statements")
    columns = ("alias", "country", "birth_date", "sanction_program")
    canonical_entities = entities.to_canonical_entities(
        read_raw_lists(spark, data_dir), statements, columns
    )
    return write_table(canonical_entities, scratch_path(spark, "entities"))


def extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the input records rejected during extraction and return the reason for each."""
    rejects = entities.rejects(
        read_raw_lists(spark, data_dir),
        read_table(spark, data_dir, "entity_statements"),
    )
    return write_table(rejects, scratch_path(spark, "quarantine")).select(
        "input_table", "record_no", "reason"
    )


def preview_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each list."""
    return entities.preview_records(read_raw_lists(spark, data_dir))


def extraction_dataset_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected resource and extraction metrics for each dataset."""
    return entities.compute_dataset_metrics(
        read_table(spark, data_dir, "dataset_catalog"), read_raw_lists(spark, data_dir)
    )


def extraction_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent entity types in each category."""
    entries = category_entries(*read_categories_and_catalog(spark, data_dir))
    return entities.top_entity_types(
        records.filter_entities(
            entities.parse_entry_records(entries, read_raw_lists(spark, data_dir))
        )
    )


def field_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field across all lists, with its fill rate and column position in a unified file."""
    return entities.rank_fields(read_raw_lists(spark, data_dir))


def header_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list's header-to-field mapping, including collisions where columns map to the same field."""
    return records.build_header_mapping(read_table(spark, data_dir, "list_records"))


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entities from uncompressed, gzip, bzip2 and zip downloads. Unreadable files are recorded separately."""
    return extract.extract_downloads(
        read_table(spark, data_dir, "list_archives"), scratch_path(spark, "unreadable")
    )


def extract_detected_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entities from UTF-8, Latin-1 or Windows-1252 downloads to one UTF-8 file and return them."""
    output_path = f"{scratch_path(spark, 'out')}/entities.csv"
    return extract.unify_downloads(
        read_table(spark, data_dir, "list_archives"), output_path
    )


def inspect_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's compression format, integrity, size, NUL bytes and invalid UTF-8."""
    return archives.inspect_files(read_table(spark, data_dir, "list_archives"))


def guess_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's detected character encoding and losslessly decoded text."""
    return archives.decode_files(read_table(spark, data_dir, "list_archives"))


def _run_extraction(
    spark: SparkSession, data_dir: str, entries: DataFrame
) -> DataFrame:
    output_path = f"{scratch_path(spark, 'out')}/entities.csv"
    selected_columns = [*CORE_COLUMNS, "last_updated"]
    return extract.extract_lists(
        entries, read_raw_lists(spark, data_dir), output_path
    ).entities.selectExpr(
        "catalog_pos",
        "record_no",
        *entities.entity_columns(selected_columns),
        records.other_fields(*selected_columns),
    )
