"""Read the Parquet tables in a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.functions.sql import to_ddl
from watchlist_spark.model import CATEGORY_SCHEMA, FILE_DROP_SCHEMA, with_system_columns

CATALOG_ENTRY = (
    "name string, title string, type string, entity_count bigint, target_count bigint, updated_at string, "
    "tags array<string>, resources array<struct<name: string, url: string>>"
)

SCHEMAS = {
    "dataset_catalog": f"catalog_pos bigint, {CATALOG_ENTRY}",
    "list_categories": "category string, datasets array<string>, file_name string, table_name string",
    "entity_statements": (
        "line_no bigint, entity_id string, schema string, prop string, value string, dataset string, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz"
    ),
    "list_records": "record_no bigint, url string, raw_header string, raw_record string",
    "entity_lines": "record_no bigint, url string, raw_line string",
    "list_archives": "file_id bigint, dataset string, file_name string, content binary",
    "upload_records": "record_no bigint, path string, raw_record string",
    "table_columns": "table_name string, ordinal_position int, column_name string, data_type string",
    "drop_rows": f"row_no bigint, folder string, file_name string, {to_ddl(dict.fromkeys(FILE_DROP_SCHEMA, 'string'))}",
    "loaded_entities": to_ddl(
        with_system_columns({"table_name": "string"} | CATEGORY_SCHEMA)
    ),
    "screening_requests": (
        "request_id bigint, requested_at timestamp_ntz, subject_name string, birth_date string, country string"
    ),
    "match_reviews": (
        "review_id bigint, raised_at timestamp_ntz, subject_name string, birth_date string, country string, "
        "object_key bigint, is_match boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from ``<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
