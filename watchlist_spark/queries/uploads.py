"""Queries that profile and load CSV uploads with arbitrary schemas."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators import uploads
from watchlist_spark.operators.dialects import sniff_dialects
from watchlist_spark.operators.uploads import Uploads
from watchlist_spark.plans.load_uploads import (
    UploadLoad,
    create_declared_tables,
    load_uploads,
    read_stored_cells,
)
from watchlist_spark.queries.inputs import (
    RUN_TIME,
    require_success,
    create_empty_warehouse,
)
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.sources.tables import read_table


def upload_file_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's delimiter, target table, key column and record counts."""
    return uploads.plan_file_loads(
        _read_upload_records(spark, data_dir),
        read_table(spark, data_dir, "table_columns"),
    )


def upload_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header to a valid, unique column name."""
    return uploads.column_names(_read_upload_records(spark, data_dir))


def upload_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's columns with the schema of its existing target table."""
    return uploads.diff_schemas(
        _read_upload_records(spark, data_dir),
        read_table(spark, data_dir, "table_columns"),
    )


def sniff_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's delimiter, quote character, quote escaping and leading spaces."""
    return sniff_dialects(read_table(spark, data_dir, "upload_records"))


def upload_types_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types by sampling its first rows."""
    return uploads.infer_sample_types(_read_upload_records(spark, data_dir))


def upload_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would fail to load with the types inferred from their file's first rows."""
    files = _read_upload_records(spark, data_dir)
    return uploads.find_type_conflicts(files, uploads.infer_sample_types(files))


def load_uploads_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into new typed tables, and describe each table's columns."""
    return _run_upload_load(data_dir, create_empty_warehouse(spark), "replace").votes


def load_uploads_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploads to existing tables and return the stored values in long format."""
    warehouse = create_empty_warehouse(spark)
    create_declared_tables(read_table(spark, data_dir, "table_columns"), warehouse)
    load_result = _run_upload_load(data_dir, warehouse, "append", create_tables=False)
    return read_stored_cells(warehouse, load_result.tables)


def load_uploads_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load successive file versions, inserting only new keys, and return a per-file report."""
    load_result = _run_upload_load(
        data_dir, create_empty_warehouse(spark), "incremental"
    )
    return load_result.files.filter("status != 'refused'").drop(
        "ignored_columns", "missing_columns", "status"
    )


def evolve_upload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load successive file versions, widening table schemas as needed, and return the column types per file."""
    return _run_upload_load(
        data_dir, create_empty_warehouse(spark), "incremental", infer_types=True
    ).votes


def _run_upload_load(
    data_dir: str, warehouse: Warehouse, mode: str, **options: bool
) -> UploadLoad:
    load_result = load_uploads(
        _read_upload_records(warehouse.spark, data_dir),
        warehouse,
        mode,
        RUN_TIME,
        **options
    )
    require_success(load_result.tables)
    return load_result


def _read_upload_records(spark: SparkSession, data_dir: str) -> Uploads:
    return Uploads(read_table(spark, data_dir, "upload_records"))
