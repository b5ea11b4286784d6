"""Data quality checks and version comparisons for files in the drop area."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators import drops, editions
from watchlist_spark.sources.tables import read_table
from watchlist_spark.storage import scratch_path, write_table


def drop_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drop file, its target table, and whether the nightly job will load it."""
    return drops.route_files(*_read_drops_and_categories(spark, data_dir))


def drop_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added to and removed from each nightly file since its previous version."""
    return drops.detect_schema_drift(*_read_drops_and_categories(spark, data_dir))


def drop_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each column of each drop file."""
    return drops.profile_columns(read_table(spark, data_dir, "drop_rows"))


def drop_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred column types of each drop file, with value counts per candidate type."""
    return drops.infer_column_types(read_table(spark, data_dir, "drop_rows"))


def drop_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with malformed or out-of-range numbers and return the invalid cells."""
    invalid_rows = drops.find_invalid_rows(read_table(spark, data_dir, "drop_rows"))
    return drops.find_invalid_cells(
        write_table(invalid_rows, scratch_path(spark, "quarantine"))
    )


def drop_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities added, removed or changed between the two latest versions of each file."""
    return editions.diff_latest_versions(*_read_drops_and_categories(spark, data_dir))


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit history of each entity per list, with a validity interval per version (SCD Type 2)."""
    return write_table(
        editions.history(*_read_drops_and_categories(spark, data_dir)),
        scratch_path(spark, "history"),
    )


def delisted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded rows whose entity has been delisted. Insert-only loads never remove these rows."""
    return editions.delisted(
        read_table(spark, data_dir, "loaded_entities"),
        *_read_drops_and_categories(spark, data_dir)
    )


def reconcile_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table against its source list to show whether an upsert or full refresh is needed."""
    entities = read_table(spark, data_dir, "loaded_entities")
    return editions.reconcile_tables(
        entities, *_read_drops_and_categories(spark, data_dir)
    )


def _read_drops_and_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "drop_rows"), read_table(
        spark, data_dir, "list_categories"
    )
