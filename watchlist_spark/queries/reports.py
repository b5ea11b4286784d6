"""Reports on the loaded tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators import reports
from watchlist_spark.operators.duplicates import repeated_ids
from watchlist_spark.queries.inputs import RUN_TIME
from watchlist_spark.sources.tables import read_table

TODAY = RUN_TIME.date()


def report_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per table for load validation."""
    return reports.table_counts(_read_loaded_entities(spark, data_dir))


def report_by_entity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by table and entity type, including null types."""
    counts = reports.count_by(
        _read_loaded_entities(spark, data_dir), "entity_type", keep_nulls=True
    )
    return counts.select("table_name", "count_rank", "entity_type", "row_count")


def report_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by table and country, without splitting multi-value fields."""
    return reports.count_by(_read_loaded_entities(spark, data_dir), "country")


def report_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by table and sanctions program, without splitting multi-value fields."""
    return reports.count_by(_read_loaded_entities(spark, data_dir), "sanction_program")


def report_recent_additions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the rows added in the last seven days, ranked newest first."""
    return reports.recent_additions(_read_loaded_entities(spark, data_dir), today)


def report_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each table."""
    return reports.first_rows(_read_loaded_entities(spark, data_dir))


def search_name_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "%company%"
) -> DataFrame:
    """Return the first ten names matching a pattern and the total match count for each table."""
    return reports.search_names(_read_loaded_entities(spark, data_dir), pattern)


def report_country_program_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed entities by country and sanctions program after exploding both fields."""
    return reports.country_program_exposure(_read_loaded_entities(spark, data_dir))


def report_cross_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities in multiple category tables, such as office holders who are also sanctioned."""
    return reports.find_cross_listed(_read_loaded_entities(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entity IDs within each table and report whether their rows differ."""
    return repeated_ids(_read_loaded_entities(spark, data_dir))


def _read_loaded_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_entities")
