"""Queries that consolidate and report on entity statements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.functions.sql import timestamp_literal
from watchlist_spark.model import STANDARD_COLUMNS
from watchlist_spark.operators import statement_reports
from watchlist_spark.plans.extract import extract_statements
from watchlist_spark.plans.refresh import ConsolidatedTable, filter_changed_entities
from watchlist_spark.queries.inputs import create_empty_warehouse
from watchlist_spark.sources.tables import read_table
from watchlist_spark.storage import scratch_path

LAST_REFRESH = datetime(2025, 6, 1)
WATCHED_COLUMNS = ("alias", "country", "topics", "sanction_program")


def extract_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statements into one row per named entity, write the unified CSV and read it back."""
    output_path = f"{scratch_path(spark, 'out')}/entities.csv"
    return extract_statements(
        _read_entity_statements(spark, data_dir), output_path
    ).entities.selectExpr(*STANDARD_COLUMNS)


def refresh_consolidated(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REFRESH
) -> DataFrame:
    """Build the consolidated table from older statements, merge in newer ones, and return the changes."""
    statements = _read_entity_statements(spark, data_dir)
    is_new = f"first_seen >= {timestamp_literal(since)}"
    table = ConsolidatedTable(create_empty_warehouse(spark))
    table.merge(statements.filter(f"first_seen IS NULL OR NOT {is_new}"))
    return filter_changed_entities(
        table.merge(statements.filter(is_new)), WATCHED_COLUMNS
    )


def statement_entity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact statement and entity counts."""
    return statement_reports.entity_totals(_read_entity_statements(spark, data_dir))


def statement_property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which properties map to a standard column and how much data is unmapped."""
    return statement_reports.property_coverage(_read_entity_statements(spark, data_dir))


def statement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with conflicting names or types across sources."""
    return statement_reports.find_conflicts(_read_entity_statements(spark, data_dir))


def report_listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly listed entities by dataset and month."""
    return statement_reports.listing_trend(_read_entity_statements(spark, data_dir))


def report_dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure entity overlap between datasets to show which lists add coverage."""
    return statement_reports.dataset_overlap(_read_entity_statements(spark, data_dir))


def approx_dataset_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entity and name counts as a cheap way to size a consolidation run."""
    return statement_reports.estimate_cardinalities(
        _read_entity_statements(spark, data_dir)
    )


def approx_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value length quantiles per property and count the values the text limit would truncate."""
    return statement_reports.value_lengths(_read_entity_statements(spark, data_dir))


def _read_entity_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_statements")
