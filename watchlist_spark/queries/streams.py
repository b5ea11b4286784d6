"""Streaming jobs, each run to completion by replaying a stored table."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.model import TYPED_SCHEMA
from watchlist_spark.plans.drop_files import read_routes
from watchlist_spark.plans.refresh import ConsolidatedTable
from watchlist_spark.queries.inputs import (
    RUN_TIME,
    create_empty_warehouse,
    create_loaded_warehouse,
)
from watchlist_spark.queries.statements import WATCHED_COLUMNS
from watchlist_spark.sources.tables import read_table, table_path
from watchlist_spark.streaming.alerts import alert_table, raise_alerts
from watchlist_spark.streaming.drops import ingest_drop_rows
from watchlist_spark.streaming.entity_lines import (
    ingest_entity_lines,
    latest_entity_table,
)
from watchlist_spark.streaming.replay import replay, replay_in_order
from watchlist_spark.streaming.statements import (
    consolidate_statements,
    count_statements,
    daily_count_table,
)


def stream_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest drops in arrival order, inserting each new entity once, and return the inserted rows."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    routes = read_routes(read_table(spark, data_dir, "list_categories"))
    last_key = warehouse.last_key
    drop_rows = read_table(spark, data_dir, "drop_rows")
    replay_in_order(
        drop_rows,
        "row_no",
        lambda stream: ingest_drop_rows(stream, routes, warehouse, RUN_TIME),
    )

    output_schema = (
        dict.fromkeys(
            ("entity_id", "name", "entity_type", "country", "dataset"), "string"
        )
        | TYPED_SCHEMA
    )
    entities = warehouse.stacked(
        columns={"object_key": "bigint", "_source": "string", "_row": "bigint"}
        | output_schema
    )
    return entities.filter(f"object_key > {last_key}").selectExpr(
        "_row AS row_no",
        "substring_index(_source, '/', 1) AS folder",
        "table_name",
        *output_schema,
    )


def stream_statement_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consolidated table from statements that may arrive out of order."""
    warehouse = create_empty_warehouse(spark)
    replay(
        spark,
        table_path(data_dir, "entity_statements"),
        lambda stream: consolidate_statements(stream, warehouse),
    )
    entities = ConsolidatedTable(warehouse).entities()
    return entities.select(
        "entity_id", "name", "entity_type", *WATCHED_COLUMNS, "statement_count"
    )


def stream_daily_statement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements and invalid rows by dataset and day, updating the counts as late data arrives."""
    warehouse = create_empty_warehouse(spark)
    replay(
        spark,
        table_path(data_dir, "entity_statements"),
        lambda stream: count_statements(stream, warehouse),
    )
    return daily_count_table(warehouse).read()


def stream_entity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each entity in each JSON list."""
    warehouse = create_empty_warehouse(spark)
    replay(
        spark,
        table_path(data_dir, "entity_lines"),
        lambda stream: ingest_entity_lines(stream, warehouse),
    )
    return latest_entity_table(warehouse).read()


def stream_screening_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen incoming requests and return the alerts, each emitted exactly once."""
    warehouse = create_empty_warehouse(spark)
    entities = read_table(spark, data_dir, "loaded_entities")
    replay(
        spark,
        table_path(data_dir, "screening_requests"),
        lambda stream: raise_alerts(stream, entities, warehouse),
    )
    return alert_table(warehouse).read()
