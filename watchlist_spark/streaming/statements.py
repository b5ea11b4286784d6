"""Streaming jobs for statements. No watermark is set, as statements may arrive out of order and arbitrarily late."""

from pyspark.sql.streaming import StreamingQuery

from watchlist_spark.operators.statement_reports import daily_counts
from watchlist_spark.plans.refresh import ConsolidatedTable
from watchlist_spark.session import session_settings
from watchlist_spark.sinks.keyed_table import KeyedTable
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.streaming.feed import Feed

# A few partitions suffice: state is one row per dataset and day, and counts are partially aggregated before the shuffle.
DAILY_STATE_PARTITIONS = 4


def consolidate_statements(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Incrementally update the warehouse's ``ConsolidatedTable``, upserting the entities affected by each micro-batch."""
    return feed.start(
        feed.read(warehouse.spark, "entity_statements"),
        warehouse,
        ConsolidatedTable(warehouse).merge,
    )


def count_statements(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Upsert daily counts into ``daily_count_table``; late-arriving statements update the counts for their event date."""
    counts_df = daily_counts(feed.read(warehouse.spark, "entity_statements"))
    with session_settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": DAILY_STATE_PARTITIONS}
    ):
        return feed.start(
            counts_df, warehouse, daily_count_table(warehouse).upsert, mode="update"
        )


def daily_count_table(warehouse: Warehouse) -> KeyedTable:
    key_columns = {"dataset": "string", "seen_date": "date"}
    count_columns = dict.fromkeys(
        ("statement_count", "name_count", "no_id_count", "blank_count"), "bigint"
    )
    return KeyedTable(
        warehouse, "daily_statement_counts", key_columns, key_columns | count_columns
    )
