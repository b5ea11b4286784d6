"""Generate alerts from a stream of screening requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.operators.screening import alerts, count_hits_per_table
from watchlist_spark.sinks.keyed_table import KeyedTable
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.storage import checkpoint
from watchlist_spark.streaming.feed import Feed

KEYS = ["request_id", "table_name"]


def raise_alerts(feed: Feed, tables: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Write one alert to ``alert_table`` for each matching (request, table) pair.

    Watchlist names are indexed once at startup. Redelivered requests are deduplicated against
    the stored alerts, so there is no watermark that could drop late data.
    """
    table = alert_table(warehouse)
    hit_counts = broadcast_if_small(count_hits_per_table(tables))

    def process_batch(requests: DataFrame, receipts: dict) -> None:
        new_alerts = alerts(requests, hit_counts)
        if not table.is_empty:
            new_alerts = checkpoint(new_alerts)
            new_alerts = new_alerts.join(table.read(only=new_alerts), KEYS, "left_anti")
        table.upsert(new_alerts, receipts)

    return feed.start(
        feed.read(warehouse.spark, "screening_requests"), warehouse, process_batch
    )


def alert_table(warehouse: Warehouse) -> KeyedTable:
    schema = {
        "request_id": "bigint",
        "table_name": "string",
        "requested_at": "timestamp_ntz",
        "hit_count": "bigint",
        "first_object_key": "bigint",
    }
    # A redelivered request keeps its timestamp, so a batch only needs to read the partitions for its request dates.
    return KeyedTable(
        warehouse,
        "screening_alerts",
        KEYS,
        schema,
        "coalesce(unix_date(date(requested_at)), 0)",
    )
