"""Ingest a stream of JSON entity lines, keeping the latest version of each entity per list."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchlist_spark.functions.sql import to_columns
from watchlist_spark.operators.records import field_columns, parse_json
from watchlist_spark.sinks.keyed_table import KeyedTable
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.storage import checkpoint
from watchlist_spark.streaming.feed import Feed

KEYS = ("url", "entity_id")
TRACKED_FIELDS = ("name", "entity_type", "country", "topics")


def ingest_entity_lines(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Upsert entities into ``latest_entity_table``. Non-blank lines missing a name or an ID are quarantined.

    The highest record number is kept regardless of arrival order, so late data never overwrites a newer version.
    """
    table = latest_entity_table(warehouse)

    def process_batch(lines: DataFrame, receipts: dict) -> None:
        reject_reason = "CASE WHEN status != 'entity' THEN status WHEN fields['entity_id'] IS NULL THEN 'no_id' END"
        parsed = checkpoint(
            parse_json(lines)
            .selectExpr(
                "url",
                "record_no",
                "raw",
                *field_columns("entity_id", *TRACKED_FIELDS),
                f"{reject_reason} AS _reason",
            )
            .selectExpr("* EXCEPT (raw)", "IF(_reason IS NULL, NULL, raw) AS _raw")
        )
        versions = parsed.filter("_reason IS NULL").selectExpr(
            *KEYS, "record_no", *TRACKED_FIELDS, "1L AS version_count"
        )
        if not table.is_empty:
            versions = versions.union(
                table.read(only=versions.select(*KEYS).distinct())
            )
        rejects = parsed.filter("_reason != 'blank'").selectExpr(
            "url AS _source", "record_no AS _row", "_reason", "_raw"
        )
        table.upsert(_get_latest_versions(versions), receipts, rejects)

    return feed.start(
        feed.read(warehouse.spark, "entity_lines"), warehouse, process_batch
    )


def latest_entity_table(warehouse: Warehouse) -> KeyedTable:
    schema = {
        **dict.fromkeys(KEYS, "string"),
        "record_no": "bigint",
        **dict.fromkeys(TRACKED_FIELDS, "string"),
    }
    return KeyedTable(
        warehouse, "latest_list_entities", KEYS, schema | {"version_count": "bigint"}
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_line_expr = (
        f"max_by(struct(record_no, {', '.join(TRACKED_FIELDS)}), record_no) AS line"
    )
    latest = versions.groupBy(*KEYS).agg(
        *to_columns(latest_line_expr, "sum(version_count) AS version_count")
    )
    return latest.select(*KEYS, "line.*", "version_count")
