"""Hash-bucketed index of each table's entity ids, which lets small loads avoid a full scan.

An index covers its table's earliest segments. Newer segments are scanned directly until they are indexed.
The warehouse invalidates an index when any segment of its table is replaced.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchlist_spark.functions.sql import case_when
from watchlist_spark.sinks.warehouse import (
    INDEX_PREFIX,
    TableChange,
    Segment,
    Warehouse,
)

# Pruning is effective when a load has fewer ids than buckets. A warehouse's bucket count is fixed on first indexing.
NUM_BUCKETS_KEY = "spark.watchlist.idBuckets"
DEFAULT_BUCKETS = 64

_INDEX_SCHEMA = {"entity_id": "string"}


def get_unindexed_segments(warehouse: Warehouse, table: str) -> list[Segment]:
    indexed_count = (
        warehouse.receipt(f"indexed {table}")
        if warehouse.layout(INDEX_PREFIX + table)
        else 0
    )
    return warehouse.segments(table)[indexed_count:]


def index_ids(warehouse: Warehouse, tables: Sequence[str]) -> None:
    """Index the ids in the tables' unindexed segments, in a single job and commit."""
    part_by_table = {table: part for part, table in enumerate(tables)}
    staging = warehouse.staging()
    ids_df = warehouse.scan(
        {table: get_unindexed_segments(warehouse, table) for table in tables},
        _INDEX_SCHEMA,
    )
    bucketed_df = ids_df.filter("entity_id IS NOT NULL").selectExpr(
        "*",
        f"{case_when('_table', part_by_table)} AS _part",
        f"{_bucket(warehouse)} AS _outcome",
    )
    staging.write(bucketed_df.hint("rebalance", "_part", "_outcome"))
    changes = [TableChange(INDEX_PREFIX + table, _INDEX_SCHEMA) for table in tables]
    for (part, bucket), segment in staging.finish().folders.items():
        changes[part].segments.append(replace(segment, load=bucket))
    receipts = {f"indexed {table}": len(warehouse.segments(table)) for table in tables}
    warehouse.commit(changes, receipts | {"id bucket": _bucket(warehouse)})


def read_candidate_ids(
    warehouse: Warehouse, tables: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return stored ``(table_name, entity_id)`` pairs, a superset of those that match ``keys_df``."""
    candidate_buckets = set(
        keys_df.agg(
            expr(f"collect_set(struct(table_name, {_bucket(warehouse)}))")
        ).first()[0]
    )

    def get_candidate_segments(table: str) -> list[Segment]:
        index_segments = [
            segment
            for segment in warehouse.segments(INDEX_PREFIX + table)
            if (table, segment.load) in candidate_buckets
        ]
        return index_segments + get_unindexed_segments(warehouse, table)

    return warehouse.scan(
        {table: get_candidate_segments(table) for table in tables}, _INDEX_SCHEMA
    ).toDF("table_name", "entity_id")


def _bucket(warehouse: Warehouse) -> str:
    num_buckets = int(warehouse.spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_BUCKETS)))
    return (
        warehouse.receipt("id bucket")
        or f"string(pmod(xxhash64(entity_id), {num_buckets}))"
    )
