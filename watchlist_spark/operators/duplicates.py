"""Detect and remove duplicate rows in loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchlist_spark.functions.sql import to_columns, matching_condition_names
from watchlist_spark.model import COMPARED_COLUMNS
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup

_DEDUP_KEY = ["table_name", "entity_id"]


def repeated_ids(tables: DataFrame) -> DataFrame:
    """Return the IDs duplicated within a table and the columns in which their rows differ.

    Duplicates are found from the two key columns alone, and only those rows are compared in full.
    """
    dup_keys = (
        tables.filter("entity_id IS NOT NULL")
        .groupBy(*_DEDUP_KEY)
        .count()
        .filter("count > 1")
        .select(*_DEDUP_KEY)
    )
    variants = (
        join_lookup(tables, broadcast_if_small(dup_keys), _DEDUP_KEY, "left_semi")
        .groupBy("table_name", *COMPARED_COLUMNS)
        .agg(
            *to_columns(
                "count(*) AS row_count",
                "min(object_key) AS first_key",
                "max(object_key) AS last_key",
            )
        )
    )
    diff_conditions = {
        c: f"min({c}) != max({c}) OR count({c}) NOT IN (0, count(*))"
        for c in COMPARED_COLUMNS
    }
    return variants.groupBy(*_DEDUP_KEY).agg(
        *to_columns(
            "sum(row_count) AS row_count",
            "min(first_key) AS first_key",
            "max(last_key) AS last_key",
            "count(*) AS variant_count",
            f"{matching_condition_names(diff_conditions)} AS differing_columns",
        )
    )


def deduplicate_entities(tables: DataFrame) -> DataFrame:
    """Deduplicate each table, keeping the first loaded row and counting the rest in ``removed_count``.

    Rows are duplicates if they share an ID, or if they have no ID and the same content.
    """
    content = expr(f"IF(entity_id IS NULL, array({', '.join(COMPARED_COLUMNS)}), NULL)")
    first_keys = tables.groupBy(*_DEDUP_KEY, content).agg(
        *to_columns("min(object_key) AS object_key", "count(*) - 1 AS removed_count")
    )
    return tables.join(
        first_keys.select("object_key", "table_name", "removed_count"),
        ["object_key", "table_name"],
    )
