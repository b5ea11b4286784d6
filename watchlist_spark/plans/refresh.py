"""Incremental refresh of the consolidated table, without reprocessing earlier statements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from watchlist_spark.operators import statements as statement_ops
from watchlist_spark.sinks.keyed_table import KeyedTable
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.storage import checkpoint

_STATE_SCHEMA = {
    "first_line": "bigint",
    "entity_type": "string",
    "name_line": "bigint",
    "name": "string",
    "statement_count": "bigint",
    "facts": "array<string>",
}


class ConsolidatedTable:
    """Aggregated state for every entity id seen so far.

    The state includes the line numbers that determine name and type, and ids that have no name yet.
    The result therefore matches a full rebuild, regardless of how statements were ordered or batched.
    """

    def __init__(self, warehouse: Warehouse, name: str = "current_entities"):
        self._table = KeyedTable(
            warehouse, name, ["entity_id"], {"entity_id": "string"} | _STATE_SCHEMA
        )

    def entities(self) -> DataFrame:
        """Return the named entities with the standard columns and ``statement_count``."""
        return statement_ops.to_standard_columns(self._table.read())

    def merge(
        self, statements: DataFrame, receipts: dict[str, object] | None = None
    ) -> DataFrame:
        """Merge statements and return the changed rows, with their previous state in ``before``.

        Facts are merged as sets, so merging them is idempotent. Counting is not, so statements are
        counted only when ``receipts`` is provided. The caller, such as a streaming job, uses the
        receipts to prevent replays.
        """
        incoming = statement_ops.aggregate_statements(statements)
        if receipts is None:
            incoming = incoming.selectExpr(
                "* EXCEPT (statement_count)", "0L AS statement_count"
            )
        if self._table.is_empty:
            self._table.upsert(incoming, receipts)
            return self._table.read().selectExpr(
                "*", "IF(false, struct(*), NULL) AS before"
            )

        incoming = checkpoint(incoming)
        merged = statement_ops.merge_aggregates(
            self._table.read(only=incoming), incoming
        )
        changed = merged.filter(
            " OR ".join(f"NOT {column} <=> before.{column}" for column in _STATE_SCHEMA)
        )
        self._table.upsert(changed, receipts)
        return changed


def filter_changed_entities(changed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter a merge result to entities that are new or whose name or ``columns`` changed."""
    current_facts, previous_facts = (
        statement_ops.filter_facts(facts, columns)
        for facts in ("facts", "before.facts")
    )
    relevant_changes = changed.filter(
        f"NOT (name <=> before.name AND {current_facts} <=> {previous_facts})"
    )
    return statement_ops.select_named_entities(relevant_changes, columns).selectExpr(
        "entity_id",
        "IF(before.name IS NULL, 'added', 'changed') AS change_type",
        "name",
        *columns,
    )
