"""Detect changes between file versions: full snapshots of one file in successive dated folders."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from watchlist_spark.functions.sql import (
    to_columns,
    identifier,
    matching_condition_names,
)
from watchlist_spark.functions.text import clean_text, trim_each
from watchlist_spark.model import COMPARED_COLUMNS, ENTITY_SCHEMA, TableSchema
from watchlist_spark.operators.conversion import has_invalid_cell, cast_to_schema
from watchlist_spark.operators.drops import FILE_KEY, IS_DATED, get_latest_drop
from watchlist_spark.operators.frames import reduce_hot_keys
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup
from watchlist_spark.operators.ranking import top_n_per_group

HISTORY_COLUMNS = ("name", "country", "sanction_program", "address")


def get_file_versions(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per routed file in a dated folder, with the folders of its previous and next versions."""
    file_window = "OVER (PARTITION BY file_name ORDER BY folder)"
    files = (
        rows.select(*FILE_KEY).distinct().filter(IS_DATED).join(categories, "file_name")
    )
    return broadcast_if_small(
        files.selectExpr(
            *FILE_KEY,
            "table_name",
            f"lag(folder) {file_window} AS previous_folder",
            f"lead(folder) {file_window} AS next_folder",
            f"lead(folder, 2) {file_window} IS NULL AS is_among_last_two",
        )
    )


def diff_latest_versions(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the entities added, removed or changed in the latest version of each file."""
    version_rows = _get_version_rows(
        rows,
        get_file_versions(rows, categories).filter("is_among_last_two"),
        COMPARED_COLUMNS,
    )
    pairs = version_rows.groupBy("entity_id", "file_name").agg(
        *to_columns(
            "max(IF(next_folder IS NULL, previous_folder, folder)) AS old_folder",
            "max(coalesce(next_folder, folder)) AS new_folder",
            "max_by(cells, IF(next_folder IS NULL, NULL, row_no)) AS old",
            "max_by(cells, IF(next_folder IS NULL, row_no, NULL)) AS new",
        )
    )
    changed_columns = matching_condition_names(
        {
            column: f"NOT old[{i}] <=> new[{i}]"
            for i, column in enumerate(COMPARED_COLUMNS)
        }
    )
    return pairs.filter("NOT old <=> new").selectExpr(
        *("file_name", "entity_id", "old_folder", "new_folder"),
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        f"coalesce(new, old)[{COMPARED_COLUMNS.index('name')}] AS name",
        f"IF(old IS NULL OR new IS NULL, array(), {changed_columns}) AS changed_columns",
    )


def history(
    rows: DataFrame, categories: DataFrame, columns: tuple[str, ...] = HISTORY_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of consecutive snapshots in which an entity is unchanged.

    A single shuffle by entity is used both to deduplicate IDs within a snapshot and to find the runs.
    Hot keys are deduplicated before that shuffle to avoid skew.
    """
    entity_key = ["entity_id", "file_name"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, [*entity_key, "folder"], [desc("row_no")], 1).drop(
            "rank"
        )

    version_rows = reduce_hot_keys(
        _get_version_rows(rows, get_file_versions(rows, categories), columns),
        entity_key,
        deduplicate,
    )
    snapshots = deduplicate(version_rows.repartition(*entity_key))
    entity_window = "OVER (PARTITION BY entity_id, file_name ORDER BY folder)"
    entity_versions = (
        snapshots.selectExpr(
            "*",
            f"NOT (lag(next_folder) {entity_window} <=> folder AND lag(cells) {entity_window} <=> cells) AS starts",
            f"NOT (lead(folder) {entity_window} <=> next_folder AND lead(cells) {entity_window} <=> cells) AS ends",
        )
        .selectExpr(
            "*",
            f"int(count_if(starts) {entity_window}) AS version_no",
            f"max(IF(starts, folder, NULL)) {entity_window} AS valid_from",
            "next_folder AS valid_to",
        )
        .filter("ends")
    )
    value_exprs = (f"cells[{i}] AS {column}" for i, column in enumerate(columns))
    return entity_versions.selectExpr(
        "file_name", "entity_id", "version_no", "valid_from", "valid_to", *value_exprs
    )


def delisted(tables: DataFrame, rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Return loaded rows whose ID is missing from their table's current files, with the folder that last listed it."""
    file_versions = get_file_versions(rows, categories)
    last_seen = (
        _get_version_rows(rows, file_versions)
        .groupBy("table_name", "entity_id")
        .agg(
            *to_columns(
                "max(int(folder)) AS last_listed",
                "bool_or(next_folder IS NULL) AS is_current",
            )
        )
    )
    candidates = tables.filter("entity_id IS NOT NULL").join(
        file_versions, "table_name", "left_semi"
    )
    return (
        join_lookup(candidates, last_seen, ["table_name", "entity_id"], "left")
        .filter("is_current IS NOT TRUE")
        .selectExpr(
            "object_key",
            "table_name",
            "entity_id",
            "name",
            "lpad(last_listed, 8, '0') AS last_listed_folder",
        )
    )


def get_upsert_rows(
    rows: DataFrame, categories: DataFrame, schema: TableSchema = ENTITY_SCHEMA
) -> DataFrame:
    """Return the rows to upsert: the last valid row per table and ID in the latest drop, cast to ``schema``.

    If an ID has only invalid rows, which an upsert quarantines, the last is returned with ``is_unfit`` set.
    """
    routed = get_latest_drop(rows).join(
        categories.select("file_name", "table_name"), "file_name"
    )
    is_invalid = f"{has_invalid_cell(ENTITY_SCHEMA, rows.columns)} AS is_unfit"
    typed = cast_to_schema(
        routed, schema | {"entity_id": "string"}, "row_no", "table_name", is_invalid
    )
    sort_keys = ["is_unfit", desc("row_no")]
    return top_n_per_group(
        typed.filter("entity_id IS NOT NULL"), ["table_name", "entity_id"], sort_keys, 1
    ).drop("rank")


def content_checksum(columns: Iterable[str]) -> str:
    """Build a 64-bit row checksum that distinguishes nulls from empty strings and excludes ``last_updated``."""
    # xxhash64 skips nulls, so hash a null flag alongside each value.
    hash_columns = (identifier(name) for name in columns if name != "last_updated")
    return f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in hash_columns)})"


def reconcile_tables(
    tables: DataFrame, rows: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count IDs by reconciliation state for each table that has IDs in the latest drop.

    An ID is ``current`` if all its loaded rows match its last valid source row on the standard and typed
    columns, and ``outdated`` otherwise. It is ``unloaded`` if only in the drop, ``delisted`` if only in the table,
    and ``unfit`` if all its source rows are invalid. After upserting the drop, no ID is outdated or unloaded.
    """
    entity_key = ["table_name", "entity_id"]
    checksum = content_checksum(ENTITY_SCHEMA)
    source = get_upsert_rows(rows, categories).selectExpr(
        *entity_key, "is_unfit", f"{checksum} AS listed"
    )
    target = (
        tables.filter("entity_id IS NOT NULL")
        .selectExpr(*entity_key, f"{checksum} AS loaded")
        .groupBy(*entity_key)
        .agg(*to_columns("min(loaded) AS loaded", "min(loaded) = max(loaded) AS agree"))
    )
    state = """CASE WHEN is_unfit THEN 'unfit' WHEN listed IS NULL THEN 'delisted' WHEN loaded IS NULL THEN 'unloaded'
                    WHEN agree AND loaded = listed THEN 'current' ELSE 'outdated' END AS state"""
    states = ("current", "outdated", "unloaded", "delisted", "unfit")
    return (
        source.join(target, entity_key, "full")
        .selectExpr("table_name", state)
        .groupBy("table_name")
        .agg(
            *to_columns(
                *(f"count_if(state = '{name}') AS {name}_ids" for name in states)
            )
        )
        .filter("current_ids + outdated_ids + unloaded_ids + unfit_ids > 0")
    )


def _get_version_rows(
    rows: DataFrame, file_versions: DataFrame, columns: tuple[str, ...] = ("name",)
) -> DataFrame:
    """Return the rows of ``file_versions`` that have an ID, with the cleaned ``columns`` in the ``cells`` array."""
    cells = trim_each(f"array({', '.join(columns)})")
    return (
        rows.join(file_versions, FILE_KEY)
        .selectExpr(
            *file_versions.columns,
            "row_no",
            f"{clean_text('entity_id')} AS entity_id",
            f"{cells} AS cells",
        )
        .filter("entity_id IS NOT NULL")
    )
