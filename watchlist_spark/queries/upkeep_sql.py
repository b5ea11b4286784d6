"""DuckDB SQL for the expected output of compacting and exporting the loaded tables."""

from watchlist_spark.model import COMPARED_COLUMNS, ENTITY_SCHEMA, STANDARD_COLUMNS
from watchlist_spark.queries.loading_sql import (
    AUDIT_COLUMNS_SQL,
    LATEST_DROP_CTES,
    cast_columns_sql,
)
from watchlist_spark.queries.sql_terms import render_per_column

COMPACT_LOADED_TABLES = f"""
SELECT object_key, table_name, entity_id, name, created_at, count(*) OVER copies - 1 AS removed_count
FROM loaded_entities
WINDOW copies AS (
    PARTITION BY table_name, entity_id, CASE WHEN entity_id IS NULL THEN [{render_per_column('"@"', COMPARED_COLUMNS)}] END)
QUALIFY object_key = min(object_key) OVER copies"""

EXPORT_TABLES_CSV = f"""
SELECT object_key, table_name, {render_per_column('''coalesce("@", '') AS "@"''', STANDARD_COLUMNS)} FROM loaded_entities"""

LOOKUP_LAYOUT = render_per_column(
    """SELECT '@' AS lookup_column, object_key, @ AS lookup_value, table_name, entity_id, name
    FROM loaded_entities WHERE @ = (SELECT arg_max(@, object_key) FROM loaded_entities)""",
    ("name", "entity_id", "dataset", "entity_type", "source"),
    " UNION ALL ",
)

LOAD_DATABASE_BATCHES = "SELECT * FROM loaded_entities"

LOAD_DATABASE_INCREMENTAL = f"""WITH {LATEST_DROP_CTES},
sound AS (FROM tonight WHERE NOT known QUALIFY count_if(unfit) OVER (PARTITION BY file_name) <= 100)
SELECT * FROM loaded_entities
UNION ALL BY NAME
SELECT table_name, {cast_columns_sql(ENTITY_SCHEMA)}, {AUDIT_COLUMNS_SQL},
    row_number() OVER (PARTITION BY table_name ORDER BY row_no)
        + (SELECT coalesce(max(object_key), 0) FROM loaded_entities l WHERE l.table_name = r.table_name) AS object_key
FROM sound r WHERE NOT unfit"""
