"""DuckDB SQL equivalents of the nightly drop load queries."""

from watchlist_spark.model import FILE_DROP_SCHEMA, ENTITY_SCHEMA
from watchlist_spark.queries.sql_terms import (
    IS_DATED_FOLDER,
    ROUTED_ROWS,
    RUN_TIME,
    render_per_column,
    to_stored_value,
)


def cast_columns_sql(schema: dict[str, str]) -> str:
    return ", ".join(
        f'{to_stored_value(f"r.{name}", data_type)} AS "{name}"'
        for name, data_type in schema.items()
    )


# Routed rows of the latest drop. key_no is a row's offset in the surrogate key range allocated to the load.
LATEST_DROP_CTES = f"""
newest AS (SELECT * FROM ({ROUTED_ROWS}) WHERE folder = (SELECT max(folder) FROM drop_rows WHERE {IS_DATED_FOLDER})),
tonight AS (
    SELECT n.*, row_no + shift AS key_no,
        EXISTS (FROM loaded_entities l WHERE l.table_name = n.table_name AND l.entity_id = n.id) AS known
    FROM newest n JOIN (
        SELECT file_name, (sum(max(row_no) - min(row_no) + 1) OVER (ORDER BY file_name) - max(row_no))::BIGINT AS shift
        FROM newest GROUP BY file_name) USING (file_name))"""

_NEW_KEY = "key_no + (SELECT coalesce(max(object_key), 0) FROM loaded_entities)"
AUDIT_COLUMNS_SQL = f"{RUN_TIME} AS created_at, {RUN_TIME} AS updated_at"

LOAD_LATEST_DROP = f"""WITH {LATEST_DROP_CTES}
SELECT file_name, folder, table_name, CASE WHEN errors > 100 THEN 'failed' ELSE 'success' END AS status,
    table_name NOT IN (SELECT table_name FROM loaded_entities) AS table_created, total AS row_count,
    CASE WHEN errors > 100 THEN 0 ELSE total - skipped - errors END AS inserted_count,
    skipped AS skipped_count, errors AS error_count
FROM (SELECT file_name, folder, table_name, count(*) AS total, count(*) FILTER (known) AS skipped,
        count(*) FILTER (unfit AND NOT known) AS errors FROM tonight GROUP BY ALL)"""

LOAD_FULL_REPLACE = f"""WITH {LATEST_DROP_CTES}
SELECT row_no, table_name, key_no AS object_key, {cast_columns_sql(FILE_DROP_SCHEMA)}, {AUDIT_COLUMNS_SQL}
FROM tonight r WHERE NOT unfit"""

LOAD_INCREMENTAL = f"""WITH {LATEST_DROP_CTES}
SELECT row_no, table_name, {_NEW_KEY} AS object_key, {cast_columns_sql(ENTITY_SCHEMA)}, NULL::INT AS review_tier, {AUDIT_COLUMNS_SQL}
FROM tonight r WHERE NOT unfit AND NOT known"""

LOAD_APPEND = f"""WITH {LATEST_DROP_CTES},
everything AS (
    SELECT table_name, entity_id, 'old' AS kind FROM loaded_entities
    UNION ALL SELECT table_name, CASE WHEN NOT unfit THEN id END, CASE WHEN unfit THEN 'error' ELSE 'new' END
        FROM tonight)
SELECT table_name, count(*) FILTER (kind = 'old') AS rows_before, count(*) FILTER (kind = 'new') AS inserted_count,
    count(*) FILTER (kind = 'error') AS error_count, count(*) FILTER (kind != 'error') AS rows_after,
    count(DISTINCT entity_id) AS distinct_ids, count(DISTINCT entity_id) FILTER (copies > 1) AS repeated_ids,
    count(*) FILTER (kind != 'error' AND entity_id IS NULL) AS null_id_rows
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, entity_id) AS copies FROM everything) GROUP BY table_name"""

LOAD_RESTART_AFTER_STOP = f"""WITH {LATEST_DROP_CTES}
SELECT table_name, count(*) AS row_count, count(*) FILTER (is_new) AS new_rows,
    count(DISTINCT entity_id) AS distinct_ids, count(*) - count(entity_id) AS null_id_rows, count(*) AS distinct_keys
FROM (SELECT table_name, entity_id, false AS is_new FROM loaded_entities
      UNION ALL SELECT table_name, id, true FROM tonight WHERE NOT unfit AND NOT known)
GROUP BY table_name"""

BACKFILL_DROPS = f"""WITH routed AS ({ROUTED_ROWS}),
judged AS (
    SELECT *, EXISTS (FROM loaded_entities l WHERE l.table_name = r.table_name AND l.entity_id = r.id)
        OR EXISTS (FROM routed e WHERE e.table_name = r.table_name AND e.id = r.id AND e.folder < r.folder
            AND NOT e.unfit) AS known
    FROM routed r),
files AS (
    SELECT folder, file_name, table_name, count(*) FILTER (NOT known AND NOT unfit) AS inserted_count,
        count(*) FILTER (known) AS skipped_count, count(*) FILTER (NOT known AND unfit) AS error_count
    FROM judged GROUP BY ALL)
SELECT *, sum(inserted_count) OVER (PARTITION BY table_name ORDER BY folder)::BIGINT
    + (SELECT count(*) FROM loaded_entities l WHERE l.table_name = files.table_name) AS table_rows
FROM files"""

UPSERT_LATEST_DROP = f"""WITH {LATEST_DROP_CTES},
incoming AS (
    SELECT row_no, table_name, {_NEW_KEY} AS object_key, {cast_columns_sql(ENTITY_SCHEMA)}
    FROM tonight r WHERE NOT unfit AND id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY table_name, id)),
updated AS (
    SELECT l.object_key, l.review_tier, l.created_at, {RUN_TIME} AS updated_at, i.* EXCLUDE (row_no, object_key)
    FROM loaded_entities l JOIN incoming i ON l.table_name = i.table_name AND l.entity_id = i.entity_id
    WHERE {render_per_column('l."@" IS DISTINCT FROM i."@"', [c for c in ENTITY_SCHEMA if c != "last_updated"], " OR ")})
SELECT outcome, coalesce(row_no, object_key) AS ref_no, table_name, object_key, {render_per_column('"@"', ENTITY_SCHEMA)},
    review_tier, created_at, updated_at
FROM (
    SELECT 'updated' AS outcome, * FROM updated
    UNION ALL BY NAME SELECT 'kept' AS outcome, * FROM loaded_entities ANTI JOIN updated USING (object_key)
    UNION ALL BY NAME SELECT 'inserted' AS outcome, *, {AUDIT_COLUMNS_SQL}
        FROM incoming ANTI JOIN loaded_entities USING (table_name, entity_id))"""
