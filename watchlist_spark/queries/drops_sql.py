"""DuckDB SQL equivalents of the drop area checks."""

from watchlist_spark.model import (
    CATEGORY_SCHEMA,
    COMPARED_COLUMNS,
    FILE_DROP_SCHEMA,
    ENTITY_SCHEMA,
)
from watchlist_spark.queries.sql_terms import (
    COLUMN_TYPE,
    IS_DATED_FOLDER,
    ROUTED_ROWS,
    LATEST_DROP_ROWS,
    clean_text,
    render_per_column,
    is_unfit,
    matches_numeric_format,
    listed,
    shape,
    to_stored_value,
    trim_whitespace,
)

_CELLS = f"""SELECT *, {clean_text("cell")} AS value
    FROM (FROM drop_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({render_per_column('"@"', FILE_DROP_SCHEMA)})))"""

# Versions of each routed file, deduplicated to the last row per ID within each version.
_FILE_VERSION_CTES = f"""routed AS ({ROUTED_ROWS}),
editions AS (
    SELECT *, row_number() OVER series AS edition_no, lag(folder) OVER series AS previous_folder,
        lead(folder) OVER series AS next_folder
    FROM (SELECT DISTINCT file_name, folder FROM routed) WINDOW series AS (PARTITION BY file_name ORDER BY folder)),
snapshots AS (
    SELECT editions.*, {render_per_column(clean_text('r."@"') + ' AS "@"', COMPARED_COLUMNS)}
    FROM routed r JOIN editions USING (file_name, folder)
    WHERE id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY r.file_name, r.folder, id))"""

DROP_FILE_ROUTING = f"""
SELECT folder, file_name,
    coalesce(c.table_name, 'tbl_' || replace(replace(file_name, '.csv', ''), '-', '_')) AS table_name,
    CASE WHEN NOT {IS_DATED_FOLDER} THEN 'not_dated'
        WHEN folder < (SELECT max(folder) FROM drop_rows WHERE {IS_DATED_FOLDER}) THEN 'older_folder'
        WHEN c.table_name IS NULL THEN 'unknown_file' ELSE 'load' END AS decision, row_count
FROM (SELECT folder, file_name, count(*) AS row_count FROM drop_rows GROUP BY ALL)
LEFT JOIN list_categories c USING (file_name)"""

DROP_SCHEMA_DRIFT = f"""
SELECT folder, file_name, previous_folder, len(names)::INT AS column_count,
    [n FOR n IN names IF NOT list_contains(earlier, n)] AS added,
    [n FOR n IN earlier IF NOT list_contains(names, n)] AS removed,
    [n FOR n IN names IF n NOT IN ({listed(CATEGORY_SCHEMA)})] AS ignored,
    list_sort([n FOR n IN [{listed(CATEGORY_SCHEMA)}] IF NOT list_contains(names, n)]) AS missing
FROM (
    SELECT *, lag(folder) OVER series AS previous_folder, coalesce(lag(names) OVER series, names) AS earlier
    FROM (SELECT folder, file_name,
              list_sort(list_distinct(list(CASE WHEN cell IS NOT NULL THEN column_name END))) AS names
          FROM ({_CELLS}) SEMI JOIN list_categories USING (file_name) WHERE {IS_DATED_FOLDER} GROUP BY ALL)
    WINDOW series AS (PARTITION BY file_name ORDER BY folder))"""

DROP_COLUMN_PROFILE = f"""
SELECT folder, file_name, column_name, count(*) - count(cell) AS absent_count,
    count(*) FILTER ({trim_whitespace("cell")} = '') AS blank_count,
    count(*) FILTER ({trim_whitespace("cell")} != '' AND value IS NULL) AS token_count, count(value) AS value_count,
    100 * count(value) / count(*) AS fill_percent, count(*) FILTER (value != cell) AS padded_count,
    count(*) FILTER (length(value) > 65535) AS overlong_count, max(length(value))::INT AS max_length
FROM ({_CELLS}) GROUP BY folder, file_name, column_name"""

DROP_COLUMN_TYPES = f"""
SELECT folder, file_name, column_name, count(value) AS value_count,
    {render_per_column("count(*) FILTER (shape = '@') AS @_count", ("integer", "decimal", "date", "boolean", "wordy", "other"))},
    {COLUMN_TYPE} AS column_type
FROM (SELECT *, {shape("value")} AS shape FROM ({_CELLS}) WHERE cell IS NOT NULL)
GROUP BY folder, file_name, column_name"""

_INVALID_CELLS = " UNION ALL ".join(
    f"""SELECT row_no, '{name}' AS column_name, folder, file_name, {name} AS raw_value,
        CASE WHEN {matches_numeric_format(name, data_type)} THEN 'out_of_range' ELSE 'wrong_form' END AS reason
    FROM drop_rows WHERE {is_unfit(name, data_type)}"""
    for name, data_type in (
        ("list_number", "int"),
        ("tax_number", "bigint"),
        ("penalty_amount", "double"),
    )
)

DROP_REJECTED_CELLS = f"""
SELECT *, count(DISTINCT row_no) OVER (PARTITION BY folder, file_name) AS file_error_rows,
    file_error_rows > 100 AS over_limit
FROM ({_INVALID_CELLS})"""

_IF_CHANGED = """CASE WHEN change_type = 'changed' AND o."@" IS DISTINCT FROM n."@" THEN '@' END"""

DROP_DELTA = f"""WITH {_FILE_VERSION_CTES},
last_editions AS (SELECT file_name, previous_folder AS old_folder, folder AS new_folder
    FROM editions WHERE next_folder IS NULL),
compared AS (
    SELECT file_name, entity_id,
        CASE WHEN o.folder IS NULL THEN 'added' WHEN n.folder IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        CASE WHEN n.folder IS NULL THEN o.name ELSE n.name END AS name,
        list_sort(list_distinct([{render_per_column(_IF_CHANGED, COMPARED_COLUMNS)}])) AS changed_columns
    FROM (FROM snapshots WHERE next_folder IS NULL) n
    FULL JOIN (FROM snapshots s SEMI JOIN last_editions e ON s.file_name = e.file_name AND folder = old_folder) o
        USING (file_name, entity_id))
SELECT file_name, entity_id, old_folder, new_folder, change_type, name, changed_columns
FROM compared JOIN last_editions USING (file_name) WHERE change_type != 'changed' OR len(changed_columns) > 0"""

ENTITY_HISTORY = f"""WITH {_FILE_VERSION_CTES}
SELECT file_name, entity_id,
    row_number() OVER (PARTITION BY file_name, entity_id ORDER BY min(folder))::INT AS version_no,
    min(folder) AS valid_from, last(next_folder ORDER BY folder) AS valid_to, name, country, sanction_program, address
FROM (SELECT *, edition_no - row_number() OVER (
        PARTITION BY file_name, entity_id, name, country, sanction_program, address ORDER BY folder) AS run
            FROM snapshots)
GROUP BY file_name, entity_id, name, country, sanction_program, address, run"""

DELISTED_ENTITIES = f"""WITH {_FILE_VERSION_CTES},
sightings AS (SELECT table_name, id, folder, next_folder FROM routed JOIN editions USING (file_name, folder))
SELECT object_key, l.table_name, entity_id, name, max(folder) AS last_listed_folder
FROM loaded_entities l LEFT JOIN sightings s ON l.table_name = s.table_name AND entity_id = id
WHERE entity_id IS NOT NULL AND l.table_name IN (SELECT table_name FROM sightings)
GROUP BY ALL HAVING count(folder) = count(next_folder)"""

_MATCHES_SOURCE = " AND ".join(
    f'l."{name}" IS NOT DISTINCT FROM ({to_stored_value(f"r.{name}", data_type)})'
    for name, data_type in ENTITY_SCHEMA.items()
    if name != "last_updated"
)

RECONCILE_LOADED_TABLES = f"""
WITH states AS (
    SELECT coalesce(r.table_name, l.table_name) AS table_name, coalesce(id, l.entity_id) AS entity,
        CASE WHEN bool_or(unfit) THEN 'unfit' WHEN count(id) = 0 THEN 'delisted' WHEN count(object_key) = 0
            THEN 'unloaded' WHEN bool_and({_MATCHES_SOURCE}) THEN 'current' ELSE 'outdated' END AS state
    FROM ({LATEST_DROP_ROWS}) r FULL JOIN loaded_entities l ON l.table_name = r.table_name AND l.entity_id = id
    GROUP BY 1, 2 HAVING entity IS NOT NULL)
SELECT table_name,
    {render_per_column("count(*) FILTER (state = '@') AS @_ids", ("current", "outdated", "unloaded", "delisted", "unfit"))}
FROM states GROUP BY table_name HAVING bool_or(state != 'delisted')"""
