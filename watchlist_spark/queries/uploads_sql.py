"""The upload queries in DuckDB SQL."""

from watchlist_spark.queries.sql_terms import (
    COLUMN_TYPE,
    cells,
    clean_text,
    is_unfit,
    shape,
    slugify,
    to_stored_value,
)


def _sanitize_identifier(text: str, prefix: str) -> str:
    name = f"CASE WHEN regexp_matches({slugify(text)}, '^[a-z]') THEN '' ELSE '{prefix}' END || {slugify(text)}"
    return f"CASE WHEN length({name}) > 63 THEN rtrim(left({name}, 63), '_') ELSE {name} END"


_FILE_STEM = r"regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '')"

_IS_TYPE_MISMATCH = f"""CASE column_type WHEN 'INTEGER' THEN {is_unfit("value", "int")}
    WHEN 'BIGINT' THEN {is_unfit("value", "bigint")} WHEN 'NUMERIC' THEN {is_unfit("value", "double")} ELSE false END"""

# Shared CTEs for the readable files and their columns, records and cells.
UPLOAD_CTES = f"""
firsts AS (
    SELECT *, [length(header) - length(replace(header, mark, '')) FOR mark IN [',', ';', '|', chr(9)]] AS counts,
        [',', ';', '|', chr(9)][list_position(counts, list_max(counts))] AS separator
    FROM (SELECT path, min(record_no) AS header_no, arg_min(raw_record, record_no) AS header
          FROM upload_records GROUP BY path)),
files AS (
    SELECT *, {_sanitize_identifier(_FILE_STEM, "tbl_")} AS table_name
    FROM (SELECT *, {cells("header", "separator")} AS headers FROM firsts) WHERE header != '' AND headers IS NOT NULL),
file_columns AS (
    SELECT *, header_pos = max(header_pos) OVER (PARTITION BY path, column_name) AS holds_data
    FROM (
        SELECT *, row_number() OVER (PARTITION BY path, plain ORDER BY header_pos) AS nth,
            plain || CASE WHEN nth > 1 THEN '_' || nth ELSE '' END AS column_name
        FROM (SELECT *, CASE WHEN header_text = '' THEN 'unnamed_column'
            ELSE {_sanitize_identifier("header_text", "col_")} END AS plain
              FROM (SELECT path, table_name, unnest(headers) AS header_text,
                  generate_subscripts(headers, 1)::INT AS header_pos
                    FROM files)))),
file_keys AS (
    SELECT path, first(column_name ORDER BY choice NULLS LAST, header_pos) AS key_column,
        count(choice) = 0 AS key_is_fallback
    FROM (SELECT *, list_position(['id', 'entity_id', 'record_id', 'uid', 'uuid'], column_name) AS choice
        FROM file_columns)
    GROUP BY path),
later_records AS (
    SELECT path, table_name, header_no, record_no, len(headers) AS width,
        CASE separator WHEN ',' THEN {cells("raw_record")} WHEN ';' THEN {cells("raw_record", "';'")}
            WHEN '|' THEN {cells("raw_record", "'|'")} ELSE {cells("raw_record", "chr(9)")} END AS cells
    FROM upload_records JOIN files USING (path) WHERE record_no > header_no AND raw_record != ''),
data_records AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY record_no) AS place
        FROM later_records WHERE cells IS NOT NULL),
data_cells AS (
    SELECT *, {shape("value")} AS shape
    FROM (SELECT c.*, record_no, place, {clean_text("cells[header_pos]")} AS value
          FROM data_records JOIN file_columns c USING (path))),
declared AS (
    SELECT table_name, column_name, CASE WHEN lower(data_type) IN ('integer', 'bigint', 'boolean') THEN upper(data_type)
        WHEN lower(data_type) IN ('numeric', 'decimal', 'real', 'double precision') THEN 'NUMERIC'
            ELSE 'TEXT' END AS column_type
    FROM table_columns WHERE column_name NOT IN ('object_key', 'created_at', 'updated_at')),
sampled AS (
    SELECT path, header_pos, c.column_name, count(value)::INT AS sample_count, {COLUMN_TYPE} AS column_type
    FROM file_columns c LEFT JOIN (
        FROM data_cells WHERE place <= 2000 AND value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY path, header_pos ORDER BY place) <= 500) USING (path, header_pos)
    GROUP BY path, header_pos, c.column_name)"""

UPLOAD_FILE_PLAN = f"""WITH {UPLOAD_CTES}
SELECT path, separator, table_name, table_name IN (SELECT table_name FROM table_columns) AS table_exists,
    key_column, key_is_fallback, len(headers)::INT AS column_count, count(cells) AS record_count,
    count(*) FILTER (len(cells) < width) AS short_count, count(*) FILTER (len(cells) > width) AS long_count,
    count(record_no) - count(cells) AS malformed_count
FROM files JOIN file_keys USING (path) LEFT JOIN later_records USING (path, table_name)
GROUP BY path, separator, table_name, key_column, key_is_fallback, headers"""

UPLOAD_COLUMN_NAMES = f"""WITH {UPLOAD_CTES}
SELECT path, header_pos, header_text, column_name, nth > 1 AS is_repeat FROM file_columns"""

UPLOAD_SCHEMA_DIFF = f"""WITH {UPLOAD_CTES}
SELECT path, column_name, table_name,
    CASE WHEN column_type IS NULL THEN 'extra' WHEN holds_data THEN 'common' ELSE 'missing' END AS status,
    column_type AS load_type
FROM (FROM file_columns WHERE holds_data) FULL JOIN (FROM files JOIN declared USING (table_name))
    USING (path, table_name, column_name)
WHERE table_name IN (SELECT table_name FROM table_columns)"""

UPLOAD_TYPES_SAMPLED = f"WITH {UPLOAD_CTES} SELECT * FROM sampled"

UPLOAD_TYPE_CONFLICTS = f"""WITH {UPLOAD_CTES}
SELECT record_no, header_pos, path, column_name, column_type, value
FROM data_cells JOIN sampled USING (path, header_pos, column_name) WHERE {_IS_TYPE_MISMATCH}"""

LOAD_UPLOADS_REPLACE = f"""WITH {UPLOAD_CTES},
all_values AS (
    SELECT table_name, column_name, value, shape FROM data_cells WHERE holds_data
    UNION ALL SELECT table_name, column_name, NULL, NULL FROM file_columns),
types AS (SELECT table_name, column_name, {COLUMN_TYPE} AS column_type FROM all_values GROUP BY table_name, column_name)
SELECT table_name, column_name, column_type, coalesce(n, 0) AS record_count, count(value) AS value_count,
    count(*) FILTER ({_IS_TYPE_MISMATCH}) AS unfit_count
FROM all_values JOIN types USING (table_name, column_name)
LEFT JOIN (SELECT table_name, count(*) AS n FROM data_records GROUP BY ALL) USING (table_name)
GROUP BY table_name, column_name, column_type, n"""

LOAD_UPLOADS_APPEND = f"""WITH {UPLOAD_CTES}
SELECT record_no, column_name, table_name,
    CASE WHEN column_type IN ('INTEGER', 'BIGINT') THEN {to_stored_value("value", "bigint")} END AS long_value,
    CASE WHEN column_type = 'NUMERIC' THEN {to_stored_value("value", "double")} END AS double_value,
    CASE WHEN column_type = 'BOOLEAN' THEN {to_stored_value("value", "boolean")} END AS bool_value,
    CASE WHEN column_type = 'TEXT' THEN {to_stored_value("value")} END AS text_value
FROM data_records JOIN declared USING (table_name)
LEFT JOIN (SELECT record_no, column_name, value FROM data_cells WHERE holds_data) USING (record_no, column_name)
QUALIFY NOT bool_or({_IS_TYPE_MISMATCH}) OVER (PARTITION BY record_no)"""

LOAD_UPLOADS_INCREMENTAL = f"""WITH {UPLOAD_CTES},
table_keys AS (SELECT table_name, arg_min(key_column, header_no) AS key_column
    FROM files JOIN file_keys USING (path) GROUP BY ALL),
keyed AS (
    SELECT *, key IS NOT NULL AND header_no > min(header_no) OVER (PARTITION BY table_name, key) AS skipped
    FROM later_records LEFT JOIN (
        SELECT record_no, CASE WHEN shape = 'integer' THEN replace(value::BIGNUM::VARCHAR, '-0', '0')
            ELSE value END AS key
        FROM data_cells JOIN table_keys USING (table_name) WHERE holds_data AND column_name = key_column)
            USING (record_no))
SELECT path, table_name, key_column, count(cells) FILTER (NOT skipped) AS inserted_count,
    count(cells) FILTER (skipped) AS skipped_count, count(cells) - count(key) AS null_key_count,
    count(record_no) - count(cells) AS error_count
FROM files JOIN table_keys USING (table_name) LEFT JOIN keyed USING (path, table_name)
GROUP BY path, table_name, key_column"""

EVOLVE_UPLOAD_TABLES = f"""WITH {UPLOAD_CTES},
first_files AS (SELECT table_name, arg_min(path, header_no) AS path FROM files GROUP BY table_name),
voted AS (
    SELECT c.table_name, c.column_name, {COLUMN_TYPE} AS first_type
    FROM first_files JOIN file_columns c USING (path) LEFT JOIN data_cells USING (path, header_pos)
    WHERE c.holds_data GROUP BY c.table_name, c.column_name),
misfits AS (
    SELECT path, column_name, bool_or({is_unfit("value", "int")}) AS no_int,
        bool_or({is_unfit("value", "bigint")}) AS no_bigint,
        bool_or({is_unfit("value", "double")} OR regexp_full_match(value, '[+-]?[0-9]{{16,}}')) AS no_double
    FROM data_cells WHERE holds_data GROUP BY path, column_name),
typed AS (
    SELECT path, column_name, table_name, header_no, CASE WHEN first_type IN ('TEXT', 'BOOLEAN') THEN first_type
        WHEN first_type = 'INTEGER' AND (bool_or(no_int) OVER so_far) IS NOT TRUE THEN 'INTEGER'
        WHEN first_type != 'NUMERIC' AND (bool_or(no_bigint) OVER so_far) IS NOT TRUE THEN 'BIGINT'
        WHEN (bool_or(no_double) OVER so_far) IS NOT TRUE THEN 'NUMERIC' ELSE 'TEXT' END AS column_type
    FROM files JOIN voted USING (table_name) LEFT JOIN misfits USING (path, column_name)
    WINDOW so_far AS (PARTITION BY table_name, column_name ORDER BY header_no))
SELECT * EXCLUDE (header_no),
    lag(column_type) OVER (PARTITION BY table_name, column_name ORDER BY header_no) AS previous_type
FROM typed"""
