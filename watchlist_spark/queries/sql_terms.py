"""Shared SQL fragments that reimplement the Spark logic for the DuckDB queries."""

from watchlist_spark.model import ID_ALIASES, PROP_COLUMNS

RUN_TIME = "TIMESTAMP '2025-06-30 12:00:00'"

_DECIMAL = r"[+-]?(([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)"


def listed(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def render_per_column(template: str, columns, separator: str = ", ") -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def trim_whitespace(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def blank_to_null(text: str) -> str:
    return f"nullif({trim_whitespace(text)}, '')"


def clean_text(text: str) -> str:
    return f"CASE WHEN lower({trim_whitespace(text)}) NOT IN ('', 'null', 'none', 'n/a', 'nan') THEN {trim_whitespace(text)} END"


def items(cell: str) -> str:
    return f"list_distinct([{blank_to_null('piece')} FOR piece IN string_split(coalesce({cell}, ''), ';')])"


def slugify(text: str) -> str:
    return f"trim(regexp_replace(lower({text}), '[^a-z0-9]+', '_', 'g'), '_')"


def normalize_field_name(header: str) -> str:
    return f"CASE WHEN {slugify(header)} IN ({listed(ID_ALIASES)}) THEN 'entity_id' ELSE {slugify(header)} END"


def matches_numeric_format(cell: str, data_type: str) -> str:
    return f"regexp_full_match({trim_whitespace(cell)}, '[+-]?[0-9]+{'|' + _DECIMAL if data_type == 'double' else ''}')"


def to_stored_value(cell: str, data_type: str = "string") -> str:
    value = clean_text(cell)
    if data_type == "string":
        return f"CASE WHEN length({value}) > 65535 THEN left({value}, 65532) || '...' ELSE {value} END"
    if data_type == "boolean":
        return f"lower({value}) IN ('true', 'yes', '1', 't')"
    number = f"try_cast({trim_whitespace(cell)} AS {data_type})"
    return f"CASE WHEN {matches_numeric_format(cell, data_type)} AND isfinite({number}::DOUBLE) THEN {number} END"


def is_unfit(cell: str, data_type: str) -> str:
    return f"({clean_text(cell)} IS NOT NULL AND {to_stored_value(cell, data_type)} IS NULL)"


def cells(record: str, delimiter: str = "','") -> str:
    """Build a SQL expression that splits a CSV record into cells, or yields null if it is malformed."""
    cell_pattern = (
        f"""'("(?:[^"]|"")*"|[^"' || {delimiter} || '][^' || {delimiter} || ']*|)'"""
    )
    delimiter_pattern = f"'[' || {delimiter} || ']'"
    return f"""CASE WHEN regexp_full_match({record}, {cell_pattern} || '(?:' || {delimiter_pattern} || {cell_pattern} || ')*') THEN [
        CASE WHEN written LIKE '"%' THEN replace(written[2:-2], '""', '"') ELSE written END
        FOR written IN regexp_extract_all({delimiter} || {record}, {delimiter_pattern} || {cell_pattern}, 1)] END"""


def shape(value: str) -> str:
    return rf"""CASE WHEN regexp_full_match({value}, '-?[0-9]+') THEN 'integer'
        WHEN regexp_full_match({value}, '{_DECIMAL}') THEN 'decimal'
        WHEN regexp_replace({value}, '[0-9]', '9', 'g') IN ('9999-99-99', '9999/99/99', '99-99-9999', '99/99/9999')
            THEN 'date'
        WHEN lower({value}) IN ('true', 'false', 'yes', 'no', 't', 'f') THEN 'boolean'
        WHEN regexp_matches({value}, '[\pL "''()\[\]{{}}&#@]') THEN 'wordy'
        WHEN {value} IS NOT NULL THEN 'other' END"""


def words(name: str) -> str:
    return rf"regexp_extract_all(lower({name}), '[\pL0-9]+')"


def name_key(name: str) -> str:
    return f"nullif(array_to_string(list_sort({words(name)}), ' '), '')"


def aggregate_statements(columns, condition: str = "true") -> str:
    """Build a query that aggregates the statements matching a condition into one row per named entity."""
    agg_exprs = []
    for column in columns:
        props = listed(
            prop for prop, target in PROP_COLUMNS.items() if target == column
        )
        concat_expr = f"string_agg(DISTINCT value, '; ' ORDER BY value) FILTER (prop IN ({props}))"
        agg_exprs.append(f"""coalesce({concat_expr}, '') AS "{column}" """)
    return f"""SELECT entity_id, min(line_no) AS first_line, count(*) AS statement_count,
            arg_min(coalesce(schema, ''), line_no) AS entity_type,
            arg_min(value, line_no) FILTER (prop = 'name') AS name, {", ".join(agg_exprs)}
        FROM ({STATEMENTS}) WHERE {condition} GROUP BY entity_id HAVING name IS NOT NULL"""


# Statements with an entity ID. Values are trimmed and blanks are converted to null.
STATEMENTS = f"SELECT * REPLACE ({blank_to_null('value')} AS value) FROM entity_statements WHERE entity_id != ''"

# Aggregate expression that infers a SQL type from the `value` and `shape` columns.
COLUMN_TYPE = """CASE WHEN count(shape) = 0 OR bool_or(shape = 'wordy') THEN 'TEXT'
    WHEN 20 * count_if(shape = 'integer') >= 19 * count(shape) THEN
        CASE WHEN bool_or(shape = 'integer' AND coalesce(abs(try_cast(value AS DOUBLE)) > 2147483647, true))
            THEN 'BIGINT' ELSE 'INTEGER' END
    WHEN 5 * count_if(shape = 'decimal') >= 4 * count(shape)
        OR 20 * count_if(shape IN ('integer', 'decimal')) >= 19 * count(shape) THEN 'NUMERIC'
    WHEN 20 * count_if(shape = 'boolean') >= 19 * count(shape) THEN 'BOOLEAN' ELSE 'TEXT' END"""

IS_DATED_FOLDER = "regexp_full_match(folder, '[0-9]{8}')"

# Rows from routed files in dated folders, with their target table, cleaned ID and a flag for failed numeric casts.
ROUTED_ROWS = f"""SELECT drop_rows.*, table_name, {clean_text("entity_id")} AS id,
        {is_unfit("list_number", "int")} OR {is_unfit("tax_number", "bigint")}
            OR {is_unfit("penalty_amount", "double")} AS unfit
    FROM drop_rows JOIN list_categories USING (file_name) WHERE {IS_DATED_FOLDER}"""

# Deduplicate the latest drop by table and ID, keeping the last valid row, or the last row if none is valid.
LATEST_DROP_ROWS = f"""SELECT * FROM ({ROUTED_ROWS})
    WHERE id IS NOT NULL AND folder = (SELECT max(folder) FROM drop_rows WHERE {IS_DATED_FOLDER})
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY unfit, row_no DESC) = 1"""

# Explode each loaded row into one row per distinct match key derived from its name and aliases.
LISTED_KEYS = f"""SELECT DISTINCT object_key, table_name, birth_date, {name_key("spelling")} AS name_key
    FROM (SELECT *, unnest(list_append({items("alias")}, name)) AS spelling FROM loaded_entities)"""

# CTEs that parse all list records into fields and resolve each catalog entry to its input source.
LIST_FIELDS = f"""
csv_rows AS (SELECT *, {cells("raw_header")} AS headers, {cells("raw_record")} AS cells FROM list_records),
json_rows AS (
    SELECT *, CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN try_cast(raw_line AS JSON) END AS line
    FROM entity_lines),
json_offers AS (
    SELECT record_no, -2 AS place, 'id' AS key, line -> 'id' AS given FROM json_rows
    UNION ALL SELECT record_no, -1, 'entity_type', line -> 'schema' FROM json_rows
    UNION ALL SELECT record_no, p.id::BIGINT, p.key, p.value FROM json_rows, json_each(line -> 'properties') p
        WHERE json_type(line -> 'properties') = 'OBJECT'),
offers AS (
    SELECT 'list_records' AS input_table, record_no, place, headers[place] AS key, {trim_whitespace("cells[place]")} AS value
    FROM (SELECT *, generate_subscripts(headers, 1) AS place FROM csv_rows)
    UNION ALL
    SELECT 'entity_lines', record_no, place, key, array_to_string([
        {blank_to_null("json_extract_string(member, '$')")}
        FOR member IN CASE WHEN json_type(given) = 'ARRAY' THEN json_extract(given, '$[*]') ELSE [given] END
        IF json_type(member) NOT IN ('ARRAY', 'OBJECT')], '; ')
    FROM json_offers),
fields AS (
    SELECT input_table, record_no, field, arg_max(value, place) AS value, min(place) AS place
    FROM (SELECT *, {normalize_field_name("key")} AS field FROM offers)
    WHERE field != '' AND value != '' GROUP BY input_table, record_no, field),
records AS (
    SELECT *, CASE WHEN {blank_to_null("raw")} IS NULL THEN 'blank' WHEN NOT well_formed THEN 'malformed'
        WHEN f['name'] IS NULL THEN 'no_name' ELSE 'entity' END AS status
    FROM (
        SELECT 'list_records' AS input_table, record_no, url, raw_record AS raw,
            headers IS NOT NULL AND cells IS NOT NULL AS well_formed FROM csv_rows
        UNION ALL SELECT 'entity_lines', record_no, url, raw_line, line IS NOT NULL FROM json_rows)
    LEFT JOIN (SELECT input_table, record_no, map_from_entries(list((field, value))) AS f FROM fields GROUP BY ALL)
        USING (input_table, record_no)),
entities AS (SELECT * FROM records WHERE status = 'entity'),
entries AS (
    SELECT *, CASE WHEN as_csv IS NOT NULL THEN 'list_records' WHEN as_json IS NOT NULL THEN 'entity_lines' END
        AS input_table, coalesce(as_csv, as_json).url AS url
    FROM (SELECT *, [r FOR r IN resources IF r.name = 'targets.simple.csv'][-1] AS as_csv,
        [r FOR r IN resources IF r.name = 'entities.ftm.json'][-1] AS as_json FROM dataset_catalog)),
category_entries AS (SELECT * FROM list_categories JOIN entries ON list_contains(datasets, name)),
category_entities AS (SELECT * FROM category_entries JOIN entities USING (input_table, url))"""
