"""DuckDB SQL equivalents of the list extraction queries."""

from watchlist_spark.model import CATALOG_COLUMNS, CORE_COLUMNS
from watchlist_spark.queries.sql_terms import (
    LIST_FIELDS,
    render_per_column,
    normalize_field_name,
    aggregate_statements,
    listed,
    blank_to_null,
)

_UNION_COLUMNS = ("alias", "country", "birth_date", "sanction_program")


def _build_extraction_sql(selection_clause: str) -> str:
    return f"""WITH {LIST_FIELDS}
    SELECT catalog_pos, record_no, coalesce(f['source'], 'watchlist') AS source,
        coalesce(f['dataset'], chosen.name) AS dataset, coalesce(f['dataset_title'], title) AS dataset_title,
        f['name'] AS name, f['entity_id'] AS entity_id, f['entity_type'] AS entity_type,
        coalesce(f['last_updated'], updated_at) AS last_updated,
        list_sort([e.key || '=' || e.value FOR e IN map_entries(f)
            IF e.key NOT IN ({listed(CORE_COLUMNS)}, 'last_updated')]) AS other_fields
    FROM (SELECT * FROM entries WHERE {selection_clause}) chosen JOIN entities USING (input_table, url)"""


def _build_long_form_sql(input_table: str) -> str:
    return f"""WITH {LIST_FIELDS}
    SELECT record_no, field, url, value FROM entities JOIN fields USING (input_table, record_no)
    WHERE input_table = '{input_table}'"""


EXTRACT_ALL_DATASETS = _build_extraction_sql(
    """type = 'source' AND target_count > 0 AND entity_count BETWEEN 1 AND 99999
    ORDER BY target_count DESC, catalog_pos LIMIT 50"""
)

EXTRACT_SPECIFIC_DATASETS = _build_extraction_sql(
    """name IN ('xa_asset_freezes', 'xd_port_bans', 'office_holders', 'xh_mayors', 'xj_grant_bans', 'xm_wanted',
    'no_such_list') ORDER BY catalog_pos LIMIT 5"""
)

STANDARDISE_LIST_RECORDS = _build_long_form_sql("list_records")

FLATTEN_ENTITY_LINES = _build_long_form_sql("entity_lines")

PUBLISH_CATEGORY_DROP = f"""WITH {LIST_FIELDS}
SELECT category, CASE WHEN n > 0 THEN 'success' ELSE 'failed' END AS status,
    CASE WHEN n > 0 THEN '20250630/' || file_name END AS file_path,
    (SELECT count(*) FROM category_entries e WHERE e.category = c.category) AS dataset_count,
    coalesce(n, 0) AS entity_count, coalesce(names, []) AS field_names
FROM list_categories c LEFT JOIN (
    SELECT category, count(*) AS n,
        list_sort(list_distinct(flatten(list(map_keys(f))) || [{listed(CATALOG_COLUMNS)}])) AS names
    FROM category_entities GROUP BY category) USING (category)"""

UNION_CANONICAL_ENTITIES = f"""WITH {LIST_FIELDS}
SELECT input_table, record_no, f['entity_id'] AS entity_id, f['name'] AS name,
    coalesce(f['entity_type'], f['schema']) AS entity_type, coalesce(f['alias'], f['aliases']) AS alias,
    coalesce(f['country'], f['countries']) AS country, coalesce(f['birth_date'], f['birthdate']) AS birth_date,
    coalesce(f['sanction_program'], f['program'], f['sanctions']) AS sanction_program
FROM entities
UNION ALL
SELECT 'entity_statements', first_line, entity_id, name, {render_per_column("nullif(@, '')", ("entity_type", *_UNION_COLUMNS))}
FROM ({aggregate_statements(_UNION_COLUMNS)})"""

EXTRACTION_REJECTS = f"""WITH {LIST_FIELDS}
SELECT input_table, record_no, status AS reason FROM records WHERE status != 'entity'
UNION ALL
SELECT 'entity_statements', line_no, CASE WHEN coalesce(entity_id, '') = '' THEN 'no_id'
    WHEN {blank_to_null("value")} IS NULL THEN 'blank'
    WHEN count({blank_to_null("value")}) FILTER (prop = 'name') OVER (PARTITION BY entity_id) = 0 THEN 'no_name'
    END AS reason
FROM entity_statements QUALIFY reason IS NOT NULL"""

PREVIEW_LISTS = f"""WITH {LIST_FIELDS}
SELECT input_table, url, row_number() OVER (PARTITION BY input_table, url ORDER BY record_no)::INT AS record_rank,
    record_no, {render_per_column("coalesce(f['@'], 'N/A') AS @", ("name", "entity_id"))},
    coalesce(f['entity_type'], f['schema'], 'N/A') AS entity_type,
    {render_per_column("coalesce(f['@'], 'N/A') AS @", ("country", "topics"))}
FROM records WHERE status IN ('entity', 'no_name') QUALIFY record_rank <= 5"""

EXTRACTION_DATASET_METRICS = f"""WITH {LIST_FIELDS}
SELECT name AS dataset,
    CASE input_table WHEN 'list_records' THEN 'csv' WHEN 'entity_lines' THEN 'json' ELSE 'none' END AS resource_format,
    url, count(status) AS record_count, count(*) FILTER (status = 'blank') AS blank_count,
    count(*) FILTER (status = 'malformed') AS malformed_count, count(*) FILTER (status = 'no_name') AS nameless_count,
    count(*) FILTER (status = 'entity') AS extracted_count,
    count(DISTINCT f['entity_id']) FILTER (status = 'entity') AS distinct_ids
FROM entries LEFT JOIN records USING (input_table, url) GROUP BY name, input_table, url"""

EXTRACTION_TYPE_BREAKDOWN = f"""WITH {LIST_FIELDS}
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, min([catalog_pos, record_no]))::INT AS type_rank,
    coalesce(f['entity_type'], 'Unknown') AS entity_type, count(*) AS entity_count,
    sum(count(*)) OVER (PARTITION BY category)::BIGINT AS category_total
FROM category_entities GROUP BY category, entity_type QUALIFY type_rank <= 5"""

FIELD_USAGE_RANKING = f"""WITH {LIST_FIELDS},
uses AS (
    SELECT input_table, record_no, field, place FROM entities JOIN fields USING (input_table, record_no)
    UNION ALL SELECT input_table, record_no, unnest([{listed(CATALOG_COLUMNS)}]), -3 FROM entities),
usage AS (
    SELECT field, count(DISTINCT (input_table, record_no)) AS entity_count,
        min([(input_table = 'entity_lines')::BIGINT, record_no, place]) AS seen
    FROM uses GROUP BY field)
SELECT field, row_number() OVER (
        ORDER BY list_position([{listed(CORE_COLUMNS)}], field) NULLS LAST, entity_count DESC, seen)::INT AS column_pos,
    entity_count, 100 * entity_count / (SELECT count(*) FROM entities) AS fill_percent
FROM usage"""

HEADER_NAME_MAPPING = f"""WITH {LIST_FIELDS},
header_cells AS (
    SELECT *, headers[place] AS header_text, {normalize_field_name("headers[place]")} AS field,
        {blank_to_null("cells[place]")} IS NOT NULL AS filled
    FROM (SELECT *, generate_subscripts(headers, 1) AS place FROM csv_rows WHERE cells IS NOT NULL))
SELECT url, raw_header, place::INT AS header_pos, header_text, field, count(*) FILTER (filled) AS filled_count,
    count(*) FILTER (filled AND field != '' AND place < winner) AS overridden_count
FROM (SELECT *, max(place) FILTER (filled) OVER (PARTITION BY record_no, field) AS winner FROM header_cells)
GROUP BY ALL"""
