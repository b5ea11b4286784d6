"""DuckDB SQL equivalents of the reports on the loaded tables."""

from watchlist_spark.model import COMPARED_COLUMNS
from watchlist_spark.queries.sql_terms import render_per_column, items


def _count_by(column: str, condition: str) -> str:
    return f"""
    SELECT table_name, {column}, count(*) AS row_count,
        row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, {column} NULLS LAST)::INT AS count_rank
    FROM loaded_entities WHERE {condition} GROUP BY table_name, {column}"""


REPORT_TABLE_COUNTS = """
SELECT table_name, count(*) AS row_count, count(DISTINCT entity_id) AS distinct_ids,
    count(*) - count(entity_id) AS null_id_rows, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM loaded_entities GROUP BY table_name"""

REPORT_BY_ENTITY_TYPE = f"""
SELECT table_name, count_rank, entity_type, row_count FROM ({_count_by("entity_type", "true")})"""

REPORT_BY_COUNTRY = _count_by("country", "country IS NOT NULL")

REPORT_BY_PROGRAM = _count_by("sanction_program", "sanction_program IS NOT NULL")

REPORT_RECENT_ADDITIONS = """
SELECT object_key, table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY created_at DESC, object_key DESC) AS recency_rank,
    name, entity_type, country, created_at
FROM loaded_entities WHERE created_at >= DATE '2025-06-30' - INTERVAL 7 DAYS"""

REPORT_SAMPLE_ROWS = """
SELECT object_key, table_name, row_number() OVER (PARTITION BY table_name ORDER BY object_key)::INT AS sample_rank,
    name, entity_type, country, dataset, sanction_program
FROM loaded_entities QUALIFY sample_rank <= 10"""

SEARCH_NAME_PATTERN = """
SELECT object_key, table_name, name, entity_type, sanction_program,
    count(*) OVER (PARTITION BY table_name) AS match_count
FROM loaded_entities WHERE name ILIKE '%company%'
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY object_key) <= 10"""

REPORT_COUNTRY_PROGRAM_EXPOSURE = f"""
SELECT place AS country, program, count(*) AS row_count, count(DISTINCT entity_id) AS entity_count,
    count(DISTINCT table_name) AS table_count
FROM loaded_entities, unnest({items("lower(country)")}) c(place), unnest({items("sanction_program")}) p(program)
GROUP BY place, program"""

REPORT_CROSS_LISTED = f"""
SELECT entity_id, arg_min(name, object_key) AS name, list_sort(list(DISTINCT table_name)) AS table_names,
    list_sort(list_distinct(flatten(list({items("topics")})))) AS topics,
    count(*) AS row_count, min(created_at) AS first_created_at
FROM loaded_entities WHERE entity_id IS NOT NULL GROUP BY entity_id HAVING count(DISTINCT table_name) > 1"""

AUDIT_DUPLICATE_KEYS = f"""
SELECT table_name, entity_id, count(*) AS row_count, min(object_key) AS first_key, max(object_key) AS last_key,
    count(DISTINCT [{render_per_column('"@"', COMPARED_COLUMNS)}]) AS variant_count,
    list_sort(list_distinct([{render_per_column('''CASE WHEN count(DISTINCT ["@"]) > 1 THEN '@' END''', COMPARED_COLUMNS)}]))
        AS differing_columns
FROM loaded_entities WHERE entity_id IS NOT NULL GROUP BY table_name, entity_id HAVING count(*) > 1"""
