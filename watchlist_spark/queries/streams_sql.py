"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from watchlist_spark.model import TYPED_SCHEMA
from watchlist_spark.queries.loading_sql import cast_columns_sql
from watchlist_spark.queries.sql_terms import (
    LIST_FIELDS,
    LISTED_KEYS,
    ROUTED_ROWS,
    render_per_column,
    aggregate_statements,
    name_key,
    blank_to_null,
)
from watchlist_spark.queries.statements_sql import WATCHED

_OUTPUT_SCHEMA = (
    dict.fromkeys(("entity_id", "name", "entity_type", "country", "dataset"), "string")
    | TYPED_SCHEMA
)

STREAM_DROP_INGEST = f"""
SELECT row_no, folder, table_name, {cast_columns_sql(_OUTPUT_SCHEMA)}
FROM ({ROUTED_ROWS}) r ANTI JOIN loaded_entities l ON l.table_name = r.table_name AND l.entity_id = r.id
WHERE NOT unfit QUALIFY id IS NULL OR row_no = min(row_no) OVER (PARTITION BY table_name, id)"""

STREAM_STATEMENT_ENTITIES = f"""
SELECT entity_id, name, entity_type, {render_per_column("@", WATCHED)}, statement_count FROM ({aggregate_statements(WATCHED)})"""

STREAM_DAILY_STATEMENT_COUNTS = f"""
SELECT coalesce(dataset, 'unknown') AS dataset, first_seen::DATE AS seen_date, count(*) AS statement_count,
    count({blank_to_null("value")}) FILTER (prop = 'name') AS name_count,
    count(*) - count(nullif(entity_id, '')) AS no_id_count, count(*) - count({blank_to_null("value")}) AS blank_count
FROM entity_statements WHERE first_seen IS NOT NULL GROUP BY 1, 2"""

STREAM_ENTITY_LINES = f"""WITH {LIST_FIELDS}
SELECT url, f['entity_id'] AS entity_id, record_no, {render_per_column("f['@'] AS @", ("name", "entity_type", "country", "topics"))},
    count(*) OVER versions AS version_count
FROM entities WHERE input_table = 'entity_lines' AND f['entity_id'] IS NOT NULL
WINDOW versions AS (PARTITION BY url, f['entity_id']) QUALIFY record_no = max(record_no) OVER versions"""

STREAM_SCREENING_ALERTS = f"""
SELECT request_id, table_name, requested_at, count(DISTINCT object_key) AS hit_count,
    min(object_key) AS first_object_key
FROM screening_requests JOIN ({LISTED_KEYS}) ON name_key = {name_key("subject_name")} GROUP BY ALL"""
