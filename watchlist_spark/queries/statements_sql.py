"""DuckDB SQL equivalents of the entity statement queries."""

from watchlist_spark.model import MULTI_VALUE_COLUMNS, PROP_COLUMNS, STANDARD_COLUMNS
from watchlist_spark.queries.sql_terms import (
    STATEMENTS,
    render_per_column,
    aggregate_statements,
    blank_to_null,
)

WATCHED = ("alias", "country", "topics", "sanction_program")

CONSOLIDATED = f"""SELECT *, 'watchlist' AS source, 'default' AS dataset, 'Watchlist Default' AS dataset_title,
    '' AS last_updated FROM ({aggregate_statements(MULTI_VALUE_COLUMNS)})"""

EXTRACT_CONSOLIDATED = (
    f"""SELECT {render_per_column('"@"', STANDARD_COLUMNS)} FROM ({CONSOLIDATED})"""
)

REFRESH_CONSOLIDATED = f"""
SELECT entity_id, CASE WHEN earlier.name IS NULL THEN 'added' ELSE 'changed' END AS change_type,
    {render_per_column("merged.@", ("name", *WATCHED))}
FROM ({aggregate_statements(WATCHED)}) merged
LEFT JOIN ({aggregate_statements(WATCHED, "first_seen IS NULL OR first_seen < TIMESTAMP '2025-06-01'")}) earlier USING (entity_id)
WHERE {render_per_column("merged.@ IS DISTINCT FROM earlier.@", ("name", *WATCHED), " OR ")}"""

STATEMENT_ENTITY_COUNT = f"""
SELECT count(*) AS statement_count, count(*) - count(nullif(entity_id, '')) AS no_id_count,
    count(DISTINCT nullif(entity_id, '')) AS entity_count,
    count(DISTINCT nullif(entity_id, '')) FILTER (prop = 'name' AND {blank_to_null("value")} IS NOT NULL)
        AS named_entity_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM ({STATEMENTS}) GROUP BY entity_id)) AS max_statements
FROM entity_statements"""

STATEMENT_PROPERTY_COVERAGE = f"""
SELECT coalesce(prop, '') AS prop, any_value((MAP {PROP_COLUMNS})[prop]) AS target_column,
    count(*) AS statement_count, count(*) - count(value) AS blank_count,
    count(DISTINCT entity_id) FILTER (value IS NOT NULL) AS entity_count, count(DISTINCT value) AS distinct_values
FROM ({STATEMENTS}) GROUP BY 1"""

STATEMENT_CONFLICTS = f"""
SELECT entity_id, kept_name, len(names) AS name_count,
    list_sort([n FOR n IN names IF n != kept_name AND NOT list_contains(aliases, n)]) AS lost_names, entity_types
FROM (
    SELECT entity_id, arg_min(value, line_no) FILTER (prop = 'name') AS kept_name,
        list_distinct(list(CASE WHEN prop = 'name' THEN value END)) AS names,
        list_distinct(list(CASE WHEN prop IN ('alias', 'previousName', 'weakAlias') THEN value END)) AS aliases,
        list_sort(list_distinct(list(nullif(schema, '')))) AS entity_types
    FROM ({STATEMENTS}) GROUP BY entity_id)
WHERE kept_name IS NOT NULL AND (len(names) > 1 OR len(entity_types) > 1)"""

REPORT_LISTING_TREND = f"""
SELECT dataset, month_start, count(*) AS new_entities,
    sum(count(*)) OVER (PARTITION BY dataset ORDER BY month_start)::BIGINT AS total_entities
FROM (SELECT dataset, entity_id, date_trunc('month', min(first_seen))::DATE AS month_start
      FROM ({STATEMENTS}) GROUP BY ALL)
WHERE dataset IS NOT NULL AND month_start IS NOT NULL GROUP BY dataset, month_start"""

REPORT_DATASET_OVERLAP = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS size FROM (SELECT DISTINCT dataset, entity_id
        FROM ({STATEMENTS})))
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, count(*) AS shared_entities,
    a.size AS entities_a, b.size AS entities_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.entity_id = b.entity_id AND a.dataset < b.dataset
GROUP BY a.dataset, b.dataset, a.size, b.size"""

APPROX_VALUE_LENGTHS = f"""
SELECT prop, count(*) AS value_count, max(size) AS max_length, count(*) FILTER (size > 65535) AS overlong_count,
    quantile_disc(size, 0.5) AS p50, quantile_disc(size, 0.9) AS p90, quantile_disc(size, 0.99) AS p99
FROM (SELECT prop, length({blank_to_null("value")})::INT AS size FROM entity_statements)
WHERE prop IS NOT NULL AND size IS NOT NULL GROUP BY prop"""
