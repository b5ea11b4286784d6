"""The end-to-end workflow queries in DuckDB SQL."""

from watchlist_spark.model import STANDARD_COLUMNS
from watchlist_spark.queries.sql_terms import (
    LIST_FIELDS,
    render_per_column,
    to_stored_value,
)
from watchlist_spark.queries.statements_sql import CONSOLIDATED

_STORED_FIELD = to_stored_value("f['@']") + " AS @"

# Object keys are excluded because they depend on how the unified file was split into part files.
CONSOLIDATED_TABLE_WITHOUT_KEYS = f"""
SELECT first_line, {render_per_column(to_stored_value('c."@"') + ' AS "@"', STANDARD_COLUMNS)} FROM ({CONSOLIDATED}) c"""

EXTRACT_LOAD_REPORT = f"""WITH {LIST_FIELDS}
SELECT entity_type, country, count(*) AS row_count, count(DISTINCT entity_id) AS entity_count
FROM (SELECT {render_per_column(_STORED_FIELD, ("entity_type", "country", "entity_id"))}
      FROM category_entities WHERE category = 'sanctions')
GROUP BY ALL"""

NIGHTLY_FETCH_AND_LOAD = f"""WITH {LIST_FIELDS}
SELECT * FROM (
    SELECT category, catalog_pos, record_no, table_name,
        {render_per_column(_STORED_FIELD, ("name", "entity_id", "entity_type", "country"))},
        {to_stored_value("coalesce(f['dataset'], e.name)")} AS dataset
    FROM category_entities e)
ANTI JOIN loaded_entities USING (table_name, entity_id)"""
