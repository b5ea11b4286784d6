"""DuckDB SQL equivalents of the catalog queries."""

_ENTRIES = """SELECT * REPLACE (coalesce(title, 'No title') AS title, coalesce(entity_count, 0) AS entity_count,
        coalesce(target_count, 0) AS target_count),
    CASE WHEN text LIKE '%sanction%' THEN 'sanctions' WHEN text LIKE '%pep%' THEN 'pep'
        WHEN regexp_matches(text, 'crime|criminal|terror') THEN 'crime' WHEN text LIKE '%debarment%' THEN 'debarment'
        WHEN text LIKE '%wanted%' THEN 'wanted' ELSE 'other' END AS dataset_class
    FROM (SELECT *, lower(concat_ws('|', name, title, array_to_string(tags, '|'))) AS text FROM dataset_catalog)"""

CATALOG_SMALL_DATASETS = f"""
SELECT row_number() OVER (ORDER BY target_count, catalog_pos)::INT AS size_rank,
    name, title, entity_count, target_count,
    coalesce(array_to_string([coalesce(r.name, 'Unknown') FOR r IN resources], ', '), '') AS resource_names,
    count(*) OVER () AS qualifying_count
FROM ({_ENTRIES}) WHERE type = 'source' AND target_count BETWEEN 1 AND 999 AND entity_count < 5000
QUALIFY size_rank <= 10"""

CATALOG_CLASSES = f"""
SELECT name, dataset_class, count(*) OVER (PARTITION BY dataset_class) AS class_size FROM ({_ENTRIES})"""

CATALOG_TOP_PER_CLASS = f"""
SELECT dataset_class,
    row_number() OVER (PARTITION BY dataset_class ORDER BY target_count DESC, catalog_pos)::INT AS class_rank,
    name, title, target_count, entity_count
FROM ({_ENTRIES}) QUALIFY class_rank <= 5"""
