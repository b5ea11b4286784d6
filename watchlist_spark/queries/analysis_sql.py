"""DuckDB SQL equivalents of the graph analysis queries."""

from watchlist_spark.queries.sql_terms import STATEMENTS, clean_text

RESOLVE_ENTITY_CLUSTERS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT entity_id, prop, lower({clean_text("value")}) AS identifier
    FROM ({STATEMENTS}) WHERE prop IN ('registrationNumber', 'email', 'phone')),
links AS (SELECT DISTINCT a.entity_id AS a, b.entity_id AS b FROM holders a JOIN holders b USING (prop, identifier)),
connected AS (
    SELECT DISTINCT entity_id, entity_id AS other FROM ({STATEMENTS})
    UNION SELECT entity_id, b FROM connected JOIN links ON other = a)
SELECT entity_id, min(other) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY entity_id"""

OWNERSHIP_REACH = f"""
WITH RECURSIVE facts AS (FROM ({STATEMENTS}) WHERE value IS NOT NULL),
holdings AS (
    SELECT o.value AS holder, a.value AS asset FROM facts o JOIN facts a USING (entity_id)
    WHERE o.prop = 'owner' AND a.prop = 'asset'),
reached (entity_id, hops, origin_id) USING KEY (entity_id) AS (
    SELECT DISTINCT entity_id, 0, entity_id FROM facts WHERE prop = 'topics' AND value = 'sanction'
    UNION ALL
    SELECT asset, min(hops) + 1, min(origin_id) FROM reached JOIN holdings ON holder = entity_id
    WHERE asset NOT IN (SELECT entity_id FROM recurring.reached) GROUP BY asset)
SELECT * FROM reached"""

SANCTIONED_BY_OWNERSHIP = f"""
WITH RECURSIVE facts AS (FROM ({STATEMENTS}) WHERE value IS NOT NULL),
listed AS (SELECT DISTINCT entity_id FROM facts WHERE prop = 'topics' AND value = 'sanction'),
shares AS (
    SELECT entity_id, max(try_cast(value AS DECIMAL(28, 18))) AS share FROM facts
    WHERE prop = 'percentage' AND regexp_full_match(value, '[0-9]+([.][0-9]+)?') AND try_cast(value AS DOUBLE) <= 100
    GROUP BY entity_id),
holdings AS (
    SELECT a.value AS asset, share, list(o.value) AS holders
    FROM facts o JOIN facts a USING (entity_id) JOIN shares USING (entity_id)
    WHERE o.prop = 'owner' AND a.prop = 'asset' AND o.value != a.value GROUP BY entity_id, asset, share),
passes (ids) AS (
    SELECT list_sort(list(entity_id)) FROM listed
    UNION
    SELECT list_sort(list_distinct(ids || list(asset)))
    FROM (SELECT ids, asset FROM passes, holdings WHERE list_has_any(holders, ids) GROUP BY ALL HAVING sum(share) >= 50)
    GROUP BY ids),
sets AS (SELECT arg_max(ids, len(ids)) AS blocked_ids, arg_min(ids, len(ids)) AS listed_ids FROM passes)
SELECT asset AS entity_id,
    (SELECT arg_min(value, line_no) FROM facts WHERE prop = 'name' AND facts.entity_id = asset) AS name,
    sum(share)::DOUBLE AS blocked_share,
    coalesce(sum(share) FILTER (list_has_any(holders, listed_ids)), 0)::DOUBLE AS listed_share
FROM holdings, sets WHERE list_has_any(holders, blocked_ids) AND NOT list_contains(listed_ids, asset)
GROUP BY asset HAVING sum(share) >= 50"""
