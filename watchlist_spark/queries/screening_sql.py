"""DuckDB SQL equivalents of the screening queries. They compare all pairs, so they only suit small tables."""

from watchlist_spark.queries.sql_terms import (
    LISTED_KEYS,
    LATEST_DROP_ROWS,
    items,
    name_key,
    to_stored_value,
    trim_whitespace,
    words,
)

_NORMALIZED_LISTED_NAMES = f"SELECT object_key, name, array_to_string({words('name')}, ' ') AS form FROM loaded_entities"

# DuckDB computes edit distance on bytes, so map each non-ASCII character to a single byte first.
_SINGLE_BYTE_ENCODING = "array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(@, '')], '')"

SCREEN_NAMES_EXACT = f"""
SELECT request_id, count(object_key) AS hit_count,
    count(*) FILTER (list_contains({items("l.birth_date")}, {trim_whitespace("r.birth_date")})) AS birth_date_hits,
    list_sort(list_distinct(list(table_name))) AS table_names, min(object_key) AS first_object_key
FROM (SELECT DISTINCT *, {name_key("subject_name")} AS name_key FROM screening_requests) r
LEFT JOIN ({LISTED_KEYS}) l USING (name_key) GROUP BY request_id"""

SCREEN_NAMES_FUZZY = f"""
WITH asked AS (SELECT DISTINCT request_id, array_to_string({words("subject_name")}, ' ') AS form
    FROM screening_requests),
a AS MATERIALIZED (SELECT *, regexp_replace(form, '[^ -~]', '?', 'g') AS rough FROM asked WHERE length(form) >= 8),
l AS MATERIALIZED (SELECT *, regexp_replace(form, '[^ -~]', '?', 'g') AS rough
    FROM ({_NORMALIZED_LISTED_NAMES}) WHERE length(form) >= 8),
near AS MATERIALIZED (
    SELECT request_id, object_key, name, a.form AS ours, l.form AS theirs,
        list_distinct(string_split(a.form || l.form, '')) AS letters
    FROM a, l WHERE levenshtein(a.rough, l.rough) <= 2)
SELECT request_id, object_key, name AS listed_name, distance, count(*) OVER (PARTITION BY request_id) AS candidate_count
FROM (SELECT *, levenshtein({_SINGLE_BYTE_ENCODING.replace("@", "ours")}, {_SINGLE_BYTE_ENCODING.replace("@", "theirs")})::INT AS distance
    FROM near)
WHERE distance <= 2 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, object_key) = 1"""

RESCREEN_AFTER_DROP = f"""
WITH arriving AS (
    SELECT row_no, table_name, {name_key("spelling")} AS name_key
    FROM (SELECT *, unnest(list_append({items(to_stored_value("alias"))}, {to_stored_value("name")})) AS spelling
          FROM ({LATEST_DROP_ROWS}) WHERE NOT unfit))
SELECT request_id, table_name, requested_at, count(DISTINCT row_no) AS hit_count, min(row_no) AS first_row_no
FROM arriving ANTI JOIN ({LISTED_KEYS}) USING (table_name, name_key)
JOIN screening_requests ON name_key = {name_key("subject_name")} GROUP BY ALL"""

NEAR_DUPLICATE_NAMES = f"""
WITH sets AS (
    SELECT form, list_distinct([form[i:i + 2] FOR i IN range(1, length(form) - 1)]) AS grams
    FROM (SELECT DISTINCT form FROM ({_NORMALIZED_LISTED_NAMES}) WHERE length(form) >= 3)),
grams AS (SELECT form, len(grams) AS size, unnest(grams) AS gram FROM sets)
SELECT a.form AS name_a, b.form AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.form < b.form
GROUP BY a.form, b.form, a.size, b.size HAVING similarity >= 0.7"""
