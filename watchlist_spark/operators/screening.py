"""Name screening against the loaded tables.

Names can be heavily skewed: a placeholder may appear in a third of all requests, and a common name in as
many listed rows. The listed side is therefore always pre-aggregated to a few rows per name before joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchlist_spark.functions.entity_names import name_key, normalize_name
from watchlist_spark.functions.sql import to_columns
from watchlist_spark.functions.text import items, trim_whitespace
from watchlist_spark.operators.frames import with_costly_column
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup
from watchlist_spark.operators.similarity import (
    match_by_trigrams,
    match_within_two_edits,
)
from watchlist_spark.session import run_concurrently
from watchlist_spark.storage import checkpoint

# Shorter names would match too many others within an edit distance of 2.
MIN_FUZZY_LENGTH = 8

LISTED_NAMES = "array_prepend(split(coalesce(alias, ''), ';'), name)"


def screen_exact(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """Summarize each request's hits on listed names and aliases, ignoring case, punctuation and word order."""
    listed_names = checkpoint(
        _explode_name_keys(tables, f"{items('birth_date')} AS birth_dates")
    )
    name_hits = listed_names.groupBy("name_key").agg(
        *to_columns(
            "count(*) AS hits",
            "sort_array(collect_set(table_name)) AS tables",
            "min(object_key) AS first_object_key",
        )
    )
    birth_date_hits = (
        listed_names.selectExpr("name_key", "explode(birth_dates) AS born")
        .groupBy("name_key", "born")
        .count()
    )
    request_keys = deduplicate_requests(requests).selectExpr(
        "request_id",
        f"{name_key('subject_name')} AS name_key",
        f"{trim_whitespace('birth_date')} AS born",
    )
    with_hits = join_lookup(request_keys, name_hits, ["name_key"], "left")
    return join_lookup(
        with_hits, birth_date_hits, ["name_key", "born"], "left"
    ).selectExpr(
        "request_id",
        "coalesce(hits, 0) AS hit_count",
        "coalesce(count, 0) AS birth_date_hits",
        "coalesce(tables, array()) AS table_names",
        "first_object_key",
    )


def count_hits_per_table(tables: DataFrame) -> DataFrame:
    """Return the matching row count and first object key for each name key and table."""
    return (
        _explode_name_keys(tables)
        .groupBy("name_key", "table_name")
        .agg(
            *to_columns("count(*) AS hit_count", "min(object_key) AS first_object_key")
        )
    )


def alerts(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one alert per request and matching table, using ``hits`` from ``count_hits_per_table``."""
    request_keys = requests.selectExpr(
        "request_id", "requested_at", f"{name_key('subject_name')} AS name_key"
    )
    matches = join_lookup(request_keys, hits, ["name_key"])
    return matches.select(
        "request_id", "table_name", "requested_at", "hit_count", "first_object_key"
    ).distinct()


def find_new_name_hits(
    requests: DataFrame, tables: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return alerts for past requests that match a table only through a name or alias in ``incoming``.

    ``incoming`` holds rows not yet loaded, with ``row_no``, ``table_name``, ``name`` and ``alias``. Only
    names that are new to their table are screened, so earlier alerts are not raised again.
    """
    incoming_hits = count_hits_per_table(
        incoming.withColumnRenamed("row_no", "object_key")
    )
    new_hits = incoming_hits.join(
        count_hits_per_table(tables), ["name_key", "table_name"], "left_anti"
    )
    return alerts(requests, broadcast_if_small(new_hits)).withColumnRenamed(
        "first_object_key", "first_row_no"
    )


def screen_fuzzy(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the best match and candidate count for each request within edit distance 2 of a listed name."""
    request_names = _with_normalised_name(
        deduplicate_requests(requests), "subject_name", MIN_FUZZY_LENGTH
    ).select("request_id", "form")
    listed_names = (
        _with_normalised_name(tables, "name", MIN_FUZZY_LENGTH)
        .groupBy("form")
        .agg(
            *to_columns(
                "count(*) AS row_count",
                "min(object_key) AS object_key",
                "min_by(name, object_key) AS listed_name",
            )
        )
    )
    request_names, listed_names = run_concurrently(
        tables.sparkSession,
        lambda: checkpoint(request_names),
        lambda: checkpoint(listed_names),
    )
    candidate_pairs = match_within_two_edits(
        request_names.select("form").distinct(), listed_names.select("form")
    )
    best_matches = (
        join_lookup(
            candidate_pairs,
            listed_names.withColumnRenamed("form", "listed").hint("merge"),
            ["listed"],
        )
        .groupBy(expr("wanted AS form"))
        .agg(
            *to_columns(
                "min(struct(distance, object_key, listed_name)) AS best",
                "sum(row_count) AS candidate_count",
            )
        )
    )
    return join_lookup(request_names, best_matches, ["form"]).select(
        "request_id",
        "best.object_key",
        "best.listed_name",
        "best.distance",
        "candidate_count",
    )


def find_near_duplicates(tables: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return pairs of listed names with high trigram similarity, which may be spelling variants of one entity."""
    return match_by_trigrams(
        _with_normalised_name(tables, "name", 3).select("form").distinct(), threshold
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests that were delivered more than once."""
    return requests.select(
        "request_id", "subject_name", "birth_date", "country"
    ).distinct()


def _explode_name_keys(tables: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode each loaded row into one row per distinct name key from its name and aliases."""
    name_keys = (
        f"array_distinct(transform({LISTED_NAMES}, spelling -> {name_key('spelling')}))"
    )
    listings = tables.selectExpr(
        "object_key", "table_name", "name", "alias", *extra_exprs
    )
    return listings.selectExpr(
        "* EXCEPT (name, alias)", f"explode({name_keys}) AS name_key"
    ).filter("name_key != ''")


def _with_normalised_name(df: DataFrame, name_col: str, min_length: int) -> DataFrame:
    return with_costly_column(df, "form", expr(normalize_name(name_col))).filter(
        f"length(form) >= {min_length}"
    )
