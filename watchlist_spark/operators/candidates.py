"""Screening candidate ranking, matching names across scripts, accents, phonetic variants, initials and typos."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchlist_spark.functions.entity_names import (
    token_sort_key,
    name_key,
    romanised,
    phonetic_codes,
    words,
)
from watchlist_spark.functions.sql import case_when, to_columns
from watchlist_spark.functions.text import items
from watchlist_spark.operators.frames import repartition_for_fanout
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.operators.screening import (
    LISTED_NAMES,
    MIN_FUZZY_LENGTH,
    deduplicate_requests,
)
from watchlist_spark.operators.similarity import match_within_two_edits
from watchlist_spark.session import run_concurrently
from watchlist_spark.storage import checkpoint

# Candidates are scored out of 100: points for the name match type, plus points for each matching attribute.
NAME_POINTS = {"exact": 70, "romanised": 65, "typo": 55, "sound": 50, "initials": 40}
BIRTH_YEAR_POINTS = 20
COUNTRY_POINTS = 10

# The forms under which a watchlist name is indexed, and which of them each form of a request name
# is matched against. Initials match in both directions: abbreviated to full, and full to abbreviated.
_LISTED_FORMS_EXPR = "stack(5, 'exact', exact, 'latin', latin, 'sound', sound, 'short', short_1, 'short', short_2)"
_REQUEST_FORMS_EXPR = """stack(6,
    'exact', exact, 'exact',
    'latin', latin, 'romanised',
    'sound', sound, 'sound',
    'short', sound, 'initials',
    'sound', short_1, 'initials',
    'sound', short_2, 'initials')"""


class Candidates(NamedTuple):
    ranking: DataFrame
    """One row per request and candidate group: rank, score, match evidence, ``group_key``, the
    group's ``row_count``, and details of its first row."""
    members: DataFrame
    """The ``object_key`` of every row in each ``group_key``."""


def rank_candidates(requests: DataFrame, tables: DataFrame) -> Candidates:
    """Rank all candidates for each request by descending score, grouping rows with the same match evidence.

    Rows are indexed under every combination of name form, optional birth year and optional country.
    All rows under an index entry get the same score from it, so they form one group, and a request
    matches a group once no matter how common the name is. Entries with identical rows share a group.
    A row may also appear in a broader, lower-ranked group; its own score is that of its best group.
    """
    listed_forms, request_forms = _build_name_forms(requests, tables)
    shared_forms = broadcast_if_small(
        listed_forms.select("form")
        .distinct()
        .join(request_forms.select("form").distinct().hint("merge"), "form")
    )
    entries = checkpoint(
        _build_index_entries(listed_forms, shared_forms)
        .select("entry", "object_key")
        .distinct()
    )
    group_key_expr = (
        "xxhash64(sum(CAST(xxhash64(object_key) AS decimal(28)))) AS group_key"
    )
    groups = entries.groupBy("entry").agg(
        *to_columns(
            group_key_expr, "count(*) AS row_count", "min(object_key) AS object_key"
        )
    )
    details = tables.selectExpr(
        "object_key", "table_name", "entity_id", "name AS listed_name"
    )
    index = broadcast_if_small(groups.join(details, "object_key"))

    attribute_score_expr = (
        f"IF(year != '', {BIRTH_YEAR_POINTS}, 0) + IF(place != '', {COUNTRY_POINTS}, 0)"
    )
    evidence_expr = f"""struct({case_when("match_kind", NAME_POINTS)} + {attribute_score_expr} AS score, match_kind,
                          year != '' AS same_birth_year, place != '' AS same_country)"""
    group_columns = ["group_key", "row_count", *details.columns]
    rank_window = (
        "PARTITION BY request_id ORDER BY evidence.score DESC, object_key, group_key"
    )
    ranking = (
        _build_index_entries(request_forms, shared_forms)
        .join(index, "entry")
        # Partition by request so that the aggregation and the ranking window share one shuffle.
        .repartition("request_id")
        .groupBy("request_id", *group_columns)
        .agg(expr(f"max({evidence_expr}) AS evidence"))
        .selectExpr(
            "request_id",
            f"row_number() OVER ({rank_window}) AS candidate_rank",
            *group_columns,
            "evidence.*",
        )
    )
    members = entries.join(index.select("entry", "group_key"), "entry").select(
        "group_key", "object_key"
    )
    return Candidates(ranking, members.distinct())


def _build_name_forms(
    requests: DataFrame, tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the name forms to index for watchlist rows and the forms to look up for requests."""
    listed_names = (
        repartition_for_fanout(
            tables.select(
                "object_key", "name", "alias", "birth_date", "country", "nationality"
            ),
            "object_key",
        )
        .selectExpr("*", *_year_and_place_exprs("concat_ws(';', country, nationality)"))
        .selectExpr("object_key", "years", "places", f"explode({LISTED_NAMES}) AS name")
    )
    request_names = repartition_for_fanout(
        deduplicate_requests(requests), "request_id"
    ).selectExpr(
        "request_id", *_year_and_place_exprs("country"), "subject_name AS name"
    )
    listed_names, request_names = run_concurrently(
        tables.sparkSession,
        lambda: _with_name_forms(listed_names),
        lambda: _with_name_forms(request_names),
    )

    # Match typos in the original word order, since a typo in a first letter could change the sorted order.
    def get_distinct_spellings(names: DataFrame) -> DataFrame:
        return names.filter("written != ''").selectExpr("written AS form").distinct()

    typos = match_within_two_edits(
        get_distinct_spellings(request_names),
        get_distinct_spellings(listed_names),
        short=MIN_FUZZY_LENGTH,
    ).filter("distance > 0")
    corrections = typos.selectExpr("wanted AS written", f"{name_key('listed')} AS text")
    corrected_names = request_names.join(broadcast_if_small(corrections), "written")
    request_forms = request_names.selectExpr(
        "*", f"{_REQUEST_FORMS_EXPR} AS (kind, text, match_kind)"
    ).unionByName(
        corrected_names.selectExpr("*", "'latin' AS kind", "'typo' AS match_kind")
    )
    listed_forms = listed_names.selectExpr("*", f"{_LISTED_FORMS_EXPR} AS (kind, text)")
    return tuple(
        df.filter("text != ''").selectExpr("*", "xxhash64(kind, text) AS form")
        for df in (listed_forms, request_forms)
    )


def _year_and_place_exprs(countries_expr: str) -> list[str]:
    """Return SQL expressions for the birth ``years`` and ``places`` arrays, each starting with '' as a wildcard."""
    return [
        "array_union(array(''), regexp_extract_all(coalesce(birth_date, ''), '[0-9]{4}', 0)) AS years",
        f"array_prepend({items(f'lower({countries_expr})')}, '') AS places",
    ]


def _with_name_forms(names: DataFrame) -> DataFrame:
    """Replace ``name`` with progressively looser match keys.

    The short forms abbreviate the first word, or all but the last word, to initials.
    """

    def build_initials_key(n_initials_expr: str) -> str:
        return token_sort_key(
            f"transform(heard, (sound, at) -> IF(at < {n_initials_expr}, left(latin_words[at], 1), sound))"
        )

    return checkpoint(
        names.selectExpr("*", f"{words(romanised('name'))} AS latin_words")
        .selectExpr("*", f"{phonetic_codes('latin_words')} AS heard")
        .selectExpr(
            "* EXCEPT (name, latin_words, heard)",
            f"{name_key('name')} AS exact",
            f"{token_sort_key('latin_words')} AS latin",
            "array_join(latin_words, ' ') AS written",
            f"{token_sort_key('heard')} AS sound",
            f"IF(size(heard) > 1, {build_initials_key('1')}, NULL) AS short_1",
            f"IF(size(heard) > 2, {build_initials_key('size(heard) - 1')}, NULL) AS short_2",
        )
    )


def _build_index_entries(forms: DataFrame, shared_forms: DataFrame) -> DataFrame:
    """Build index entries for forms present on both sides, with and without each birth year and country."""
    return (
        forms.join(shared_forms, "form", "left_semi")
        .selectExpr("*", "explode(years) AS year")
        .selectExpr("*", "explode(places) AS place")
        .selectExpr("*", "xxhash64(form, year, place) AS entry")
    )
