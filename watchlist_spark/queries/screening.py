"""Queries that screen names against the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators import screening
from watchlist_spark.operators.candidates import rank_candidates
from watchlist_spark.operators.editions import get_upsert_rows
from watchlist_spark.sources.tables import read_table
from watchlist_spark.storage import scratch_path, write_table


def screen_names_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request against names and aliases, ignoring case, punctuation and word order."""
    return screening.screen_exact(*_read_requests_and_entities(spark, data_dir))


def screen_names_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest listed name for each request, within an edit distance of two."""
    return screening.screen_fuzzy(*_read_requests_and_entities(spark, data_dir))


def screen_across_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate groups per request, matching across scripts, accents, initials, phonetic variants and typos.

    Also writes each group's member rows to a separate table.
    """
    ranking, members = rank_candidates(*_read_requests_and_entities(spark, data_dir))
    write_table(members, scratch_path(spark, "members"))
    return ranking


def rescreen_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen past requests against names and aliases that upserting the latest drop adds (ongoing monitoring)."""
    drop_rows, categories = (
        read_table(spark, data_dir, name) for name in ("drop_rows", "list_categories")
    )
    upsert_rows = get_upsert_rows(
        drop_rows, categories, {"name": "string", "alias": "string"}
    ).filter("NOT is_unfit")
    return screening.find_new_name_hits(
        *_read_requests_and_entities(spark, data_dir), upsert_rows
    )


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of listed names with a trigram similarity of at least 0.7."""
    return screening.find_near_duplicates(
        read_table(spark, data_dir, "loaded_entities")
    )


def _read_requests_and_entities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "screening_requests"), read_table(
        spark, data_dir, "loaded_entities"
    )
