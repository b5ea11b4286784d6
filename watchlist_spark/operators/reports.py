"""Reports over loaded entity tables, unioned into one DataFrame with a ``table_name`` column."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from watchlist_spark.functions.sql import to_columns, identifier, timestamp_literal
from watchlist_spark.functions.text import items
from watchlist_spark.operators.ranking import ranked, top_n_per_group

SAMPLE_COLUMNS = ("name", "entity_type", "country", "dataset", "sanction_program")


def table_counts(tables: DataFrame) -> DataFrame:
    """Return row counts, id counts and the first and last load timestamps for each table."""
    return tables.groupBy("table_name").agg(
        *to_columns(
            "count(*) AS row_count",
            "count(DISTINCT entity_id) AS distinct_ids",
            "count_if(entity_id IS NULL) AS null_id_rows",
            "min(created_at) AS first_created_at",
            "max(created_at) AS last_created_at",
        )
    )


def id_counts(tables: DataFrame) -> DataFrame:
    """Count the rows, distinct ids, duplicated ids and null ids in each table."""
    counts_by_id = tables.groupBy("table_name", "entity_id").count()
    return counts_by_id.groupBy("table_name").agg(
        *to_columns(
            "sum(count) AS row_count",
            "count(entity_id) AS distinct_ids",
            "count_if(entity_id IS NOT NULL AND count > 1) AS repeated_ids",
            "sum(IF(entity_id IS NULL, count, 0)) AS null_id_rows",
        )
    )


def count_by(tables: DataFrame, column: str, keep_nulls: bool = False) -> DataFrame:
    """Count each table's rows by the unsplit value of ``column``, ranked by descending count."""
    quoted_col = identifier(column)
    filtered = tables if keep_nulls else tables.filter(f"{quoted_col} IS NOT NULL")
    counts = filtered.groupBy("table_name", quoted_col).agg(
        expr("count(*) AS row_count")
    )
    return ranked(
        counts, ["table_name"], [desc("row_count"), asc_nulls_last(quoted_col)]
    ).selectExpr("table_name", quoted_col, "row_count", "int(rank) AS count_rank")


def count_by_type_and_country(table: DataFrame) -> DataFrame:
    """Count rows and distinct ids by entity type and country. Missing columns are treated as null."""
    columns = [
        c if c in table.columns else f"string(NULL) AS {c}"
        for c in ("entity_type", "country", "entity_id")
    ]
    return (
        table.selectExpr(*columns)
        .groupBy("entity_type", "country")
        .agg(
            *to_columns(
                "count(*) AS row_count", "count(DISTINCT entity_id) AS entity_count"
            )
        )
    )


def recent_additions(tables: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Return rows created on or after the date ``days`` before ``today``, ranked newest first per table."""
    cutoff = datetime.combine(today - timedelta(days=days), time.min)
    output_cols = ("name", "entity_type", "country", "created_at")
    recent = tables.filter(f"created_at >= {timestamp_literal(cutoff)}").select(
        "object_key", "table_name", *output_cols
    )
    newest_first = [desc("created_at"), desc("object_key")]
    return ranked(recent, ["table_name"], newest_first, "recency_rank").select(
        "object_key", "table_name", "recency_rank", *output_cols
    )


def first_rows(
    tables: DataFrame, limit: int = 10, columns: tuple[str, ...] = SAMPLE_COLUMNS
) -> DataFrame:
    """Return the first ``limit`` rows loaded into each table."""
    sample = top_n_per_group(
        tables, ["table_name"], ["object_key"], limit, "sample_rank"
    )
    return sample.select("object_key", "table_name", "sample_rank", *columns)


def search_names(tables: DataFrame, pattern: str, limit: int = 10) -> DataFrame:
    """Return each table's first ``limit`` rows whose name matches the ILIKE ``pattern``, with the match count."""
    matches = tables.filter(col("name").ilike(pattern))
    match_counts = matches.groupBy("table_name").agg(expr("count(*) AS match_count"))
    return (
        top_n_per_group(matches, ["table_name"], ["object_key"], limit)
        .join(match_counts, "table_name")
        .select(
            "object_key",
            "table_name",
            "name",
            "entity_type",
            "sanction_program",
            "match_count",
        )
    )


def country_program_exposure(tables: DataFrame) -> DataFrame:
    """Count rows, entities and tables by country and sanctions program, exploding both multi-valued columns."""
    return (
        tables.filter("country IS NOT NULL AND sanction_program IS NOT NULL")
        .selectExpr(
            "table_name",
            "entity_id",
            "sanction_program",
            f"explode({items('lower(country)')}) AS country",
        )
        .selectExpr("*", f"explode({items('sanction_program')}) AS program")
        .groupBy("country", "program")
        .agg(
            *to_columns(
                "count(*) AS row_count",
                "count(DISTINCT entity_id) AS entity_count",
                "count(DISTINCT table_name) AS table_count",
            )
        )
    )


def find_cross_listed(tables: DataFrame) -> DataFrame:
    """Return entities that appear in multiple tables, with their table names and all their topics."""
    topics = tables.filter("entity_id IS NOT NULL").selectExpr(
        *("entity_id", "name", "object_key", "table_name", "created_at"),
        f"posexplode_outer({items('topics')}) AS (place, topic)",
    )
    entities = topics.groupBy("entity_id").agg(
        *to_columns(
            "min_by(name, IF(name IS NULL, NULL, object_key)) AS name",
            "sort_array(collect_set(table_name)) AS table_names",
            "sort_array(collect_set(topic)) AS topics",
            "count_if(coalesce(place, 0) = 0) AS row_count",
            "min(created_at) AS first_created_at",
        )
    )
    return entities.filter("size(table_names) > 1")
