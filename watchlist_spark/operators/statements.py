"""Aggregate statements (one fact per line) into one row per entity."""

from collections.abc import Sequence
from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchlist_spark.functions.sql import case_when, to_columns, literal, is_in
from watchlist_spark.functions.text import is_blank, join_values, trim_whitespace
from watchlist_spark.model import (
    CONSOLIDATED_DATASET,
    CONSOLIDATED_TITLE,
    MULTI_VALUE_COLUMNS,
    PROP_COLUMNS,
    SOURCE,
    STANDARD_COLUMNS,
)
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup

HAS_ID = "entity_id != ''"
MISSING_ID = "coalesce(entity_id, '') = ''"
IS_NAME_STATEMENT = f"(prop = 'name' AND NOT {is_blank('value')})"

# A fact is a value prefixed with a one-letter column tag, so sorting facts groups them by column.
_TAGS = dict(zip(("name", *MULTI_VALUE_COLUMNS), ascii_uppercase, strict=False))


def aggregate_statements(
    statements: DataFrame, columns: Sequence[str] = MULTI_VALUE_COLUMNS
) -> DataFrame:
    """Aggregate statements by entity id, including entities without a name.

    Each row holds the entity's ``first_line`` and that line's ``entity_type``, its first ``name`` and
    that name's ``name_line``, its ``statement_count``, and its sorted, distinct ``facts`` for
    ``columns``.

    To handle skew, the first aggregation also groups by fact. This distributes a very large entity
    across the cluster and deduplicates its facts before the second aggregation. Collecting a single
    set of facts is twice as fast as collecting one set per column.
    """
    tags = {
        prop: literal(_TAGS[column])
        for prop, column in PROP_COLUMNS.items()
        if column in ("name", *columns)
    }
    distinct_facts = (
        statements.filter(HAS_ID)
        .selectExpr("*", f"{case_when('prop', tags)} AS tag")
        .groupBy(
            "entity_id",
            "schema",
            expr(
                f"IF(tag IS NULL, NULL, concat(tag, {trim_whitespace('value')})) AS fact"
            ),
        )
        .agg(*to_columns("min(line_no) AS line_no", "count(*) AS statement_count"))
        .selectExpr(
            "*",
            f"IF(octet_length(fact) > 1, startswith(fact, {tags['name']}), NULL) AS is_name",
        )
    )
    return distinct_facts.groupBy("entity_id").agg(
        *to_columns(
            "min(line_no) AS first_line",
            "min_by(schema, line_no) AS entity_type",
            "min(IF(is_name, line_no, NULL)) AS name_line",
            "substr(min_by(fact, IF(is_name, line_no, NULL)), 2) AS name",
            "sum(statement_count) AS statement_count",
            "sort_array(collect_set(IF(NOT is_name, fact, NULL))) AS facts",
        )
    )


def select_named_entities(
    aggregates: DataFrame, columns: Sequence[str] = MULTI_VALUE_COLUMNS
) -> DataFrame:
    """Return named entities with their facts unpacked into the multi-value ``columns``, using '' if empty."""
    column_exprs = []
    for column in columns:
        tag = literal(_TAGS[column])
        start = f"greatest(instr(fact_tags, {tag}), 1)"
        count = f"size(facts) - length(replace(fact_tags, {tag}))"
        column_exprs.append(
            f"{join_values(f'slice(fact_values, {start}, {count})')} AS {column}"
        )
    return (
        aggregates.filter("name IS NOT NULL")
        .selectExpr(
            "*",
            "array_join(transform(facts, fact -> substr(fact, 1, 1)), '') AS fact_tags",
            "transform(facts, fact -> substr(fact, 2)) AS fact_values",
        )
        .selectExpr("* EXCEPT (facts, fact_tags, fact_values)", *column_exprs)
    )


def filter_facts(facts: str, columns: Sequence[str]) -> str:
    """Build a SQL expression that filters an array of facts to the given columns."""
    return f"filter({facts}, fact -> {is_in('substr(fact, 1, 1)', map(_TAGS.get, columns))})"


def to_standard_columns(aggregates: DataFrame) -> DataFrame:
    """Project aggregated entities onto the standard columns, filling missing values with ''."""
    overrides = {
        "source": literal(SOURCE),
        "dataset": literal(CONSOLIDATED_DATASET),
        "dataset_title": literal(CONSOLIDATED_TITLE),
        "entity_type": "coalesce(entity_type, '')",
        "last_updated": "''",
    }
    return select_named_entities(aggregates).selectExpr(
        *(
            f"{overrides.get(column, column)} AS {column}"
            for column in STANDARD_COLUMNS
        ),
        "first_line",
        "statement_count",
    )


def consolidate(statements: DataFrame) -> DataFrame:
    """Return one row per named entity, with the standard columns."""
    return to_standard_columns(aggregate_statements(statements)).selectExpr(
        *STANDARD_COLUMNS
    )


def merge_aggregates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``existing`` aggregates into the ``incoming`` rows, matching a full recompute for those ids.

    The ``before`` struct holds the existing row for each id, if any.
    """
    joined = incoming.join(
        existing.selectExpr("entity_id", "struct(*) AS before"), "entity_id", "left"
    )
    return joined.selectExpr(
        "entity_id",
        "least(first_line, before.first_line) AS first_line",
        "IF(before.first_line < first_line, before.entity_type, entity_type) AS entity_type",
        "least(name_line, before.name_line) AS name_line",
        "IF(name IS NULL OR before.name_line < name_line, before.name, name) AS name",
        "statement_count + coalesce(before.statement_count, 0) AS statement_count",
        "sort_array(array_union(facts, coalesce(before.facts, array()))) AS facts",
        "before",
    )


def find_unusable_statements(statements: DataFrame) -> DataFrame:
    """Return the ``line_no``, ``reason`` and ``raw`` row of each statement that consolidation can't use."""
    unnamed_entities = (
        statements.filter(HAS_ID)
        .groupBy("entity_id")
        .agg(expr(f"count_if({IS_NAME_STATEMENT}) = 0 AS is_nameless"))
        .filter("is_nameless")
    )
    reason = f"""CASE WHEN {MISSING_ID} THEN 'no_id'
                      WHEN {is_blank("value")} THEN 'blank'
                      WHEN is_nameless THEN 'no_name' END"""
    return (
        join_lookup(
            statements, broadcast_if_small(unnamed_entities), ["entity_id"], "left"
        )
        .selectExpr(
            "line_no",
            f"{reason} AS reason",
            "to_json(struct(* EXCEPT (is_nameless))) AS raw",
        )
        .filter("reason IS NOT NULL")
    )
