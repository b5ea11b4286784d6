"""Helpers for building safely escaped Spark SQL fragments."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from watchlist_spark.model import TableSchema


def literal(text: str) -> str:
    """Quote text as a SQL string literal. ``${`` is also escaped to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
    return f"'{escaped}'"


def timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: TableSchema) -> str:
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in schema.items()
    )


def string_array(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def is_in(value: str, choices: Iterable[str]) -> str:
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(value: str, results: Mapping[str, object]) -> str:
    """Build a CASE expression that looks up the string ``value`` in ``results``, defaulting to null."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in results.items()
    )
    return f"CASE {value} {branches} END"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, sorted by code point."""
    names = (
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"array_compact(array({', '.join(names)}))"


def to_columns(*texts: str) -> list[Column]:
    """Convert SQL expressions to Columns for APIs that don't accept SQL strings, such as ``agg``."""
    return [expr(text) for text in texts]
