"""Infer column types by majority vote over their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from watchlist_spark.functions.sql import to_columns, string_array
from watchlist_spark.functions.values import (
    VALUE_FORMATS,
    STORAGE_TYPES,
    shape,
    cast_cell,
)

# Percentage of a column's values that must match a type to infer it. Decimals have a lower threshold.
MAJORITY_PERCENT = 95
DECIMAL_MAJORITY_PERCENT = 80

# Numeric columns widen in this order when a value doesn't fit. Doubles are exact for integers up to EXACT_DIGITS long.
WIDENING_ORDER = ("INTEGER", "BIGINT", "NUMERIC", "TEXT")
EXACT_DIGITS = 15

VOTE_COLUMNS = (
    "value_count",
    *(f"{name}_count" for name in VALUE_FORMATS),
    "column_type",
)


def infer_types_by_vote(
    values: DataFrame,
    group_keys: list[str],
    extra_aggs: Sequence[str] = (),
    keep_leading_zeros: bool = False,
) -> DataFrame:
    """Compute ``VOTE_COLUMNS`` for each group from the cleaned ``value`` column, ignoring nulls.

    A single ``wordy`` value makes a column TEXT. Dates are also TEXT, as their formats vary too much to cast.
    With ``keep_leading_zeros``, one value like 007 also forces TEXT, preserving phone or registration numbers.
    ``extra_aggs`` are additional aggregates to compute in the same pass; they may refer to ``shape``.
    """
    exceeds_int32 = "shape = 'integer' AND length(value) > 9 AND abs(try_cast(value AS double)) > 2147483647"
    is_zero_padded = (
        "shape = 'integer' AND value LIKE '0_%'" if keep_leading_zeros else "false"
    )
    votes = (
        values.selectExpr("*", f"{shape('value')} AS shape")
        .groupBy(*group_keys)
        .agg(
            *to_columns(
                "count(shape) AS value_count",
                *(
                    f"count_if(shape = '{name}') AS {name}_count"
                    for name in VALUE_FORMATS
                ),
                f"bool_or({exceeds_int32}) AS has_large",
                f"bool_or({is_zero_padded}) AS has_padded",
                *extra_aggs,
            )
        )
    )
    return votes.selectExpr(
        "* EXCEPT (has_large, has_padded)",
        f"""CASE WHEN value_count = 0 OR wordy_count > 0 OR has_padded THEN 'TEXT'
                 WHEN 100 * integer_count >= {MAJORITY_PERCENT} * value_count THEN IF(has_large, 'BIGINT', 'INTEGER')
                 WHEN 100 * decimal_count >= {DECIMAL_MAJORITY_PERCENT} * value_count
                   OR 100 * (integer_count + decimal_count) >= {MAJORITY_PERCENT} * value_count THEN 'NUMERIC'
                 WHEN 100 * boolean_count >= {MAJORITY_PERCENT} * value_count THEN 'BOOLEAN'
                 ELSE 'TEXT' END AS column_type""",
    )


def find_compatible_types(
    values: DataFrame,
    column_keys: list[str],
    batch_key: str,
    keep_leading_zeros: bool = False,
) -> DataFrame:
    """Return one row per column and batch, with the ``first_type`` inferred from the column's first batch.

    ``fitting`` lists the types in ``WIDENING_ORDER`` that can hold every value up to and including the batch.
    """
    numeric_types = WIDENING_ORDER[:-1]
    mismatch_conditions = {
        name: f"shape = 'wordy' OR {cast_cell('value', STORAGE_TYPES[name])} IS NULL"
        for name in numeric_types
    }
    mismatch_conditions[
        "NUMERIC"
    ] += f" OR length(value) > {EXACT_DIGITS} AND value RLIKE '^[+-]?[0-9]{{{EXACT_DIGITS + 1},}}$'"
    mismatch_counts = [
        f"count_if(value IS NOT NULL AND ({condition})) AS misfits_{name}"
        for name, condition in mismatch_conditions.items()
    ]
    running_window = (
        f"OVER (PARTITION BY {', '.join(column_keys)} ORDER BY {batch_key})"
    )
    compatible_types = ", ".join(
        f"IF(sum(misfits_{name}) {running_window} = 0, '{name}', NULL)"
        for name in numeric_types
    )
    return infer_types_by_vote(
        values, [*column_keys, batch_key], mismatch_counts, keep_leading_zeros
    ).selectExpr(
        *(*column_keys, batch_key),
        f"first(column_type) {running_window} AS first_type",
        f"array_compact(array({compatible_types}, 'TEXT')) AS fitting",
    )


def widen_type(column_type: str, compatible_types: str) -> str:
    """Build a SQL expression that widens a numeric type to the narrowest compatible one. Other types are unchanged."""
    order = string_array(WIDENING_ORDER)
    candidates = f"filter({compatible_types}, kind -> array_position({order}, kind) >= array_position({order}, {column_type}))"
    return f"IF(array_contains({order}, {column_type}), {candidates}[0], {column_type})"
