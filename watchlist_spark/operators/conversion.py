"""Cast raw string columns to a typed table schema."""

from pyspark.sql import DataFrame

from watchlist_spark.functions.sql import identifier
from watchlist_spark.functions.text import trim_each
from watchlist_spark.functions.values import is_unfit, cast_cell, stored_text
from watchlist_spark.model import TableSchema


def cast_to_schema(
    rows: DataFrame, schema: TableSchema, *extra_exprs: str
) -> DataFrame:
    """Cast raw columns to ``schema`` by name and select them along with ``extra_exprs``.

    Schema columns missing from the input are null, and input columns not in the schema are dropped.
    """
    string_columns = [
        name
        for name, dtype in schema.items()
        if dtype == "string" and name in rows.columns
    ]

    def build_cast_expr(name: str, dtype: str) -> str:
        if name in string_columns:
            return f"_texts[{string_columns.index(name)}]"
        return (
            cast_cell(identifier(name), dtype)
            if name in rows.columns
            else f"CAST(NULL AS {dtype})"
        )

    raw_strings = (
        f"CAST(array({', '.join(map(identifier, string_columns))}) AS array<string>)"
    )
    return rows.selectExpr(
        "*", f"{trim_each(raw_strings, stored_text)} AS _texts"
    ).selectExpr(
        *(
            f"{build_cast_expr(name, dtype)} AS {identifier(name)}"
            for name, dtype in schema.items()
        ),
        *extra_exprs,
    )


def has_invalid_cell(schema: TableSchema, raw_columns: list[str]) -> str:
    """Build a SQL predicate that is true if any cell in a raw row is invalid for its type in ``schema``."""
    checks = (
        is_unfit(identifier(name), dtype)
        for name, dtype in schema.items()
        if name in raw_columns
    )
    return "(" + " OR ".join(dict.fromkeys(["false", *checks])) + ")"
