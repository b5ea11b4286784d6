"""Reader for the unified CSV format written by this library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.functions import naming
from watchlist_spark.functions.sql import to_ddl, is_in, string_array
from watchlist_spark.model import ORIGIN_COLUMNS, RESERVED_COLUMNS
from watchlist_spark.operators.frames import evaluate_constant
from watchlist_spark.storage import exact_path


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of part files with the same header, as string columns.

    Empty fields are read as ''. Quoted fields may contain line breaks, so each file is read by a
    single task. If ``columns`` is omitted, column names are taken from the header and normalized.
    """
    # charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from quoted fields.
    reader = spark.read.options(
        multiLine=True, escape='"', charToEscapeQuoteEscaping='"'
    )
    if columns is None:
        header = reader.csv(exact_path(path)).first()
        if header is None:
            raise ValueError(f"{path} has no header")
        columns = column_names(spark, [cell or "" for cell in header])
    else:
        reader = reader.option("lineSep", "\n")
    df = reader.csv(
        exact_path(path), to_ddl(dict.fromkeys(columns, "string")), header=True
    )
    return df.fillna("")


def column_names(spark: SparkSession, header: Sequence[str]) -> list[str]:
    return evaluate_constant(spark, normalize_column_names(string_array(header)))


def normalize_column_names(header_expr: str) -> str:
    """Build a SQL expression that converts an array of header fields to valid, unique column names."""
    name_expr = (
        f"IF({is_in('cell', ORIGIN_COLUMNS)}, cell, {naming.column_name('cell')})"
    )
    # Wrap the names in a single-element array so they are evaluated once rather than per reference.
    unique_names_expr = f"transform(array(transform({header_expr}, cell -> {name_expr})), names -> {naming.suffix_duplicate_names('names')})[0]"
    return f"transform({unique_names_expr}, name -> IF({is_in('name', RESERVED_COLUMNS)}, name || '_', name))"
