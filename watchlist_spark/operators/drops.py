"""Pre-load data quality checks on the nightly file drops.

A drop is a folder named for its date, with one file per category. Its rows are read as one DataFrame
of raw string columns, plus ``row_no``, ``folder`` and ``file_name``. A null cell means that the column
is missing from the file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag

from watchlist_spark.functions.sql import (
    case_when,
    to_columns,
    literal,
    matching_condition_names,
    string_array,
)
from watchlist_spark.functions.text import trim_whitespace, unless_null_token
from watchlist_spark.functions.values import (
    MAX_TEXT_LENGTH,
    NUMBER_TYPES,
    is_unfit,
    is_written_as,
)
from watchlist_spark.model import (
    CATEGORY_SCHEMA,
    FILE_DROP_SCHEMA,
    MAX_ERRORS,
    TableSchema,
)
from watchlist_spark.operators.conversion import has_invalid_cell
from watchlist_spark.operators.frames import ensure_parallelism
from watchlist_spark.operators.joins import join_lookup
from watchlist_spark.operators.type_votes import VOTE_COLUMNS, infer_types_by_vote
from watchlist_spark.storage import checkpoint

FILE_KEY = ["folder", "file_name"]
DATED_FOLDER_PATTERN = "[0-9]{8}"
IS_DATED = f"length(folder) = 8 AND folder RLIKE {literal(DATED_FOLDER_PATTERN)}"

_NUMBER_COLUMNS = {
    name: dtype for name, dtype in FILE_DROP_SCHEMA.items() if dtype in NUMBER_TYPES
}
_COLUMN_NAME = f"{string_array(FILE_DROP_SCHEMA)}[column_no] AS column_name"


def get_latest_drop(rows: DataFrame) -> DataFrame:
    """Return the rows of the latest dated folder. Collecting its name first lets the scan prune all other folders."""
    (latest_folder,) = (
        rows.select("folder")
        .distinct()
        .selectExpr(f"max(IF({IS_DATED}, folder, NULL))")
        .first()
    )
    return rows.filter(col("folder") == latest_folder)


def route_files(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each file with its target table and the reason the nightly load will include or skip it."""
    files = checkpoint(rows.groupBy(*FILE_KEY).agg(expr("count(*) AS row_count")))
    latest_folder = files.filter(IS_DATED).agg(F.max("folder")).scalar()
    routed = files.join(
        categories.select("file_name", "table_name"), "file_name", "left"
    )
    return routed.withColumn("newest", latest_folder).selectExpr(
        *FILE_KEY,
        "coalesce(table_name, concat('tbl_', replace(replace(file_name, '.csv'), '-', '_'))) AS table_name",
        f"""CASE WHEN NOT ({IS_DATED}) THEN 'not_dated'
                 WHEN folder < newest THEN 'older_folder'
                 WHEN table_name IS NULL THEN 'unknown_file' ELSE 'load' END AS decision""",
        "row_count",
    )


def present_columns(names: list[str]) -> str:
    """Build an aggregate expression listing which of the named columns are present in a file."""
    return matching_condition_names({name: f"count(`{name}`) > 0" for name in names})


def detect_schema_drift(
    rows: DataFrame, categories: DataFrame, schema: TableSchema = CATEGORY_SCHEMA
) -> DataFrame:
    """Report the columns added and removed in each file version, and how it differs from the target ``schema``."""
    files = (
        rows.join(categories, "file_name", "left_semi")
        .groupBy(*FILE_KEY)
        .agg(expr(f"{present_columns(list(FILE_DROP_SCHEMA))} AS columns"))
        .filter(IS_DATED)
    )
    file_window = Window.partitionBy("file_name").orderBy("folder")
    target_columns = string_array(sorted(schema))
    return files.select(
        "*",
        lag("folder").over(file_window).alias("previous_folder"),
        coalesce(lag("columns").over(file_window), "columns").alias("previous_columns"),
    ).selectExpr(
        *FILE_KEY,
        "previous_folder",
        "size(columns) AS column_count",
        "array_except(columns, previous_columns) AS added",
        "array_except(previous_columns, columns) AS removed",
        f"array_except(columns, {target_columns}) AS ignored",
        f"array_except({target_columns}, columns) AS missing",
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile the fill rate, null tokens, padding and overlong text of every column in every file."""
    cells = _explode_cells(rows).selectExpr(
        "*", f"length({unless_null_token('text')}) AS value_length"
    )
    profile = cells.groupBy(*FILE_KEY, "column_no").agg(
        *to_columns(
            _COLUMN_NAME,
            "count_if(cell IS NULL) AS absent_count",
            "count_if(text = '') AS blank_count",
            "count_if(text != '' AND value_length IS NULL) AS token_count",
            "count(value_length) AS value_count",
            "100D * count(value_length) / count(*) AS fill_percent",
            "count_if(value_length > 0 AND octet_length(text) < octet_length(cell)) AS padded_count",
            f"count_if(value_length > {MAX_TEXT_LENGTH}) AS overlong_count",
            "max(value_length) AS max_length",
        )
    )
    return profile.drop("column_no")


def infer_column_types(rows: DataFrame) -> DataFrame:
    """Infer each file's column types by a vote over all values, and include the vote counts."""
    values = (
        _explode_cells(rows)
        .filter("cell IS NOT NULL")
        .selectExpr("*", f"{unless_null_token('text')} AS value")
    )
    return infer_types_by_vote(values, [*FILE_KEY, "column_no"]).selectExpr(
        *FILE_KEY, _COLUMN_NAME, *VOTE_COLUMNS
    )


def find_invalid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(has_invalid_cell(FILE_DROP_SCHEMA, rows.columns))


def find_invalid_cells(
    invalid_rows: DataFrame, max_errors: int = MAX_ERRORS
) -> DataFrame:
    """Return each invalid cell in the output of ``find_invalid_rows``, with the reason and its file's error status."""
    error_counts = invalid_rows.groupBy(*FILE_KEY).agg(
        expr("count(*) AS file_error_rows")
    )
    cells = invalid_rows.unpivot(
        ["row_no", *FILE_KEY], list(_NUMBER_COLUMNS), "column_name", "raw_value"
    )

    def check_by_column(check) -> str:
        return case_when(
            "column_name",
            {
                name: check("raw_value", dtype)
                for name, dtype in _NUMBER_COLUMNS.items()
            },
        )

    return join_lookup(
        cells.filter(check_by_column(is_unfit)), error_counts, FILE_KEY
    ).selectExpr(
        *("row_no", "column_name", *FILE_KEY, "raw_value"),
        f"IF({check_by_column(is_written_as)}, 'out_of_range', 'wrong_form') AS reason",
        "file_error_rows",
        f"file_error_rows > {max_errors:d} AS over_limit",
    )


def _explode_cells(rows: DataFrame) -> DataFrame:
    """Explode to one row per cell. The exploded rows are aggregated map-side, so they are never shuffled."""
    cells = ensure_parallelism(rows, "row_no").selectExpr(
        *FILE_KEY, f"posexplode(array({', '.join(FILE_DROP_SCHEMA)}))"
    )
    return cells.selectExpr(
        *FILE_KEY,
        "pos AS column_no",
        "col AS cell",
        f"{trim_whitespace('col')} AS text",
    )
