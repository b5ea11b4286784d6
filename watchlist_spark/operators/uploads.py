"""Infer separators, column names, keys and column types for CSV files with arbitrary schemas.

All files are processed together as rows of ``record_no``, ``path`` and ``raw_record``, so the number
of Spark jobs doesn't depend on the number of files.
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from watchlist_spark.functions import csv, naming
from watchlist_spark.functions.sql import case_when, to_columns, is_in, string_array
from watchlist_spark.functions.text import clean_text, trim_each
from watchlist_spark.functions.values import (
    NUMBER_TYPES,
    STORAGE_TYPES,
    is_unfit,
    load_type,
    cast_cell,
)
from watchlist_spark.model import SYSTEM_COLUMNS
from watchlist_spark.operators.frames import ensure_parallelism
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup
from watchlist_spark.operators.ranking import top_n_per_group
from watchlist_spark.operators.type_votes import (
    WIDENING_ORDER,
    infer_types_by_vote,
    widen_type,
    find_compatible_types,
)
from watchlist_spark.session import session_settings

# Sample limits for type inference: values per column and records per file.
SAMPLE_VALUES = 500
SAMPLE_RECORDS = 2000

# A file whose sample could exceed this many cells is repartitioned by column.
SAMPLE_CELLS_PER_TASK = 100_000

# Small inputs are partitioned in blocks of consecutive records, so that each task writes to few tables.
RECORDS_PER_BLOCK = 2048


class Uploads:
    """Uploaded CSV records and the file metadata derived from their headers.

    ``files`` has one row per readable file: ``path``, ``header_no``, ``separator``, ``headers``,
    ``column_names``, ``table_name``, ``key_column`` and ``key_is_fallback``. ``unreadable`` has the
    files whose header is empty or malformed.

    ``named_after`` is a SQL expression over ``path`` for the file name that determines the table name. Paths with
    the same value are parts of one logical file and share a ``turn``: the record number of its first header.

    Files are parsed as standard CSV using the header's most frequent separator, unless ``detected`` maps their
    ``path`` to the ``dialect`` key of one of ``dialects``. Its remaining columns are added to ``files``.
    """

    def __init__(
        self,
        raw_records: DataFrame,
        named_after: str = "path",
        detected: DataFrame | None = None,
        dialects: Sequence[csv.Dialect] = csv.STANDARD_DIALECTS,
    ):
        self.dialects = dialects
        self.detected_columns = detected.columns[1:] if detected else []
        key_expr = naming.find_key_column("column_names")
        headers = raw_records.groupBy("path").agg(
            *to_columns(
                "min(record_no) AS header_no",
                "min_by(raw_record, record_no) AS raw_header",
            )
        )
        if detected:
            headers = headers.join(detected, "path", "left")
        else:
            headers = headers.selectExpr(
                "*", f"{csv.detect_separator('raw_header')} AS dialect"
            )
        load_order = (
            "header_no"
            if named_after == "path"
            else f"min(header_no) OVER (PARTITION BY {named_after})"
        )
        file_metadata = broadcast_if_small(
            headers.selectExpr(
                "*", "left(dialect, 1) AS separator", f"{load_order} AS turn"
            )
            .selectExpr(
                "*", f"IF(raw_header = '', NULL, {self.cells('raw_header')}) AS headers"
            )
            .selectExpr(
                "*",
                f"transform(headers, header -> {naming.column_name('header')}) AS plain_names",
            )
            .selectExpr(
                "*", f"{naming.suffix_duplicate_names('plain_names')} AS column_names"
            )
            .selectExpr(
                "*",
                f"{naming.table_name(named_after)} AS table_name",
                f"coalesce({key_expr}, column_names[0]) AS key_column",
                f"{key_expr} IS NULL AS key_is_fallback",
                "size(array_distinct(column_names)) < size(column_names) AS has_clash",
            )
        )
        self.files = file_metadata.filter("headers IS NOT NULL")
        self.unreadable = file_metadata.filter("headers IS NULL").select(
            "path", "table_name"
        )
        self._records = ensure_parallelism(
            raw_records, expr(f"record_no div {RECORDS_PER_BLOCK}")
        )

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return non-empty records with their file metadata, ``is_header``, ``is_well_formed`` and ``cells``.

        ``files`` may be a subset of ``self.files`` with extra columns, which avoids joining the records twice.
        """
        records = join_lookup(
            self._records.filter("raw_record != ''"),
            self.files if files is None else files,
            ["path"],
        )
        return records.selectExpr(
            "*",
            "record_no = header_no AS is_header",
            f"{csv.dispatch_by_dialect(csv.is_well_formed, 'raw_record', self.dialects)} AS is_well_formed",
            f"{self.cells('raw_record')} AS cells",
        )

    def cells(self, record: str) -> str:
        return csv.dispatch_by_dialect(csv.cells, record, self.dialects)

    def of_tables(self, first_table: str, last_table: str) -> "Uploads":
        """Return a copy with ``files`` filtered to an inclusive range of table names."""
        subset = copy(self)
        subset.files = self.files.filter(
            col("table_name").between(first_table, last_table)
        )
        return subset


def plan_file_loads(uploads: Uploads, table_columns: DataFrame) -> DataFrame:
    """Return each file's load plan: its target table, key column and record quality counts."""
    file_columns = ("path", "separator", "table_name", "key_column", "key_is_fallback")
    counts = (
        uploads.records()
        .selectExpr(
            *file_columns,
            "size(headers) AS column_count",
            "array_size(cells) AS cell_count",
        )
        .groupBy(*file_columns, "column_count")
        .agg(
            *to_columns(
                "count(cell_count) - 1 AS record_count",
                "count_if(cell_count < column_count) AS short_count",
                "count_if(cell_count > column_count) AS long_count",
                "count_if(cell_count IS NULL) AS malformed_count",
            )
        )
    )
    existing_tables = table_columns.selectExpr(
        "table_name", "true AS table_exists"
    ).distinct()
    return (
        counts.join(existing_tables, "table_name", "left")
        .fillna({"table_exists": False})
        .select(*file_columns[:3], "table_exists", *counts.columns[3:])
    )


def column_names(uploads: Uploads) -> DataFrame:
    """Map each header cell to its normalised column name."""
    return uploads.files.selectExpr("*", "posexplode(headers)").selectExpr(
        "path",
        "pos + 1 AS header_pos",
        "col AS header_text",
        "column_names[pos] AS column_name",
        "column_names[pos] != plain_names[pos] AS is_repeat",
    )


def get_declared_columns(table_columns: DataFrame) -> DataFrame:
    """Return the ``names`` and ``load_types`` of each existing table's data columns, in schema order."""
    column_struct = (
        f"struct(ordinal_position, column_name, {load_type('data_type')} AS load_type)"
    )
    data_column = f"IF({is_in('column_name', SYSTEM_COLUMNS)}, NULL, {column_struct})"
    return (
        table_columns.groupBy("table_name")
        .agg(expr(f"sort_array(collect_set({data_column})) AS columns"))
        .selectExpr(
            "table_name",
            "columns.column_name AS names",
            "columns.load_type AS load_types",
        )
    )


def diff_schemas(uploads: Uploads, table_columns: DataFrame) -> DataFrame:
    """Compare each file's schema with its existing table, marking columns as common, extra or missing."""
    return (
        uploads.files.join(get_declared_columns(table_columns), "table_name")
        .selectExpr("*", "explode(array_union(column_names, names)) AS column_name")
        .selectExpr(
            *("path", "column_name", "table_name"),
            """CASE WHEN NOT array_contains(names, column_name) THEN 'extra'
                    WHEN array_contains(column_names, column_name) THEN 'common' ELSE 'missing' END AS status""",
            "get(load_types, int(array_position(names, column_name)) - 1) AS load_type",
        )
    )


def infer_sample_types(
    uploads: Uploads, max_rows: int = SAMPLE_RECORDS, max_values: int = SAMPLE_VALUES
) -> DataFrame:
    """Infer each column's type from its first ``max_values`` values within the file's first ``max_rows`` records."""
    is_wide = size("column_names") > SAMPLE_CELLS_PER_TASK // (max_rows + 1)
    types = _infer_sample_types_for_files(
        uploads, uploads.files.filter(~is_wide), max_rows, max_values, by_column=False
    )
    if (wide_files := uploads.files.filter(is_wide)).isEmpty():
        return types
    return types.union(
        _infer_sample_types_for_files(
            uploads, wide_files, max_rows, max_values, by_column=True
        )
    )


def find_type_conflicts(uploads: Uploads, inferred_types: DataFrame) -> DataFrame:
    """Scan entire files for cells incompatible with their column's type from ``infer_sample_types``."""
    numeric_types = [
        name
        for name, storage_type in STORAGE_TYPES.items()
        if storage_type in NUMBER_TYPES
    ]
    checks = (
        inferred_types.filter(is_in("column_type", numeric_types))
        .groupBy("path")
        .agg(
            expr("collect_list(struct(header_pos, column_name, column_type)) AS checks")
        )
    )
    cells = (
        uploads.records(broadcast_if_small(checks.join(uploads.files, "path")))
        .filter("NOT is_header")
        .selectExpr("record_no", "path", "cells", "inline(checks)")
        .selectExpr("*", "get(cells, header_pos - 1) AS cell")
    )
    has_conflict = case_when(
        "column_type",
        {name: is_unfit("cell", STORAGE_TYPES[name]) for name in numeric_types},
    )
    return cells.filter(has_conflict).selectExpr(
        "record_no",
        "header_pos",
        "path",
        "column_name",
        "column_type",
        f"{clean_text('cell')} AS value",
    )


def infer_table_types(uploads: Uploads, keep_leading_zeros: bool = False) -> DataFrame:
    """Infer each table's column types by voting over all values in all of its files.

    Also returns the table's ``record_count``, and each column's ``value_count`` and ``unfit_count``.
    """
    # The type isn't known until the votes are aggregated, so count the castable values for every numeric type.
    castable_counts = {
        name: f"fit_as_{dtype}"
        for name, dtype in STORAGE_TYPES.items()
        if dtype in NUMBER_TYPES
    }
    extra_aggs = [
        "count_if(ends_record) AS records_ended",
        *(
            f"count(IF(shape = 'wordy', NULL, {cast_cell('value', dtype)})) AS fit_as_{dtype}"
            for dtype in NUMBER_TYPES
        ),
    ]
    return infer_types_by_vote(
        _explode_cleaned_cells(uploads),
        ["table_name", "column_name"],
        extra_aggs,
        keep_leading_zeros,
    ).selectExpr(
        *("table_name", "column_name", "column_type"),
        "sum(records_ended) OVER (PARTITION BY table_name) AS record_count",
        "value_count",
        f"coalesce(value_count - {case_when('column_type', castable_counts)}, 0) AS unfit_count",
    )


def infer_type_evolution(
    uploads: Uploads, columns: DataFrame, keep_leading_zeros: bool = False
) -> DataFrame:
    """Return each table column's type before (``previous_type``) and after (``column_type``) each file is loaded.

    ``columns`` has ``table_name``, ``column_name`` and, for existing tables, ``stored_type`` and whether the
    stored values are ``too_long`` for a double. A new column starts with the type inferred from its first file.
    Before each file is loaded, numeric types are widened only as far as needed to hold all records so far.
    """
    column_key = ["table_name", "column_name"]
    window = "OVER (PARTITION BY table_name, column_name ORDER BY turn)"
    compatible_types = (
        f"coalesce(last(fitting, true) {window}, {string_array(WIDENING_ORDER)})"
    )
    return (
        uploads.files.select("path", "table_name", "turn")
        .join(columns, "table_name")
        .join(
            find_compatible_types(
                _explode_cleaned_cells(uploads), column_key, "turn", keep_leading_zeros
            ),
            [*column_key, "turn"],
            "left",
        )
        .selectExpr(
            *("path", "turn", *column_key, "stored_type"),
            f"coalesce(stored_type, first(first_type) {window}) AS first_type",
            f"array_remove({compatible_types}, IF(too_long, 'NUMERIC', '')) AS fitting",
        )
        .selectExpr("*", f"{widen_type('first_type', 'fitting')} AS column_type")
        .selectExpr(
            *("path", "column_name", "table_name", "column_type"),
            f"coalesce(lag(column_type) {window}, stored_type) AS previous_type",
            "turn",
        )
    )


def column_position_expr(name_expr: str) -> str:
    """Build SQL for a column's zero-based index in a file, or null if absent. Duplicate names use the last index."""
    reverse_pos = f"array_position(reverse(column_names), {name_expr})"
    return f"IF(array_contains(column_names, {name_expr}), int(size(column_names) - {reverse_pos}), NULL)"


def _infer_sample_types_for_files(
    uploads: Uploads, files: DataFrame, max_rows: int, max_values: int, by_column: bool
) -> DataFrame:
    """Infer sample types for ``files``. One task ranks a file's records and infers its types, unless ``by_column``."""
    # Sort cells by a numeric file ID, which is far shorter than the path. The files are
    # checkpointed, so the IDs are stable across reads.
    files = files.selectExpr("*", "monotonically_increasing_id() AS file_no")
    valid_records = (
        uploads.records(files)
        .filter("is_well_formed")
        .select("file_no", "record_no", "raw_record")
    )

    def infer_types(first_records: DataFrame) -> DataFrame:
        # Keep the header as a record with null values. It labels every column, so empty columns are reported too.
        label = "IF(rank = 1, struct(path, pos + 1 AS header_pos, column_name), NULL) AS label"
        cells = (
            first_records.join(files, "file_no")
            .selectExpr(
                "*", f"IF(rank > 1, {uploads.cells('raw_record')}, NULL) AS cells"
            )
            .selectExpr("*", "posexplode(column_names) AS (pos, column_name)")
            .filter("rank = 1 OR get(cells, pos) != ''")
            .selectExpr(
                "file_no",
                "pos",
                "rank",
                label,
                f"{clean_text('get(cells, pos)')} AS value",
            )
        )
        sample = (
            (cells.repartition("file_no", "pos") if by_column else cells)
            .selectExpr(
                "*",
                "count(value) OVER (PARTITION BY file_no, pos ORDER BY rank) AS values_so_far",
            )
            .filter(f"values_so_far <= {max_values:d}")
        )
        inferred_types = infer_types_by_vote(
            sample, ["file_no", "pos"], ["first(label, true) AS label"]
        )
        return inferred_types.selectExpr(
            "label.*", "int(value_count) AS sample_count", "column_type"
        )

    # AQE would coalesce partitions based on raw record size, but records are far larger once exploded into cells.
    with session_settings(
        files.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        return top_n_per_group(
            valid_records, ["file_no"], ["record_no"], max_rows + 1, then=infer_types
        )


def _explode_cleaned_cells(uploads: Uploads) -> DataFrame:
    """Explode records into one row per trimmed ``value``, with its table, ``turn`` and column. Headers yield nulls."""
    return (
        uploads.records()
        .filter("is_well_formed")
        .selectExpr(
            "table_name",
            "turn",
            "column_names",
            "has_clash",
            "is_header",
            f"{trim_each('cells')} AS cells",
        )
        .selectExpr("*", "posexplode(column_names)")
        .filter(f"NOT has_clash OR pos = {column_position_expr('col')}")
        .selectExpr(
            *("table_name", "turn", "col AS column_name"),
            "NOT is_header AND pos = size(column_names) - 1 AS ends_record",
            "IF(is_header, NULL, get(cells, pos)) AS value",
        )
    )
