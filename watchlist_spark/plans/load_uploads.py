"""Generic loader that writes CSV files with any schema to typed tables named after the files.

All files are parsed, aligned, validated and deduplicated in one plan. Only the last step, which
expands each record's values into typed columns, needs a separate job per schema.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from itertools import starmap
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from watchlist_spark.functions.sql import (
    case_when,
    to_ddl,
    to_columns,
    identifier,
    literal,
    matching_condition_names,
    is_in,
)
from watchlist_spark.functions.text import clean_text
from watchlist_spark.functions.values import (
    NUMBER_TYPES,
    STORAGE_TYPES,
    normalize_key,
    is_unfit,
    cast_cell,
)
from watchlist_spark.model import (
    KEY_CANDIDATES,
    LOAD_MODES,
    TableSchema,
    unescape_reserved_column,
    data_columns,
    key_column,
    escape_reserved_column,
    with_system_columns,
)
from watchlist_spark.operators import uploads as upload_ops
from watchlist_spark.operators.conversion import cast_to_schema
from watchlist_spark.operators.frames import (
    collect_in_batches,
    create_local_df,
    collect_metadata,
    union_all,
    with_costly_column,
)
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup
from watchlist_spark.operators.ranking import ranked
from watchlist_spark.operators.type_votes import EXACT_DIGITS
from watchlist_spark.operators.uploads import Uploads
from watchlist_spark.plans.drop_files import grouped
from watchlist_spark.session import (
    get_failure_reason,
    map_concurrently,
    run_concurrently,
)
from watchlist_spark.sinks.warehouse import (
    LINEAGE,
    ORIGIN,
    TableChange,
    Warehouse,
    audit_columns,
    utc_now,
)
from watchlist_spark.storage import checkpoint, materialize, write_table

log = logging.getLogger(__name__)

_LINEAGE_COLUMNS = (
    "table_name AS _table",
    "path AS _source",
    "record_no AS _row",
    "_part",
)


@dataclass
class TableLoad:
    """Schema and load result for one target table."""

    table_name: str
    columns: TableSchema = field(repr=False)
    first_record: int = field(repr=False)
    table_created: bool = False
    inserted_count: int = 0
    error_count: int = 0
    error: str | None = None


@dataclass
class UploadLoad:
    """Result of loading uploads. The per-file report is a DataFrame because there may be many files."""

    tables: list[TableLoad]
    files: DataFrame
    """One row per file with its table, key column, counts, ignored and missing columns, and ``status``:
    loaded, failed (its table failed) or refused (no usable header). Saved under the warehouse's run path."""
    votes: DataFrame | None
    """Type inference results, if any, from ``infer_table_types`` or, for an incremental load,
    ``infer_type_evolution``."""


def create_declared_tables(table_columns: DataFrame, warehouse: Warehouse) -> None:
    """Create the tables described by a database's column listing if they do not exist."""
    declared = collect_metadata(
        upload_ops.get_declared_columns(table_columns), "tables"
    )
    warehouse.commit(
        TableChange(
            table,
            with_system_columns(
                dict(zip(names, map(STORAGE_TYPES.get, dtypes), strict=True))
            ),
        )
        for table, names, dtypes in declared
    )


def load_uploads(
    uploads: Uploads,
    warehouse: Warehouse,
    mode: str,
    run_time: datetime | None = None,
    create_tables: bool = True,
    keep_leading_zeros: bool = False,
    infer_types: bool | None = None,
) -> UploadLoad:
    """Load each file into the table named after it. Each table is loaded atomically.

    ``replace`` recreates each table from the columns of all its files, inferring types from all values.
    ``append`` does the same for missing tables; existing tables keep their schema. If ``infer_types``
    is false, new columns are strings.

    ``incremental`` skips records whose key is already in the table or an earlier file, and creates a missing
    table from its first file. Columns default to strings because later files may contain any value. With
    ``infer_types``, types are inferred and numeric columns, including existing ones, are widened so that
    no cell is rejected.

    Malformed records and records with a value that is invalid for its column type are quarantined. Tables
    with the same schema are written by one job. If the total column count exceeds the metadata limit, the
    tables are loaded in batches.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown mode {mode!r}")
    infer_types = mode != "incremental" if infer_types is None else infer_types
    run_time = run_time or utc_now()
    table_loads = []
    votes = []
    reports = [
        uploads.unreadable.selectExpr("path", "table_name", "'refused' AS status")
    ]
    for tables in _plan_table_loads(uploads, warehouse, mode, create_tables):
        names = [table.table_name for table in tables]
        batch = uploads.of_tables(min(names, default=""), max(names, default=""))
        if infer_types and mode == "incremental":
            votes.append(_evolve_types(batch, tables, warehouse, keep_leading_zeros))
        elif infer_types and (
            mode == "replace" or any(table.table_created for table in tables)
        ):
            votes.append(_infer_new_table_types(batch, tables, keep_leading_zeros))
        reports.insert(-1, _load_tables(batch, tables, warehouse, mode, run_time))
        table_loads += tables
    report = write_table(union_all(reports), warehouse.run_path("load-csv"))
    return UploadLoad(table_loads, report, union_all(votes) if votes else None)


def read_stored_cells(warehouse: Warehouse, tables: list[TableLoad]) -> DataFrame:
    """Unpivot the tables to long format so that tables with different schemas can be checked together."""
    value_columns = {
        "long_value": "bigint",
        "double_value": "double",
        "bool_value": "boolean",
        "text_value": "string",
    }

    def build_cell_struct(name: str, dtype: str) -> str:
        widened_type = "bigint" if dtype == "int" else dtype
        values = (
            f"CAST({identifier(name) if to_type == widened_type else 'NULL'} AS {to_type}) AS {alias}"
            for alias, to_type in value_columns.items()
        )
        return f"struct({literal(name)} AS column_name, {', '.join(values)})"

    dfs = [
        warehouse.read(table.table_name, table.columns | {"_row": "bigint"}).selectExpr(
            "_row AS record_no",
            f"{literal(table.table_name)} AS table_name",
            f"inline(array({', '.join(build_cell_struct(*column) for column in table.columns.items())}))",
        )
        for table in tables
        if table.columns and table.inserted_count
    ]
    empty_df = create_local_df(
        warehouse.spark,
        [],
        f"record_no bigint, column_name string, table_name string, {to_ddl(value_columns)}",
    )
    return union_all([empty_df, *dfs])


def read_stored_records(warehouse: Warehouse, tables: list[TableLoad]) -> DataFrame:
    """Return each row with its source ``path``, ``record_pos`` within that file, and ``cells`` such as ``name=Ann``."""
    dfs = [
        create_local_df(
            warehouse.spark,
            [],
            "path string, _row bigint, table_name string, cells array<string>",
        )
    ]
    for schema_group in grouped(tables, lambda table: tuple(table.columns.items())):
        columns = schema_group[0].columns
        cell_exprs = ", ".join(
            f"{literal(unescape_reserved_column(name) + '=')} || {identifier(name)}"
            for name in columns
        )
        rows = warehouse.stacked(
            (table.table_name for table in schema_group), columns | ORIGIN
        )
        dfs.append(
            rows.selectExpr(
                "_source AS path", "_row", "table_name", f"array({cell_exprs}) AS cells"
            )
        )
    return ranked(union_all(dfs), ["path"], ["_row"], "record_pos").selectExpr(
        "path", "record_pos", "table_name", "sort_array(array_compact(cells)) AS cells"
    )


def _plan_table_loads(
    uploads: Uploads, warehouse: Warehouse, mode: str, create_tables: bool
) -> Iterator[list[TableLoad]]:
    """Yield batches of target tables with their data columns. New columns start as strings."""
    first_occurrences = (
        uploads.files.selectExpr(
            "table_name", "turn", "header_no", "posexplode(column_names)"
        )
        .groupBy("table_name", "col")
        .agg(expr("min(struct(turn, header_no, pos)) AS mention"))
        .select("mention.*", "table_name", "col")
    )
    for batch in collect_in_batches(first_occurrences, "table_name"):
        tables: dict[str, TableLoad] = {}
        for load_order, _, _, name, column in sorted(batch):
            if name not in tables:
                existing_schema = None if mode == "replace" else warehouse.layout(name)
                tables[name] = TableLoad(
                    name,
                    data_columns(existing_schema or {}),
                    load_order,
                    table_created=existing_schema is None,
                )
            if tables[name].table_created and (
                mode != "incremental" or load_order == tables[name].first_record
            ):
                tables[name].columns[escape_reserved_column(column)] = "string"
        yield [
            table
            for table in tables.values()
            if create_tables or not table.table_created
        ]


def _infer_new_table_types(
    uploads: Uploads, tables: list[TableLoad], keep_leading_zeros: bool
) -> DataFrame:
    """Apply inferred column types to new tables and return the inference results."""
    votes = checkpoint(upload_ops.infer_table_types(uploads, keep_leading_zeros))
    _apply_column_types([table for table in tables if table.table_created], votes)
    return votes


def _evolve_types(
    uploads: Uploads,
    tables: list[TableLoad],
    warehouse: Warehouse,
    keep_leading_zeros: bool,
) -> DataFrame:
    """Set each column to its type after the last file, and return the per-file type history."""
    type_names = {dtype: name for name, dtype in STORAGE_TYPES.items()}
    unsafe_column_futures = map_concurrently(
        warehouse.spark,
        lambda table: _find_double_unsafe_columns(table, warehouse),
        tables,
    )
    columns = [
        (
            table.table_name,
            unescape_reserved_column(name),
            None if table.table_created else type_names[dtype],
            name in future.result(),
        )
        for table, future in zip(tables, unsafe_column_futures, strict=True)
        for name, dtype in table.columns.items()
        if dtype in type_names
    ]
    schema = (
        "table_name string, column_name string, stored_type string, too_long boolean"
    )
    stored_types = create_local_df(warehouse.spark, columns, schema)
    types = checkpoint(
        upload_ops.infer_type_evolution(uploads, stored_types, keep_leading_zeros)
    )
    _apply_column_types(
        tables,
        types.groupBy("table_name", "column_name").agg(
            expr("max_by(column_type, turn) AS column_type")
        ),
    )
    return types.drop("turn")


def _find_double_unsafe_columns(table: TableLoad, warehouse: Warehouse) -> list[str]:
    """Return the bigint columns with values that could lose precision when cast to double."""
    limit = 10**EXACT_DIGITS - 1
    names = [name for name, dtype in table.columns.items() if dtype == "bigint"]
    conditions = {
        name: f"any({identifier(name)} NOT BETWEEN -{limit} AND {limit})"
        for name in names
    }
    return (
        warehouse.read(table.table_name)
        .selectExpr(matching_condition_names(conditions))
        .first()[0]
        if conditions
        else []
    )


def _apply_column_types(tables: list[TableLoad], types: DataFrame) -> None:
    tables_by_name = {table.table_name: table for table in tables}
    for table, column, dtype in types.select(
        "table_name", "column_name", "column_type"
    ).collect():
        if table in tables_by_name:
            tables_by_name[table].columns[escape_reserved_column(column)] = (
                STORAGE_TYPES[dtype]
            )


def _load_tables(
    uploads: Uploads,
    tables: list[TableLoad],
    warehouse: Warehouse,
    mode: str,
    run_time: datetime,
) -> DataFrame:
    """Load one batch of tables and return the per-file report."""
    mappings = _map_file_columns(uploads, tables)
    aligned = _align_records(uploads, mappings)
    if mode == "incremental":
        aligned = _with_known_keys(aligned, tables, warehouse)
    else:
        aligned = aligned.withColumn("is_known", lit(False))
    outcomes = materialize(_with_outcomes(aligned), "_part")
    _write_and_commit(outcomes, tables, warehouse, run_time, replace=mode == "replace")
    return _build_file_report(outcomes, mappings, tables, uploads.detected_columns)


def _map_file_columns(uploads: Uploads, tables: list[TableLoad]) -> DataFrame:
    """Map target columns to their positions in each file, and list the ignored and missing columns."""

    def build_target_row(part: int, table: TableLoad) -> tuple:
        names = [unescape_reserved_column(name) for name in table.columns]
        dtypes = list(table.columns.values())
        return (
            table.table_name,
            part,
            names,
            dtypes,
            unescape_reserved_column(key_column(table.columns)),
        )

    schema = "table_name string, _part int, names array<string>, kinds array<string>, table_key string"
    targets = create_local_df(
        uploads.files.sparkSession, starmap(build_target_row, enumerate(tables)), schema
    )
    return broadcast_if_small(
        uploads.files.join(targets, "table_name").selectExpr(
            *("path", "table_name", "header_no", "turn", "_part", "kinds", "table_key"),
            *(uploads.detected_columns or ["dialect"]),
            f"transform(names, name -> {upload_ops.column_position_expr('name')}) AS positions",
            "int(array_position(names, table_key)) - 1 AS key_at",
            "array_except(column_names, names) AS ignored_columns",
            "array_except(names, column_names) AS missing_columns",
        )
    )


def _align_records(uploads: Uploads, mappings: DataFrame) -> DataFrame:
    """Return records with ``raw_values`` in target column order and a normalized ``key``."""
    key_cell = "get(raw_values, key_at)"
    typed_keys = {
        dtype: f"string({cast_cell(key_cell, dtype)})"
        for dtype in (*NUMBER_TYPES, "boolean")
    }
    key_expr = case_when(
        "get(kinds, key_at)", {"string": clean_text(key_cell)} | typed_keys
    )
    is_invalid = case_when(
        "kind", {dtype: is_unfit("raw", dtype) for dtype in NUMBER_TYPES}
    )
    # Compute the cells in a separate column to avoid splitting the record again for every position.
    return (
        with_costly_column(uploads.records(mappings), "own_cells", col("cells"))
        .selectExpr("*", "transform(positions, at -> get(own_cells, at)) AS raw_values")
        .selectExpr(
            *(
                "table_name",
                "_part",
                "path",
                "turn",
                "record_no",
                "is_header",
                "is_well_formed",
            ),
            *("raw_record", "raw_values"),
            f"IF(is_header, NULL, {normalize_key(key_expr)}) AS key",
            f"array_contains(zip_with(kinds, raw_values, (kind, raw) -> {is_invalid}), true) IS TRUE AS is_unfit",
        )
    )


def _with_known_keys(
    aligned: DataFrame, tables: list[TableLoad], warehouse: Warehouse
) -> DataFrame:
    """Add ``is_known``, true if the record's key is in the table or in a valid record of an earlier file.

    First occurrences are computed from keys alone. Raw text is shuffled only for records that may be quarantined.
    """
    key_dfs = [aligned.filter("NOT is_unfit").select("table_name", "key", "turn")]
    for table in tables:
        key = key_column(table.columns)
        if key not in KEY_CANDIDATES:
            log.warning(
                "%s has no id column, so its first column, %s, serves as key",
                table.table_name,
                key,
            )
        if key and warehouse.row_count(table.table_name):
            normalized_key = normalize_key(f"string({identifier(key)})")
            rows = warehouse.read(table.table_name)
            key_dfs.append(
                rows.selectExpr(
                    literal(table.table_name),
                    normalized_key,
                    f"{table.first_record - 1}L",
                )
            )
    first_seen = (
        union_all(df.toDF("table_name", "key", "turn") for df in key_dfs)
        .filter("key IS NOT NULL")
        .groupBy("table_name", "key")
        .agg(expr("min(turn) AS first_seen"))
    )
    pruned = aligned.withColumn(
        "raw_record", expr("IF(is_unfit OR NOT is_well_formed, raw_record, NULL)")
    )
    return join_lookup(pruned, first_seen, ["table_name", "key"], "left").selectExpr(
        "*", "first_seen < turn AS is_known"
    )


def _with_outcomes(aligned: DataFrame) -> DataFrame:
    """Assign each record an outcome and keep only the data needed for that outcome."""
    return aligned.selectExpr(
        "*",
        """CASE WHEN is_header THEN 'header' WHEN NOT is_well_formed THEN 'malformed' WHEN is_known THEN 'skipped'
                WHEN is_unfit THEN 'unfit' ELSE 'inserted' END AS outcome""",
    ).selectExpr(
        *("table_name", "path", "record_no", "outcome"),
        "key IS NULL AS lacks_key",
        "IF(outcome = 'inserted', raw_values, NULL) AS raw_values",
        "IF(outcome IN ('malformed', 'unfit'), raw_record, NULL) AS raw_record",
        "_part",
    )


def _write_and_commit(
    outcomes: DataFrame,
    tables: list[TableLoad],
    warehouse: Warehouse,
    run_time: datetime,
    replace: bool,
) -> None:
    """Write and commit each table's typed and rejected rows, and update the counts in ``tables``."""
    spark = outcomes.sparkSession
    staging = warehouse.staging()
    rejected = outcomes.filter("outcome IN ('malformed', 'unfit')").selectExpr(
        *_LINEAGE_COLUMNS,
        "outcome AS _reason",
        "raw_record AS _raw",
        "'error' AS _outcome",
    )

    # Record numbers are unique across files, so a single offset yields distinct keys across all tables.
    key_expr = f"_row + {warehouse.last_key + 1 - min((table.first_record for table in tables), default=0)}L AS object_key"

    def has_widened(table: TableLoad) -> bool:
        return not table.table_created and table.columns != data_columns(
            warehouse.layout(table.table_name)
        )

    def stage_new_rows(parts: list[int]) -> None:
        columns = tables[parts[0]].columns
        cell_exprs = (
            f"raw_values[{index}] AS {identifier(name)}"
            for index, name in enumerate(columns)
        )
        raw = (
            outcomes.filter(col("_part").isin(parts))
            .filter("outcome = 'inserted'")
            .selectExpr(*_LINEAGE_COLUMNS, *cell_exprs)
        )
        system_columns = (
            key_expr,
            *audit_columns(run_time),
            *LINEAGE,
            "_part",
            "'inserted' AS _outcome",
        )
        staging.write(cast_to_schema(raw, columns, *system_columns))

    def stage_widened_rows(parts: list[int]) -> None:
        table = tables[parts[0]]
        existing = warehouse.stacked(
            [table.table_name], warehouse.layout(table.table_name) | ORIGIN
        )
        casts = {
            name: col(identifier(name)).cast(dtype)
            for name, dtype in table.columns.items()
        }
        widened = existing.withColumnRenamed("table_name", "_table").withColumns(casts)
        staging.write(
            widened.selectExpr("*", f"{parts[0]} AS _part", "'kept' AS _outcome")
        )

    schema_groups = grouped(
        range(len(tables)), lambda part: tuple(tables[part].columns.items())
    )
    jobs = [(stage_new_rows, parts) for parts in schema_groups]
    jobs += [
        (stage_widened_rows, [part])
        for part, table in enumerate(tables)
        if has_widened(table)
    ]
    futures, _ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, lambda job: call(*job), jobs),
        lambda: staging.write(rejected),
    )
    for (_, parts), future in zip(jobs, futures, strict=True):
        for part in parts:
            tables[part].error = tables[part].error or get_failure_reason(future)
    written, changes = staging.finish(), []
    for part, table in enumerate(tables):
        if not table.error:
            table.inserted_count, table.error_count = written.count(
                part, "inserted"
            ), written.count(part, "error")
            schema = with_system_columns(table.columns)
            segments = written.segments(part, "kept", "inserted")
            changes.append(
                TableChange(
                    table.table_name, schema, segments, replace or has_widened(table)
                )
            )
            changes.append(written.quarantined(part))
        log.log(logging.ERROR if table.error else logging.INFO, "%s", table)
    warehouse.commit(changes)


def _build_file_report(
    outcomes: DataFrame,
    mappings: DataFrame,
    tables: list[TableLoad],
    extra_columns: list[str],
) -> DataFrame:
    counts = outcomes.groupBy("path", "table_name").agg(
        *to_columns(
            "count_if(outcome = 'inserted') AS inserted_count",
            "count_if(outcome = 'skipped') AS skipped_count",
            "count_if(outcome = 'inserted' AND lacks_key) AS null_key_count",
            "count_if(outcome IN ('malformed', 'unfit')) AS error_count",
        )
    )
    return counts.join(mappings, ["path", "table_name"]).selectExpr(
        *(
            "path",
            "table_name",
            "table_key AS key_column",
            *counts.columns[2:],
            "ignored_columns",
            "missing_columns",
        ),
        f"IF({is_in('table_name', [t.table_name for t in tables if t.error])}, 'failed', 'loaded') AS status",
        *extra_columns,
    )
