"""Read the drop area: ``<root>/<YYYYMMDD>/<file name>``, where each entry is a CSV file or a folder of part files."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchlist_spark.functions import csv
from watchlist_spark.functions.sql import to_columns, identifier, literal, string_array
from watchlist_spark.model import MALFORMED_COLUMN
from watchlist_spark.operators.drops import DATED_FOLDER_PATTERN, FILE_KEY
from watchlist_spark.operators.frames import (
    create_local_df,
    collect_metadata,
    union_all,
    with_costly_column,
)
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.session import get_failure_reason, map_concurrently
from watchlist_spark.sources.csv_files import (
    normalize_column_names,
    column_names,
    read_csv,
)
from watchlist_spark.sources.detected_csv import read_detected_csv
from watchlist_spark.storage import FileSystem, exact_path, materialize

DropFile = tuple[str, str]
"""A ``(folder, file_name)`` pair."""


@dataclass(frozen=True)
class Drops:
    """Parsed rows and read errors for the files in a set of dated folders."""

    rows: DataFrame
    """The union of all files' columns as strings, plus folder, file_name and a row_no that increases within
    each file. A malformed record has null data columns and its raw text in ``MALFORMED_COLUMN``."""
    errors: dict[DropFile, str | None]
    """The read error for each file, or None if it was read successfully."""


def list_dated_folders(spark: SparkSession, root: str) -> list[str]:
    """List the dated folders under ``root``, oldest first. Raise ``FileNotFoundError`` if there are none."""
    folders = [
        name
        for name in FileSystem(spark, root).names(root)
        if re.fullmatch(DATED_FOLDER_PATTERN, name)
    ]
    if not folders:
        raise FileNotFoundError(f"there is no dated folder in {root}")
    return folders


def list_routed_files(
    spark: SparkSession, root: str, folders: Sequence[str], file_names: Collection[str]
) -> list[DropFile]:
    """List the files in ``folders`` whose names are in ``file_names``."""
    fs = FileSystem(spark, root)
    return [
        (folder, name)
        for folder in folders
        for name in fs.names(f"{root}/{folder}")
        if name in file_names
    ]


def read_drops(
    spark: SparkSession, root: str, folders: Sequence[str], file_names: Collection[str]
) -> Drops:
    """Read the named files in the given folders, detecting each file's dialect. At least one must exist.

    All files are read in one plan, with large files split across tasks. If that fails, each file is
    retried separately so that a corrupt file doesn't fail the others.
    """
    routed_files = list_routed_files(spark, root, folders, file_names)
    if not routed_files:
        raise FileNotFoundError(f"there is no routed file in {root}/{folders[-1]}")
    root = FileSystem(spark, root).qualified(root).rstrip("/")
    for batches in ([routed_files], [[file] for file in routed_files]):
        futures = map_concurrently(
            spark, lambda files: _stage_drop_files(spark, root, files), batches
        )
        if len(batches) == len(routed_files) or not get_failure_reason(futures[0]):
            break
    dfs, errors = [_empty_drop_rows(spark)], {}
    for files, future in zip(batches, futures, strict=True):
        errors |= dict.fromkeys(files, get_failure_reason(future))
        if not get_failure_reason(future):
            dfs.append(future.result().rows)
            errors |= future.result().errors
    return Drops(union_all(dfs), errors)


def read_published(
    spark: SparkSession, root: str, headers: Mapping[DropFile, Sequence[str]]
) -> Drops:
    """Read files just written by this library, assuming known headers, a known dialect and small part files."""

    def read_file(folder: str, name: str) -> DataFrame:
        header = headers[folder, name]
        df = read_csv(spark, f"{root}/{folder}/{name}", header).toDF(
            *column_names(spark, header)
        )
        file_key_exprs = (
            f"{literal(folder)} AS folder",
            f"{literal(name)} AS file_name",
        )
        return df.selectExpr(
            *file_key_exprs, "monotonically_increasing_id() AS row_no", "*"
        )

    dfs = [
        future.result()
        for future in map_concurrently(spark, lambda file: read_file(*file), headers)
    ]
    return Drops(
        materialize(union_all([_empty_drop_rows(spark), *dfs])), dict.fromkeys(headers)
    )


def _stage_drop_files(spark: SparkSession, root: str, files: list[DropFile]) -> Drops:
    """Parse files into one scratch table so that row numbers stay stable across repeated reads in a load."""
    detected = read_detected_csv(
        spark, [exact_path(f"{root}/{folder}/{name}") for folder, name in files]
    )
    relative_path = f"substr(path, length({literal(root)}) + 2)"
    part_files = broadcast_if_small(
        detected.records.filter("raw_record != ''")
        .groupBy("path")
        .agg(
            *to_columns(
                "min(record_no) AS header_no",
                "min_by(raw_record, record_no) AS raw_header",
            )
        )
        .join(detected.files, "path")
        .selectExpr(
            "*",
            f"{csv.dispatch_by_dialect(csv.cells, 'raw_header', detected.dialects)} AS header",
        )
        .selectExpr(
            *(
                "path",
                "header_no",
                "dialect",
                f"{normalize_column_names('header')} AS names",
            ),
            *(
                f"split_part({relative_path}, '/', {depth}) AS {name}"
                for depth, name in enumerate(FILE_KEY, 1)
            ),
        )
        .selectExpr(
            "*", "min(header_no) OVER (PARTITION BY folder, file_name) AS first_no"
        )
    )
    headers = collect_metadata(
        part_files.select(*FILE_KEY, "names").distinct(), "headers in one load"
    )
    errors = dict.fromkeys(files, "it has no header") | {
        (folder, name): None for folder, name, _ in headers
    }
    errors |= {
        (folder, name): "its header is malformed"
        for folder, name, names in headers
        if names is None
    }
    columns = sorted({column for _, _, names in headers for column in names or ()})

    readable_files = create_local_df(
        spark,
        [file for file in files if not errors[file]],
        "folder string, file_name string",
    )
    positions_expr = f"transform({string_array(columns)}, name -> int(nullif(array_position(names, name), 0)) - 1) AS positions"
    records = detected.records.join(
        broadcast_if_small(
            part_files.join(readable_files, FILE_KEY).selectExpr("*", positions_expr)
        ),
        "path",
    )
    parsed_fields = expr(
        csv.dispatch_by_dialect(csv.cells, "raw_record", detected.dialects)
    )
    df = with_costly_column(
        records.filter("record_no > header_no AND raw_record != ''"),
        "own_cells",
        parsed_fields,
    )
    aligned_fields = "transform(positions, at -> IF(at IS NULL OR own_cells IS NULL, NULL, coalesce(get(own_cells, at), '')))"
    df = with_costly_column(df, "cells", expr(aligned_fields)).selectExpr(
        *FILE_KEY,
        "record_no - first_no AS row_no",
        f"IF(own_cells IS NULL, raw_record, NULL) AS {MALFORMED_COLUMN}",
        *(
            f"cells[{index}] AS {identifier(column)}"
            for index, column in enumerate(columns)
        ),
    )
    return Drops(materialize(df), errors)


def _empty_drop_rows(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], "folder string, file_name string, row_no bigint")
