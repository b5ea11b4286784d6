"""Read downloaded lists, statement files and uploads into the schemas that the operators expect."""

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchlist_spark.functions import csv
from watchlist_spark.functions.sql import to_columns
from watchlist_spark.model import MALFORMED_COLUMN
from watchlist_spark.operators.archives import COMPRESSION_FORMATS, unpack_records
from watchlist_spark.operators.catalog import with_resource
from watchlist_spark.operators.frames import (
    create_local_df,
    collect_metadata,
    union_all,
)
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.operators.records import RawLists
from watchlist_spark.operators.uploads import Uploads
from watchlist_spark.sources.detected_csv import read_detected_csv
from watchlist_spark.sources.tables import SCHEMAS
from watchlist_spark.sources.text_files import read_csv_records, read_lines
from watchlist_spark.storage import FileSystem, exact_path

STATEMENT_TEXT_COLUMNS = ("entity_id", "schema", "prop", "value", "dataset")
STATEMENT_TIME_COLUMNS = ("first_seen", "last_seen")


def read_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each file under the given paths as one binary row, using its parent folder name as the dataset."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    empty_files = _find_empty_files(files).selectExpr("path", "binary('') AS content")
    return (
        files.select("path", "content")
        .union(empty_files)
        .selectExpr(
            "xxhash64(path) AS file_id",
            "split_part(path, '/', -2) AS dataset",
            "path AS file_name",
            "content",
        )
    )


def read_uploads(
    spark: SparkSession, paths: list[str], encoding: str = "utf-8"
) -> Uploads:
    """Read CSV files of any schema and dialect, in path order. An empty file yields one empty record.

    Part files in a Spark output folder, such as a unified file, are treated as one file named after the folder.
    """
    empty_files = _find_empty_files(
        spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    )
    detected = read_detected_csv(spark, paths, encoding)
    records = detected.records.union(empty_files.selectExpr("0L", "path", "''"))
    return Uploads(
        records,
        "regexp_replace(path, '/part-[0-9]{5}[^/]*$', '')",
        detected.files,
        detected.dialects,
    )


def read_statements(
    spark: SparkSession, paths: list[str], encoding: str = "utf-8"
) -> DataFrame:
    """Read statement CSV files, resolving columns by header name.

    A malformed record has null data columns, with its file path and raw text in ``MALFORMED_COLUMN``.
    """
    records = _attach_headers(read_csv_records(spark, paths, ",", encoding)).selectExpr(
        "*", f"{csv.cells('raw_record')} AS cells"
    )

    def get_field(name: str) -> str:
        return f"get(cells, int(array_position(header, '{name}')) - 1)"

    is_valid = f"header IS NOT NULL AND {csv.is_well_formed('raw_record')}"
    return records.selectExpr(
        "record_no AS line_no",
        *(f"{get_field(name)} AS {name}" for name in STATEMENT_TEXT_COLUMNS),
        *(
            f"try_cast({get_field(name)} AS timestamp_ntz) AS {name}"
            for name in STATEMENT_TIME_COLUMNS
        ),
        f"IF({is_valid}, NULL, struct(path AS url, record_no, raw_record AS raw)) AS {MALFORMED_COLUMN}",
    )


def read_lists(
    entries: DataFrame, root: str, encoding: str = "utf-8"
) -> tuple[RawLists, dict[str, str]]:
    """Read the catalog entries' lists from a local mirror. Return the lists and the failure reasons by URL.

    ``https://host/a/b.csv`` maps to ``<root>/a/b.csv``. A CSV list may also be stored
    compressed, with ``.gz``, ``.bz2`` or ``.zip`` appended to its name.
    """
    spark = entries.sparkSession
    fs = FileSystem(spark, root)
    resources = (
        with_resource(entries)
        .filter("url IS NOT NULL")
        .select("resource_format", "url")
        .distinct()
    )
    files_by_type = {"csv": [], "json": [], "packed": []}
    failures = {}
    for resource_format, url in collect_metadata(resources, "lists"):
        base_path = fs.qualified(f"{root}/{unquote(urlsplit(url).path)}")
        suffixes = ("", *COMPRESSION_FORMATS) if resource_format == "csv" else ("",)
        path = next(
            (
                base_path + suffix
                for suffix in suffixes
                if fs.exists(base_path + suffix)
            ),
            None,
        )
        if path is None or not path.startswith(fs.qualified(root).rstrip("/") + "/"):
            failures[url] = "missing"
        else:
            is_compressed = resource_format == "csv" and path.lower().endswith(
                tuple(COMPRESSION_FORMATS)
            )
            files_by_type["packed" if is_compressed else resource_format].append(
                {"path": path, "url": url}
            )

    def get_paths(file_type: str) -> list[str]:
        return sorted({exact_path(file["path"]) for file in files_by_type[file_type]})

    def with_url(df: DataFrame, file_type: str) -> DataFrame:
        return df.join(
            create_local_df(spark, files_by_type[file_type], "path string, url string"),
            "path",
        )

    csv_dfs, json_dfs = (
        [create_local_df(spark, [], SCHEMAS[name])]
        for name in ("list_records", "entity_lines")
    )
    if files_by_type["csv"]:
        records = _attach_headers(
            read_csv_records(spark, get_paths("csv"), ",", encoding)
        )
        csv_dfs.append(with_url(records, "csv").select(*csv_dfs[0].columns))
    if files_by_type["packed"]:
        records, compressed_files = (
            with_url(
                df.withColumnsRenamed({"file_name": "path", "record_pos": "record_no"}),
                "packed",
            )
            for df in unpack_records(
                read_archives(spark, *get_paths("packed")), encoding
            )
        )
        csv_dfs.append(records.select(*csv_dfs[0].columns))
        failures.update(
            collect_metadata(compressed_files.select("url", "reason").dropna(), "lists")
        )
    if files_by_type["json"]:
        lines = with_url(read_lines(spark, get_paths("json"), encoding), "json")
        json_dfs.append(lines.selectExpr("record_no", "url", "raw_record AS raw_line"))
    return RawLists(union_all(csv_dfs), union_all(json_dfs)), failures


def _attach_headers(records: DataFrame) -> DataFrame:
    """Return the data records, with each file's first record attached as ``raw_header`` and parsed ``header``."""
    headers = (
        records.groupBy("path")
        .agg(
            *to_columns(
                "min(record_no) AS header_no",
                "min_by(raw_record, record_no) AS raw_header",
            )
        )
        .select("*", expr(f"{csv.cells('raw_header')} AS header"))
    )
    return records.join(broadcast_if_small(headers), "path").filter(
        "record_no > header_no"
    )


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Return the paths of zero-byte files in a scan. Spark lists these files but produces no rows for them."""
    input_files = [
        {"path": re.sub("^file:/+", "file:/", unquote(path))}
        for path in files.inputFiles()
    ]
    return create_local_df(files.sparkSession, input_files, "path string").join(
        files.select("path"), "path", "left_anti"
    )
