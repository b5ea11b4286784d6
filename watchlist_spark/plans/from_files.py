"""Entry points for routine jobs that read their input from paths on shared storage."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlist_spark.operators.catalog import (
    category_entries,
    select_categories,
    select_datasets,
)
from watchlist_spark.operators.records import RawLists
from watchlist_spark.plans.extract import (
    ExtractionResult,
    extract_lists,
    extract_statements,
)
from watchlist_spark.plans.load_uploads import UploadLoad, load_uploads
from watchlist_spark.plans.publish import CategoryFile, publish_drop
from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.sources.catalog import read_catalog
from watchlist_spark.sources.files import read_lists, read_statements, read_uploads
from watchlist_spark.sources.tables import read_table, table_path
from watchlist_spark.storage import FileSystem

log = logging.getLogger(__name__)

EXTRACT_MODES = ("all", "specific", "consolidated")

CATALOG_FILE = "index.json"
STATEMENT_FILES = "statements*.csv*"


class Publisher:
    """Reader for a folder of publisher data, stored as Parquet tables or downloaded files.

    The files are the catalog ``index.json``, the statements ``statements*.csv`` (optionally gzip or
    bzip2), and each list under its URL path. Tables take precedence over files when present.
    """

    def __init__(self, spark: SparkSession, folder: str, encoding: str = "utf-8"):
        self._spark = spark
        self._folder = folder
        self._encoding = encoding

    def catalog(self) -> DataFrame:
        if self._has_table("dataset_catalog"):
            return self._table("dataset_catalog")
        return read_catalog(self._spark, f"{self._folder}/{CATALOG_FILE}")

    def statements(self) -> DataFrame:
        if self._has_table("entity_statements"):
            return self._table("entity_statements")
        return read_statements(
            self._spark, [f"{self._folder}/{STATEMENT_FILES}"], self._encoding
        )

    def lists(self, entries: DataFrame) -> RawLists:
        """Read the lists for the given catalog entries. Missing or corrupt lists are logged and skipped."""
        if self._has_table("list_records"):
            return RawLists(self._table("list_records"), self._table("entity_lines"))
        lists, failures = read_lists(entries, self._folder, self._encoding)
        for url, reason in failures.items():
            log.error("left out %s: %s", url, reason)
        return lists

    def _has_table(self, name: str) -> bool:
        return FileSystem(self._spark, self._folder).exists(
            table_path(self._folder, name)
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)


def extract(
    publisher: Publisher,
    mode: str,
    output: str,
    datasets: str | Sequence[str] | None = None,
    max_datasets: int | None = None,
    single_file: bool = False,
) -> ExtractionResult:
    """Write a unified entity file from the largest datasets, the specified datasets, or the statements."""
    if mode not in EXTRACT_MODES:
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "consolidated":
        return extract_statements(publisher.statements(), output, single_file)
    entries = select_datasets(publisher.catalog(), mode, datasets, max_datasets)
    return extract_lists(entries, publisher.lists(entries), output, single_file)


def publish(
    publisher: Publisher,
    categories: DataFrame,
    drop_root: str,
    run_date: date | None = None,
    category_names: Sequence[str] | None = None,
) -> list[CategoryFile]:
    """Write the nightly drop for all categories, or only ``category_names``. Unknown names are treated as datasets."""
    if category_names:
        categories = select_categories(categories, category_names)
    catalog = publisher.catalog()
    lists = publisher.lists(category_entries(categories, catalog))
    return publish_drop(categories, catalog, lists, drop_root, run_date)


def load_csv_files(
    paths: list[str],
    warehouse: Warehouse,
    mode: str,
    encoding: str = "utf-8",
    keep_leading_zeros: bool = False,
    infer_types: bool | None = None,
) -> UploadLoad:
    """Load CSV files of any schema and dialect, in path order, each into a table named after the file.

    Part files in a Spark output folder, such as a unified file, are treated as one file named after the folder.
    The report includes each file's detected ``dialect`` and ``line_end``, and whether they are fallback values.
    """
    uploads = read_uploads(warehouse.spark, paths, encoding)
    return load_uploads(
        uploads,
        warehouse,
        mode,
        keep_leading_zeros=keep_leading_zeros,
        infer_types=infer_types,
    )
