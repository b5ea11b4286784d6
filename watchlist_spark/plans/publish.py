"""Nightly fetch job that publishes one unified file per category to the run date's folder."""

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from watchlist_spark.model import ORIGIN_COLUMNS
from watchlist_spark.operators.catalog import category_entries
from watchlist_spark.operators.entities import entity_columns
from watchlist_spark.operators.frames import collect_metadata
from watchlist_spark.operators.records import RawLists, filter_entities
from watchlist_spark.plans.extract import (
    collect_column_orders,
    quarantine_malformed,
    materialise_records,
)
from watchlist_spark.session import (
    get_failure_reason,
    map_concurrently,
    run_concurrently,
)
from watchlist_spark.sinks.csv_files import write_csv
from watchlist_spark.storage import archive_output

log = logging.getLogger(__name__)

NO_ENTITIES = "no entities"


@dataclass
class CategoryFile:
    """Publish result for one category. ``file_path`` is relative to the drop root."""

    category: str
    file_name: str
    dataset_count: int
    status: str = "failed"
    file_path: str | None = None
    entity_count: int = 0
    field_names: list[str] = field(default_factory=list, repr=False)
    header: list[str] = field(default_factory=list, repr=False)
    error: str | None = None


def publish_drop(
    categories: DataFrame,
    catalog: DataFrame,
    raw_lists: RawLists,
    drop_root: str,
    run_date: date | None = None,
    with_origin: bool = False,
) -> list[CategoryFile]:
    """Extract every category to ``<drop_root>/<YYYYMMDD>/<file_name>``. ``run_date`` defaults to today.

    Each list is parsed once, even if several categories use it. A category that fails or has no
    entities produces no file and does not stop the others. A rerun overwrites only that date's files,
    and archives the file of any category that is now empty.
    ``with_origin`` adds lineage columns identifying each row's catalog entry and source record.
    """
    spark = categories.sparkSession
    folder = f"{run_date or date.today():%Y%m%d}"
    entries = category_entries(categories, catalog)
    dataset_counts = (
        categories.join(entries, "category", "left")
        .groupBy("category", "file_name")
        .agg(count("catalog_pos"))
    )
    records, category_rows = run_concurrently(
        spark,
        lambda: materialise_records(entries, raw_lists, "category"),
        lambda: collect_metadata(dataset_counts, "categories"),
    )
    entities = filter_entities(records)
    headers, _ = run_concurrently(
        spark,
        lambda: collect_column_orders(entities, "category"),
        lambda: quarantine_malformed(records, f"{drop_root}/quarantine/{folder}"),
    )

    def publish_category(file: CategoryFile) -> None:
        if "/" in file.file_name or not file.file_name.strip("."):
            raise ValueError(f"{file.file_name!r} is not a file name")
        columns = headers.get((file.category,))
        if not columns:
            archive_output(spark, f"{drop_root}/{folder}/{file.file_name}")
            raise ValueError(NO_ENTITIES)
        origin_exprs = (
            [f"{name.lstrip('_')} AS {name}" for name in ORIGIN_COLUMNS]
            if with_origin
            else []
        )
        rows = entities.filter(col("category") == file.category).selectExpr(
            *entity_columns(columns), *origin_exprs
        )
        file.entity_count = write_csv(rows, f"{drop_root}/{folder}/{file.file_name}")
        file.status, file.file_path = "success", f"{folder}/{file.file_name}"
        file.field_names, file.header = sorted(columns), rows.columns

    files = [CategoryFile(*row) for row in sorted(category_rows)]
    for file, future in zip(
        files, map_concurrently(spark, publish_category, files), strict=True
    ):
        file.error = get_failure_reason(future)
        log.info("%s", file)
    return files
