"""Streaming ingestion of file drops."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchlist_spark.functions.sql import literal, is_in
from watchlist_spark.model import CATEGORY_SCHEMA
from watchlist_spark.operators.frames import collect_metadata
from watchlist_spark.plans.drop_files import LoadOptions, Routes
from watchlist_spark.plans.load_drops import commit_files, load_folders, stage_files
from watchlist_spark.sinks.warehouse import Warehouse, utc_now
from watchlist_spark.streaming.feed import Feed

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_drop_rows(
    feed: Feed, routes: Routes, warehouse: Warehouse, run_time: datetime | None = None
) -> StreamingQuery:
    """Insert the first valid row for each new ID, and every valid row without an ID, exactly once.

    IDs are deduplicated against the target tables, so the stream is stateless. Each micro-batch is
    written in one commit, and its invalid rows are quarantined.
    """

    def process_batch(batch_df: DataFrame, receipts: dict) -> None:
        now = run_time or utc_now()
        options = LoadOptions(
            run_time=now, new_table=CATEGORY_SCHEMA, first_only=True, checksums=False
        )
        staged_files = stage_files(batch_df, routes, warehouse, options)
        for file in staged_files:
            if file.report.status == "failed":
                raise RuntimeError(f"{file.report.path}: {file.report.error}")
        commit_files(warehouse, staged_files, receipts)

    return feed.start(feed.read(warehouse.spark, "drop_rows"), warehouse, process_batch)


def watch_drop_root(feed: Feed, routes: Routes, warehouse: Warehouse) -> StreamingQuery:
    """Load new CSV files from the dated folders under ``feed.folder``, including late-arriving ones.

    Headers vary between files, so the stream carries only file names. Each file is loaded once.
    """
    reader = warehouse.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    path_pattern = literal(r".*/([0-9]{8})/([^/]+)")
    files = reader.load(
        f"{feed.folder}/{'[0-9]' * 8}", recursiveFileLookup=True
    ).selectExpr(
        f"regexp_extract(path, {path_pattern}, 1) AS folder",
        f"regexp_extract(path, {path_pattern}, 2) AS file_name",
    )

    def process_batch(new_files: DataFrame, receipts: dict) -> None:
        affected_folders = (
            new_files.filter(is_in("file_name", routes)).select("folder").distinct()
        )
        if folders := sorted(
            folder for (folder,) in collect_metadata(affected_folders, "folders")
        ):
            load_folders(
                feed.folder, folders, routes, warehouse, LoadOptions(once=True)
            )
        warehouse.commit([], receipts)

    return feed.start(files, warehouse, process_batch)
