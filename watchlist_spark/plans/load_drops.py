"""Nightly job that loads category files into category tables.

Files are staged together, with one Spark job per table schema regardless of the number of files
or dates, and then committed individually.
"""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchlist_spark.functions.sql import is_in
from watchlist_spark.model import MAX_ERRORS
from watchlist_spark.operators.frames import get_metadata_limit
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup
from watchlist_spark.operators.ranking import ranked
from watchlist_spark.plans import drop_files
from watchlist_spark.plans.drop_files import (
    DropFile,
    FileLoad,
    LoadOptions,
    Routes,
    grouped,
)
from watchlist_spark.session import JOB_ERRORS, get_failure_reason, map_concurrently
from watchlist_spark.sinks.id_index import (
    read_candidate_ids,
    index_ids,
    get_unindexed_segments,
)
from watchlist_spark.sinks.warehouse import TableChange, Segment, Warehouse, Written
from watchlist_spark.sources.drop_area import (
    Drops,
    list_dated_folders,
    read_drops,
    list_routed_files,
)

log = logging.getLogger(__name__)

# When tables are this many times larger than a load, index their ids and shuffle only the ids in the load.
SMALL_LOAD_RATIO = 10

_JOIN_KEY = ["_table", "_id"]
_STORED_ID_SCHEMA = {"entity_id": "string"}
_MIN_LOAD_ORDER = -(2**63) + 1


@dataclass
class StagedFile:
    """A file whose rows have been written to staging but are not visible until committed."""

    report: FileLoad
    checksum: str | None = None
    rows: TableChange | None = None
    rejects: TableChange | None = None


def load_latest_drop_folder(
    drop_root: str,
    routes: Routes,
    warehouse: Warehouse,
    options: LoadOptions | None = None,
) -> list[FileLoad]:
    """Load the routed CSV files from the latest dated folder under ``drop_root``."""
    options = options or LoadOptions(max_errors=MAX_ERRORS, once=True)
    return load_folders(
        drop_root,
        list_dated_folders(warehouse.spark, drop_root)[-1:],
        routes,
        warehouse,
        options,
    )


def load_missed_drops(
    drop_root: str, routes: Routes, warehouse: Warehouse
) -> list[FileLoad]:
    """Backfill dated folders that contain an unloaded routed file, oldest first. Other folders are not read."""
    files = list_routed_files(
        warehouse.spark,
        drop_root,
        list_dated_folders(warehouse.spark, drop_root),
        routes,
    )
    folders = sorted(
        {
            folder
            for folder, name in files
            if warehouse.receipt(f"{folder}/{name}") is None
        }
    )
    return (
        load_folders(drop_root, folders, routes, warehouse, LoadOptions(once=True))
        if folders
        else []
    )


def load_folders(
    drop_root: str,
    folders: list[str],
    routes: Routes,
    warehouse: Warehouse,
    options: LoadOptions,
) -> list[FileLoad]:
    """Load the routed CSV files from the given dated folders, oldest first, in batches sized to the metadata limit."""
    reports = []
    for batch in batched(
        folders, max(get_metadata_limit(warehouse.spark) // max(len(routes), 1), 1)
    ):
        reports += load_parsed_drops(
            read_drops(warehouse.spark, drop_root, batch, routes),
            routes,
            warehouse,
            options,
        )
    return reports


def load_parsed_drops(
    drops: Drops, routes: Routes, warehouse: Warehouse, options: LoadOptions
) -> list[FileLoad]:
    return load_files(
        drops.rows,
        routes,
        warehouse,
        options,
        drop_files.expected_reports(drops, routes),
    )


def load_files(
    rows: DataFrame,
    routes: Routes,
    warehouse: Warehouse,
    options: LoadOptions,
    expected: Iterable[FileLoad] = (),
) -> list[FileLoad]:
    """Load every routed file in ``rows`` that belongs to a dated folder, and save a run summary.

    Each file is loaded atomically, and a failure does not stop the other files. Files that replace
    the same table succeed or fail together. ``expected`` provides the reports for files that have
    no rows.
    """
    start_time = time.monotonic()
    expected_files, reports, replaced_tables = (
        {report.path: StagedFile(report) for report in expected},
        [],
        set(),
    )
    for files in drop_files.inventories(rows, routes, warehouse.layout, options):
        files_by_path = expected_files | {
            file.report.path: file for file in _staged(rows, files, warehouse, options)
        }
        staged_files, expected_files = [
            files_by_path[path] for path in sorted(files_by_path)
        ], {}
        if options.mode == "replace":
            for table_files in grouped(
                staged_files, lambda file: file.report.table_name
            ):
                commit_files(
                    warehouse,
                    table_files,
                    replace=table_files[0].report.table_name not in replaced_tables,
                )
                _record_table_sizes(table_files, warehouse)
            replaced_tables.update(file.report.table_name for file in files)
        else:
            for folder_files in grouped(staged_files, lambda file: file.report.folder):
                for file in folder_files:
                    commit_files(warehouse, [file])
                _record_table_sizes(folder_files, warehouse)
        reports += [file.report for file in staged_files]

    summary = {
        "folders": sorted({report.folder for report in reports}),
        "mode": options.mode,
        "files_succeeded": sum(report.status == "success" for report in reports),
        "files_failed": sum(report.status == "failed" for report in reports),
        "rows_inserted": sum(report.inserted_count for report in reports),
        "seconds": time.monotonic() - start_time,
        "files": list(map(asdict, reports)),
    }
    warehouse.save_summary("load-drop", summary)
    return reports


def stage_files(
    rows: DataFrame, routes: Routes, warehouse: Warehouse, options: LoadOptions
) -> list[StagedFile]:
    """Stage each file's new and quarantined rows without committing them."""
    return _staged(
        rows,
        drop_files.take_inventory(rows, routes, warehouse.layout, options),
        warehouse,
        options,
    )


def commit_files(
    warehouse: Warehouse,
    files: list[StagedFile],
    receipts: dict[str, object] | None = None,
    replace: bool = False,
) -> None:
    """Commit the files atomically. If any file failed, only create new tables and commit rejected rows."""
    changes = [file.rejects for file in files if file.rejects]
    receipts = dict(receipts or {})
    changes += [
        TableChange(file.rows.table, file.rows.layout) for file in files if file.rows
    ]
    successful_files = [file for file in files if file.report.status == "success"]
    if any(file.report.status == "failed" for file in files):
        for file in successful_files:
            file.report.fail("another file of the same commit failed")
    else:
        if replace:
            changes += [
                TableChange(file.rows.table, file.rows.layout, replace=True)
                for file in successful_files
            ]
        changes += [file.rows for file in successful_files]
        receipts |= {file.report.path: file.checksum for file in successful_files}
    if changes or receipts:
        warehouse.commit(changes, receipts)


def _staged(
    rows: DataFrame, files: list[DropFile], warehouse: Warehouse, options: LoadOptions
) -> list[StagedFile]:
    loaded = [
        file
        for file in files
        if options.once and warehouse.receipt(file.report.path) == file.checksum
    ]
    for file in loaded:
        file.report.status, file.report.skipped_count = (
            "already_loaded",
            file.report.row_count,
        )
    pending = [file for file in files if file.report.status == "success"]
    if (
        options.max_errors is not None
        and len({file.report.folder for file in pending}) > 1
    ):
        raise ValueError(
            "with an error limit, load one folder at a time: a failed file changes what is new after it"
        )
    drop_files.reserve_keys(pending, warehouse.last_key, options.dense_keys)
    if options.mode == "incremental" and _is_small_load(
        pending, lambda table: get_unindexed_segments(warehouse, table)
    ):
        try:
            index_ids(warehouse, _get_table_names(pending))
        except JOB_ERRORS:
            # A corrupt table must not block files with other schemas. Failures of its own files are reported below.
            log.exception(
                "could not index the stored ids; reading them from the tables"
            )

    def stage_group(group: list[DropFile]) -> None:
        staging.write(_classify_rows(rows, group, loaded, warehouse, options))

    staging = warehouse.staging()
    groups = drop_files.by_layout(pending)
    for group, future in zip(
        groups, map_concurrently(rows.sparkSession, stage_group, groups), strict=True
    ):
        if error := get_failure_reason(future):
            for file in group:
                file.report.fail(error)
    written = staging.finish()
    return [_with_write_counts(file, written, options.max_errors) for file in files]


def _get_table_names(files: list[DropFile]) -> list[str]:
    return sorted({file.report.table_name for file in files})


def _is_small_load(
    files: list[DropFile], get_segments: Callable[[str], list[Segment]]
) -> bool:
    """Return whether the files have far fewer rows than the selected segments of their target tables."""
    stored_count = sum(
        segment.row_count
        for table in _get_table_names(files)
        for segment in get_segments(table)
    )
    return (
        SMALL_LOAD_RATIO * sum(file.report.row_count for file in files) < stored_count
    )


def _record_table_sizes(files: list[StagedFile], warehouse: Warehouse) -> None:
    for file in files:
        file.report.table_rows = warehouse.row_count(file.report.table_name)
        log.info("%s", file.report)


def _classify_rows(
    rows: DataFrame,
    files: list[DropFile],
    loaded: list[DropFile],
    warehouse: Warehouse,
    options: LoadOptions,
) -> DataFrame:
    """Return the ``inserted`` and ``error`` rows of files sharing a schema, plus a row copy per ``nulled`` cell."""
    schema = files[0].layout
    incoming = drop_files.rows_of(rows, files)
    if options.keep_unfit:
        incoming = drop_files.with_unfit_cells_apart(incoming, schema)
    if options.mode == "incremental":
        known_ids = _get_known_ids(incoming, files, loaded, warehouse, options)
        predicate = f"_since IS NULL OR _since >= {_load_order_expr(options)}" + (
            " OR _unfit" if options.first_only else ""
        )
        # The join spreads each file's rows across partitions. Without a rebalance, every task would write to every table.
        incoming = (
            join_lookup(incoming, known_ids, _JOIN_KEY, "left")
            .filter(predicate)
            .hint("rebalance", "_part")
        )
    if options.dense_keys:
        incoming = ranked(incoming, ["_part", "_unfit"], ["row_no"], "_rank")
        incoming = incoming.withColumn("_key", expr("_keys_after + _rank"))
    outcome_exprs = [
        *drop_files.rejection(rows.columns),
        "IF(_unfit, 'error', 'inserted') AS _outcome",
    ]
    if not options.keep_unfit:
        return drop_files.as_table_rows(
            incoming, schema, options.run_time, *outcome_exprs
        )
    nulled_expr = "transform(_nulled, cell -> struct('unfit_cell' AS _reason, cell AS _raw, 'nulled' AS _outcome))"
    copies_expr = (
        f"array_prepend({nulled_expr}, struct({', '.join(outcome_exprs)})) AS _copies"
    )
    table_rows = drop_files.as_table_rows(
        incoming, schema, options.run_time, copies_expr
    )
    return table_rows.selectExpr("* EXCEPT (_copies)", "inline(_copies)")


def _load_order_expr(options: LoadOptions) -> str:
    """Return the SQL expression for a row's load order. Rows that tie are not deduplicated against each other."""
    return "row_no" if options.first_only else "bigint(folder)"


def _get_known_ids(
    incoming: DataFrame,
    files: list[DropFile],
    loaded: list[DropFile],
    warehouse: Warehouse,
    options: LoadOptions,
) -> DataFrame:
    """Return each table's stored and incoming ids, with the load order at which they first appear as ``_since``.

    An id counts as present from its first valid row. One aggregation finds that row's load order,
    so a single join covers any number of dates.
    """
    tables = _get_table_names(files)
    folders = sorted({file.report.folder for file in files})

    def with_load_order(ids: DataFrame, load_order: int) -> DataFrame:
        return ids.selectExpr(
            "table_name AS _table", "entity_id AS _id", f"{load_order}L AS _since"
        )

    is_small = _is_small_load(files, warehouse.segments)
    incoming_ids = (
        broadcast_if_small(incoming.select(*_JOIN_KEY).distinct()) if is_small else None
    )
    # After a restart, files already loaded from this folder must still use the folder's load order.
    loaded_paths = [
        f.report.path
        for f in loaded
        if f.report.folder == folders[0] and f.report.table_name in tables
    ]
    if loaded_paths and not options.first_only:
        earlier_ids, all_ids = (
            warehouse.stacked(tables, _STORED_ID_SCHEMA, loads)
            for loads in (loaded_paths, ())
        )
        known_ids = with_load_order(earlier_ids, _MIN_LOAD_ORDER).union(
            with_load_order(all_ids, int(folders[0]))
        )
    elif is_small:
        known_ids = with_load_order(
            read_candidate_ids(
                warehouse, tables, incoming_ids.toDF("table_name", "entity_id")
            ),
            _MIN_LOAD_ORDER,
        )
    else:
        known_ids = with_load_order(
            warehouse.stacked(tables, _STORED_ID_SCHEMA), _MIN_LOAD_ORDER
        )
    if is_small:
        known_ids = known_ids.join(incoming_ids, _JOIN_KEY, "left_semi")
    if options.first_only or len(folders) > 1:
        candidates = (
            incoming
            if options.first_only
            else incoming.filter(is_in("folder", folders[:-1]))
        )
        known_ids = known_ids.union(
            candidates.filter("NOT _unfit").selectExpr(
                *_JOIN_KEY, _load_order_expr(options)
            )
        )
    return (
        known_ids.filter("_id IS NOT NULL")
        .groupBy(*_JOIN_KEY)
        .agg(expr("min(_since) AS _since"))
    )


def _with_write_counts(
    file: DropFile, written: Written, max_errors: int | None
) -> StagedFile:
    report = file.report
    if report.status != "success":
        return StagedFile(report)
    report.tally(
        written.count(file.part, "inserted"),
        written.count(file.part, "error"),
        max_errors,
    )
    report.nulled_count = written.count(file.part, "nulled")
    change = TableChange(
        report.table_name,
        file.layout,
        written.segments(file.part, "inserted", load=report.path),
    )
    return StagedFile(report, file.checksum, change, written.quarantined(file.part))
