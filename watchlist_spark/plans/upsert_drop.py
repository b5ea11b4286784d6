"""Upsert a drop into the category tables, updating changed entities and inserting new ones."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from watchlist_spark.functions.sql import (
    case_when,
    to_columns,
    identifier,
    timestamp_literal,
)
from watchlist_spark.model import CATEGORY_SCHEMA, ENTITY_SCHEMA
from watchlist_spark.operators.editions import content_checksum
from watchlist_spark.operators.frames import union_all
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.operators.ranking import top_n_per_group
from watchlist_spark.plans import drop_files
from watchlist_spark.plans.drop_files import DropFile, LoadOptions, Routes
from watchlist_spark.sinks.warehouse import (
    ORIGIN,
    TableChange,
    Segment,
    Warehouse,
    utc_now,
)
from watchlist_spark.sources.drop_area import list_dated_folders, read_drops
from watchlist_spark.storage import checkpoint

log = logging.getLogger(__name__)

OUTCOMES = ("kept", "updated", "inserted")

_MERGE_KEY = ["_id", "_table"]


def upsert_latest_drop_folder(
    drop_root: str, routes: Routes, warehouse: Warehouse
) -> dict[str, dict[str, int]]:
    """Upsert the routed CSV files from the latest dated folder under ``drop_root``."""
    drops = read_drops(
        warehouse.spark,
        drop_root,
        list_dated_folders(warehouse.spark, drop_root)[-1:],
        routes,
    )
    if unreadable := {file: error for file, error in drops.errors.items() if error}:
        raise OSError(f"unreadable files: {unreadable}")
    return upsert_drop(drops.rows, routes, warehouse)


def upsert_drop(
    rows: DataFrame,
    routes: Routes,
    warehouse: Warehouse,
    run_time: datetime | None = None,
) -> dict[str, dict[str, int]]:
    """Upsert the routed files in ``rows`` and return row counts by table and outcome.

    The last valid row for each id is used. Invalid rows and rows without an id are quarantined. Changes
    are detected from ids and checksums alone, and only segments containing an outdated row are
    rewritten. The ``_change`` lineage column records each written row's outcome. All tables are
    updated in a single commit.
    """
    files = drop_files.take_inventory(
        rows, routes, warehouse.layout, LoadOptions(new_table=CATEGORY_SCHEMA)
    )
    tables = {file.report.table_name: file.layout for file in files}
    for file in files:
        file.part = list(tables).index(file.report.table_name)
    drop_files.reserve_keys(files, warehouse.last_key)

    staging, run_time, rewritten = warehouse.staging(), run_time or utc_now(), {}
    for group in drop_files.by_layout(files):
        merged, segments = _merge_rows(rows, group, warehouse, run_time)
        staging.write(merged)
        rewritten |= segments
    written = staging.finish()

    receipts = {f"upsert {file.report.path}": file.checksum for file in files}
    unprocessed_parts = {
        file.part
        for file in files
        if warehouse.receipt(f"upsert {file.report.path}") != file.checksum
    }
    changes = [written.quarantined(part) for part in sorted(unprocessed_parts)]
    counts = {}
    for part, (table, schema) in enumerate(tables.items()):
        counts[table] = {
            outcome: written.count(part, outcome) for outcome in (*OUTCOMES, "error")
        }
        counts[table]["kept"] = warehouse.row_count(table) - counts[table]["updated"]
        if segments := written.segments(part, *OUTCOMES):
            changes.append(
                TableChange(
                    table,
                    schema,
                    segments,
                    superseded={segment.path for segment in rewritten[table]},
                )
            )
    warehouse.commit(changes, receipts)
    log.info("merged %s", counts)
    return counts


def _merge_rows(
    rows: DataFrame, files: list[DropFile], warehouse: Warehouse, run_time: datetime
) -> tuple[DataFrame, dict[str, list[Segment]]]:
    """Merge files sharing a schema, returning the rows to write and the segments they replace in each table."""
    schema = files[0].layout
    parts = {file.report.table_name: file.part for file in files}
    update_columns = [name for name in ENTITY_SCHEMA if name in schema]
    incoming = drop_files.rows_of(rows, files)
    rejected = incoming.filter("_unfit OR _id IS NULL").selectExpr(
        *drop_files.LINEAGE_COLUMNS,
        *drop_files.rejection(rows.columns, "'no_id'"),
        "'error' AS _change",
    )
    deduplicated = top_n_per_group(
        incoming.filter("NOT _unfit AND _id IS NOT NULL"),
        _MERGE_KEY,
        [desc("row_no")],
        1,
        "_rank",
    )
    latest = checkpoint(drop_files.as_table_rows(deduplicated, schema, run_time, "_id"))

    segments = {table: warehouse.segments(table) for table in parts}
    checksum = content_checksum(update_columns)
    stored_versions = (
        warehouse.scan(segments, schema, with_segment=True)
        .filter("entity_id IS NOT NULL")
        .groupBy(*to_columns("entity_id AS _id", "_table"))
        .agg(
            expr(
                f"collect_set(struct({checksum} AS checksum, _segment AS path)) AS _versions"
            )
        )
    )
    outdated_paths_expr = f"filter(_versions, version -> version.checksum != {checksum}).path AS _outdated_in"
    upserts = broadcast_if_small(
        latest.join(stored_versions, _MERGE_KEY, "left")
        .selectExpr("* EXCEPT (_versions)", outdated_paths_expr)
        .filter("_outdated_in IS NULL OR size(_outdated_in) > 0")
    )
    outdated_segments = set(
        upserts.selectExpr("_table", "explode(_outdated_in)").distinct().collect()
    )
    rewritten = {
        table: [
            segment
            for segment in segments[table]
            if (table, segment.path) in outdated_segments
        ]
        for table in parts
    }

    inserted = upserts.filter("_outdated_in IS NULL").selectExpr(
        "* EXCEPT (_outdated_in)", "'inserted' AS _change"
    )
    existing = warehouse.scan(rewritten, schema | ORIGIN).selectExpr(
        "*", "entity_id AS _id", f"{case_when('_table', parts)} AS _part"
    )
    is_unchanged = " AND ".join(
        f"{name} <=> _new.{name}" for name in update_columns if name != "last_updated"
    )
    update_exprs = {name: f"_new.{name}" for name in (*update_columns, *ORIGIN)} | {
        "updated_at": timestamp_literal(run_time)
    }
    merged = (
        existing.join(
            upserts.filter("_outdated_in IS NOT NULL").selectExpr(
                *_MERGE_KEY, "struct(*) AS _new"
            ),
            _MERGE_KEY,
            "left",
        )
        .selectExpr("*", f"_new IS NOT NULL AND NOT ({is_unchanged}) AS _differs")
        .selectExpr(
            *(
                (
                    f"IF(_differs, {update_exprs[c]}, {c}) AS {c}"
                    if c in update_exprs
                    else identifier(c)
                )
                for c in existing.columns
            ),
            "IF(_differs, 'updated', 'kept') AS _change",
        )
    )
    return (
        union_all([merged, inserted, rejected]).selectExpr(
            "* EXCEPT (_id)", "_change AS _outcome"
        ),
        rewritten,
    )
