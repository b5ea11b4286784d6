"""Tests for loading file drops into category tables."""

import gzip
import json
from datetime import datetime

import pytest

from tests.support import LOADED_AT, drop_rows, loaded, rows, save, write
from watchlist_spark.plans.load_drops import load_missed_drops, load_latest_drop_folder
from watchlist_spark.plans.maintenance import compact_tables
from watchlist_spark.plans.upsert_drop import upsert_drop
from watchlist_spark.session import session_settings
from watchlist_spark.sources.drop_area import read_drops

ROUTES = {
    "pep.csv": "watch_pep",
    "mayors.csv": "watch_pep",
    "wanted.csv": "watch_wanted",
    "cut.csv.gz": "watch_cut",
}
NOON = datetime(2025, 6, 30, 12)


def make_person_records(count: int, **overrides) -> list[dict]:
    return [
        {"entity_id": f"id-{i:05d}", "name": f"Person {i}"} | overrides
        for i in range(count)
    ]


def counts(reports) -> list[tuple]:
    return [
        (report.status, report.inserted_count, report.skipped_count, report.error_count)
        for report in reports
    ]


def test_nightly_job_loads_latest_folder_and_isolates_failures(warehouse, tmp_path):
    root = tmp_path / "drops"
    for ignored_folder in ("20250101", "2025-07-01", "202507011", "tmp"):
        write(root / ignored_folder / "pep.csv", "name\nStray\n")
    write(root / "20250630/notes.csv", "name\nStray\n")
    write(
        root / "20250630/pep.csv",
        '\ufeffName,Entity-ID,Folder,note,NOTE\r\n"Lee, ""A""\r\nAnn",1,f,x,y\r\nBo\r\n',
    )
    write(root / "20250630/wanted.csv", "name,list_number\nFit,1\n" + "Unfit,x\n" * 101)
    write(root / "20250630/mayors.csv", "")
    # Deliberately truncate the gzip file.
    write(
        root / "20250630/cut.csv.gz",
        gzip.compress("".join(f"n{i}\n" for i in range(900_000)).encode())[:-99],
    )

    reports = {
        report.file_name: report
        for report in load_latest_drop_folder(str(root), ROUTES, warehouse)
    }
    assert {name: report.status for name, report in reports.items()} == {
        "pep.csv": "success",
        **dict.fromkeys(["wanted.csv", "mayors.csv", "cut.csv.gz"], "failed"),
    }
    assert {name: warehouse.row_count(name) for name in warehouse.tables} == {
        "watch_pep": 2,
        "watch_wanted": 0,
    }
    assert rows(
        warehouse.read("watch_pep"), "name", "entity_id", "folder_", "note", "note_2"
    ) == [
        ("Bo", None, None, None, None),
        ('Lee, "A"\r\nAnn', "1", "f", "x", "y"),
    ]
    assert warehouse.quarantine().count() == reports["wanted.csv"].error_count == 101
    (summary,) = (
        json.loads(path.read_text())
        for path in (tmp_path / "warehouse/runs").glob("[0-9]*.json")
    )
    assert [
        summary[key]
        for key in ("folders", "files_succeeded", "files_failed", "rows_inserted")
    ] == [["20250630"], 1, 3, 2]


def test_unclosed_quote_quarantines_one_record_and_large_file_is_split_across_tasks(
    spark, warehouse, tmp_path
):
    valid_lines = "".join(f"id-{i},Person {i}\n" for i in range(500))
    write(tmp_path / "drops/20250630/pep.csv", f'entity_id,name\na,"Ann\n{valid_lines}')
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        assert (
            len(
                read_drops(
                    spark, str(tmp_path / "drops"), ["20250630"], ROUTES
                ).rows.inputFiles()
            )
            > 3
        )
    assert counts(
        load_latest_drop_folder(str(tmp_path / "drops"), ROUTES, warehouse)
    ) == [("success", 500, 0, 1)]
    assert rows(warehouse.quarantine(), "row_no", "reason", "raw") == [
        (1, "malformed", 'a,"Ann')
    ]


def test_nightly_job_requires_dated_folder_with_routed_file(warehouse, tmp_path):
    write(tmp_path / "drops/tmp/pep.csv", "name\nAnn\n")
    with pytest.raises(FileNotFoundError, match="no dated folder"):
        load_latest_drop_folder(str(tmp_path / "drops"), ROUTES, warehouse)
    write(tmp_path / "drops/20250630/notes.csv", "name\nAnn\n")
    with pytest.raises(FileNotFoundError, match="no routed file"):
        load_latest_drop_folder(str(tmp_path / "drops"), ROUTES, warehouse)


def test_backfill_loads_only_unprocessed_folders(warehouse, tmp_path):
    root = tmp_path / "drops"
    write(root / "20250602/pep.csv", "name\nNo id\n")
    assert [
        report.folder for report in load_missed_drops(str(root), ROUTES, warehouse)
    ] == ["20250602"]
    write(root / "20250601/pep.csv", "name\nLate\n")
    assert [
        report.folder for report in load_missed_drops(str(root), ROUTES, warehouse)
    ] == ["20250601"]
    assert load_missed_drops(str(root), ROUTES, warehouse) == []
    assert warehouse.row_count("watch_pep") == 2


def test_upsert_updates_inserts_and_is_idempotent(spark, warehouse, tmp_path):
    existing_records = [
        {"entity_id": "a", "name": "Old", "phone": "1", "review_tier": 3},
        {"entity_id": "b", "name": "Same"},
        {},
    ]
    warehouse.adopt(save(loaded(spark, *existing_records), tmp_path / "old.parquet"))
    drop_df = drop_rows(
        spark,
        {"entity_id": "a", "name": "Overtaken"},
        {"entity_id": "a", "name": "New"},
        {"entity_id": "a", "name": "Unfit", "list_number": "x"},
        {"entity_id": "b", "name": " Same", "last_updated": "today"},
        {"entity_id": "c", "name": "Added"},
        {"name": "No id"},
    )
    assert upsert_drop(drop_df, ROUTES, warehouse, NOON) == {
        "watch_pep": {"kept": 2, "updated": 1, "inserted": 1, "error": 2}
    }
    merged_rows = rows(warehouse.read("watch_pep"))
    assert rows(
        warehouse.read("watch_pep"),
        "name",
        "phone",
        "review_tier",
        "created_at",
        "updated_at",
    ) == [
        (None, None, None, LOADED_AT, LOADED_AT),
        ("Added", None, None, NOON, NOON),
        ("New", None, 3, LOADED_AT, NOON),
        ("Same", None, None, LOADED_AT, LOADED_AT),
    ]
    upsert_drop(drop_df, ROUTES, warehouse)
    assert rows(warehouse.read("watch_pep")) == merged_rows
    assert rows(warehouse.quarantine(), "reason") == [("no_id",), ("unfit",)]


def test_compaction_is_idempotent(spark, warehouse, tmp_path):
    duplicates = [
        {"entity_id": "a", "name": "1"},
        {"entity_id": "a", "name": "2"},
        {"name": "x"},
        {"name": "x", "last_updated": "y"},
    ]
    warehouse.adopt(
        save(
            loaded(spark, *duplicates, {"entity_id": "a", "table_name": "other"}),
            tmp_path / "old.parquet",
        )
    )
    assert compact_tables(warehouse, ["watch_pep"]) == {"watch_pep": 2}
    assert compact_tables(warehouse) == {"watch_pep": 0, "other": 0}
    assert rows(warehouse.stacked(), "object_key") == [(1,), (3,), (5,)]
