"""Test that reconciliation and rescreening are consistent with an upsert of the same drop."""

from datetime import datetime

import pytest

from tests.support import drop_rows, loaded, rows, save, table
from watchlist_spark.operators.editions import reconcile_tables
from watchlist_spark.queries.drops import reconcile_loaded_tables
from watchlist_spark.queries.screening import rescreen_after_drop
from watchlist_spark.sources.tables import read_table


@pytest.fixture
def small_dir(spark, tmp_path) -> str:
    existing_records = [
        {"entity_id": "current", "name": "Known"},
        {"entity_id": "typed", "is_active": True},
        {"entity_id": "copies", "name": "Stale"},
        {"entity_id": "copies", "name": "Fresh"},
        {"entity_id": "unfit", "name": "Before"},
        {"entity_id": "gone"},
        {"entity_id": "unlisted table", "table_name": "other"},
    ]
    incoming_records = [
        {"entity_id": "current", "name": " Known", "last_updated": "today"},
        {"entity_id": "current", "name": "Spoilt", "list_number": "x"},
        {"entity_id": "typed", "is_active": "no"},
        {"entity_id": "copies", "name": "Fresh"},
        {"entity_id": "unfit", "name": "After", "list_number": "x"},
        {"entity_id": "new", "name": "Overtaken"},
        {"entity_id": "new", "name": "Added", "alias": "Known"},
        {"name": "Without id"},
    ]
    names = ["Known", "Spoilt", "After", "Overtaken", "Added", "Without id"]
    tables = {
        "loaded_entities": loaded(spark, *existing_records),
        "drop_rows": drop_rows(spark, *incoming_records),
        "list_categories": table(
            spark, "list_categories", [("pep", [], "pep.csv", "watch_pep")]
        ),
        "screening_requests": table(
            spark,
            "screening_requests",
            [
                (i, datetime(2025, 6, 1), name, None, None)
                for i, name in enumerate(names)
            ],
        ),
    }
    for name, df in tables.items():
        save(df, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_reconciliation_uses_last_valid_row_and_includes_typed_columns(
    spark, small_dir
):
    assert rows(reconcile_loaded_tables(spark, small_dir)) == [
        ("watch_pep", 1, 2, 1, 1, 1)
    ]


def test_rescreens_only_upserted_names(spark, small_dir):
    assert rows(
        rescreen_after_drop(spark, small_dir), "request_id", "hit_count", "first_row_no"
    ) == [(4, 1, 7)]
