"""Tests for the streaming jobs, including restarts between files and replay of the last micro-batch."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import drop_rows, loaded, rows, save, table, write
from watchlist_spark.plans.refresh import ConsolidatedTable
from watchlist_spark.session import session_settings
from watchlist_spark.sinks import id_index
from watchlist_spark.sinks.warehouse import INDEX_PREFIX, Warehouse
from watchlist_spark.streaming.alerts import alert_table, raise_alerts
from watchlist_spark.streaming.drops import ingest_drop_rows, watch_drop_root
from watchlist_spark.streaming.entity_lines import (
    ingest_entity_lines,
    latest_entity_table,
)
from watchlist_spark.streaming.feed import Feed
from watchlist_spark.streaming.statements import (
    consolidate_statements,
    count_statements,
    daily_count_table,
)

ROUTES = {"pep.csv": "watch_pep"}


class FailAfterCommit(Warehouse):
    """Simulates a crash after a batch is committed to the warehouse but before Spark checkpoints it."""

    def commit(self, *args, **kwargs):
        super().commit(*args, **kwargs)
        raise RuntimeError("stopped on purpose")


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Run a job on two files in turn, injecting a failure in the first batch, and return the warehouse."""

    def run_with_restart(job, first_df, second_df) -> Warehouse:
        feed = Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
        save(first_df, tmp_path / "landing/1.parquet")
        with pytest.raises(Exception, match="stopped on purpose"):
            job(feed, FailAfterCommit(spark, warehouse.root)).awaitTermination()
        save(second_df, tmp_path / "landing/2.parquet")
        job(feed, Warehouse(spark, warehouse.root)).awaitTermination()
        # With no new file there is no commit, so this run doesn't fail.
        job(feed, FailAfterCommit(spark, warehouse.root)).awaitTermination()
        return Warehouse(spark, warehouse.root)

    return run_with_restart


def test_drop_rows_are_ingested_exactly_once(spark, run):
    drop_df = drop_rows(
        spark,
        {"entity_id": "a", "name": "unfit", "list_number": "x"},
        {"name": "no id"},
        {"entity_id": "b", "name": "first b"},
        {"entity_id": "b", "name": "second b", "folder": "20250101"},
        {"entity_id": "a", "name": "late a", "folder": "20250101"},
        {"entity_id": "b", "name": "unfit", "list_number": "x"},
        {"entity_id": "c", "name": "stray", "folder": "tmp"},
    )
    result = run(
        lambda feed, target: ingest_drop_rows(feed, ROUTES, target),
        drop_df.filter("row_no <= 3"),
        drop_df.filter("row_no > 3"),
    )
    assert rows(result.read("watch_pep"), "name") == [
        ("first b",),
        ("late a",),
        ("no id",),
    ]
    assert rows(result.quarantine(), "row_no") == [(1,), (6,)]


def test_small_drop_batch_reads_only_matching_id_index_buckets(
    spark, warehouse, tmp_path
):
    def ingest_file(file_name: str, *ids: str) -> None:
        save(
            drop_rows(spark, *({"entity_id": entity_id} for entity_id in ids)),
            tmp_path / "landing" / file_name,
        )
        feed = Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
        with session_settings(spark, {id_index.NUM_BUCKETS_KEY: 8}):
            ingest_drop_rows(feed, ROUTES, warehouse).awaitTermination()

    warehouse.adopt(
        save(
            loaded(spark, *({"entity_id": f"id{i}"} for i in range(200))),
            tmp_path / "old.parquet",
        )
    )
    ingest_file("1.parquet", "id1", "new")
    buckets = [
        Path(bucket.path.removeprefix("file:"))
        for bucket in warehouse.segments(INDEX_PREFIX + "watch_pep")
    ]
    parts = [part for bucket in buckets for part in bucket.glob("*.parquet")]
    other_parts = [
        part
        for part in parts
        if "id7" not in pq.ParquetFile(part).read()["entity_id"].to_pylist()
    ]
    # Corrupt the table and the other buckets so that reading any of them would fail.
    for part in (tmp_path / "old.parquet", *other_parts):
        write(part, "not parquet")
    ingest_file("2.parquet", "id7")
    assert len(other_parts) == 7 and warehouse.row_count("watch_pep") == 201


def test_late_statement_can_replace_name_and_type(spark, run):
    def make_statements(*lines):
        return table(
            spark,
            "entity_statements",
            [(line_no, "e", *fields, None, None, None) for line_no, *fields in lines],
        )

    result = run(
        consolidate_statements,
        make_statements((5, "Company", "alias", "Z"), (6, "Company", "name", "Later")),
        make_statements(
            (1, "Person", "notes", None),
            (2, None, "name", "Earlier"),
            (9, None, "alias", "A"),
        ),
    )
    entities = ConsolidatedTable(result).entities()
    assert rows(entities, "name", "entity_type", "alias", "statement_count") == [
        ("Earlier", "Person", "A; Z", 5)
    ]


def test_late_statements_update_daily_counts(spark, run):
    def make_statements(*days):
        return table(
            spark,
            "entity_statements",
            [{"first_seen": datetime(2020, 1, day, 23)} for day in days],
        )

    counts = daily_count_table(
        run(count_statements, make_statements(1, 9, 9), make_statements(1))
    ).read()
    assert rows(counts, "seen_date", "statement_count") == [
        (date(2020, 1, 1), 2),
        (date(2020, 1, 9), 2),
    ]


def test_late_entity_line_does_not_overwrite_newer_version(spark, run):
    def make_lines(*numbered_lines):
        return table(
            spark,
            "entity_lines",
            [(record_no, "url", line) for record_no, line in numbered_lines],
        )

    def make_json_line(**properties) -> str:
        return json.dumps({"properties": properties})

    result = run(
        ingest_entity_lines,
        make_lines(
            (5, make_json_line(id="e", name="New")),
            (6, "{made up and broken"),
            (7, " "),
        ),
        make_lines(
            (1, make_json_line(id="e", name="Old", country="xa")),
            (2, make_json_line(name="No id")),
            (3, make_json_line(id="e")),
        ),
    )
    assert rows(
        latest_entity_table(result).read(),
        "record_no",
        "name",
        "country",
        "version_count",
    ) == [(5, "New", None, 2)]
    assert rows(result.quarantine(), "row_no", "reason") == [
        (2, "no_id"),
        (3, "no_name"),
        (6, "malformed"),
    ]


def test_redelivered_request_does_not_duplicate_alerts(spark, run):
    def make_requests(*ids):
        return table(
            spark,
            "screening_requests",
            [(i, datetime(2025, 6, i), "lee, ANN", None, None) for i in ids],
        )

    entities = loaded(
        spark,
        {"name": "Ann Lee", "alias": "Lee Ann"},
        {"name": "X", "alias": "Y; Ann-Lee"},
    )
    result = run(
        lambda feed, target: raise_alerts(feed, entities, target),
        make_requests(9, 9),
        make_requests(9, 1),
    )
    assert rows(
        alert_table(result).read(), "request_id", "hit_count", "first_object_key"
    ) == [(1, 2, 1), (9, 2, 1)]
    assert result.row_count("screening_alerts") == 2


def test_streams_sharing_a_warehouse_track_batches_independently(
    spark, warehouse, tmp_path
):
    for name in ("first", "second"):
        save(drop_rows(spark, {"name": name}), tmp_path / name / "1.parquet")
        feed = Feed(str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
        ingest_drop_rows(feed, ROUTES, warehouse).awaitTermination()
    assert rows(warehouse.read("watch_pep"), "name") == [("first",), ("second",)]


def test_csv_files_are_loaded_as_they_land(warehouse, tmp_path):
    feed = Feed(str(tmp_path / "drops"), str(tmp_path / "checkpoint"))
    write(tmp_path / "drops/20250630/pep.csv", "entity_id,name\na,Ann\n,No id\n")
    write(tmp_path / "drops/tmp/pep.csv", "name\nStray\n")
    watch_drop_root(feed, ROUTES, warehouse).awaitTermination()
    write(
        tmp_path / "drops/20250629/pep.csv/part-0.csv",
        "name,entity_id\nAgain,a\nBo,b\n",
    )
    watch_drop_root(feed, ROUTES, warehouse).awaitTermination()
    write(tmp_path / "drops/20250628/pep.csv", "name\n")
    watch_drop_root(feed, ROUTES, warehouse).awaitTermination()
    assert rows(warehouse.read("watch_pep"), "name") == [("Ann",), ("Bo",), ("No id",)]
