"""Test CSV export, the warehouse, the lookup store, the database and shared storage."""

import json
import random
from pathlib import Path

import pytest

from tests.support import read_csv_parts, loaded, rows, write
from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.plans.maintenance import export_tables
from watchlist_spark.session import JOB_ERRORS
from watchlist_spark.sinks import keyed_table
from watchlist_spark.sinks.csv_files import write_csv
from watchlist_spark.sinks.keyed_table import KeyedTable
from watchlist_spark.sinks.lookup_store import look_up, write_lookup_store
from watchlist_spark.sinks.warehouse import (
    FULL_MANIFEST_EVERY,
    TableChange,
    Segment,
    Warehouse,
)
from watchlist_spark.sources.csv_files import read_csv
from watchlist_spark.storage import scratch_path

# Synthetic fragments that exercise CSV quoting, escaping and encoding edge cases.
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "null",
    "\0",
    "\ufeff",
    "\u2028",
    "\x85",
    "📄",
    "'",
]
EDGE_CASE_VALUES = [
    *CSV_FRAGMENTS,
    "",
    None,
    "é" * 70_000,
    *(
        "".join(random.Random(n).choices(CSV_FRAGMENTS, k=n % 5 + 2))
        for n in range(3000)
    ),
]


def test_csv_export_round_trips_with_spark_and_external_readers(spark, tmp_path):
    entities_df = loaded(
        spark, *({"name": text, "website": text} for text in EDGE_CASE_VALUES)
    )
    expected = [
        (key, text or "", text or "") for key, text in enumerate(EDGE_CASE_VALUES, 1)
    ]
    assert (
        rows(
            export_tables(entities_df, str(tmp_path / "out")),
            "object_key",
            "name",
            "website",
        )
        == expected
    )
    folder = tmp_path / "out/table_name=watch_pep"
    assert (
        rows(read_csv(spark, str(folder)), "bigint(object_key_)", "name", "website")
        == expected
    )
    _, records = read_csv_parts(folder)
    assert (
        sorted((int(record[0]), record[1], record[-1]) for record in records)
        == expected
    )


def test_export_overwrites_previous_output_and_preserves_table_names(spark, tmp_path):
    export_tables(loaded(spark, {"table_name": "gone"}), str(tmp_path / "out"))
    names = ["", "007", "a/b=c%20*", "watch"]
    entities_df = loaded(spark, *({"table_name": name} for name in names * 9))
    assert rows(
        export_tables(entities_df, str(tmp_path / "out"), single_file=True),
        "table_name",
    ) == sorted(zip(names * 9))
    assert len(list((tmp_path / "out/table_name=watch").glob("part-*"))) == 1


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_csv(spark.range(2), str(tmp_path / "out"))
    with pytest.raises(JOB_ERRORS):
        write_csv(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"),
            str(tmp_path / "out"),
        )
    assert read_csv_parts(tmp_path / "out") == (["id"], [["0"], ["1"]])


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "test")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_rejects_commit_from_stale_snapshot(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.commit([TableChange("first", {"a": "int"})])
    with pytest.raises(RuntimeError, match="another job"):
        concurrent_writer.commit([TableChange("second", {"a": "int"})])
    assert Warehouse(spark, warehouse.root).tables == ["first"]


def test_commits_are_incremental_and_readers_skip_old_manifests(
    spark, warehouse, tmp_path
):
    num_commits = FULL_MANIFEST_EVERY + 3
    for i in range(num_commits):
        change = TableChange(
            "t",
            {"a": "int"},
            [Segment(f"folder{i}", 1, i)],
            superseded={f"folder{i - 60}"},
        )
        warehouse.commit([change], {f"load{i}": i})
    manifests = sorted((tmp_path / "warehouse/manifests").glob("[0-9]*.json"))
    assert manifests[-1].stat().st_size < manifests[1].stat().st_size + 10
    # Corrupt the earlier manifests so that any attempt to read them fails.
    for manifest in manifests[:FULL_MANIFEST_EVERY]:
        write(manifest, "not json")
    for snapshot in (warehouse, Warehouse(spark, warehouse.root)):
        assert [segment.path for segment in snapshot.segments("t")] == [
            f"folder{i}" for i in range(num_commits)
        ][-60:]
        assert [snapshot.receipt(f"load{i}") for i in range(num_commits)] == list(
            range(num_commits)
        )
        assert (snapshot.version, snapshot.last_key) == (num_commits, num_commits - 1)


def test_commits_to_warehouse_with_only_full_manifests(spark, tmp_path):
    tables = {
        "t": {"layout": {"a": "int"}, "segments": [{"path": "old", "row_count": 2}]}
    }
    write(
        tmp_path / "manifests/0000000005.json",
        json.dumps({"tables": tables, "receipts": {"a": 1}, "last_key": 9}),
    )
    Warehouse(spark, str(tmp_path)).commit(
        [TableChange("t", {"a": "int"}, [Segment("new", 3)])]
    )
    snapshot = Warehouse(spark, str(tmp_path))
    assert (
        snapshot.version,
        snapshot.row_count("t"),
        snapshot.receipt("a"),
        snapshot.last_key,
    ) == (6, 5, 1, 9)


def test_staging_collects_exact_row_counts_in_write_job(spark, warehouse):
    staging = warehouse.staging()
    sc = spark.sparkContext
    numbers_df = spark.range(1, 1001, numPartitions=3)
    keyed_df = numbers_df.selectExpr(
        "id AS object_key",
        "int(log2(id)) - 1 AS _part",
        "IF(id % 4 = 0, 'a', 'b') AS _outcome",
    )
    sc.setLocalProperty("spark.jobGroup.id", "staging")
    try:
        staging.write(keyed_df)
        write_result = staging.finish()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("staging")) == 1
    assert [write_result.count(part, "a") for part in range(-1, 9)] == [
        0,
        0,
        1,
        2,
        4,
        8,
        16,
        32,
        64,
        123,
    ]
    assert [write_result.count(part, "b") for part in range(-1, 9)] == [
        1,
        2,
        3,
        6,
        12,
        24,
        48,
        96,
        192,
        366,
    ]
    warehouse.commit(
        [TableChange("t", {"object_key": "bigint"}, write_result.segments(8, "a", "b"))]
    )
    assert (
        warehouse.read("t").count(),
        warehouse.row_count("t"),
        warehouse.last_key,
    ) == (489, 489, 1000)

    empty_staging = warehouse.staging()
    empty_staging.write(keyed_df.filter("false"))
    empty_staging.write(keyed_df.filter("object_key % 2 = 2"))
    assert empty_staging.finish().folders == {}


def test_keyed_table_keeps_latest_row_per_key_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_SEGMENTS", 2)
    table = KeyedTable(warehouse, "t", ["k"], {"k": "int", "v": "int"}, bucket="0")
    for batch in ([(1, 1), (2, 1)], [(2, 2)], [(3, 3)], [(1, 4)]):
        table.upsert(create_local_df(spark, batch, "k int, v int"))
    assert rows(table.read()) == [(1, 4), (2, 2), (3, 3)]
    assert len(warehouse.segments("t")) == 2


def test_small_upsert_reads_and_rewrites_only_affected_bucket(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_SEGMENTS", 1)
    table = KeyedTable(warehouse, "t", ["k"], {"k": "bigint", "v": "int"})
    batch_df = spark.sql("SELECT 7L AS k, 2 AS v")
    table.upsert(spark.range(200).selectExpr("id AS k", "1 AS v"))
    other_segments = [
        segment
        for segment in warehouse.segments("t")
        if spark.read.parquet(segment.path).filter("k = 7").isEmpty()
    ]
    # Corrupt the other buckets so that any attempt to read them fails.
    for part_file in (
        path
        for segment in other_segments
        for path in Path(segment.path.removeprefix("file:")).glob("*.parquet")
    ):
        write(part_file, "not parquet")
    table.upsert(batch_df)
    assert rows(table.read(only=batch_df)) == [(7, 2)]
    assert len(other_segments) == 7 and warehouse.segments("t")[:-1] == other_segments


@pytest.mark.parametrize("wanted", [{"name": "O'Name 7"}, {"entity_id": "id-7"}])
def test_lookup_reads_only_one_bucket(spark, tmp_path, wanted):
    store_path = tmp_path / "store"
    write_lookup_store(
        loaded(
            spark,
            *({"name": f"O'Name {n}", "entity_id": f"id-{n}"} for n in range(1, 99)),
        ),
        str(store_path),
    )
    (target_bucket,) = (
        spark.read.parquet(str(store_path / "rows"))
        .filter("object_key = 7")
        .select("bucket")
        .first()
    )
    # Corrupt the other buckets so that any attempt to read them fails.
    for part_file in store_path.glob("rows/*/*.parquet"):
        if part_file.parent.name != f"bucket={target_bucket}":
            write(part_file, "not parquet")
    assert rows(look_up(spark, str(store_path), **wanted), "object_key") == [(7,)]
    assert look_up(spark, str(store_path), name="Nobody").isEmpty()
