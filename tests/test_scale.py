"""Test large-input code paths by forcing them on small inputs, and check the physical plans."""

import importlib
import re

import pytest
from pyspark.sql.functions import desc

from tests.support import assert_matches_sql, drop_rows, rows, stored_shuffles, table
from watchlist_spark import queries
from watchlist_spark.operators import reports
from watchlist_spark.operators.editions import history
from watchlist_spark.operators.joins import (
    BROADCAST_LIMIT_CONF,
    broadcast_if_small,
    join_lookup,
)
from watchlist_spark.operators.ranking import WINDOW_LIMIT_CONF, ranked, top_n_per_group
from watchlist_spark.operators.statements import consolidate
from watchlist_spark.session import session_settings
from watchlist_spark.sources.tables import read_table
from watchlist_spark.storage import checkpoint

LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_CONF: -1,
    WINDOW_LIMIT_CONF: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


# Use a larger dataset for the queries whose plans change the most at scale.
LARGER_INPUT_QUERIES = """
    extraction_rejects field_usage_ranking backfill_drops drop_delta upload_type_conflicts report_by_entity_type
    screen_names_fuzzy ownership_reach
""".split()


@pytest.mark.parametrize("name", queries.get_queries())
def test_results_are_unchanged_with_large_scale_conf(side_by_side, data_root, name):
    def check(spark, name):
        query = queries.get_queries()[name]
        data_dir = str(
            data_root / ("sf0.01" if name in LARGER_INPUT_QUERIES else "sf0.001")
        )
        if sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        ):
            with session_settings(spark, LARGE_SCALE_CONF):
                assert_matches_sql(query(spark, data_dir), sql, data_dir)
        else:
            baseline_count = query(spark, data_dir).count()
            with session_settings(spark, LARGE_SCALE_CONF):
                assert len(query(spark, data_dir).collect()) == baseline_count

    side_by_side(check)


def test_broadcasts_lookup_only_within_size_limit(spark, capsys):
    with session_settings(spark, {BROADCAST_LIMIT_CONF: 1000}):
        assert "BroadcastHashJoin" in get_query_plan(
            spark.range(9).join(broadcast_if_small(spark.range(10)), "id"), capsys
        )
        assert "SortMergeJoin" in get_query_plan(
            spark.range(9).join(broadcast_if_small(spark.range(1000)), "id"), capsys
        )


def test_lookup_join_splits_skewed_partition(spark, capsys):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.shuffle.partitions": 64,
    }
    facts_df = spark.range(150_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS payload"
    )
    with session_settings(spark, LARGE_SCALE_CONF | skew_conf):
        joined_df = join_lookup(
            facts_df, facts_df.groupBy("key").count(), ["key"], "left"
        ).filter("payload < string(count)")
        joined_df.collect()
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_ranks_skewed_group_across_multiple_partitions(spark):
    numbers_df = spark.range(30_000).selectExpr("id", "IF(id < 29990, 0, id) AS key")
    with session_settings(spark, LARGE_SCALE_CONF | {BROADCAST_LIMIT_CONF: 10_000}):
        actual = rows(
            ranked(numbers_df, ["key"], [desc("id")]),
            "id",
            "rank",
            "spark_partition_id()",
        )
    assert [rank for _, rank, _ in actual] == [*range(29_990, 0, -1), *[1] * 10]
    assert len({partition for _, _, partition in actual[:29_990]}) == 8


def test_multi_stage_top_n_handles_large_n(spark):
    numbers_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "pmod(id * 7, 60000) AS number", "'hot' AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 64}):
        assert rows(top_n_per_group(numbers_df, ["key"], ["number"], 2000)) == [
            (n, "hot", n + 1) for n in range(2000)
        ]


@pytest.mark.parametrize("repeats", [0, 3000])
def test_history_deduplicates_hot_key_and_shuffles_each_snapshot_once(spark, repeats):
    ids = [*map(str, range(3000)), *["0"] * repeats]
    records = [
        {"folder": folder, "entity_id": key}
        for folder in ("20250501", "20250601")
        for key in ids
    ]
    categories_df = table(
        spark, "list_categories", [("pep", [], "pep.csv", "watch_pep")]
    )
    latest_record = {"folder": "20250601", "entity_id": "0", "name": "Ann"}
    with stored_shuffles() as shuffles:
        versions_df = checkpoint(
            history(drop_rows(spark, *records, latest_record), categories_df)
        )
    assert 6000 <= sum(shuffles) < 7000
    assert versions_df.count() == 3001
    assert rows(
        versions_df.filter("entity_id = '0'"), "version_no", "valid_to", "name"
    ) == [
        (1, "20250601", None),
        (2, None, "Ann"),
    ]


def test_consolidation_reads_five_columns_and_shuffles_twice(spark, data_root, capsys):
    plan = get_query_plan(
        consolidate(read_table(spark, str(data_root / "sf0.001"), "entity_statements")),
        capsys,
    )
    assert (
        "ReadSchema: struct<line_no:bigint,entity_id:string,schema:string,prop:string,value:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(entity_id), Not(EqualTo(entity_id,))]" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert "Python" not in plan


def test_first_rows_applies_partial_limit_before_shuffle(spark, data_root, capsys):
    plan = get_query_plan(
        reports.first_rows(
            read_table(spark, str(data_root / "sf0.001"), "loaded_entities")
        ),
        capsys,
    )
    assert "row_number(), 10, Partial" in plan
