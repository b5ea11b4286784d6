"""Test each built-in query against its DuckDB reference SQL, where one exists."""

import importlib
import os

import pytest

from tests.support import assert_matches_sql
from watchlist_spark import queries
from watchlist_spark.queries import workflows, workflows_sql

# Defaults to the edge-case dataset, the most demanding one. Override with space-separated folder names.
DATA_FOLDERS = os.environ.get("TEST_DATA_FOLDERS", "odd").split()


def queries_with_sql():
    for name, query in queries.get_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        if hasattr(sql_module, name.upper()):
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


def sample_dir(data_root, folder: str) -> str:
    is_missing = folder == "odd" and not (data_root / "odd").exists()
    return str(data_root / ("sf0.01" if is_missing else folder))


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
@pytest.mark.parametrize("folder", DATA_FOLDERS)
def test_query_matches_sql(side_by_side, data_root, folder, query, sql):
    def check(spark, folder, query, sql):
        data_dir = sample_dir(data_root, folder)
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    side_by_side(check)


@pytest.mark.parametrize("folder", DATA_FOLDERS)
def test_consolidated_table_matches_sql_and_has_unique_keys(spark, data_root, folder):
    data_dir = sample_dir(data_root, folder)
    result_df = workflows.consolidated_extract_and_load(spark, data_dir)
    assert_matches_sql(
        result_df.drop("object_key"),
        workflows_sql.CONSOLIDATED_TABLE_WITHOUT_KEYS,
        data_dir,
    )
    assert (
        result_df.filter("object_key > 0").select("object_key").distinct().count()
        == result_df.count()
    )
