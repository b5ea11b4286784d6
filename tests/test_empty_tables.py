"""Tests that every built-in query runs on empty tables."""

import pytest

from tests.support import save, table
from watchlist_spark import queries
from watchlist_spark.sources.tables import SCHEMAS

GLOBAL_AGGREGATE_QUERIES = ("statement_entity_count", "approx_dataset_cardinalities")


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        save(table(spark, name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", queries.get_queries())
def test_query_handles_empty_tables(side_by_side, empty_dir, name):
    def assert_row_count(spark, name):
        assert len(queries.get_queries()[name](spark, empty_dir).collect()) == (
            name in GLOBAL_AGGREGATE_QUERIES
        )

    side_by_side(assert_row_count)
