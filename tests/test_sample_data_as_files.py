"""Test that the file readers give the same results when sample tables are written in their source file format."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql
from watchlist_spark.model import STANDARD_COLUMNS
from watchlist_spark.plans.from_files import Publisher, extract
from watchlist_spark.queries.loading_sql import LOAD_LATEST_DROP
from watchlist_spark.queries.statements_sql import EXTRACT_CONSOLIDATED
from watchlist_spark.session import session_settings
from watchlist_spark.sources.tables import read_table


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


def write_csv(path, records, columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(records)


def test_reads_statement_file_split_across_partitions(spark, data_dir, tmp_path):
    statements = pq.read_table(data_dir / "entity_statements.parquet").sort_by(
        "line_no"
    )
    write_csv(
        tmp_path / "statements.csv", statements.to_pylist(), statements.column_names[1:]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 60_000}):
        result = extract(
            Publisher(spark, str(tmp_path)), "consolidated", str(tmp_path / "out")
        )
    assert_matches_sql(
        result.entities.select(*STANDARD_COLUMNS), EXTRACT_CONSOLIDATED, data_dir
    )
