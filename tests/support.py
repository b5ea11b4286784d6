"""Helpers for building small inputs and comparing results."""

import csv
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from watchlist_spark.operators.frames import create_local_df
from watchlist_spark.sources.tables import SCHEMAS

LOADED_AT = datetime(2025, 1, 1)


def table(spark: SparkSession, name: str, records) -> DataFrame:
    """Create a DataFrame with the named table's schema from tuples or dicts. Missing dict keys become nulls."""
    return create_local_df(spark, records, SCHEMAS[name])


def statements(spark: SparkSession, *facts: tuple) -> DataFrame:
    """Create a statements DataFrame from (entity_id, schema, prop, value) tuples, numbered in input order."""
    return table(
        spark,
        "entity_statements",
        [(i, *fact, None, None, None) for i, fact in enumerate(facts, 1)],
    )


def drop_rows(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {"folder": "20250630", "file_name": "pep.csv"}
    return table(
        spark,
        "drop_rows",
        [defaults | {"row_no": i} | row for i, row in enumerate(records, 1)],
    )


def loaded(spark: SparkSession, *records: dict) -> DataFrame:
    defaults = {
        "table_name": "watch_pep",
        "created_at": LOADED_AT,
        "updated_at": LOADED_AT,
    }
    return table(
        spark,
        "loaded_entities",
        [defaults | {"object_key": i} | row for i, row in enumerate(records, 1)],
    )


def save(df: DataFrame, path: Path) -> str:
    """Write a DataFrame as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), path)
    return str(path)


def write(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as sorted tuples, nulls first."""
    records = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(records, key=lambda row: [(cell is not None, cell) for cell in row])


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame checkpointed or written within the context."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint
    original_write = ClassicDataFrame.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    with patch.multiple(
        ClassicDataFrame,
        checkpoint=lambda df: original_checkpoint(record_plan(df)),
        write=property(lambda df: original_write(record_plan(df))),
    ):
        yield plans


@contextmanager
def stored_shuffles() -> Iterator[list[int]]:
    """Capture the row count of each shuffle in the plans of DataFrames checkpointed or written within the context."""
    row_counts = []
    original_checkpoint = ClassicDataFrame.checkpoint
    original_write = ClassicDataFrame.write.fget

    def checkpoint_with_metrics(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        row_counts.extend(
            _iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    with patch.multiple(
        ClassicDataFrame,
        checkpoint=checkpoint_with_metrics,
        write=property(lambda df: original_write(checkpoint_with_metrics(df))),
    ):
        yield row_counts


def _iter_shuffle_row_counts(node) -> Iterator[int]:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_shuffle_row_counts(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_shuffle_row_counts(node.plan())
    elif node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    for i in range(node.children().size()):
        yield from _iter_shuffle_row_counts(node.children().apply(i))


def read_csv_parts(path: Path | str) -> tuple[list[str], list[list[str]]]:
    """Return the header and sorted records of a CSV file or directory of part files, parsed independently of Spark."""
    csv.field_size_limit(2**31 - 1)
    headers, records = set(), []
    for part in Path(path).glob("part-*") if Path(path).is_dir() else [Path(path)]:
        with part.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += data_rows
    (header,) = headers
    return list(header), sorted(records)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: Path | str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result, ignoring row order."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        expected = Counter(map(_normalize_value, result.fetchall()))
    actual = Counter(map(_normalize_value, df.collect()))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.13g}") if isinstance(value, float) else value
