"""Table maintenance: deduplication and CSV export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from watchlist_spark.functions.sql import case_when
from watchlist_spark.model import STANDARD_COLUMNS
from watchlist_spark.operators.duplicates import deduplicate_entities
from watchlist_spark.sinks.csv_files import write_csv
from watchlist_spark.sinks.warehouse import TableChange, Warehouse
from watchlist_spark.sources.csv_files import read_csv


def compact_tables(
    warehouse: Warehouse, tables: Sequence[str] | None = None
) -> dict[str, int]:
    """Deduplicate entity tables in a single commit and return the number of rows removed per table.

    Object keys are preserved. The ``_removed`` lineage column counts the duplicates removed for each retained row.
    """
    tables = list(warehouse.entity_tables if tables is None else tables)
    parts = {table: part for part, table in enumerate(tables)}
    counts_before = {table: warehouse.row_count(table) for table in tables}
    tables_by_schema = {}
    for table in tables:
        tables_by_schema.setdefault(tuple(warehouse.layout(table).items()), []).append(
            table
        )

    staging = warehouse.staging()
    for schema, group in tables_by_schema.items():
        deduplicated = deduplicate_entities(
            warehouse.stacked(
                group, dict(schema) | {"_source": "string", "_row": "bigint"}
            )
        )
        staging.write(
            deduplicated.selectExpr(
                "* EXCEPT (table_name, removed_count)",
                "table_name AS _table",
                "removed_count AS _removed",
                f"{case_when('table_name', parts)} AS _part",
                "'kept' AS _outcome",
            )
        )
    written = staging.finish()
    warehouse.commit(
        TableChange(
            t, warehouse.layout(t), written.segments(parts[t], "kept"), replace=True
        )
        for t in tables
    )
    return {
        table: count - warehouse.row_count(table)
        for table, count in counts_before.items()
    }


def export_tables(tables: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write each table's standard columns to ``<path>/table_name=<table>``, and read the files back."""
    columns = ("object_key", *STANDARD_COLUMNS, "table_name")
    write_csv(
        tables.selectExpr(*columns), path, single_file, partition_by=("table_name",)
    )
    exported = read_csv(tables.sparkSession, path, columns)
    return exported.selectExpr(
        "bigint(object_key) AS object_key", "table_name", *STANDARD_COLUMNS
    )
