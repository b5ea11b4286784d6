"""Extract the publisher's lists or statements into one unified entity file."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import desc, expr

from watchlist_spark.model import (
    CATALOG_COLUMNS,
    CORE_COLUMNS,
    MALFORMED_COLUMN,
    STANDARD_COLUMNS,
)
from watchlist_spark.operators import entities as entity_ops
from watchlist_spark.operators import statements as statement_ops
from watchlist_spark.operators.archives import (
    parse_archive_entities,
    to_field_list,
    unpack_records,
)
from watchlist_spark.operators.frames import collect_metadata
from watchlist_spark.operators.records import (
    RawLists,
    filter_entities,
    field_columns,
    explode_fields,
    parse_json,
)
from watchlist_spark.session import run_concurrently
from watchlist_spark.sinks.csv_files import write_csv
from watchlist_spark.sources.csv_files import read_csv
from watchlist_spark.storage import materialize, write_table

log = logging.getLogger(__name__)

TOP_TYPE_COUNT = 10


@dataclass
class ExtractionResult:
    """Extracted entities and run metrics. If there are no entities, no file is written and ``path`` is None."""

    entities: DataFrame = field(repr=False)
    path: str | None
    columns: list[str] = field(repr=False)
    entity_count: int
    dataset_count: int
    commonest_types: dict[str, int]
    seconds: float
    malformed_count: int = 0


def extract_lists(
    entries: DataFrame, lists: RawLists, output: str, single_file: bool = False
) -> ExtractionResult:
    """Write the entities of the catalog entries as CSV with a unified schema of one column per field.

    Malformed records are written to the Parquet table ``<output>.quarantine`` and don't fail the job.
    """
    spark = entries.sparkSession
    start_time = time.monotonic()
    records = materialise_records(entries, lists)
    entities = filter_entities(records)

    def write_entities() -> tuple[list[str], int]:
        columns = collect_column_orders(entities).get((), [])
        if not columns:
            return columns, 0
        return columns, write_csv(
            entities.selectExpr(*entity_ops.entity_columns(columns)),
            output,
            single_file,
        )

    (columns, entity_count), type_counts, dataset_count, malformed_count = (
        run_concurrently(
            spark,
            write_entities,
            lambda: commonest_types(entities, "fields['entity_type']"),
            entries.count,
            lambda: quarantine_malformed(records, f"{output}.quarantine"),
        )
    )
    path = output if entity_count else None
    seconds = time.monotonic() - start_time
    result = ExtractionResult(
        entities,
        path,
        columns,
        entity_count,
        dataset_count,
        type_counts,
        seconds,
        malformed_count,
    )
    log.info("%s", result)
    return result


def extract_statements(
    statements: DataFrame,
    output: str,
    single_file: bool = False,
    with_first_line: bool = False,
) -> ExtractionResult:
    """Aggregate statements and write one row per entity with a name. The returned entities are read from the output.

    Malformed records from statement files are written to the Parquet table ``<output>.quarantine``.
    """
    spark = statements.sparkSession
    start_time = time.monotonic()
    columns = list(
        dict.fromkeys(
            [
                *CORE_COLUMNS,
                *STANDARD_COLUMNS,
                *(["first_line"] if with_first_line else []),
            ]
        )
    )
    entities = statement_ops.to_standard_columns(
        statement_ops.aggregate_statements(statements)
    ).selectExpr(*columns)
    if statements.filter(
        f"{statement_ops.HAS_ID} AND {statement_ops.IS_NAME_STATEMENT}"
    ).isEmpty():
        result = ExtractionResult(
            entities, None, columns, 0, 1, {}, time.monotonic() - start_time
        )
    else:
        entity_count = write_csv(entities, output, single_file)
        output_df = read_csv(spark, output, columns)
        type_counts = commonest_types(output_df, "nullif(entity_type, '')")
        result = ExtractionResult(
            output_df,
            output,
            columns,
            entity_count,
            1,
            type_counts,
            time.monotonic() - start_time,
        )
    if MALFORMED_COLUMN in statements.columns:
        malformed = statements.filter(f"{MALFORMED_COLUMN} IS NOT NULL").select(
            f"{MALFORMED_COLUMN}.*"
        )
        result.malformed_count = _quarantine(malformed, f"{output}.quarantine")
    log.info("%s", result)
    return result


def extract_downloads(archives: DataFrame, unreadable_path: str) -> DataFrame:
    """Extract entities from downloaded UTF-8 files. Record unreadable files and their errors at ``unreadable_path``."""
    records, files = unpack_records(archives)
    unreadable = files.filter("reason IS NOT NULL").drop("encoding")
    entities, _ = run_concurrently(
        archives.sparkSession,
        lambda: parse_archive_entities(records),
        lambda: write_table(unreadable, unreadable_path),
    )
    return to_field_list(entities, "dataset")


def unify_downloads(
    archives: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Return the entities from downloads in any encoding, writing them to one unified file if there are any.

    The Parquet table ``<output>.report`` records each file's encoding and entity count, or why it is unreadable.
    """
    records, files = unpack_records(archives, encoding=None)
    entities = materialize(parse_archive_entities(records))

    def write_entities() -> None:
        field_counts = collect_metadata(
            entities.selectExpr("explode(fields)").groupBy("key").count(),
            "distinct fields",
        )
        ranked_fields = [
            name for name, _ in sorted(field_counts, key=lambda row: (-row[1], row[0]))
        ]
        if columns := dict.fromkeys(
            [*(name for name in CORE_COLUMNS if name in ranked_fields), *ranked_fields]
        ):
            write_csv(
                entities.selectExpr(*field_columns(*columns)), output, single_file
            )

    entity_counts = entities.groupBy("file_id").agg(expr("count(*) AS entity_count"))
    report = files.join(entity_counts, "file_id", "left").fillna({"entity_count": 0})
    run_concurrently(
        archives.sparkSession,
        write_entities,
        lambda: write_table(report, f"{output}.report"),
    )
    return to_field_list(entities, "encoding")


def flatten_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Flatten JSON lines to one row per field. Lines that aren't a single JSON object are quarantined."""
    records = materialize(
        _keep_raw_if_malformed(parse_json(lines), ("url", "record_no"))
    )
    quarantine_malformed(records, quarantine_path)
    return explode_fields(records)


def materialise_records(
    entries: DataFrame, lists: RawLists, *partition_by: str
) -> DataFrame:
    """Parse and materialise the entries' records, since building a unified file reads them several times."""
    columns = (
        *partition_by,
        "catalog_pos",
        "entry_order",
        "url",
        "record_no",
        *CATALOG_COLUMNS,
    )
    return materialize(
        _keep_raw_if_malformed(entity_ops.parse_entry_records(entries, lists), columns),
        *partition_by,
    )


def collect_column_orders(
    entities: DataFrame, *group_by: str
) -> dict[tuple, list[str]]:
    """Return the ordered output columns for each entity group. Only the names are collected, one row per file."""
    header_expr = expr(
        "sort_array(collect_list(struct(precedence, field))).field AS header"
    )
    headers = (
        entity_ops.count_field_usage(entities, list(group_by))
        .groupBy(*group_by)
        .agg(header_expr)
    )
    return {row[:-1]: row.header for row in collect_metadata(headers, "files to write")}


def commonest_types(entities: DataFrame, type_expr: str) -> dict[str, int]:
    counts = entities.groupBy(expr(f"coalesce({type_expr}, 'Unknown') AS type")).count()
    return dict(counts.orderBy(desc("count"), "type").take(TOP_TYPE_COUNT))


def quarantine_malformed(records: DataFrame, path: str) -> int:
    """Write malformed records to the quarantine table and return their count."""
    return _quarantine(
        records.filter("status = 'malformed'").select("url", "record_no", "raw"), path
    )


def _quarantine(malformed: DataFrame, path: str) -> int:
    observation = Observation()
    write_table(malformed.observe(observation, expr("count(*) AS records")), path)
    return observation.get.get("records", 0)


def _keep_raw_if_malformed(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    return records.selectExpr(
        *columns, "fields", "status", "IF(status = 'malformed', raw, NULL) AS raw"
    )
