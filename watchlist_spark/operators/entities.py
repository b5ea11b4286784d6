"""Extract entities from selected datasets, derive their merged schema and report rejected records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc

from watchlist_spark.functions import csv
from watchlist_spark.functions.sql import to_columns, literal, string_array
from watchlist_spark.functions.text import is_blank
from watchlist_spark.model import CATALOG_COLUMNS, CORE_COLUMNS, SOURCE
from watchlist_spark.operators import statements as statement_ops
from watchlist_spark.operators.catalog import with_resource
from watchlist_spark.operators.frames import checkpoint_with_total, union_all
from watchlist_spark.operators.joins import broadcast_if_small, measured, with_join_hint
from watchlist_spark.operators.ranking import ranked, top_n_per_group
from watchlist_spark.operators.records import (
    INPUT_TABLE,
    RawLists,
    filter_entities,
    field_columns,
    parse_json,
)
from watchlist_spark.session import run_concurrently
from watchlist_spark.storage import checkpoint

# Canonical columns and the alternative field names that some lists use for them.
CANONICAL_FIELDS = {
    "entity_type": ("schema",),
    "alias": ("aliases",),
    "country": ("countries",),
    "birth_date": ("birthdate",),
    "registration_number": ("registrationnumber",),
    "sanction_program": ("program", "sanctions"),
    "source_url": ("sourceurl",),
    "legal_form": ("legalform",),
    "incorporation_date": ("incorporationdate",),
    "address": ("addresses",),
    "phone": ("phones",),
    "email": ("emails",),
}


def parse_entry_records(entries: DataFrame, lists: RawLists) -> DataFrame:
    """Parse the list referenced by each catalog entry, returning one row per entry and record.

    The four catalog columns default to the entry's values when the record lacks them. The entry's
    ``catalog_pos``, ``entry_order`` and ``category`` (if present) are passed through.
    """
    passthrough = [
        name
        for name in ("category", "catalog_pos", "entry_order")
        if name in entries.columns
    ]
    defaults = f"{literal(SOURCE)} AS source, name AS dataset, title AS dataset_title, updated_at AS last_updated"
    sources = broadcast_if_small(
        with_resource(entries).selectExpr(
            *passthrough, "resource_format", "url", f"struct({defaults}) AS entry"
        )
    )
    records = (
        lists.of_entries(sources).parsed().join(sources, ["resource_format", "url"])
    )
    return records.selectExpr(
        "* EXCEPT (entry)",
        *(
            f"coalesce(fields['{name}'], entry.{name}) AS {name}"
            for name in CATALOG_COLUMNS
        ),
    )


def entity_columns(names: list[str]) -> list[str]:
    """Build select expressions that project the named fields of ``parse_entry_records`` output as columns."""
    return [
        name if name in CATALOG_COLUMNS else field_columns(name)[0] for name in names
    ]


def count_field_usage(entities: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``entity_count`` per group and field, with a ``precedence`` key for ordering a file's columns.

    Core columns come first, then the others by descending usage, then by first appearance in
    ``entry_order`` and ``record_no``. Entities are pre-aggregated by their array of field names,
    so only the few distinct arrays are exploded.
    """
    schemas = entities.groupBy(
        *keys, "entry_order", F.expr("map_keys(fields) AS names")
    ).agg(*to_columns("count(*) AS entity_count", "min(record_no) AS record_no"))
    fields = schemas.selectExpr(
        "*",
        f"posexplode(array_union({string_array(CATALOG_COLUMNS)}, names)) AS (place, field)",
    )
    core_pos = f"coalesce(nullif(array_position({string_array(CORE_COLUMNS)}, field), 0), {len(CORE_COLUMNS) + 1})"
    return (
        fields.groupBy(*keys, "field")
        .agg(
            *to_columns(
                "sum(entity_count) AS entity_count",
                "min(concat(entry_order, array(record_no, place))) AS seen",
            )
        )
        .selectExpr(
            *keys,
            "field",
            "entity_count",
            f"concat(array({core_pos}, -entity_count), seen) AS precedence",
        )
    )


def rank_fields(lists: RawLists) -> DataFrame:
    """Return each field's position and fill rate in the merged schema of all lists."""
    csv_first = "array(IF(resource_format = 'csv', 1L, 2L)) AS entry_order"
    entities = filter_entities(lists.parsed()).selectExpr("*", csv_first)
    usage, total = checkpoint_with_total(
        count_field_usage(entities, []), "IF(field = 'name', entity_count, 0)"
    )
    return ranked(usage, [], ["precedence"]).selectExpr(
        "field",
        "int(rank) AS column_pos",
        "entity_count",
        f"100D * entity_count / {total} AS fill_percent",
    )


def top_entity_types(entities: DataFrame, count: int = 5) -> DataFrame:
    """Return the most frequent entity types in each category, breaking ties by first appearance."""
    type_counts = checkpoint(
        entities.groupBy(
            "category",
            "catalog_pos",
            F.expr("coalesce(fields['entity_type'], 'Unknown') AS entity_type"),
        )
        .agg(*to_columns("count(*) AS entity_count", "min(record_no) AS record_no"))
        .groupBy("category", "entity_type")
        .agg(
            *to_columns(
                "sum(entity_count) AS entity_count",
                "min(array(catalog_pos, record_no)) AS seen",
            )
        )
    )
    totals = type_counts.groupBy("category").agg(
        F.expr("sum(entity_count) AS category_total")
    )
    top = top_n_per_group(
        type_counts, ["category"], [desc("entity_count"), "seen"], count, "type_rank"
    )
    return top.join(totals, "category").select(
        "category", "type_rank", "entity_type", "entity_count", "category_total"
    )


def compute_dataset_metrics(catalog: DataFrame, lists: RawLists) -> DataFrame:
    """Return each catalog entry's resource, record counts by parse status and distinct ID count."""
    join_keys = ["resource_format", "url"]
    entries = with_resource(catalog).selectExpr("name AS dataset", *join_keys)
    agg_exprs = {
        "record_count": "count(*)",
        "blank_count": "count_if(status = 'blank')",
        "malformed_count": "count_if(status = 'malformed')",
        "nameless_count": "count_if(status = 'no_name')",
        "extracted_count": "count_if(status = 'entity')",
        "distinct_ids": "count(DISTINCT IF(status = 'entity', fields['entity_id'], NULL))",
    }
    records = lists.of_entries(broadcast_if_small(entries)).parsed()
    metrics = records.groupBy(*join_keys).agg(
        *to_columns(*(f"{expr} AS {name}" for name, expr in agg_exprs.items()))
    )
    return (
        entries.join(metrics, join_keys, "left")
        .fillna(0)
        .select("dataset", *join_keys, *agg_exprs)
    )


def preview_records(lists: RawLists, count: int = 5) -> DataFrame:
    """Return the main fields of the first ``count`` parseable records in each list."""
    is_parseable = (
        f"{csv.is_well_formed('raw_header')} AND {csv.is_well_formed('raw_record')}"
    )
    csv_sample = top_n_per_group(
        lists.csv_records.filter(f"{is_parseable} AND NOT {is_blank('raw_record')}"),
        ["url"],
        ["record_no"],
        count,
    )
    get_json_sample = partial(_first_readable_lines, lists.json_lines, count)
    preview_columns = ("name", "entity_id", "entity_type", "country", "topics")
    records = (
        RawLists(
            *run_concurrently(
                lists.json_lines.sparkSession,
                lambda: checkpoint(csv_sample),
                get_json_sample,
            )
        )
        .parsed()
        .filter("fields IS NOT NULL")
        .selectExpr(
            f"{INPUT_TABLE} AS input_table",
            "url",
            "record_no",
            *field_columns(*preview_columns, "schema"),
        )
        .withColumn("entity_type", coalesce("entity_type", "schema"))
    )
    preview = top_n_per_group(
        records, ["url", "input_table"], ["record_no"], count, "record_rank"
    )
    return preview.select(
        "input_table", "url", "record_rank", "record_no", *preview_columns
    ).fillna("N/A")


def to_canonical_entities(
    lists: RawLists, statements: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Union the entities from all three input formats under canonical column names, without deduplicating.

    ``columns`` are the multi-value columns to keep in addition to the ID, name and type.
    """

    def coalesce_fields(column: str) -> str:
        candidates = ", ".join(
            f"fields['{field}']"
            for field in (column, *CANONICAL_FIELDS.get(column, ()))
        )
        return f"coalesce({candidates}) AS {column}"

    list_entities = filter_entities(lists.parsed()).selectExpr(
        f"{INPUT_TABLE} AS input_table",
        "record_no",
        *map(coalesce_fields, ("entity_id", "name", "entity_type", *columns)),
    )
    statement_entities = statement_ops.select_named_entities(
        statement_ops.aggregate_statements(statements, columns), columns
    ).selectExpr(
        "'entity_statements' AS input_table",
        "first_line AS record_no",
        "entity_id",
        "name",
        *(f"nullif({column}, '') AS {column}" for column in ("entity_type", *columns)),
    )
    return list_entities.unionByName(statement_entities)


def rejects(lists: RawLists, statements: DataFrame) -> DataFrame:
    """Return the input records that contribute to no entity, with the rejection reason and raw content."""
    rejected_records = (
        lists.parsed()
        .filter("status != 'entity'")
        .selectExpr(
            f"{INPUT_TABLE} AS input_table",
            "record_no",
            "status AS reason",
            "url",
            "raw",
        )
    )
    rejected_statements = statement_ops.find_unusable_statements(statements).selectExpr(
        "'entity_statements' AS input_table", "line_no AS record_no", "reason", "raw"
    )
    return rejected_records.unionByName(rejected_statements, allowMissingColumns=True)


def _first_readable_lines(lines: DataFrame, count: int) -> DataFrame:
    """Return enough leading lines per list to include ``count`` parseable ones, rereading only lists with too few."""
    samples, limit = [], 4 * count
    while True:
        sample = checkpoint(
            top_n_per_group(
                lines.filter(f"NOT {is_blank('raw_line')}"),
                ["url"],
                ["record_no"],
                limit,
            )
        )
        counts = (
            parse_json(sample)
            .groupBy("url")
            .agg(*to_columns("count(*) AS lines", "count(fields) AS readable"))
        )
        pending_urls, size = measured(
            counts.filter(f"lines = {limit} AND readable < {count:d}").select("url")
        )
        if not size:
            return union_all([*samples, sample]).drop("rank")
        samples.append(
            sample.join(with_join_hint(pending_urls, size), "url", "left_anti")
        )
        lines = lines.join(with_join_hint(pending_urls, size), "url", "left_semi")
        limit = 32 * limit
