"""Parse raw CSV records and JSON lines into fields.

Schemas differ between lists, and new columns can appear at any time. Each record's fields are therefore
stored in a map, so one query plan can read every list. They become columns only when a file is written.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchlist_spark.functions import csv
from watchlist_spark.functions.json_lines import parse_json_fields
from watchlist_spark.functions.naming import normalize_field_name
from watchlist_spark.functions.sql import to_columns
from watchlist_spark.functions.text import is_blank, trim_whitespace
from watchlist_spark.operators.frames import ensure_parallelism, with_costly_column
from watchlist_spark.operators.joins import broadcast_if_small

# The table that holds the raw records of each resource format.
INPUT_TABLE = "IF(resource_format = 'csv', 'list_records', 'entity_lines')"


@dataclass(frozen=True)
class RawLists:
    """The unparsed records of any number of lists."""

    csv_records: DataFrame
    """record_no, url, raw_header, raw_record"""

    json_lines: DataFrame
    """record_no, url, raw_line"""

    def of_entries(self, entries: DataFrame) -> "RawLists":
        """Filter to the lists referenced by the catalog entries, to avoid parsing the rest."""
        return RawLists(
            self.csv_records.join(
                entries.filter("resource_format = 'csv'").select("url"),
                "url",
                "left_semi",
            ),
            self.json_lines.join(
                entries.filter("resource_format = 'json'").select("url"),
                "url",
                "left_semi",
            ),
        )

    def parsed(self) -> DataFrame:
        """Parse and union both formats, returning resource_format, url, record_no, raw, fields and status."""
        columns = ("resource_format", "url", "record_no", "raw", "fields", "status")
        return (
            parse_csv(self.csv_records)
            .select(*columns)
            .union(parse_json(self.json_lines).select(*columns))
        )


def parse_csv(records: DataFrame) -> DataFrame:
    """Add ``fields`` and ``status`` to CSV records. Each distinct header is parsed once."""
    headers = (
        records.select("raw_header")
        .distinct()
        .selectExpr("raw_header", f"{_field_names(csv.cells('raw_header'))} AS names")
        .selectExpr("*", "size(array_distinct(names)) < size(names) AS has_rivals")
    )
    entries = f"""zip_with(names, {csv.cells("raw_record")},
                         (heading, text) -> named_struct('field', heading, 'value', {trim_whitespace("text")}))"""
    with_entries = (
        ensure_parallelism(records, "raw_record")
        .join(broadcast_if_small(headers), "raw_header")
        .selectExpr(
            "*",
            f"filter({entries}, offer -> offer.field != '' AND offer.value != '') AS offers",
        )
    )
    deduplicated_entries = """transform(array_distinct(offers.field),
                               wanted -> element_at(offers, -int(array_position(reverse(offers.field), wanted))))"""
    fields = expr(f"map_from_entries(IF(has_rivals, {deduplicated_entries}, offers))")
    return _with_status(
        with_costly_column(with_entries, "fields", fields), "csv", "raw_record"
    )


def parse_json(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``status`` to JSON lines."""
    parsed = with_costly_column(
        ensure_parallelism(lines, "record_no"), "fields", parse_json_fields("raw_line")
    )
    return _with_status(parsed, "json", "raw_line")


def filter_entities(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'entity'")


def explode_fields(parsed: DataFrame) -> DataFrame:
    """Return entities in long format, with one row per field."""
    exploded = filter_entities(parsed).selectExpr(
        "record_no", "url", "explode(fields) AS (field, value)"
    )
    return exploded.select("record_no", "field", "url", "value")


def field_columns(*names: str) -> list[str]:
    """Build SQL expressions that select the named fields as columns."""
    return [f"fields['{name}'] AS `{name}`" for name in names]


def other_fields(*excluded: str) -> str:
    """Build a SQL expression that lists all non-excluded fields as sorted ``field=value`` strings."""
    quoted_names = ", ".join(f"'{name}'" for name in excluded)
    remaining = (
        f"filter(map_entries(fields), entry -> entry.key NOT IN ({quoted_names}))"
    )
    return f"sort_array(transform({remaining}, entry -> concat(entry.key, '=', entry.value))) AS other_fields"


def build_header_mapping(records: DataFrame) -> DataFrame:
    """Map each CSV column to its field name, counting non-blank values and those overridden by a later column.

    Records are pre-aggregated by their pattern of non-blank cells. Lists have few distinct patterns,
    so the per-column work runs once per pattern rather than once per record.
    """
    pattern_expr = f"array_join(transform({csv.cells('raw_record')}, text -> IF({is_blank('text')}, '-', 'x')), '')"
    pattern_counts = (
        records.filter(
            f"{csv.is_well_formed('raw_header')} AND {csv.is_well_formed('raw_record')}"
        )
        .groupBy("url", "raw_header", expr(f"{pattern_expr} AS pattern"))
        .agg(expr("count(*) AS record_count"))
        .selectExpr("*", f"{csv.cells('raw_header')} AS headers")
        .selectExpr("*", f"{_field_names('headers')} AS names")
    )
    filled_names = "transform(names, (heading, at) -> IF(substr(pattern, at + 1, 1) = 'x', heading, ''))"
    cells = pattern_counts.selectExpr("*", f"{filled_names} AS filled").selectExpr(
        "*", "posexplode(headers)"
    )
    is_filled = "substr(pattern, pos + 1, 1) = 'x'"
    is_overridden = "filled[pos] != '' AND array_contains(slice(filled, pos + 2, size(filled)), filled[pos])"
    return cells.groupBy(
        "url",
        "raw_header",
        *to_columns(
            "pos + 1 AS header_pos", "col AS header_text", "names[pos] AS field"
        ),
    ).agg(
        *to_columns(
            f"sum(IF({is_filled}, record_count, 0)) AS filled_count",
            f"sum(IF({is_overridden}, record_count, 0)) AS overridden_count",
        )
    )


def _field_names(headers: str) -> str:
    return f"transform({headers}, header -> {normalize_field_name('header')})"


def _with_status(records: DataFrame, resource_format: str, raw_col: str) -> DataFrame:
    return records.selectExpr(
        "*",
        f"'{resource_format}' AS resource_format",
        f"{raw_col} AS raw",
        f"""CASE WHEN fields['name'] IS NOT NULL THEN 'entity'
                 WHEN {is_blank(raw_col)} THEN 'blank'
                 WHEN fields IS NULL THEN 'malformed' ELSE 'no_name' END AS status""",
    )
