"""Read CSV files, detecting the separator, quote character, spacing and line ending from their content."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr

from watchlist_spark.functions import csv
from watchlist_spark.functions.csv import Dialect
from watchlist_spark.functions.sql import to_columns, literal, string_array
from watchlist_spark.operators.dialects import sniff_heads
from watchlist_spark.operators.frames import create_local_df, union_all
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.sources.text_files import assemble_csv_records, decoded, scan_lines
from watchlist_spark.storage import FILE_PATH, FileSystem, checkpoint, exact_path

log = logging.getLogger(__name__)

# Bytes sampled from the start of each file, enough to cover even a very long header.
HEAD_BYTES = 128 * 1024

# The binaryFile source only reads whole files, so larger or compressed files are sampled on the driver.
FETCHED_FILE_BYTES = 64 * 1024 * 1024

# Reject a quote candidate that is rarer than the other by more than this factor, even if it appears first.
RARITY_FACTOR = 4


@dataclass(frozen=True)
class DetectedCsv:
    records: DataFrame
    """``record_no``, ``path`` and the unparsed ``raw_record``."""
    files: DataFrame
    """One row per non-empty file: ``path``, ``dialect`` key, ``line_end`` and ``is_fallback``."""
    dialects: list[Dialect]
    """The distinct dialects across all files. Never empty."""


def read_detected_csv(
    spark: SparkSession, paths: list[str], encoding: str = "utf-8"
) -> DetectedCsv:
    """Read each file with the dialect detected from its first bytes, splitting large files across tasks.

    If the sample has no quoted field, the quote character is detected from the rest of the file. A file with
    no detectable separator or quote falls back to commas and double quotes, and a warning is logged.
    """
    sniffed = checkpoint(sniff_heads(_read_file_heads(spark, paths, encoding)))
    has_cr_endings, has_unquoted = sniffed.selectExpr(
        "any(line_end = '\\r')", "any(quoted_cells = 0)"
    ).first()
    lines = (
        _scan_lines_by_line_ending(sniffed, encoding)
        if has_cr_endings
        else scan_lines(spark, paths, encoding)
    )
    if has_unquoted:
        sniffed = _detect_quotes_beyond_head(sniffed, lines)
    dialect_key = """concat_ws('', separator, nullif(quote_char, '"'), IF(skip_initial_space, ' ', ''), escape_char)"""
    files = broadcast_if_small(
        sniffed.selectExpr(
            "path",
            f"{dialect_key} AS dialect",
            "line_end",
            "column_count + quoted_cells = 1 AS is_fallback",
        )
    )
    dialect_keys, fallback_count, example_path = files.agg(
        *to_columns(
            "collect_set(dialect)",
            "count_if(is_fallback)",
            "min(IF(is_fallback, path, NULL))",
        )
    ).first()
    if fallback_count:
        log.warning(
            "found no dialect in %d files, such as %s; reading them as standard CSV",
            fallback_count,
            example_path,
        )
    dialects = sorted(map(Dialect.named, dialect_keys)) or [Dialect()]
    return DetectedCsv(
        assemble_csv_records(
            lines.join(files.select("path", "dialect"), "path"), dialects
        ),
        files,
        dialects,
    )


def _read_file_heads(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    can_read_whole = f"length <= {FETCHED_FILE_BYTES} AND NOT _metadata.file_name RLIKE '[.](gz|bz2)$'"
    executor_heads = files.filter(can_read_whole).selectExpr(
        f"{FILE_PATH} AS path", f"substr(content, 1, {HEAD_BYTES}) AS head"
    )
    driver_paths = (
        files.filter(f"NOT ({can_read_whole})").selectExpr(FILE_PATH).collect()
    )
    driver_heads = [
        (path, FileSystem(spark, path).head(path, HEAD_BYTES))
        for (path,) in driver_paths
    ]
    heads = executor_heads.union(
        create_local_df(spark, driver_heads, "path string, head binary")
    )
    return heads.selectExpr("path", f"{decoded('string(head)', encoding)} AS head")


def _scan_lines_by_line_ending(sniffed: DataFrame, encoding: str) -> DataFrame:
    """Run one scan per line ending, since ``lineSep`` applies to every file in a scan.

    The paths are collected to the driver, as Spark does for any scan.
    """
    path_groups = (
        sniffed.groupBy(expr("right(line_end, 1)")).agg(collect_list("path")).collect()
    )
    spark = sniffed.sparkSession
    return union_all(
        scan_lines(spark, list(map(exact_path, paths)), encoding, line_end)
        for line_end, paths in path_groups
    )


def _detect_quotes_beyond_head(sniffed: DataFrame, lines: DataFrame) -> DataFrame:
    """For files whose sample has no quoted field, pick the first plausible quote character that opens a field.

    Names may start and end with an apostrophe. To avoid false positives, a candidate must also enclose a field
    within one line or appear in a line with the wrong column count, and must not be far rarer than the other.
    """
    unresolved_files = broadcast_if_small(
        sniffed.filter("quoted_cells = 0").select("path", "separator", "column_count")
    )
    opening_positions = ", ".join(
        f"nullif(instr(framed, separator || '{space}' || quote), 0)"
        for space in ("", " ")
    )
    encloses_field = "locate(quote || separator, framed, opens_at + 2) > 0"
    is_ragged = "column_count = 1 OR length(framed) - length(replace(framed, separator)) != column_count + 1"
    detected_quotes = (
        lines.filter(
            " OR ".join(f"contains(text, {literal(quote)})" for quote in csv.QUOTES)
        )
        .join(unresolved_files, "path")
        .selectExpr(
            "*", "separator || trim(TRAILING '\\r' FROM text) || separator AS framed"
        )
        .selectExpr("*", f"explode({string_array(csv.QUOTES)}) AS quote")
        .selectExpr(
            "*",
            f"least({opening_positions}) AS opens_at",
            "contains(framed, quote || separator) AS closes",
        )
        .filter("opens_at IS NOT NULL OR closes")
        .groupBy("path", "quote")
        .agg(
            *to_columns(
                "min(IF(opens_at IS NULL, NULL, array(block, place, opens_at))) AS opening",
                f"IF(any({encloses_field} OR {is_ragged}), least(count(opens_at), count_if(closes)), 0) AS uses",
            )
        )
        .selectExpr("*", "max(uses) OVER (PARTITION BY path) AS most_uses")
        .filter(f"uses > 0 AND {RARITY_FACTOR} * uses >= most_uses")
        .groupBy("path")
        .agg(expr("min_by(quote, opening) AS late_quote"))
    )
    return sniffed.join(detected_quotes, "path", "left").selectExpr(
        "* EXCEPT (quote_char, quoted_cells)",
        "coalesce(late_quote, quote_char) AS quote_char",
        "IF(late_quote IS NULL, quoted_cells, 1) AS quoted_cells",
    )
