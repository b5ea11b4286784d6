"""Read text files of any size as numbered records.

Spark's CSV reader cannot both split a file across tasks and parse multiline quoted fields, and it
exposes neither record numbers nor the raw text. This reader splits files into blocks of lines,
then reassembles the few records that span multiple lines.
"""

import codecs
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from watchlist_spark.functions import csv
from watchlist_spark.functions.csv import Dialect
from watchlist_spark.functions.sql import to_columns, literal
from watchlist_spark.operators.frames import checkpoint_with_total
from watchlist_spark.operators.joins import broadcast_if_small, join_lookup
from watchlist_spark.storage import FILE_PATH, checkpoint, materialize

# Quotes farther apart than this are treated as unmatched, and the lines between them remain separate records.
MAX_RECORD_BYTES = 64 * 1024 * 1024

_BLOCK_KEYS = ["path", "block"]

# The C1 control codes in Latin-1. Windows-1252 maps all but five of these bytes to printable characters.
_CONTROL_BYTES = bytes(range(0x80, 0xA0))


def read_lines(
    spark: SparkSession, paths: list[str], encoding: str = "utf-8"
) -> DataFrame:
    """Return ``record_no``, ``path`` and ``raw_record`` for each line, with NUL characters removed.

    Lines are numbered by path, then by position in the file.
    """
    lines = materialize(_strip_nul_chars(scan_lines(spark, paths, encoding)))
    lines_with_offsets = lines.join(
        broadcast_if_small(_summarize_blocks(lines)), _BLOCK_KEYS
    )
    return _lines_to_records(
        lines_with_offsets.selectExpr("*", "place + line_shift AS record_no")
    )


def read_csv_records(
    spark: SparkSession,
    paths: list[str],
    separator: str | None = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Like ``read_lines``, but return one row per standard CSV record.

    If ``separator`` is None, it is detected from the first line of each file.
    """
    lines = _strip_nul_chars(scan_lines(spark, paths, encoding))
    if separator:
        return assemble_csv_records(
            lines.withColumn("dialect", lit(separator)), [Dialect(separator)]
        )
    first_lines = (
        lines.filter("block = 0")
        .groupBy("path")
        .agg(expr("min_by(text, place) AS text"))
    )
    separators = first_lines.selectExpr(
        "path", f"{csv.detect_separator('text')} AS dialect"
    )
    return assemble_csv_records(
        lines.join(broadcast_if_small(separators), "path"), csv.STANDARD_DIALECTS
    )


def scan_lines(
    spark: SparkSession, paths: list[str], encoding: str, line_end: str = "\n"
) -> DataFrame:
    """Read lines as ``text``, with ``path``, ``block``, ``line_end`` and a ``place`` that increases within a block."""
    return spark.read.text(
        paths, lineSep=line_end, recursiveFileLookup=True
    ).selectExpr(
        f"{FILE_PATH} AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        f"{literal(line_end)} AS line_end",
        f"{decoded('value', encoding)} AS text",
    )


def decoded(raw: str, encoding: str) -> str:
    """Build a SQL expression that decodes a string of raw bytes. For UTF-8, invalid bytes are dropped."""
    codec_name = codecs.lookup(encoding).name
    if codec_name == "utf-8":
        return f"IF(is_valid_utf8({raw}), {raw}, replace(make_valid_utf8({raw}), {literal(chr(0xFFFD))}))"
    if codec_name not in ("iso8859-1", "cp1252"):
        raise ValueError(
            f"files can be read as UTF-8, Latin-1 or Windows-1252, but not as {encoding}"
        )
    latin1_expr = f"decode(binary({raw}), 'iso-8859-1')"
    if codec_name == "iso8859-1":
        return latin1_expr
    cp1252_chars = "".join(
        bytes([byte]).decode(codec_name, "ignore") or chr(byte)
        for byte in _CONTROL_BYTES
    )
    return f"translate({latin1_expr}, {literal(_CONTROL_BYTES.decode('latin-1'))}, {literal(cp1252_chars)})"


def assemble_csv_records(lines: DataFrame, dialects: Sequence[Dialect]) -> DataFrame:
    """Assemble numbered records from ``scan_lines`` output with an added ``dialect`` column.

    Quoted fields may span lines. A quote that is never properly closed affects only the line it opens on.
    """
    lines = materialize(
        _accumulate_quote_state(
            _with_quote_state(lines, dialects), _BLOCK_KEYS, "place"
        )
    )
    blocks = _summarize_blocks(
        lines,
        "max_by(from_outside, place) AS from_outside",
        "max_by(from_inside, place) AS from_inside",
        "count_if(from_outside) AS open_lines",
    )
    blocks, open_line_count = checkpoint_with_total(
        _accumulate_quote_state(blocks, ["path"], "block"), "open_lines"
    )
    block_start_states = blocks.selectExpr(
        *_BLOCK_KEYS, "line_shift", "before_from_outside AS starts_inside"
    )
    lines = lines.join(broadcast_if_small(block_start_states), _BLOCK_KEYS).selectExpr(
        *(*_BLOCK_KEYS, "line_end", "text"),
        "place + line_shift AS record_no",
        "fits_inside AND IF(starts_inside, before_from_inside, before_from_outside) AS continues",
        "IF(starts_inside, from_inside, from_outside) AS is_open",
    )
    if not open_line_count:
        return _lines_to_records(lines)
    single_line_records = _lines_to_records(
        lines.filter("NOT continues AND NOT is_open")
    )
    return single_line_records.union(
        checkpoint(_merge_multiline_records(lines.filter("continues OR is_open")))
    )


def _strip_nul_chars(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", expr("replace(text, chr(0))"))


def _with_quote_state(lines: DataFrame, dialects: Sequence[Dialect]) -> DataFrame:
    """Add each line's quote state transitions.

    ``from_outside`` and ``from_inside`` flag whether the line ends in a quoted field when it starts outside
    or inside one. ``fits_inside`` flags whether it is a valid continuation of a quoted field.
    """

    def check_inside_quotes(predicate: Callable[[str, Dialect], str]) -> str:
        """Apply ``predicate`` as if the line started inside a quoted field, by prepending an opening quote."""
        return csv.dispatch_by_dialect(
            lambda line, dialect: predicate(
                f"concat({literal(dialect.quote)}, {line})", dialect
            ),
            "line",
            dialects,
        )

    return (
        lines.selectExpr("*", f"{_strip_trailing_cr('text')} AS line")
        .selectExpr(
            *(*_BLOCK_KEYS, "place", "line_end", "text"),
            f"{csv.dispatch_by_dialect(csv.ends_in_quotes, 'line', dialects)} AS from_outside",
            f"{check_inside_quotes(csv.ends_in_quotes)} AS stays",
            f"{check_inside_quotes(csv.is_well_formed)} AS closes",
        )
        .selectExpr(
            "* EXCEPT (stays, closes)",
            "stays OR closes AS fits_inside",
            "stays OR from_outside AND NOT closes AS from_inside",
        )
    )


def _summarize_blocks(lines: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate to one row per block, with the ``line_shift`` offset that converts ``place`` to a line number."""
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        *to_columns("count(*) AS line_count", "max(place) AS last_place", *extra_aggs)
    )
    return blocks.selectExpr(
        "*", "sum(line_count) OVER (ORDER BY path, block) - last_place AS line_shift"
    )


def _accumulate_quote_state(
    transitions: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Compose the quote state transitions of consecutive lines or blocks.

    On input, ``from_outside`` and ``from_inside`` flag whether a row ends in quotes for each start
    state. On output, they are cumulative up to and including that row, and the ``before_`` columns
    hold the state before it. A row that ends in the same state from either start resets the state;
    after the last such row, only rows that toggle the state matter.
    """
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}"
    toggle_count = f"count_if(from_outside AND NOT from_inside) OVER ({window})"
    last_reset_state = f"last(IF(from_outside = from_inside, from_outside != is_reversed, NULL), true) OVER ({window})"
    return (
        transitions.selectExpr("*", f"({toggle_count} & 1) = 1 AS is_reversed")
        .selectExpr("*", f"{last_reset_state} AS settled")
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, is_reversed, settled)",
            "coalesce(settled, false) != is_reversed AS from_outside",
            "coalesce(settled, true) != is_reversed AS from_inside",
        )
        .selectExpr(
            "*",
            f"lag(from_outside, 1, false) OVER ({window}) AS before_from_outside",
            f"lag(from_inside, 1, true) OVER ({window}) AS before_from_inside",
        )
    )


def _merge_multiline_records(fragments: DataFrame) -> DataFrame:
    """Merge the lines that open, continue or close a multiline quoted field into records."""
    record_start = "IF(continues, NULL, record_no)"
    preceding_blocks = "PARTITION BY path ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_starts = (
        fragments.groupBy(*_BLOCK_KEYS)
        .agg(expr(f"max({record_start}) AS opener"))
        .selectExpr(*_BLOCK_KEYS, f"max(opener) OVER ({preceding_blocks}) AS carried")
    )
    fragments = checkpoint(
        fragments.join(previous_starts, _BLOCK_KEYS).selectExpr(
            "*",
            f"coalesce(max({record_start}) OVER (PARTITION BY path, block ORDER BY record_no), carried) AS opener",
        )
    )
    is_complete = f"any(NOT is_open) AND sum(octet_length(text) + 1) <= {MAX_RECORD_BYTES} AS is_record"
    complete_record_keys = broadcast_if_small(
        fragments.groupBy("opener").agg(expr(is_complete)).filter("is_record")
    )
    merged = (
        join_lookup(fragments, complete_record_keys, ["opener"], "left_semi")
        .groupBy("path", "opener", "line_end")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(record_no, text))).text, line_end) AS text"
            )
        )
        .withColumnRenamed("opener", "record_no")
    )
    return _lines_to_records(merged).union(
        _lines_to_records(
            join_lookup(fragments, complete_record_keys, ["opener"], "left_anti")
        )
    )


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "record_no", "path", f"{_strip_trailing_cr('text')} AS raw_record"
    )


def _strip_trailing_cr(text: str) -> str:
    return f"IF(endswith({text}, '\\r'), left({text}, length({text}) - 1), {text})"
