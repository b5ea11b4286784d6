"""Detect a CSV file's dialect from a sample of its first characters.

Each sample is parsed with every candidate dialect suggested by its characters. The regex work is
per file rather than per record, so it runs in Python on the executors.
"""

import re
import sys
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from watchlist_spark.functions.csv import QUOTES, SEPARATORS, Dialect
from watchlist_spark.functions.sql import to_columns
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.operators.ranking import top_n_per_group

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SNIFF_SAMPLE_CHARS = 8192

# To find where a file's sample ends, lengths are summed over batches of consecutive record numbers.
INITIAL_BATCH_SIZE = 64

_DIALECT_SCHEMA = """path string, separator string, quote_char string, double_quote boolean, escape_char string,
    skip_initial_space boolean, line_end string, column_count int, quoted_cells bigint, sampled_records bigint,
    agreement double"""


def sniff_dialects(
    records: DataFrame, sample_chars: int = SNIFF_SAMPLE_CHARS
) -> DataFrame:
    """Run ``sniff_heads`` on files given as rows of ``record_no``, ``path`` and ``raw_record``.

    Record lengths alone identify the records in each file's sample, so only their text is shuffled.
    Each batch of record numbers is twice the size of the previous one, so even a huge file has few batches.
    """
    starts = broadcast_if_small(
        records.groupBy("path").agg(expr("min(record_no) AS header_no"))
    )
    batches = (
        records.join(starts, "path")
        .groupBy(
            "path",
            expr(
                f"floor(log2(double(record_no) - header_no + {INITIAL_BATCH_SIZE})) AS run"
            ),
        )
        .agg(
            *to_columns(
                "sum(length(raw_record) + 1) AS size", "max(record_no) AS last_no"
            )
        )
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY path ORDER BY run) - size AS starts_at"
        )
    )
    ends = (
        batches.where(f"starts_at < {sample_chars:d}")
        .groupBy("path")
        .agg(expr("max(last_no) AS last_no"))
    )
    sampled = records.join(broadcast_if_small(ends), "path").where(
        "record_no <= last_no"
    )
    sampled = sampled.selectExpr(
        "path", "record_no", f"left(raw_record, {sample_chars:d}) AS text"
    )
    lines = "sort_array(collect_list(struct(record_no, text))).text"
    samples = (
        top_n_per_group(sampled, ["path"], ["record_no"], sample_chars)
        .groupBy("path")
        .agg(expr(f"array_join({lines}, '\\n') || '\\n' AS head"))
    )
    return sniff_heads(samples, sample_chars).drop("line_end")


def sniff_heads(
    samples: DataFrame, sample_chars: int = SNIFF_SAMPLE_CHARS
) -> DataFrame:
    """Detect the dialect of each ``path`` from the header in ``head`` and the records within ``sample_chars``.

    The best dialect parses the header into multiple columns without stray quotes and has the largest share
    of records with the same column count (``agreement``). Defaults to commas, double quotes escaped by
    doubling, and LF line endings.
    """
    spark_schema = DataType.fromDDL(_DIALECT_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def sniff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [
                file | _detect_dialect(file.pop("head"), sample_chars)
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(files, arrow_schema)

    return samples.select("path", "head").mapInArrow(sniff_batches, spark_schema)


def _detect_dialect(text: str, sample_chars: int) -> dict:
    text = text.removeprefix("\ufeff")
    separators, quotes = (
        [default, *(ch for ch in rest if ch in text)]
        for default, *rest in (SEPARATORS, QUOTES)
    )
    candidates = (
        _score_dialect(text, sample_chars, Dialect(separator, quote, True, has_escapes))
        for separator, quote, has_escapes in product(separators, quotes, (False, True))
        if not has_escapes or f"\\{quote}" in text
    )
    eligible = (
        dialect
        for dialect in candidates
        if dialect["quoted_cells"] or dialect["quote_char"] == QUOTES[0]
    )
    return max(eligible, key=lambda dialect: dialect["merit"])


def _score_dialect(text: str, sample_chars: int, dialect: Dialect) -> dict:
    """Parse ``text`` with ``dialect``, allowing spaces before cells, and return the CSV options and scores."""
    records = list(_records(text, sample_chars, dialect)) or [[]]
    header = records[0]
    cells = [cell for record in records for cell in record]
    tail_cells = [cell for record in records for cell in record[1:]]
    quoted_cells = sum(cell["plain"] is None for cell in cells)
    consistency = sum(0 < len(record) == len(header) for record in records) / len(
        records
    )
    is_valid_header = bool(header) and not any(
        (cell["plain"] or "").startswith(QUOTES) for cell in header
    )
    # Ragged records are common, so valid quoting is a stronger signal than a consistent column count.
    # Apostrophes on different lines don't count as quoting, since names may start or end with one.
    stray_quotes = sum((cell["plain"] or "").startswith('"') for cell in cells)
    multiline_single_quoted = sum(
        bool(re.match(r" *'[^\r\n]*[\r\n](?s:.*)'", cell[0])) for cell in cells
    )
    quoting_score = (
        quoted_cells - multiline_single_quoted - records.count([]) - stray_quotes
    )
    return {
        "separator": dialect.separator,
        "quote_char": dialect.quote,
        "double_quote": not dialect.has_escapes,
        "escape_char": "\\" if dialect.has_escapes else None,
        "skip_initial_space": 2 * sum(cell[0].startswith(" ") for cell in tail_cells)
        > len(tail_cells),
        "line_end": header[-1]["end"] or "\n" if header else "\n",
        "column_count": max(len(header), 1),
        "quoted_cells": quoted_cells,
        "sampled_records": len(records),
        "agreement": consistency,
        "merit": (
            is_valid_header,
            len(header) > 1,
            quoting_score,
            consistency,
            len(header),
        ),
    }


def _records(
    text: str, sample_chars: int, dialect: Dialect
) -> Iterator[list[re.Match]]:
    """Yield the cells of the header and each non-empty record ending within ``sample_chars``; ``[]`` if malformed."""
    separator = re.escape(dialect.separator)
    quote = dialect.quote
    unquoted = rf"(?!{quote})(?P<plain>[^{separator}\r\n]*+)"
    line_end = r"\r\n?|\n|\Z"
    match_cell = re.compile(
        rf" *+(?:{dialect.open_cell}{quote}|{unquoted})(?:{separator}|(?P<end>{line_end}))"
    ).match
    start = 0
    while start < len(text):
        cells = [match_cell(text, start)]
        while cells[-1] and cells[-1]["end"] is None:
            cells.append(match_cell(text, cells[-1].end()))
        end = (cells[-1] or re.compile(line_end).search(text, start)).end()
        if start and end > sample_chars + 1:
            return
        if not start or text[start] not in "\r\n":
            yield cells if cells[-1] else []
        start = end
