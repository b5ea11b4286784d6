"""SQL expressions for parsing CSV records stored in a string column.

``from_csv`` needs the schema in advance and ignores malformed quoting. Here one column holds
records with any schema, and malformed ones must be detected, so parsing uses regular expressions.
All quantifiers are possessive: matching takes linear time and constant stack space for any cell length.

A cell that starts with a quote is quoted, and quotes inside it are escaped by doubling. Other quotes
and backslashes are literal. A record is malformed if a quoted cell doesn't close immediately before
a separator or the end of the record. A ``Dialect`` configures these rules.
"""

import re
import sys
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark import cloudpickle

from watchlist_spark.functions.sql import case_when, literal, string_array

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Supported separators and quote characters, in tie-breaking order.
SEPARATORS = (",", ";", "|", "\t")
QUOTES = ('"', "'")


class Dialect(NamedTuple):
    """The separator, quoting and escaping options of a CSV file."""

    separator: str = ","
    quote: str = '"'
    is_spaced: bool = False
    """Whether spaces before a cell are ignored."""
    has_escapes: bool = False
    """Whether quoted cells backslash-escape quotes and backslashes instead of doubling quotes."""

    @property
    def key(self) -> str:
        """The identifier stored in a dialect column. For a standard dialect, this is just the separator."""
        return (
            self.separator
            + self.quote.strip('"')
            + " " * self.is_spaced
            + "\\" * self.has_escapes
        )

    @classmethod
    def named(cls, key: str) -> "Dialect":
        return cls(key[0], "'" if "'" in key else '"', " " in key, "\\" in key)

    @property
    def between(self) -> str:
        """A regex matching the separator and any padding between two cells."""
        return re.escape(self.separator) + self.padding

    @property
    def padding(self) -> str:
        return " *+" * self.is_spaced

    @property
    def open_cell(self) -> str:
        """A regex matching a quoted cell, excluding its closing quote."""
        quote = self.quote
        if self.has_escapes:
            return rf"{quote}(?:[^{quote}\\]++|\\(?s:.)?+)*+"
        return f"{quote}(?:[^{quote}]++|{quote}{quote})*+"

    @property
    def cell(self) -> str:
        return f"(?:{self.open_cell}{self.quote}|(?!{self.quote})[^{re.escape(self.separator)}]*+)"


STANDARD_DIALECTS = tuple(map(Dialect, SEPARATORS))


def is_well_formed(record: str, dialect: Dialect = Dialect()) -> str:
    pattern = (
        rf"\A{dialect.padding}{dialect.cell}(?:{dialect.between}{dialect.cell})*+\z"
    )
    return f"(NOT contains({record}, {literal(dialect.quote)}) OR {record} RLIKE {literal(pattern)})"


def ends_in_quotes(line: str, dialect: Dialect = Dialect()) -> str:
    """Check whether a line is a valid record prefix that ends inside an unclosed quoted cell."""
    pattern = rf"\A{dialect.padding}(?:{dialect.cell}{dialect.between})*+{dialect.open_cell}\z"
    return f"(contains({line}, {literal(dialect.quote)}) AND {line} RLIKE {literal(pattern)})"


def cells(record: str, dialect: Dialect = Dialect()) -> str:
    """Parse a record into an array of unquoted, untrimmed cells, or null if it is malformed."""
    quote = literal(dialect.quote)
    cell_pattern = literal(f"{dialect.between}({dialect.cell})")
    raw_cells = f"regexp_extract_all(concat({literal(dialect.separator)}, {record}), {cell_pattern})"
    unquoted = "substr(cell, 2, length(cell) - 2)"
    if dialect.has_escapes:
        unescaped = (
            f"regexp_replace({unquoted}, {literal(rf'\\([\\{dialect.quote}])')}, '$1')"
        )
    else:
        unescaped = f"replace({unquoted}, {literal(2 * dialect.quote)}, {quote})"
    return f"""CASE WHEN NOT contains({record}, {quote}) THEN split({record}, {literal(dialect.between)})
                    WHEN {is_well_formed(record, dialect)}
                    THEN transform({raw_cells}, cell -> IF(startswith(cell, {quote}), {unescaped}, cell)) END"""


def detect_separator(header: str) -> str:
    counts = ", ".join(
        f"regexp_count({header}, {literal(re.escape(separator))})"
        for separator in SEPARATORS
    )
    return f"element_at({string_array(SEPARATORS)}, int(array_position(array({counts}), greatest({counts}))))"


def dispatch_by_dialect(
    build_expr: Callable[[str, Dialect], str], record: str, dialects: Iterable[Dialect]
) -> str:
    """Apply ``build_expr`` with each record's dialect, matching the ``dialect`` column to the keys of ``dialects``."""
    return case_when(
        "dialect", {dialect.key: build_expr(record, dialect) for dialect in dialects}
    )
