"""SQL expressions for trimming whitespace and handling null tokens and multi-value cells."""

from collections.abc import Callable

from watchlist_spark.functions.sql import literal, is_in
from watchlist_spark.model import VALUE_SEPARATOR

# Characters with the Unicode White_Space property. Spark's built-in trim only strips U+0020.
ASCII_SPACE = " \t\n\v\f\r"
WHITE_SPACE = ASCII_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Placeholders that publishers use for missing values (case-insensitive).
NULL_TOKENS = ("", "null", "none", "n/a", "nan")


def trim_whitespace(text: str) -> str:
    """Trim Unicode whitespace. Cost grows with the size of the trim set, so ASCII text uses a smaller one."""
    is_ascii = f"octet_length({text}) = length({text})"
    return (
        f"btrim({text}, IF({is_ascii}, {literal(ASCII_SPACE)}, {literal(WHITE_SPACE)}))"
    )


def trim_to_null(text: str) -> str:
    """Trim whitespace and convert empty strings to null."""
    return f"nullif({trim_whitespace(text)}, '')"


def is_blank(text: str) -> str:
    return f"(coalesce({trim_whitespace(text)}, '') = '')"


def matches_keyword(text: str, keywords: tuple[str, ...]) -> str:
    """Check whether text equals one of the short ASCII keywords, ignoring case. Longer text skips lowercasing."""
    return f"(octet_length({text}) <= {max(map(len, keywords))} AND {is_in(f'lower({text})', keywords)})"


def unless_null_token(trimmed_text: str) -> str:
    return f"IF({matches_keyword(trimmed_text, NULL_TOKENS)}, NULL, {trimmed_text})"


def clean_text(text: str) -> str:
    """Trim whitespace and convert null tokens to null."""
    return unless_null_token(trim_whitespace(text))


def trim_each(texts: str, transform: Callable[[str], str] = unless_null_token) -> str:
    """Trim each string in an array, then apply ``transform``, which by default converts null tokens to null.

    Use this for wide rows instead of per-column expressions. Spark would otherwise generate one
    method for all the columns, too large for the JVM to compile, which halves throughput.
    """
    return f"transform(transform({texts}, raw_text -> {trim_whitespace('raw_text')}), bare_text -> {transform('bare_text')})"


def items(cell: str) -> str:
    """Split a multi-value cell into an array of distinct, non-empty values. The array is never null."""
    parts = f"transform(split(coalesce({cell}, ''), ';'), item -> {trim_whitespace('item')})"
    return f"array_except({parts}, array(''))"


def join_values(values: str) -> str:
    """Join an array into a single multi-value cell."""
    return f"array_join({values}, {literal(VALUE_SEPARATOR)})"
