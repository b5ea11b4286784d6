"""SQL expressions for value format detection, column type mapping and cell casting."""

from watchlist_spark.functions.sql import case_when, literal
from watchlist_spark.functions.text import (
    NULL_TOKENS,
    clean_text,
    matches_keyword,
    trim_whitespace,
)

# Loader column types mapped to their Spark storage types.
STORAGE_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "NUMERIC": "double",
    "BOOLEAN": "boolean",
    "TEXT": "string",
}
NUMBER_TYPES = ("int", "bigint", "double")

# Database type names that load as something other than TEXT.
DATABASE_TYPES = {
    "integer": "INTEGER",
    "bigint": "BIGINT",
    "numeric": "NUMERIC",
    "decimal": "NUMERIC",
    "real": "NUMERIC",
    "double precision": "NUMERIC",
    "boolean": "BOOLEAN",
}

# Longer text is truncated to this length on write, including the suffix.
MAX_TEXT_LENGTH = 65_535
TRUNCATION_SUFFIX = "..."

# Tokens inferred as boolean (1 and 0 are inferred as integers), and tokens that cast to true.
BOOLEAN_TOKENS = ("true", "false", "yes", "no", "t", "f")
TRUE_TOKENS = ("true", "yes", "1", "t")

VALUE_FORMATS = ("integer", "decimal", "date", "boolean", "wordy", "other")

_APPROX_TYPE_LIMITS = {"int": "3e9", "bigint": "1e19", "double": "inf"}

_PADDING = r"\p{IsWhite_Space}*+"
_EXPONENT = "[eE][+-]?[0-9]++"
_DECIMAL = (
    rf"[+-]?(?:(?:[0-9]++\.[0-9]*+|\.[0-9]++)(?:{_EXPONENT})?|[0-9]++{_EXPONENT})"
)
_INTEGER = "[+-]?[0-9]++"
_DATE = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}"
_TEXT_CHAR = r"""[\p{L} "'()\[\]{}&#@]"""


def shape(value: str) -> str:
    """Classify a cleaned value as one of ``VALUE_FORMATS``, using the first rule that matches."""
    return f"""CASE WHEN {matches_keyword(value, BOOLEAN_TOKENS)} THEN 'boolean'
                    WHEN {_starts_with_ascii_letter(value)} THEN 'wordy'
                    WHEN {_matches_pattern(value, "-?[0-9]++")} THEN 'integer'
                    WHEN {_matches_pattern(value, _DECIMAL)} THEN 'decimal'
                    WHEN {_matches_pattern(value, _DATE)} THEN 'date'
                    WHEN {value} RLIKE {literal(_TEXT_CHAR)} THEN 'wordy'
                    WHEN {value} IS NOT NULL THEN 'other' END"""


def load_type(database_type: str) -> str:
    """Map a database type name to a loader column type, defaulting to TEXT."""
    mapped_type = case_when(
        f"lower({database_type})",
        {name: literal(kind) for name, kind in DATABASE_TYPES.items()},
    )
    return f"coalesce({mapped_type}, 'TEXT')"


def is_written_as(cell: str, kind: str) -> str:
    """Check whether a raw cell matches the format of the numeric type ``kind``, ignoring range."""
    number_pattern = f"{_INTEGER}|{_DECIMAL}" if kind == "double" else _INTEGER
    return _matches_pattern(cell, f"{_PADDING}(?:{number_pattern}){_PADDING}")


def cast_cell(cell: str, kind: str) -> str:
    """Cast a raw cell to the Spark type ``kind``. Null tokens and malformed or out-of-range numbers become null."""
    text = trim_whitespace(cell)
    if kind == "string":
        return stored_text(text)
    if kind == "boolean":
        return f"IF({matches_keyword(text, NULL_TOKENS)}, NULL, {matches_keyword(text, TRUE_TOKENS)})"
    if kind not in NUMBER_TYPES:
        return f"try_cast({clean_text(cell)} AS {kind})"
    # A failed try_cast throws internally, which is slow, so skip numbers that are far out of range.
    is_near_range = (
        f"abs(try_cast({text} AS double)) < double('{_APPROX_TYPE_LIMITS[kind]}')"
    )
    return f"""CASE WHEN NOT {is_written_as(cell, kind)} THEN NULL
                    WHEN {is_near_range} THEN try_cast({text} AS {kind}) END"""


def stored_text(trimmed_text: str) -> str:
    prefix_length = MAX_TEXT_LENGTH - len(TRUNCATION_SUFFIX)
    return f"""CASE WHEN {matches_keyword(trimmed_text, NULL_TOKENS)} THEN NULL
                    WHEN length({trimmed_text}) <= {MAX_TEXT_LENGTH} THEN {trimmed_text}
                    ELSE concat(substr({trimmed_text}, 1, {prefix_length}), {literal(TRUNCATION_SUFFIX)}) END"""


def is_unfit(cell: str, kind: str) -> str:
    """Check whether a raw cell has a non-null value that can't be cast to the Spark type ``kind``."""
    if kind in ("string", "boolean"):
        return "false"
    return f"IF({cell} != '' AND {cast_cell(cell, kind)} IS NULL, NOT {matches_keyword(trim_whitespace(cell), NULL_TOKENS)}, false)"


def normalize_key(key: str) -> str:
    """Normalize a cleaned key so integers compare by value (007 equals 7). Other text is unchanged."""
    leading_zeros_pattern = literal(r"\A(?:-?0+(?=0\z)|-(?=0\z)|(-?)0+(?=[0-9]+\z))")
    return f"regexp_replace({key}, {leading_zeros_pattern}, '$1')"


def _matches_pattern(value: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {literal(anchored_pattern)})"


def _starts_with_ascii_letter(value: str) -> str:
    """Check for a leading ASCII letter by byte comparison, a fast path that lets most cells skip the regexes."""
    return f"({value} >= 'A' AND {value} < '[' OR {value} >= 'a' AND {value} < '{{')"
