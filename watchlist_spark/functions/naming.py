"""SQL expressions that derive field, column and table names from arbitrary headers and file names."""

from watchlist_spark.functions.sql import literal, is_in, string_array
from watchlist_spark.model import ID_ALIASES, KEY_CANDIDATES

# PostgreSQL's maximum identifier length.
MAX_NAME_LENGTH = 63

NON_SLUG_PATTERN = "[^a-z0-9]+"


def slugify(text: str) -> str:
    return (
        f"btrim(regexp_replace(lower({text}), {literal(NON_SLUG_PATTERN)}, '_'), '_')"
    )


def normalize_field_name(header: str) -> str:
    """Slugify a watchlist header, mapping all id aliases to ``entity_id``."""
    return f"IF({is_in(slugify(header), ID_ALIASES)}, 'entity_id', {slugify(header)})"


def table_name(path: str) -> str:
    """Derive the target table name from a file path, ignoring the directory and extension."""
    dir_or_extension_pattern = literal(r"(?s)\A.*/|\.[^.]*\z")
    return _sanitize_identifier(
        f"regexp_replace({path}, {dir_or_extension_pattern}, '')", "tbl_"
    )


def column_name(header: str) -> str:
    return (
        f"IF({header} = '', 'unnamed_column', {_sanitize_identifier(header, 'col_')})"
    )


def suffix_duplicate_names(names: str) -> str:
    """Append ``_2``, ``_3``, ... to the second and later occurrences of each name in an array."""
    occurrence = (
        f"size(filter(slice({names}, 1, at + 1), earlier -> earlier = current))"
    )
    return f"transform({names}, (current, at) -> IF({occurrence} > 1, concat(current, '_', {occurrence}), current))"


def find_key_column(columns: str) -> str:
    """Find the highest-priority key candidate in an array of column names, or null if there is none."""
    return f"get(array_intersect({string_array(KEY_CANDIDATES)}, {columns}), 0)"


def _sanitize_identifier(text: str, prefix: str) -> str:
    name = f"regexp_replace({slugify(text)}, '^(?![a-z])', {literal(prefix)})"
    return f"IF(length({name}) > {MAX_NAME_LENGTH}, btrim(left({name}, {MAX_NAME_LENGTH}), '_'), {name})"
