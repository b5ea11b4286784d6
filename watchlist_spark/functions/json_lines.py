"""Extract fields from nested JSON Lines entity records.

This uses an Arrow UDF because ``from_json`` can't produce the same results: it reformats numbers
(``1.50``, ``1e5``), accepts trailing text after the object, and doesn't distinguish the string
``"[1]"`` from the list ``[1]``.
"""

import json
import re
import sys
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import MapType, StringType

from watchlist_spark.functions.naming import NON_SLUG_PATTERN
from watchlist_spark.functions.text import WHITE_SPACE
from watchlist_spark.model import ID_ALIASES, VALUE_SEPARATOR

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_json_fields(line: str) -> Column:
    """Parse a line into a map of fields in first-seen order, or null if it isn't a single JSON object.

    The id and schema come first, followed by the properties keyed by slug. Each property's scalar
    values are trimmed and joined. If a field has duplicate entries, the last non-empty value is kept.
    """
    return arrow_udf(_flatten_json_lines, MapType(StringType(), StringType()))(line)


def _flatten_json_lines(lines: pa.Array) -> pa.Array:
    # Decode objects as tuples of pairs to preserve duplicate keys and distinguish objects from lists.
    decode = json.JSONDecoder(
        parse_int=str,
        parse_float=str,
        parse_constant=_reject_json_constant,
        object_pairs_hook=tuple,
    ).decode
    normalize_name = cache(_normalize_field_name)

    def parse_line(line: str) -> dict[str, str] | None:
        try:
            members = decode(line)
        except (ValueError, RecursionError):
            return None
        if type(members) is not tuple:
            return None
        entity = dict(members)
        raw_fields = (
            ("entity_id", entity.get("id")),
            ("entity_type", entity.get("schema")),
        )
        if type(entity.get("properties")) is tuple:
            raw_fields += entity["properties"]
        return {
            name: value
            for key, raw_value in raw_fields
            if (name := normalize_name(key)) and (value := _stringify_value(raw_value))
        }

    records = [parse_line(line or "") for line in lines.to_pylist()]
    map_type = pa.map_(pa.string(), pa.string())
    try:
        return pa.array(records, map_type)
    except UnicodeEncodeError:
        # A JSON escape can produce a lone surrogate, which can't be encoded as UTF-8.
        sanitized_records = [
            record and {k: v.encode(errors="replace") for k, v in record.items()}
            for record in records
        ]
        return pa.array(sanitized_records, map_type)


def _stringify_value(value: object) -> str:
    texts = []
    for element in value if type(value) is list else (value,):
        if type(element) is str:
            if text := element.strip(WHITE_SPACE):
                texts.append(text)
        elif type(element) is bool:
            texts.append("true" if element else "false")
    return VALUE_SEPARATOR.join(texts)


def _normalize_field_name(key: str) -> str:
    slug = re.sub(NON_SLUG_PATTERN, "_", key.lower()).strip("_")
    return "entity_id" if slug in ID_ALIASES else slug


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")
