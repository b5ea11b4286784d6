"""Unoptimized pure-Python reference implementations of the library's rules, used as test oracles."""

import re

from watchlist_spark.functions.text import WHITE_SPACE
from watchlist_spark.model import ID_ALIASES


def scan_record(record: str, separator: str = ",") -> tuple[str, list[str]]:
    """Parse a CSV record character by character and return its status and cells.

    The status is ``whole`` (complete), ``open`` (unclosed quote) or ``broken`` (malformed).
    """
    cells, state = [""], "start"
    for char in record:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                cells[-1] += char
        elif char == separator:
            cells.append("")
            state = "start"
        elif char == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return "broken", []
        else:
            cells[-1] += char
            state = "plain"
    return "open" if state == "quoted" else "whole", cells


def cells(record: str, separator: str = ",") -> list[str] | None:
    status, parsed_cells = scan_record(record, separator)
    return parsed_cells if status == "whole" else None


def fields(header: list[str], values: list[str]) -> dict[str, str]:
    parsed_fields = {}
    for column_name, value in zip(header, values, strict=False):
        field_name = "_".join(re.findall("[a-z0-9]+", column_name.lower()))
        if field_name and value.strip(WHITE_SPACE):
            parsed_fields["entity_id" if field_name in ID_ALIASES else field_name] = (
                value.strip(WHITE_SPACE)
            )
    return parsed_fields


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current_row = [i]
        for j, char_b in enumerate(b, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def trigram_similarity(a: str, b: str) -> float:
    trigrams_a, trigrams_b = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b)
    )
    return len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b)
