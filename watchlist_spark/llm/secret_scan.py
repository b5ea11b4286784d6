"""Detect and redact secrets, using regular expressions for known formats and a randomness model for the rest."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from watchlist_spark.llm.arrays import flatten_bytes, python_values
from watchlist_spark.llm.corpus import (
    TEXT,
    make_arrow_udf,
    drop_null_ids,
    refresh_char_counts,
    select_texts,
)
from watchlist_spark.llm.randomness import KEY_CHARACTERS, RandomnessModel
from watchlist_spark.llm.words import WordBatch

PLACEHOLDER = "[REDACTED]"


class SecretPattern(NamedTuple):
    """A detection rule that reports matches of ``pattern`` whose ``secret`` group has at least ``min_length`` characters.

    ``hint`` is a much faster prefilter regex evaluated in Arrow. It must match every text with such a match.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str


_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        rf"""(?i)(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        6,
        "[:=]",
    ),
    SecretPattern("access", "(?P<secret>AKIA[A-Z0-9]+)", 20, "AKIA"),
    SecretPattern("hex", "(?P<secret>[0-9a-f]{24,})", 24, "[0-9a-f]{24}"),
)
FINDING_KINDS = (*(rule.kind for rule in SECRET_PATTERNS), "random")

_KEY_CHARACTER_TABLE = bytes(
    byte if chr(byte) in KEY_CHARACTERS else ord(" ") for byte in range(256)
)


class Finding(NamedTuple):
    """A span in code points, end exclusive. For assignments it includes the name; the value begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detect ``SECRET_PATTERNS`` matches and runs of key characters that the model classifies as random.

    A run must have at least ``min_length`` characters and a log-likelihood ratio that meets both
    ``min_nats`` and ``min_nats_per_character``. Runs contained in a pattern match are not reported again.
    """

    model: RandomnessModel
    min_length: int = 16
    min_nats: float = 12.0
    min_nats_per_character: float = 0.4

    def findings(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then in ``FINDING_KINDS`` order."""
        findings_by_row = [[] for _ in range(len(texts))]
        for row, finding in (*self._known_forms(texts), *self._random_runs(texts)):
            findings_by_row[row].append(finding)
        return [
            list(
                _drop_covered_random_findings(
                    sorted(row_findings, key=lambda finding: finding.start)
                )
            )
            for row_findings in findings_by_row
        ]

    def _known_forms(self, texts: pa.Array) -> Iterator[tuple[int, Finding]]:
        for rule in SECRET_PATTERNS:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.hint)
            ).to_pylist():
                for match in re.finditer(rule.pattern, texts[row].as_py(), re.ASCII):
                    if len(match["secret"]) >= rule.min_length:
                        yield row, Finding(
                            rule.kind, *match.span(), match.start("secret")
                        )

    def _random_runs(self, texts: pa.Array) -> Iterator[tuple[int, Finding]]:
        runs = WordBatch(texts, _KEY_CHARACTER_TABLE)
        is_long = runs.ends - runs.starts >= self.min_length
        starts, lengths, data = (
            runs.starts[is_long],
            (runs.ends - runs.starts)[is_long],
            runs.data.tobytes(),
        )
        scores = self.model.log_ratios(
            [data[start : start + length] for start, length in zip(starts, lengths)]
        )
        is_random = scores >= np.maximum(
            self.min_nats, self.min_nats_per_character * lengths
        )
        starts, lengths = starts[is_random], lengths[is_random]

        rows = np.searchsorted(runs.byte_bounds, starts, side="right") - 1
        continuation_offsets = np.flatnonzero(flatten_bytes(texts)[0] & 0xC0 == 0x80)
        starts, text_starts = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (starts, runs.byte_bounds[rows])
        )
        for row, start, length in zip(
            rows.tolist(), (starts - text_starts).tolist(), lengths.tolist()
        ):
            yield row, Finding("random", start, start + length, start)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each document, including duplicates. Null or empty texts have no findings."""
    finding_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "secret_start": pa.int64(),
        }
    )
    scan_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: pa.array(scanner.findings(texts), pa.list_(finding_type)),
        "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>",
    )
    return select_texts(docs).select("doc_id", scan_udf("text").alias("findings"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping secrets. Null texts stay null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        rows = zip(python_values(texts), scanner.findings(texts), strict=True)
        return pa.array(
            [
                _redact_text(text, findings, placeholder) if findings else None
                for text, findings in rows
            ],
            pa.string(),
        )

    redacted_text = make_arrow_udf(docs.sparkSession, redact_batch, "string")(
        expr(TEXT)
    )
    return refresh_char_counts(
        drop_null_ids(docs).withColumn("text", coalesce(redacted_text, "text"))
    )


def _drop_covered_random_findings(findings: list[Finding]) -> Iterator[Finding]:
    max_end = 0
    for finding in findings:
        if finding.kind != "random" or finding.end > max_end:
            yield finding
        max_end = max(max_end, finding.end)


def _redact_text(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, max_end = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= max_end:
            parts += text[max_end:start], placeholder
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]
