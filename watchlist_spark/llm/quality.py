"""Heuristic quality filters for documents, and blocking of hosts with high failure rates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from watchlist_spark.functions.sql import (
    to_columns,
    identifier,
    matching_condition_names,
    string_array,
)
from watchlist_spark.llm.arrays import (
    count_per_row,
    range_mask,
    python_values,
    to_struct_array,
)
from watchlist_spark.llm.beta_prior import estimate_global_rate, with_posterior_rate
from watchlist_spark.llm.corpus import make_arrow_udf, drop_null_ids, select_texts
from watchlist_spark.llm.words import WordBatch, rolling_hash
from watchlist_spark.operators.joins import broadcast_if_small
from watchlist_spark.storage import checkpoint, materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_capitals bigint, n_stutters bigint, n_lines bigint"""

# Rules that any usable text should pass, regardless of content type.
BASE_RULES = ("too_short", "repeated_passages")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality metrics and for a host's failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_capital_percent: int = 50
    max_stutter_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5
    host_deviations: float = 1.645

    def failures(self) -> dict[str, str]:
        """Map each rule name to the SQL predicate on the metrics that is true when a document fails it."""
        min_length, max_length = self.mean_word_length
        return {
            "too_short": f"n_words < {self.min_words}",
            "repeated_passages": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
            "symbols": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "repeated_lines": f"100 * n_dup_lines > {self.max_dup_line_percent} * n_lines",
            "shouting": f"100 * n_capitals > {self.max_capital_percent} * word_chars",
            "stutter": f"100 * n_stutters > {self.max_stutter_percent} * n_words",
            "word_length": f"word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words",
        }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return each document's metrics, ``failed_rules``, ``host_rate``, ``host_blocked`` and ``kept`` flag.

    A document is kept if it fails no rule and its host, read from ``host_column``, isn't blocked.
    A null or empty text has no words and is too short. A document with a null host is evaluated on the
    rules alone. Duplicate rows each count towards their host's failure rate.
    """
    return _apply_quality_rules(docs, rules, host_column).drop("content_hash")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` keeps, unchanged. Rows that share an id are evaluated separately."""
    rejected = (
        _apply_quality_rules(docs, rules, host_column)
        .filter("NOT kept")
        .select("doc_id", "content_hash")
    )
    keyed = drop_null_ids(docs).selectExpr(
        "doc_id", _content_hash(host_column), "struct(*) AS document"
    )
    return keyed.join(
        broadcast_if_small(rejected), rejected.columns, "left_anti"
    ).select("document.*")


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate documents' ``failed_rules`` by ``host`` into counts, a smoothed failure rate and a ``blocked`` flag.

    Failure rates are shrunk towards the corpus rate by a beta prior fitted to all hosts. A host is blocked
    only if the lower bound of its rate exceeds the threshold, which a few bad documents can't cause.
    """
    counts = to_columns(
        "count(*) AS trials", "count_if(size(failed_rules) > 0) AS failures"
    )
    hosts = checkpoint(
        rule_results.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    host_rates = with_posterior_rate(
        hosts.withColumn("prior_rate", lit(estimate_global_rate(hosts))),
        rules.host_deviations,
    )
    return host_rates.withColumn(
        "blocked", col("rate_low") > rules.max_host_failure_rate
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_column: str
) -> DataFrame:
    metrics_udf = make_arrow_udf(docs.sparkSession, _compute_metrics, _METRICS_SCHEMA)
    rule_results = materialize(
        select_texts(
            docs,
            f"string({identifier(host_column)}) AS host",
            _content_hash(host_column),
        )
        .select("doc_id", "host", "content_hash", metrics_udf("text").alias("measures"))
        .select("doc_id", "host", "content_hash", "measures.*")
    ).selectExpr("*", f"{matching_condition_names(rules.failures())} AS failed_rules")
    host_results = evaluate_hosts(rule_results, rules).select("host", "rate", "blocked")
    return rule_results.join(
        broadcast_if_small(host_results), "host", "left"
    ).selectExpr(
        *rule_results.columns,
        f"arrays_overlap(failed_rules, {string_array(BASE_RULES)}) AS base_failed",
        "rate AS host_rate",
        "blocked IS TRUE AS host_blocked",
        "size(failed_rules) = 0 AND blocked IS NOT TRUE AS kept",
    )


def _content_hash(host_column: str) -> str:
    return f"xxhash64(text, string({identifier(host_column)})) AS content_hash"


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    data, hashes = words.data, words.hashes()
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in python_values(texts.cast(pa.large_binary()))
    ]
    text_indices, bigram_starts = words.windows(2)
    return to_struct_array(
        n_words=words.counts,
        word_chars=count_per_row(
            words.in_word & (data & 0xC0 != 0x80), words.byte_bounds
        ),
        n_symbols=count_per_row(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]),
            words.byte_bounds,
        ),
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_text],
        n_repeat_words=count_per_row(
            _repeated_window_mask(words, hashes), words.bounds
        ),
        n_capitals=count_per_row(
            (data >= ord("A")) & (data <= ord("Z")), words.byte_bounds
        ),
        n_stutters=np.bincount(
            text_indices[hashes[bigram_starts] == hashes[bigram_starts + 1]],
            minlength=len(texts),
        ),
        n_lines=list(map(len, lines_per_text)),
    )


def _repeated_window_mask(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    text_indices, starts = words.windows(REPEAT_WINDOW)
    fingerprints = rolling_hash(hashes, REPEAT_WINDOW)[starts] + text_indices.astype(
        np.uint64
    )
    order = np.argsort(fingerprints)
    duplicate_indices = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return range_mask(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW)
