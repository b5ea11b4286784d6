"""Detect licence notices using a positional inverted index of their rarest words.

Each template is indexed by its anchor words (highest inverse document frequency) and their offsets.
When a document contains an anchor word, each posting votes for its template's implied start position.
Candidates with enough votes are then verified: all key phrases must be present, in order.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from watchlist_spark.llm.arrays import enumerate_items, python_values
from watchlist_spark.llm.corpus import make_arrow_udf, select_texts
from watchlist_spark.llm.licence_templates import TEMPLATES, Template
from watchlist_spark.llm.words import WordBatch

# Anchor words indexed per template, and the minimum that must agree on a start position.
NUM_ANCHORS = 10
MIN_MATCHING_ANCHORS = 2

# Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {"label": pa.string(), "first_word": pa.int64(), "score": pa.float64()}
)


class _EncodedTemplate(NamedTuple):
    """A template with its words encoded as vocabulary indices."""

    label: str
    words: list[int]
    key_phrases: list[list[int]]


def find_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and licence ``matches``, ordered by position.

    A match has the template's ``label``, ``first_word`` (the zero-based position of its first key phrase)
    and ``score`` (the IDF-weighted fraction of the template's bigrams found). Multiple templates may match
    at the same position. Null or empty text has no matches; duplicate rows are each scanned.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    index = LicenceIndex(
        templates, vocabulary, compute_idf(docs, vocabulary), min_score
    )
    result_schema = "n_words bigint, matches array<struct<label: string, first_word: bigint, score: double>>"
    scan_udf = make_arrow_udf(docs.sparkSession, index.scan, result_schema)
    return (
        select_texts(docs)
        .select("doc_id", scan_udf("text").alias("scan"))
        .select("doc_id", "scan.*")
    )


def compute_idf(docs: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """Compute each word's smoothed IDF over all documents, pre-aggregating counts within each partition."""
    doc_count_index = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            words, word_ids = _encode_words(batch["text"], vocabulary)
            doc_word_keys = (
                np.repeat(np.arange(len(batch)) * len(counts), words.counts) + word_ids
            )
            counts += np.bincount(
                np.unique(doc_word_keys[word_ids >= 0]) % len(counts),
                minlength=len(counts),
            )
            counts[doc_count_index] += len(batch)
        yield pa.record_batch({"word": np.arange(len(counts)), "documents": counts})

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_doc_frequencies, "word bigint, documents bigint")
    )
    totals = dict(partial_counts.groupBy("word").sum("documents").collect())
    doc_frequencies = np.array(
        [totals.get(word_id, 0) for word_id in range(len(vocabulary))]
    )
    return 1 + np.log((1 + totals.get(doc_count_index, 0)) / (1 + doc_frequencies))


class LicenceIndex:
    """Inverted index of (word, template, offset) postings, sorted by word. Its size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: list[bytes],
        idf: np.ndarray,
        min_score: float,
    ):
        self._vocabulary = vocabulary
        self._idf = idf.tolist()
        self._min_score = min_score
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        self._notices, postings = [], []
        for template_id, (label, text) in enumerate(templates):
            word_ids, *phrases = (
                [word_to_id[word] for word in _tokenize(part)]
                for part in (text, *_extract_key_phrases(text))
            )
            if not phrases or not all(phrases):
                raise ValueError(f"a template for {label} lacks a key phrase")
            self._notices.append(_EncodedTemplate(label, word_ids, phrases))
            anchor_offsets = np.argsort(-idf[word_ids], kind="stable")[:NUM_ANCHORS]
            postings += [
                (word_ids[offset], template_id, offset) for offset in anchor_offsets
            ]
        posting_word_ids, self._templates, self._offsets = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        self._bounds = np.searchsorted(posting_word_ids, np.arange(len(vocabulary) + 1))
        self._needed = np.minimum(
            [len(template.words) for template in self._notices], MIN_MATCHING_ANCHORS
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words, word_ids = _encode_words(texts, self._vocabulary)
        scores: list[dict[tuple[int, str], float]] = [{} for _ in range(len(texts))]
        for row, template_id, start in self._candidates(words, word_ids):
            template = self._notices[template_id]
            if match := self._verified(
                template, word_ids[words.bounds[row] : words.bounds[row + 1]], start
            ):
                first_word, score = match
                scores[row][first_word, template.label] = max(
                    score, scores[row].get((first_word, template.label), 0)
                )
        matches = [
            [
                (label, position, score)
                for (position, label), score in sorted(doc_scores.items())
            ]
            for doc_scores in scores
        ]
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(matches, pa.list_(_MATCH_TYPE))],
            ["n_words", "matches"],
        )

    def _candidates(
        self, words: WordBatch, word_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the (row, template id, start position) candidates with enough matching anchors."""
        positions = np.flatnonzero(word_ids >= 0)
        rows = np.searchsorted(words.bounds, positions, side="right") - 1
        hits, posting_offsets = enumerate_items(
            np.diff(self._bounds)[word_ids[positions]]
        )
        postings = self._bounds[word_ids[positions]][hits] + posting_offsets
        rows = rows[hits]
        template_ids = self._templates[postings]
        starts = positions[hits] - self._offsets[postings]
        # A start can fall before its document, so pad between documents to prevent key collisions.
        candidate_keys = (starts + rows * self._offsets.max(initial=0)) * len(
            self._notices
        ) + template_ids
        _, first_indices, votes = np.unique(
            candidate_keys, return_index=True, return_counts=True
        )
        selected = first_indices[votes >= self._needed[template_ids[first_indices]]]
        return zip(
            rows[selected].tolist(),
            template_ids[selected].tolist(),
            (starts[selected] - words.bounds[rows[selected]]).tolist(),
        )

    def _verified(
        self, template: _EncodedTemplate, word_ids: np.ndarray, start: int
    ) -> tuple[int, float] | None:
        """Return the first key phrase's position and the score, or None if there is no match near ``start``."""
        # Only words outside key phrases may vary, so a template that is just a key phrase must match at its exact position.
        slack = (len(template.words) - sum(map(len, template.key_phrases))) // 3
        window_start = max(start - slack, 0)
        window = word_ids[window_start : start + len(template.words) + slack].tolist()
        positions, search_start = [], 0
        for phrase in template.key_phrases:
            offset = next(
                (
                    i
                    for i in range(search_start, len(window))
                    if window[i : i + len(phrase)] == phrase
                ),
                None,
            )
            if offset is None:
                return None
            positions.append(window_start + offset)
            search_start = offset + len(phrase)
        window_bigrams = set(pairwise(window))
        weights = {
            bigram: self._idf[bigram[0]] + self._idf[bigram[1]]
            for bigram in pairwise(template.words)
        }
        missing_weight = sum(
            weight for bigram, weight in weights.items() if bigram not in window_bigrams
        )
        score = 1 - missing_weight / sum(weights.values()) if missing_weight else 1.0
        return (positions[0], score) if score >= self._min_score else None


def _extract_key_phrases(text: str) -> list[str]:
    return re.findall(r"\{\{(.*?)\}\}", text, re.DOTALL)


def _tokenize(text: str) -> list[bytes]:
    return python_values(WordBatch(pa.array([text]), _NORMALIZATION_TABLE).values())


def _encode_words(
    texts: pa.Array, vocabulary: list[bytes]
) -> tuple[WordBatch, np.ndarray]:
    """Tokenize texts and return the words with their vocabulary indices (-1 if out of vocabulary)."""
    words = WordBatch(texts, _NORMALIZATION_TABLE)
    return (
        words,
        pc.index_in(words.values(), pa.array(vocabulary, pa.large_binary()))
        .fill_null(-1)
        .to_numpy(),
    )
