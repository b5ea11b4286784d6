"""Byte-level BPE over a corpus: encoding, decoding and incremental re-encoding after edits.

The vocabulary is a rank file, with a base64 token and its rank on each line. Text is pre-tokenized with
``SPLIT_PATTERN``, and each piece is encoded independently by ``prefix_bpe``. There are no special tokens.
"""

import base64
from array import array
from collections.abc import Iterator
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from watchlist_spark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    lists,
    python_values,
    to_struct_array,
)
from watchlist_spark.llm.corpus import make_arrow_udf, cache_per_worker, select_texts
from watchlist_spark.llm.prefix_bpe import PrefixEncoder
from watchlist_spark.llm.tokens import TextEncoder, find_word_starts

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_EDIT_RESULT_SCHEMA = (
    "text string, last_tokens array<int>, ids array<int>, n_recomputed bigint"
)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``. Null or empty text has no tokens; duplicate rows are kept."""
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, Path(rank_file).read_bytes()
    )
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: get_encoder().encode(texts), "array<int>"
    )
    return select_texts(docs).select("doc_id", encode_udf("text").alias("ids"))


def decode(encoded_docs: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids decode to empty bytes; unknown ids raise an error."""
    get_decoder = cache_per_worker(
        encoded_docs.sparkSession, Decoder, Path(rank_file).read_bytes()
    )
    decode_udf = make_arrow_udf(
        encoded_docs.sparkSession, lambda ids: get_decoder().decode(ids), "binary"
    )
    return encoded_docs.withColumn("decoded", decode_udf("ids"))


def encode_editable(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode documents with the state ``apply_edit`` needs: ``text`` and ``last_tokens`` (each byte prefix's last token)."""
    empty_docs = select_texts(docs).selectExpr(
        "doc_id", "text AS addition", "'' AS text", "array() AS last_tokens"
    )
    return append(empty_docs, rank_file)


def append(editable_docs: DataFrame, rank_file: str) -> DataFrame:
    """Append the ``addition`` column to each text using ``apply_edit``."""
    edit_columns = {
        "edit_start": length("text"),
        "edit_end": length("text"),
        "replacement": col("addition"),
    }
    return apply_edit(editable_docs.withColumns(edit_columns), rank_file)


def apply_edit(editable_docs: DataFrame, rank_file: str) -> DataFrame:
    """Replace the code points in ``[edit_start, edit_end)`` with ``replacement`` and update the encoding.

    The result matches ``encode_editable`` on the new text, but only words affected by the edit are
    re-encoded; ``n_recomputed`` counts the recomputed prefix table entries. A null start leaves the row
    unchanged, a null end is an insertion, and a null replacement is a deletion. Offsets are clamped to the text.
    """
    get_encoder = cache_per_worker(
        editable_docs.sparkSession, Encoder, Path(rank_file).read_bytes()
    )

    def edit_batch(
        texts: pa.Array,
        tables: pa.Array,
        starts: pa.Array,
        ends: pa.Array,
        replacements: pa.Array,
    ) -> pa.Array:
        rows = zip(
            *map(python_values, (texts, tables, starts, ends, replacements)),
            strict=True,
        )
        results = [get_encoder().edited(*row) for row in rows]
        return to_struct_array(
            text=[text for text, _, _ in results],
            last_tokens=[table for _, table, _ in results],
            ids=[get_encoder().prefixes.ids(table) for _, table, _ in results],
            n_recomputed=[num_recomputed for _, _, num_recomputed in results],
        )

    clamped_start = "least(greatest(edit_start, 0), length(text))"
    edits = select_texts(
        editable_docs, "last_tokens", "edit_start", "edit_end", "replacement"
    ).selectExpr(
        "doc_id",
        "text",
        "CAST(last_tokens AS array<int>) AS last_tokens",
        f"{clamped_start} AS start",
        f"IF(edit_start IS NULL, 0, least(greatest(edit_end, {clamped_start}), length(text))) AS stop",
        "IF(edit_start IS NULL, '', coalesce(make_valid_utf8(replacement), '')) AS replacement",
    )
    edited_col = make_arrow_udf(
        editable_docs.sparkSession, edit_batch, _EDIT_RESULT_SCHEMA
    )(*edits.columns[1:])
    return edits.select("doc_id", edited_col.alias("edited")).select(
        "doc_id", "edited.*"
    )


class Decoder:
    """Decodes token ids to bytes using the vocabulary from a rank file."""

    def __init__(self, rank_data: bytes):
        tokens_by_rank = {
            rank: token for token, rank in _parse_ranks(rank_data).items()
        }
        self._spellings = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        token_bytes = self._spellings.take(ids.flatten())
        if token_bytes.null_count > ids.flatten().null_count:
            raise ValueError("the vocabulary lacks some of these ids")
        data, token_offsets = flatten_bytes(token_bytes.fill_null(b""))
        return to_binary_array(
            data,
            token_offsets[
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


class Encoder:
    """Encodes text and applies incremental edits using the vocabulary from a rank file."""

    def __init__(self, rank_data: bytes):
        ranks = _parse_ranks(rank_data)
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.prefixes = PrefixEncoder(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._texts = TextEncoder(self._encode_words, by_word=True)
        self._last_texts = self._last_ids = pa.nulls(0)

    def encode(self, texts: pa.Array) -> pa.Array:
        # Cache the last batch: Spark evaluates it twice when the ids also feed another Python UDF.
        if not texts.equals(self._last_texts):
            self._last_texts, self._last_ids = texts, lists(*self._texts.encode(texts))
        return self._last_ids

    def edited(
        self, text: str, table: np.ndarray, start: int, end: int, replacement: str
    ) -> tuple[str, list[int], int]:
        """Replace ``text[start:end]`` and return the new text, its prefix table and the recomputed entry count."""
        data, table = text.encode(), table.tolist()
        byte_start = len(text[:start].encode())
        byte_end = len(text[:end].encode())
        # A word boundary stays valid as long as its space and the following byte are unchanged.
        word_starts = find_word_starts(np.frombuffer(data, np.uint8))
        left = word_starts[word_starts + 1 < byte_start].max(initial=0)
        right = word_starts[word_starts >= byte_end].min(initial=len(data))
        old_pieces = dict(self._placed_pieces(data[left:right], left))
        new_entries, num_recomputed = [], 0
        for offset, piece in self._placed_pieces(
            data[left:byte_start] + replacement.encode() + data[byte_end:right], left
        ):
            prefix_length = len(commonprefix([piece, old_pieces.get(offset, b"")]))
            new_entries += self.prefixes.table(
                piece, table[offset : offset + prefix_length]
            )
            num_recomputed += len(piece) - prefix_length
        return (
            text[:start] + replacement + text[end:],
            table[:left] + new_entries + table[right:],
            num_recomputed,
        )

    def _placed_pieces(self, data: bytes, offset: int) -> Iterator[tuple[int, bytes]]:
        for piece in map(str.encode, self._split(data.decode())):
            yield offset, piece
            offset += len(piece)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        build_table = self.prefixes.table
        table_to_ids = self.prefixes.ids
        for word in words:
            if word.removeprefix(b" ").isalpha():
                table = build_table(word)
            else:
                table = [
                    token
                    for piece in self._split(word.decode())
                    for token in build_table(piece.encode())
                ]
            yield array("I", table_to_ids(table)).tobytes()


def _parse_ranks(rank_data: bytes) -> dict[bytes, int]:
    entries = (line.rpartition(b" ") for line in rank_data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}
