"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from watchlist_spark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    enumerate_items,
    lists,
    to_struct_array,
)
from watchlist_spark.llm.corpus import make_arrow_udf, select_texts
from watchlist_spark.llm.packing_plan import Configuration, plan_sequences
from watchlist_spark.llm.tokens import broadcast_hf_encoder
from watchlist_spark.operators.ranking import rank_by_sort
from watchlist_spark.storage import materialize


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into chunks of at most ``capacity`` tokens.

    Each row has ``doc_id``, ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids`` (little-endian
    uint32). Only documents over the capacity are split, and only their first chunk may be short. A null or
    empty text yields one chunk containing just the end id, and duplicate rows yield duplicate chunks.
    """
    encoder = broadcast_hf_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        ids, doc_offsets = encoder().encode(texts, end_id)
        chunk_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices, chunk_indices = enumerate_items(chunk_counts)
        offsets = np.append(
            0,
            doc_offsets[doc_indices + 1]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity,
        )
        chunks = to_struct_array(
            piece=chunk_indices,
            start=offsets[:-1] - doc_offsets[doc_indices],
            length=np.diff(offsets),
            ids=to_binary_array(ids, offsets),
        )
        return lists(chunks, sizes_to_offsets(chunk_counts))

    chunks_schema = (
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    return select_texts(docs).select(
        "doc_id",
        inline(
            make_arrow_udf(docs.sparkSession, tokenize_and_chunk, chunks_schema)("text")
        ),
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    Only the length histogram, at most ``capacity`` counts, is collected to the driver. The resulting plan has
    a slot for the n-th chunk of each length, and chunks are ranked by a distributed sort to avoid skew on
    common lengths. Chunks of equal length fill slots in order of doc_id and piece; duplicate rows each get
    a slot. Other columns are preserved. Raises ValueError if a length is null, below 1 or over the capacity.
    """
    materialized = materialize(
        chunks.selectExpr("length", "doc_id", "piece", "struct(*) AS row")
    )
    valid_length = expr(f"IF(length BETWEEN 1 AND {capacity:d}, length, NULL)")
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces have no length from 1 to {capacity}"
        )
    assign_slots = partial(
        _assign_slots, _build_slot_table(plan_sequences(histogram, capacity))
    )
    slot = make_arrow_udf(
        chunks.sparkSession, assign_slots, "sequence_id bigint, offset bigint"
    )("length", "rank")
    assigned = rank_by_sort(materialized, ["length"], ["doc_id", "piece"]).select(
        "row", slot.alias("place")
    )
    row = (
        col("row")
        .withField("sequence_id", col("place.sequence_id"))
        .withField("offset", col("place.offset"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its ``pieces``. The packed chunks must include their ids."""
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, doc_id, piece, length, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
        )
    )


def _build_slot_table(plan: dict[Configuration, int]) -> np.ndarray:
    """Return sorted (length, slot count, first sequence, first offset, copies) rows, one per configuration and length."""
    runs, first_sequence = [], 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for length, copies in configuration:
            runs.append((length, copies * count, first_sequence, offset, copies))
            offset += length * copies
        first_sequence += count
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _assign_slots(
    slot_table: np.ndarray, lengths: pa.Array, ranks: pa.Array
) -> pa.Array:
    run_lengths, slot_counts, first_sequences, first_offsets, copies = slot_table.T
    run_offsets = sizes_to_offsets(slot_counts)
    lengths = lengths.to_numpy()
    slot = run_offsets[np.searchsorted(run_lengths, lengths)] + ranks.to_numpy() - 1
    run = np.searchsorted(run_offsets, slot, side="right") - 1
    sequence_index, copy_index = np.divmod(slot - run_offsets[run], copies[run])
    return to_struct_array(
        sequence_id=first_sequences[run] + sequence_index,
        offset=first_offsets[run] + copy_index * lengths,
    )
