"""Test packing plans on histograms with known solutions, and packing of document chunks."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import id_bytes, library_ids
from tests.llm.corpora import (
    assert_contiguous_packing,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from watchlist_spark.llm.packing import chunk_documents, pack_chunks, assemble_sequences
from watchlist_spark.llm.packing_plan import (
    find_best_configurations,
    best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from watchlist_spark.llm.queries import TOKENIZER
from watchlist_spark.llm.tokens import get_vocabulary_path


@settings(max_examples=40, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12), max_size=12
    )
)
def test_plan_has_exactly_one_slot_per_chunk(histogram):
    slot_counts = Counter()
    for configuration, count in plan_sequences(histogram, 40).items():
        assert 0 < sum(length * copies for length, copies in configuration) <= 40
        slot_counts.update({length: copies * count for length, copies in configuration})
    assert slot_counts == histogram


def test_linear_program_solves_greedy_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert sum(best_fit_decreasing({}, histogram, 100).values()) == 11_000
    assert sum(solve_relaxation(histogram, 100).values()) == pytest.approx(
        9000, rel=0.002
    )
    assert sum(plan_sequences(histogram, 100).values()) <= 9020


def test_medium_length_chunks_pack_near_optimally():
    rng = random.Random(1)
    lengths = [rng.randrange(400, 900) for _ in range(50_000)]
    assert (
        sum(plan_sequences(Counter(lengths), 2048).values())
        <= 1.005 * sum(lengths) / 2048
    )


def test_knapsack_finds_best_configuration_containing_each_length():
    prices = np.zeros(11)
    prices[[3, 4, 7]] = 0.31, 0.45, 0.6
    assert find_best_configurations(prices, {3: 9, 4: 9, 7: 9}) == [
        ((4, 1), (3, 2)),
        ((7, 1), (3, 1)),
    ]


def test_sequences_preserve_all_document_tokens(spark):
    texts = {i: generate_text(i, 7 * i) for i in range(30)}
    chunks_df = chunk_documents(
        documents(spark, texts), get_vocabulary_path(TOKENIZER), end_id=0, capacity=64
    )
    chunk_bytes = {}
    for sequence in assemble_sequences(pack_chunks(chunks_df, 64)).collect():
        assert len(sequence.ids) <= 4 * 64
        for doc_id, chunk_index, offset, length in sequence.pieces:
            assert chunk_index == 0 or length == 64
            chunk_bytes[doc_id, chunk_index] = sequence.ids[
                4 * offset : 4 * (offset + length)
            ]
    for i, text in texts.items():
        assert b"".join(
            chunk_bytes[key] for key in sorted(chunk_bytes) if key[0] == i
        ) == id_bytes([*library_ids(text), 0])


def test_packing_handles_skewed_lengths_and_preserves_extra_columns(spark):
    chunks_df = with_conflicting_columns(spark.range(6000)).drop("length", "piece")
    packed_df = pack_chunks(
        chunks_df.selectExpr(
            "*", "id % 2000 AS doc_id", "0 AS piece", "IF(id % 3 = 0, 4, 3) AS length"
        ),
        10,
    )
    actual = rows(packed_df, "sequence_id", "offset", "length", "rank", "row")
    assert assert_contiguous_packing([row[:3] for row in actual], 10) == 2000
    assert {row[3:] for row in actual} == {("other", "other")}


def test_rejects_chunks_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_chunks(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(5, 0, 11, NULL)) AS length"
            ),
            10,
        )
