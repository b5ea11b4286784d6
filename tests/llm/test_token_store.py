"""Test tokenization with the word cache, and token store round trips."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import id_bytes, library_ids
from tests.llm.corpora import EDGE_CASE_TEXT_STRATEGY, documents, generate_text
from tests.support import rows
from watchlist_spark.llm.queries import TOKENIZER
from watchlist_spark.llm.token_store import (
    decode_planes,
    read_chunk_index,
    read_token_store,
    encode_planes,
    write_token_store,
)
from watchlist_spark.llm.tokens import ID, broadcast_hf_encoder, get_vocabulary_path
from watchlist_spark.session import JOB_ERRORS, session_settings

TEXTS = {seed * 7 % 101 - 50: generate_text(seed, seed % 9 * 20) for seed in range(101)}


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = broadcast_hf_encoder(spark, get_vocabulary_path(name))()

    @settings(max_examples=300, deadline=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]] == [
            library_ids(text, name) for text in texts
        ]

    check()


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.booleans())
def test_plane_encoding_round_trips(ids, bit_planes):
    planes = encode_planes(np.array(ids, ID), bit_planes)
    assert len(planes) == (32 if bit_planes else 4)
    assert decode_planes(planes, len(ids)).tolist() == ids


def test_byte_planes_use_less_than_two_bytes_per_token():
    ids = np.array(library_ids(generate_text(1, 20_000)), ID)
    sizes = list(map(len, encode_planes(ids, bit_planes=False)))
    assert sum(sizes) < 1.7 * len(ids) and max(sizes[2:]) < 40


@pytest.mark.parametrize("bit_planes", [False, True])
def test_documents_round_trip_across_chunks_and_shards(spark, tmp_path, bit_planes):
    path = str(tmp_path / "store")
    expected = []
    start = 0
    for doc_id in sorted(TEXTS):
        ids = [*library_ids(TEXTS[doc_id]), 2**32 - 1]
        expected.append((doc_id, start, len(ids), id_bytes(ids)))
        start += len(ids)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_store(
            documents(spark, TEXTS),
            path,
            get_vocabulary_path(TOKENIZER),
            2**32 - 1,
            100,
            bit_planes,
        )

    assert rows(read_token_store(spark, path)) == expected
    assert rows(read_token_store(spark, path, (-3, 20))) == [
        row for row in expected if -3 <= row[0] <= 20
    ]
    assert rows(read_token_store(spark, path, (900, 999))) == []
    starts, sizes, files = zip(
        *rows(read_chunk_index(spark, path), "start", "n_ids", "file_name")
    )
    assert [*starts, start] == [0, *np.cumsum(sizes)]
    assert len(set(files)) == 8 and sizes.count(100) >= len(sizes) - 8


def test_read_detects_corrupted_chunk(spark, tmp_path):
    write_token_store(
        documents(spark, {1: "some text"}),
        str(tmp_path / "store"),
        get_vocabulary_path(TOKENIZER),
        2,
    )
    (part_file,) = tmp_path.glob("store/chunks/part-*")
    chunks = pq.read_table(part_file)
    # Replace the token ids but keep the original checksum to force a mismatch.
    corrupted_planes = pa.array(
        [encode_planes(np.array([1, 1, 2], ID), bit_planes=False)]
    )
    pq.write_table(
        chunks.drop_columns("planes").append_column("planes", corrupted_planes),
        part_file.with_name("forged.parquet"),
    )
    with pytest.raises(JOB_ERRORS, match="is damaged"):
        read_token_store(spark, str(tmp_path / "store")).collect()
