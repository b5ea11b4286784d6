"""Test prefix-table BPE encoding against tiktoken, and incremental edits against full re-encoding."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import rank_encoding
from tests.llm.corpora import EDGE_CASE_TEXT_STRATEGY, documents, generate_text
from tests.support import rows
from watchlist_spark.llm import bpe
from watchlist_spark.llm.queries import RANKS
from watchlist_spark.llm.tokens import get_vocabulary_path
from watchlist_spark.operators.frames import create_local_df

VOCABULARIES = [RANKS, "byte_bpe_multi_50k.tiktoken"]


@cache
def encoder(name: str = RANKS) -> bpe.Encoder:
    return bpe.Encoder(Path(get_vocabulary_path(name)).read_bytes())


@cache
def decoder(name: str = RANKS) -> bpe.Decoder:
    return bpe.Decoder(Path(get_vocabulary_path(name)).read_bytes())


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x4FF)),
        max_size=3,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    ids = encoder(name).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(rank_encoding(name).encode_ordinary, texts))
    assert decoder(name).decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_every_token_encodes_to_its_rank(name):
    prefixes = encoder(name).prefixes
    assert [
        token
        for token, rank in prefixes.ranks.items()
        if token and prefixes.table(token)[-1] != rank
    ] == []


def test_prefix_table_encodes_all_prefixes():
    word = generate_text(1, 60).replace(" ", "")
    table = encoder().prefixes.table(word.encode())
    for size in range(len(word) + 1):
        assert encoder().prefixes.ids(table[:size]) == rank_encoding().encode_ordinary(
            word[:size]
        )
        assert encoder().prefixes.table(word.encode(), table[:size]) == table


@settings(max_examples=500, deadline=None)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_full_encoding(prefix, old, new, suffix):
    text, table, _ = encoder().edited("", np.array([]), 0, 0, prefix + old + suffix)
    text, table, _ = encoder().edited(
        text, np.array(table), len(prefix), len(prefix + old), new
    )
    assert text == prefix + new + suffix
    assert encoder().prefixes.ids(table) == rank_encoding().encode_ordinary(text)


def test_edits_and_appends_recompute_only_affected_region(spark):
    ranks_path = get_vocabulary_path(RANKS)
    text = generate_text(1, 2000)
    edits = [
        (1, 700, 705, "new"),
        (2, None, None, "none"),
        (3, 5, None, "é"),
        (4, -9, 10**9, None),
        (5, 3, 4, "x"),
    ]
    editable_df = bpe.encode_editable(
        documents(spark, {1: text, 2: text, 3: text, 4: text, 5: None}), ranks_path
    )
    schema = "doc_id bigint, edit_start int, edit_end int, replacement string"
    edited_df = bpe.apply_edit(
        editable_df.join(create_local_df(spark, edits, schema), "doc_id"), ranks_path
    )
    expected = [
        text[:700] + "new" + text[705:],
        text,
        text[:5] + "é" + text[5:],
        "",
        "x",
    ]
    for result_df, suffix in (
        (edited_df, ""),
        (
            bpe.append(edited_df.selectExpr("*", "'ly so' AS addition"), ranks_path),
            "ly so",
        ),
    ):
        _, texts, ids, recomputed_counts = zip(
            *rows(result_df, "doc_id", "text", "ids", "n_recomputed")
        )
        assert list(texts) == [expected_text + suffix for expected_text in expected]
        assert list(ids) == list(map(rank_encoding().encode_ordinary, texts))
        assert max(recomputed_counts) < 25


def test_decode_skips_null_ids_and_rejects_unknown_ids():
    assert decoder().decode(
        pa.array([None, [], [64, None]], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b"", b"a"]
    with pytest.raises(IndexError):
        decoder().decode(pa.array([[50_256]]))
