"""Test the built-in document queries against brute force on sample data, edge cases and empty input."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_contiguous_packing,
    documents,
    with_conflicting_columns,
)
from tests.support import rows, save
from watchlist_spark.llm import queries

EXPECTED_SCHEMAS = {
    "secret_scan": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "sequence_packing": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    "quality_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    "token_store": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "simhash_dedup": "doc_id bigint, fingerprint string, component_id bigint",
    "substring_dedup": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "licence_scan": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
}


def assert_as_brute_force(spark, name: str, data_dir, texts: dict) -> None:
    result_df = getattr(queries, name)(spark, str(data_dir))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(EXPECTED_SCHEMAS[name])
    actual = sorted(result_df.collect(), key=lambda row: row[:2])
    expected = sorted(getattr(brute_force, name)(texts))
    assert [row[: len(expected[0])] for row in actual] == expected
    if name == "sequence_packing":
        sequence_count = assert_contiguous_packing(
            [(row.sequence_id, row.offset, row.length) for row in actual], 2048
        )
        assert sequence_count <= sum(row.length for row in actual) / 2048 * 1.005 + 2


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_sample_documents(side_by_side, data_root, name):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    side_by_side(
        partial(assert_as_brute_force, data_dir=data_root / "sf0.01", texts=texts)
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_edge_case_texts_with_conflicting_columns_and_null_id(
    spark, side_by_side, tmp_path, name
):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS.items(), (None, EDGE_CASE_TEXTS[6])], source=None
    )
    save(with_conflicting_columns(docs_df), tmp_path / "documents.parquet")
    side_by_side(
        partial(assert_as_brute_force, data_dir=tmp_path, texts=EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input(spark, side_by_side, tmp_path, name):
    save(documents(spark, {}), tmp_path / "documents.parquet")
    side_by_side(partial(assert_as_brute_force, data_dir=tmp_path, texts={}))


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_null_and_empty_texts(spark, side_by_side, tmp_path, name):
    save(documents(spark, {1: None, 2: ""}), tmp_path / "documents.parquet")
    side_by_side(
        partial(assert_as_brute_force, data_dir=tmp_path, texts={1: None, 2: ""})
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_preserves_duplicate_rows(spark, side_by_side, tmp_path, name):
    def check(session, name):
        assert rows(getattr(queries, name)(session, str(tmp_path)), "doc_id") == [
            (1,),
            (1,),
            (1,),
            (2,),
        ]

    save(
        documents(spark, [(1, EDGE_CASE_TEXTS[6])] * 3 + [(2, "other")]),
        tmp_path / "documents.parquet",
    )
    side_by_side(check)
