"""Test suffix tree construction, partitioning and repeated substring detection."""

import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.brute_force import repeated_word_positions
from tests.llm.corpora import documents, generate_text
from tests.support import assert_matches_sql, rows
from watchlist_spark.llm import queries, queries_sql, suffix_tree
from watchlist_spark.llm.corpus import select_texts
from watchlist_spark.llm.substrings import (
    deduplicate_substrings,
    find_maximal_repeats,
    compute_group_boundaries,
)


def build_suffix_tree(texts: dict[int, str], depth: int) -> np.ndarray:
    return suffix_tree.build(
        [
            suffix_tree.suffix_leaves(
                pa.array(texts.keys()), pa.array(texts.values()), depth
            )
        ]
    )


def test_prunes_repeated_leaves_from_later_documents():
    tree = build_suffix_tree(
        {5: "a b c d a b c", 2: "x a b c", 9: "b c d", 1: "a b"}, 3
    )
    assert list(suffix_tree.adjacent_lca_depths(tree, 3)).count(3) == 3
    remaining, repeats = suffix_tree.prune_repeats(tree, 3)
    assert sorted(repeats[["doc_id", "start"]].tolist()) == [(5, 0), (5, 4), (9, 0)]
    assert len(remaining) == 5


def test_serialized_subtree_is_compact_and_round_trips():
    tree = build_suffix_tree(
        {seed - 20: generate_text(seed, 500) for seed in range(40)}, 13
    )
    serialized = suffix_tree.serialize_tree(tree, zstandard.ZstdCompressor(level=1))
    assert np.array_equal(suffix_tree.unpack(serialized), tree)
    assert len(serialized) < 15 * len(tree)


def test_frequent_words_use_longer_prefixes_to_balance_groups(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            "the" if rng.random() < 0.5 else word
            for word in generate_text(seed, 500).split()
        )
        for seed in range(60)
    ]
    boundaries = compute_group_boundaries(
        select_texts(documents(spark, enumerate(texts))), 13, group_suffixes=1000
    )
    prefix_lengths = {
        len(f"{boundary:013x}".rstrip("0")) for boundary in boundaries[1:]
    }
    assert min(prefix_lengths) <= 2 and max(prefix_lengths) >= 6
    paths = np.unique(suffix_tree.suffix_paths(pa.array(texts), 13))
    assert np.bincount(np.searchsorted(boundaries, paths, side="right")).max() <= 1250


@pytest.mark.parametrize(
    ("min_words", "group_suffixes", "fan_out"),
    [(13, 400, 3), (1, 400, 2), (20, 10**6, 1024)],
)
def test_repeats_match_brute_force_regardless_of_partitioning(
    spark, min_words, group_suffixes, fan_out
):
    rng = random.Random(min_words)
    common_words = generate_text(99, 60).split()

    def make_text(seed: int) -> str:
        start = rng.randrange(40)
        shared_words = common_words[start : start + rng.randint(10, 24)]
        return " ".join(
            [generate_text(seed, 20), *shared_words, *rng.choices("ab", [9, 1], k=30)]
        )

    texts = {doc_id: make_text(doc_id) for doc_id in rng.sample(range(1000), 90)}
    actual = rows(
        find_maximal_repeats(
            documents(spark, texts), min_words, group_suffixes, fan_out
        )
    )
    expected = []
    for doc_id, positions in sorted(repeated_word_positions(texts, min_words).items()):
        starts, ends = (
            sorted(
                position for position in positions if position + step not in positions
            )
            for step in (-1, 1)
        )
        expected += [
            (doc_id, start, end + 1 - start) for start, end in zip(starts, ends)
        ]
    assert actual == expected


def test_deduplication_preserves_whitespace_in_remaining_text(spark):
    texts = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b\tc\ny\n"),
        (3, "a b c "),
        (4, None),
        (5, " "),
        (6, "é a b c"),
    ]
    assert rows(
        deduplicate_substrings(documents(spark, texts), min_words=3),
        "doc_id",
        "text",
        "n_chars",
    ) == [
        *[(1, "a b c", 5)] * 2,
        (2, " x\n\ny\n", 6),
        (4, None, None),
        (5, " ", 1),
        (6, "é ", 2),
    ]


def test_sample_documents_match_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    result_df = queries.substring_dedup(spark, str(data_dir))
    assert_matches_sql(result_df, queries_sql.SUBSTRING_DEDUP, data_dir, ["documents"])
