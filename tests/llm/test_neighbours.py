"""Test cross-polytope LSH, and nearest-neighbour search against brute force."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.brute_force import rank_by_cosine_similarity
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows
from watchlist_spark.llm import queries
from watchlist_spark.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from watchlist_spark.llm.neighbours import build_index, nearest_neighbours
from watchlist_spark.operators.frames import create_local_df


def embeddings(spark, records):
    return create_local_df(spark, records, "vec_id bigint, embedding array<double>")


def random_unit_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.array_equal(hadamard_transform(np.eye(16)) * 4, signs)


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash(dimensions=5, bits=6, tables=3, seed=1)
    vectors = random_unit_vectors(50, 5, 1)
    all_buckets = hasher.buckets(vectors, 1000)
    assert np.array_equal(all_buckets[:, :, :1], hasher.buckets(vectors, 1))
    assert all(
        sorted(buckets.ravel()) == list(range(3 * 64)) for buckets in all_buckets
    )


def test_similar_vectors_collide_and_unrelated_vectors_rarely_do():
    hasher = CrossPolytopeHash(dimensions=64, bits=7, tables=4, seed=1)
    vectors = random_unit_vectors(2000, 64, 2)
    primary_buckets = hasher.buckets(vectors, 1)
    assert (
        hasher.buckets(vectors + 0.2 * random_unit_vectors(2000, 64, 3), 1)
        == primary_buckets
    ).mean() > 0.6
    assert (
        hasher.buckets(random_unit_vectors(2000, 64, 4), 1) == primary_buckets
    ).mean() < 0.02


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    ground_truth = {
        vec_id: rank_by_cosine_similarity(vectors, vec_id)
        for vec_id in vectors
        if vec_id % 50 == 0
    }
    result_df = queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = rows(result_df)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in sorted(ground_truth) for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [dict(ground_truth[row[0]])[row[2]] for row in actual], abs=1e-14
    )
    assert (
        np.mean(
            [
                vec_id in dict(ground_truth[query_id][:5])
                for query_id, _, vec_id, _ in actual
            ]
        )
        >= 0.9
    )


def test_tuned_probe_count_generalizes_to_held_out_queries(spark):
    vectors = random_unit_vectors(3000, 32, 5)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df)
    recall_curve = index.recall_by_probes(embeddings_df.filter("vec_id >= 200"), 5)
    probes = next(probes for probes, recall in recall_curve if recall >= 0.97)
    assert probes < index.hashing.bucket_count / 8
    ground_truth = np.argsort(-vectors[:200] @ vectors.T)[:, 1:6]
    actual = rows(
        index.search(embeddings_df.filter("vec_id < 200"), 5, probes),
        "query_id",
        "vec_id",
    )
    assert (
        np.mean([vec_id in ground_truth[query_id] for query_id, vec_id in actual])
        >= 0.9
    )


@pytest.mark.parametrize("block_buckets", [1, 5, 64])
def test_search_returns_nearest_within_probed_buckets_for_any_block_size(
    spark, block_buckets
):
    vectors = random_unit_vectors(2400, 16, 7)
    vectors[1200:] = vectors[0] + 1e-4 * vectors[1200:]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = replace(build_index(embeddings_df, tables=2), block_buckets=block_buckets)
    actual = rows(
        index.search(embeddings_df.filter("vec_id < 1100"), 3, probes=2),
        "query_id",
        "rank",
        "vec_id",
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    probed = index.hashing.buckets(unit_vectors, 2)
    is_candidate = (probed[:1100, None] == probed[None, :, :, :1]).any(
        axis=(2, 3)
    ) & ~np.eye(1100, 2400, dtype=bool)
    nearest = np.argsort(
        np.where(is_candidate, -unit_vectors[:1100] @ unit_vectors.T, np.inf)
    )[:, :3]
    assert actual == [
        (query_id, i + 1, vec_id) for (query_id, i), vec_id in np.ndenumerate(nearest)
    ]


def test_search_handles_skew_from_duplicate_vectors(spark):
    vectors = random_unit_vectors(300, 8, 6)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    actual = rows(
        build_index(embeddings_df).search(
            embeddings_df.filter("vec_id % 3 = 0"), 3, probes=1, tile_side=16
        )
    )
    expected_ids = {
        query_id: [vec_id for vec_id in (0, 3, 6, 9) if vec_id != query_id]
        for query_id in range(0, 300, 3)
    }
    assert [row[:3] for row in actual] == [
        (query_id, i + 1, expected_ids[query_id][i])
        for query_id in expected_ids
        for i in range(3)
    ]


def test_search_prunes_duplicates_that_cannot_reach_top_k(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in (4, 4, 4, *range(5, 40))]
    embeddings_df = embeddings(
        spark, [*duplicates, (30, [2.0, 1.0]), (50, [2.0, 1.0]), (51, [1.0, 2.5])]
    )
    index = build_index(embeddings_df)
    assert rows(index.contenders(k=2), "vec_id") == list(zip([4, 5, 6, 30, 50, 51]))

    result_df = index.search(
        embeddings_df.filter("vec_id IN (4, 5, 39, 50, 51)"),
        2,
        index.hashing.bucket_count,
    )
    nearest = {4: [5, 6], 5: [4, 6], 39: [4, 5], 50: [30, 4], 51: [4, 5]}
    expected = [
        (query_id, rank, vec_id)
        for query_id in nearest
        for rank, vec_id in enumerate(nearest[query_id], 1)
    ]
    assert rows(result_df, "query_id", "rank", "vec_id") == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (2, None),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [np.nan]),
        (6, [-np.inf]),
        (7, []),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0]),
        (8, [0.0, 1e300]),
        (9, [3e-300, 4e-300]),
        (9, [3.0, 4.0]),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, invalid_rows + valid_rows)
    )
    actual = rows(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id IN (0, 2, 3)"), k=5
        )
    )
    assert actual == [(0, 1, 9, pytest.approx(0.6)), (0, 2, 8, 0.0), (0, 3, 1, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        rows(nearest_neighbours(embeddings(spark, []), embeddings(spark, []), k=5))
        == []
    )
